"""Plain versions of the corpus operators for small inputs."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

import xxhash

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK = " \t\n\v\f\r"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def kept_lines(rows, min_chars=40, min_docs=5):
    """{id: (lines, dropped, text)} of (id, text) rows with distinct ids."""
    key = lambda line: line.strip(BLANK).translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def leaks(rows, items, size=10):
    """{id: (words, hit words, items)}: every window of every item sought at every place."""
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[i:i + size])].add(str(item))
    out = {}
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if (part := tuple(w[at:at + n])) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[part]
        out[i] = len(w), len(hit), sorted(found)
    return out


def phrase_places(text, phrases):
    w = words(text)
    found = [(at, label) for phrase, label in phrases.items() for at in range(len(w))
             if w[at:at + len(phrase.split())] == phrase.split()]
    places = [at for at, _ in found]
    return (len(w), len(found), min(places, default=None), max(places, default=None),
            sorted({label for _, label in found}))


def fingerprint(text, shingle=3):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if x]
    if not w:
        return 0
    parts = [" ".join(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))]
    values = [xxhash.xxh64_intdigest(x.encode(), 42) for x in parts]
    return sum(1 << b for b in range(64) if sum(v >> b & 1 for v in values) * 2 > len(values))


def components(prints, distance=3):
    """{id: smallest linked id} of {id: fingerprint}, comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def similar(rows, size, percent):
    """{id: (n-grams, smallest linked id)} of (id, text) rows, comparing all pairs of sets."""
    sets = {}
    for i, text in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if x]
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def resampled(rows, target, longest, buckets, percent, least, seed):
    """{id: (features, weight, score, rank)} with every n-gram built as text."""
    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets
                for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    own, other = (Counter(x for text in texts for x in features(text))
                  for texts in ([t for _, t in rows], target))
    s_all, t_all = sum(own.values()), sum(other.values())
    gain = {x: math.floor(1000 * math.log((other[x] + 1) * (s_all + buckets) / ((own[x] + 1) * (t_all + buckets))))
            for x in own}
    out, scored = {}, []
    for i, text in rows:
        found = features(text)
        draw = (int(sha256(f"{seed}:{i}")[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[x] for x in found)
        score = weight + math.floor(-1000 * math.log(-math.log(draw)))
        out[i] = len(found), weight, score, None
        if len(words(text)) >= least:
            scored.append((-score, i))
    for n, (_, i) in enumerate(sorted(scored)[:len(scored) * percent // 100]):
        out[i] = *out[i][:3], n + 1
    return out


def quantised(rows, parts, entries, rounds, scale):
    """({id: (codes, error)}, codebooks) of (id, vector) rows of one length."""
    cut = {i: [[math.floor(x * scale) for x in v[k * len(v) // parts:(k + 1) * len(v) // parts]]
               for k in range(parts)] for i, v in rows}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda k, part: min((apart(part, e), n) for n, e in enumerate(books[k]))
    for _ in range(rounds):
        for k in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[near(k, v[k])[1]].append(v[k])
            books[k] = [[sum(x) // len(x) for x in zip(*members[n])] if n in members else e
                        for n, e in enumerate(books[k])]
    found = {i: [near(k, v[k]) for k in range(parts)] for i, v in cut.items()}
    return {i: ([n for _, n in x], sum(d for d, _ in x)) for i, x in found.items()}, books


def top_k(queries, vectors, k):
    """[(query, rank, id, score)] by comparing each query with every vector."""
    out = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return out


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
