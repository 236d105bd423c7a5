"""Document scores by masked pseudo-likelihood under a small bidirectional network."""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from itertools import chain, repeat
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import SEPARATORS, cut, slices

# Each word is predicted from these neighbours, on both sides.
OFFSETS = (-3, -2, -1, 1, 2, 3)
GAP = 3
# Rare words share a code by their first bytes; the rest is spelled.
PREFIX = 3
_CLEAN = bytes.maketrans((string.ascii_uppercase + SEPARATORS).encode(),
                         string.ascii_lowercase.encode() + b" " * len(SEPARATORS))
# The inner nodes nearest the root, which most choices are at, are computed for all words at once.
TOP = 128
_FLUSH = 300_000
_BLOCK = 256


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_CLEAN).split()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``word`` occurs (``n``) in all texts; tasks add up before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                 pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, text_col):
            for text in batch[text_col].to_pylist():
                counts.update(_words(text))
            if len(counts) > _FLUSH:
                yield out()
                counts.clear()
        if counts:
            yield out()

    return (docs.select(text_col).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte after the first ``PREFIX`` of each word, and for its end: the number of
    the word, and the byte with the two before it as one integer."""
    text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    owner = np.repeat(np.arange(len(words)), sizes)
    at = np.flatnonzero(np.arange(len(text)) - (np.cumsum(sizes) - sizes)[owner] >= PREFIX)
    return owner[at], text[at - 2] << 16 | text[at - 1] << 8 | text[at]


def _spelling_counts(rare: DataFrame) -> DataFrame:
    """How often each ``key`` of ``_spelling`` occurs in words with their counts ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owner, keys = _spelling([w.encode() for w in batch["word"].to_pylist()])
                keys, place = np.unique(keys, return_inverse=True)
                n = np.bincount(place, batch["n"].to_numpy()[owner], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return rare.mapInArrow(run, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Huffman tree over leaves with ``counts``.  Returns the parent of each node (the root's
    is itself), whether it is a right child, and for each inner node the log of its right
    total over its left one.  Inner nodes come after the leaves, the root last."""
    size = len(counts)
    leaves = np.argsort(counts, kind="stable").tolist()
    total = [*counts.tolist(), *[0] * (size - 1)]
    parent = np.arange(2 * size - 1, dtype=np.int32)
    right = np.zeros(2 * size - 1, bool)
    odds = np.zeros(size - 1, np.float32)
    leaf, inner = 0, size
    for new in range(size, 2 * size - 1):
        pair = []
        for _ in range(2):
            if leaf < size and (inner >= new or total[leaves[leaf]] <= total[inner]):
                pair.append(leaves[leaf])
                leaf += 1
            else:
                pair.append(inner)
                inner += 1
        parent[pair] = new
        right[pair[1]] = True
        total[new] = total[pair[0]] + total[pair[1]]
        odds[new - size] = np.log(total[pair[1]] / total[pair[0]])
    return parent, right, odds


@dataclass
class Vocabulary:
    """Codes of all words, as leaves of a Huffman tree.

    Frequent words have a code each.  The others share one by their first bytes, and their
    remaining bytes are predicted from the two before.  The last code is for words that begin
    as no counted one.
    """

    code: dict[bytes, int]
    prefix: dict[bytes, int]
    parent: np.ndarray
    right: np.ndarray
    odds: np.ndarray
    keys: np.ndarray
    spelled: np.ndarray

    @property
    def size(self) -> int:
        return len(self.code) + len(self.prefix) + 1

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Codes of ``words``, the places of those without a code of their own, and these."""
        codes = np.fromiter(map(self.code.get, words, repeat(-1)), np.int32, len(words))
        at = np.flatnonzero(codes < 0)
        rare = [words[i] for i in at.tolist()]
        codes[at] = [self.prefix.get(w[:PREFIX], self.size - 1) for w in rare]
        return codes, at, rare

    def spell(self, codes: np.ndarray, rare: list[bytes]) -> np.ndarray:
        """Log-probability of each rare word given its code.  Unknown spellings count as random bytes."""
        if not rare:
            return np.zeros(0)
        owner, keys = _spelling(rare)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        out = np.bincount(owner, np.where(known, self.spelled[at], -np.log(256)), len(rare))
        new = codes == self.size - 1
        out[new] = [-np.log(256) * (len(w) + 1) for w, x in zip(rare, new) if x]
        return out


def vocabulary(counts: DataFrame, size: int = 30_000, least: int | None = None) -> Vocabulary:
    """The ``size`` most frequent words have a code of their own, and so have all that occur
    ``least`` times, by default the square root of the corpus in words.  No more than that many
    words can do so: the codes grow with the corpus, but a task can always hold them.  Every
    other word is spelled from counts over all of them."""
    if least is None:
        least = isqrt(counts.agg(F.sum("n")).first()[0] or 1)
    edge = counts.orderBy(F.desc("n"), "word").limit(size).agg(F.min(F.struct("n", F.lit(0)))["n"]).first()[0]
    least = min(least, edge or 1)
    top = counts.where(F.col("n") >= least).toArrow()
    rare = counts.where(F.col("n") < least)
    shared = (rare.groupBy(F.substring(F.col("word").cast("binary"), 1, PREFIX).alias("start"))
              .agg(F.sum("n").alias("n")).toArrow())
    parent, right, odds = _tree(np.r_[top["n"].to_numpy(), shared["n"].to_numpy(), 1].astype(np.int64))
    spelled = _spelling_counts(rare).toArrow().sort_by("key")
    keys, n = spelled["key"].to_numpy(), spelled["n"].to_numpy()
    place = np.unique(keys >> 8, return_inverse=True)[1]
    after = np.bincount(place, n)[place] if len(n) else n
    return Vocabulary({w.encode(): i for i, w in enumerate(top["word"].to_pylist())},
                      {w: top.num_rows + i for i, w in enumerate(shared["start"].to_pylist())},
                      parent, right, odds, keys, np.log(n / after) if len(n) else n)


def _runs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal ``rows`` starts, and its length."""
    new = np.empty(len(rows) + 1, bool)
    new[:1] = new[-1:] = True
    np.not_equal(rows[1:], rows[:-1], out=new[1:-1])
    edges = np.flatnonzero(new)
    return edges[:-1], edges[1:] - edges[:-1]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-z, 80)))


def _log_sigmoid(z: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log-probability of going ``right``, or else left."""
    return -np.log1p(np.exp(np.minimum(np.where(right, -z, z), 80)))


class WindowNetwork:
    """One hidden layer over the words on both sides, then a binary choice at each node on the
    way to the word in the Huffman tree.

    ``weights`` has a row for each code, for a blank and for each inner node, then one for each
    offset.  An inner node's last column is its bias, which starts from the corpus counts.
    """

    def __init__(self, words: Vocabulary, hidden: int = 15, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.words = words
        self.space: np.ndarray | None = None
        self.nodes = words.size + 1
        self.offsets = self.nodes + len(words.odds)
        self.top = max(self.nodes, self.offsets - TOP)
        self.weights = np.zeros((self.offsets + len(OFFSETS), hidden + 1), np.float32)
        self.weights[:words.size, :-1] = rng.normal(0, 0.3, (words.size, hidden))
        self.weights[self.nodes:self.offsets, -1] = words.odds
        self.weights[self.offsets:, :-1] = rng.normal(0, 1, (len(OFFSETS), hidden))
        self._find_ways()

    def _find_ways(self) -> None:
        """The way from the root to each code: rows of inner nodes and sides taken, all in one
        piece.  A code's way is from ``first`` to ``last``, below the top from ``low``.  In the order
        ``rank`` of the leaves, codes below the same node are neighbours; a way of more than the 64
        choices that it can tell apart would take a corpus of over 10**13 words."""
        words, root = self.words, len(self.words.parent) - 1
        at = node = np.arange(words.size)
        key, length, steps = np.zeros(words.size, np.uint64), np.zeros(words.size, int), []
        while len(at := at[on := node != root]):
            node = node[on]
            up, right = words.parent[node], words.right[node]
            key[at] = key[at] >> np.uint64(1) | right.astype(np.uint64) << np.uint64(63)
            length[at] += 1
            steps.append((at, up + self.nodes - words.size, right))
            node = up
        self.last = np.cumsum(length)
        self.first = self.last - length
        self.low = self.first.copy()
        self.rows, self.sides = np.zeros(length.sum(), np.int32), np.zeros(length.sum(), bool)
        for i, (at, rows, right) in enumerate(steps, 1):
            self.rows[self.last[at] - i], self.sides[self.last[at] - i] = rows, right
            self.low[at] += rows >= self.top
        self.rank = np.empty(words.size, np.int32)
        self.rank[np.argsort(key)] = np.arange(words.size)

    def hidden(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of a line of codes, and hidden values of all but its first and last ``GAP``."""
        inputs = self.weights.take(line, axis=0)
        size = len(line) - 2 * GAP
        out = np.zeros((size, inputs.shape[1]), np.float32)
        for scale, o in zip(self.weights[self.offsets:], OFFSETS):
            out += inputs[GAP + o:GAP + o + size] * scale
        np.tanh(out, out=out)
        out[:, -1] = 1
        return inputs, out

    def at_top(self, hidden: np.ndarray) -> np.ndarray:
        """Products of hidden values with all top nodes, valid until the next call.  The same
        memory serves every call, as fresh pages cost more than the products."""
        if self.space is None or len(self.space) < len(hidden):
            self.space = np.empty((len(hidden), self.offsets - self.top), np.float32)
        return np.matmul(hidden, self.weights[self.top:self.offsets].T, out=self.space[:len(hidden)])

    def choices_at_top(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The choices at top nodes on the way to ``codes``: places in ``at_top``, as one
        array, and sides taken.  Places rise with those in ``codes``."""
        first = self.first.take(codes)
        n = self.low.take(codes) - first
        ends = np.cumsum(n)
        way = np.arange(ends[-1]) + np.repeat(first - ends + n, n)
        width = self.offsets - self.top
        return self.rows.take(way) + np.repeat(np.arange(len(codes)) * width - self.top, n), self.sides.take(way)

    def choices_below(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The choices below the top by level, from above: places in ``codes``, rows of inner
        nodes, and sides taken.  A node is in one level only."""
        way, last = self.low.take(codes), self.last.take(codes)
        at = np.flatnonzero(way < last)
        way, last = way[at], last[at]
        while len(at):
            yield at, self.rows.take(way), self.sides.take(way)
            way = way + 1
            on = np.flatnonzero(way < last)
            at, way, last = at.take(on), way.take(on), last.take(on)

    def log_likelihood(self, line: np.ndarray) -> np.ndarray:
        """Log-probability of each code of ``line`` but the first and last ``GAP``; 0 for blanks."""
        _, hidden = self.hidden(line)
        inner = line[GAP:-GAP]
        out = np.zeros(len(inner))
        real = np.flatnonzero(inner != self.words.size)
        if not len(real):
            return out
        real = real[np.argsort(self.rank.take(inner[real]))]
        hidden, codes = hidden.take(real, axis=0), inner[real]
        place, right = self.choices_at_top(codes)
        z = self.at_top(hidden).ravel().take(place)
        found = np.bincount(place // (self.offsets - self.top), _log_sigmoid(z, right), len(real))
        for at, rows, right in self.choices_below(codes):
            z = np.einsum("ij,ij->i", hidden.take(at, axis=0), self.weights.take(rows, axis=0))
            found[at] += _log_sigmoid(z, right)
        out[real] = found
        return out

    def learn(self, line: np.ndarray, squares: np.ndarray, seen: np.ndarray, rate: float) -> None:
        """One Adagrad step towards all codes of ``line`` but the first and last ``GAP``.  ``seen``
        counts how often each row took part.

        Codes are taken in the order of the tree's leaves, so that the slopes of a node are
        neighbours and can be added up where they are."""
        inputs, hidden = self.hidden(line)
        inner = line[GAP:-GAP]
        real = np.flatnonzero(inner != self.words.size)
        if not len(real):
            return

        def move(rows: np.ndarray, slope: np.ndarray, times: np.ndarray | int) -> None:
            seen[rows] += times
            total = squares.take(rows) + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
            squares[rows] = total
            slope *= (rate / np.sqrt(total + 1e-8))[:, None]
            self.weights[rows] = self.weights.take(rows, axis=0) - slope

        real = real[np.argsort(self.rank.take(inner[real]))]
        active, codes = hidden.take(real, axis=0), inner[real]
        place, right = self.choices_at_top(codes)
        error = self.at_top(active)
        wrong = _sigmoid(error.ravel().take(place)) - right
        error.fill(0)
        error.ravel()[place] = wrong
        back = error @ self.weights[self.top:self.offsets]
        move(np.arange(self.top, self.offsets), error.T @ active, 1)
        for at, rows, right in self.choices_below(codes):
            before, node = active.take(at, axis=0), self.weights.take(rows, axis=0)
            error = (_sigmoid(np.einsum("ij,ij->i", before, node)) - right).astype(np.float32)[:, None]
            node *= error
            node += back.take(at, axis=0)
            back[at] = node
            before *= error
            starts, times = _runs(rows)
            move(rows.take(starts), np.add.reduceat(before, starts), times)
        slope = np.zeros_like(hidden)
        slope[real] = back * (1 - active ** 2)
        change, turn = np.zeros_like(inputs), np.empty((len(OFFSETS), inputs.shape[1]), np.float32)
        for i, o in enumerate(OFFSETS):
            part = slice(GAP + o, GAP + o + len(slope))
            change[part] += slope * self.weights[self.offsets + i]
            turn[i] = np.einsum("ij,ij->j", slope, inputs[part])
        order = np.argsort(line)
        rows = line[order]
        rows = rows[:np.searchsorted(rows, self.words.size)]  # blanks, which come last, stay as they are
        starts, times = _runs(rows)
        move(rows.take(starts), np.add.reduceat(change.take(order[:len(rows)], axis=0), starts), times)
        move(np.arange(self.offsets, len(self.weights)), turn, 1)


def _line(codes: np.ndarray, sizes: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of consecutive texts with ``GAP`` blanks around each, and their places."""
    at = np.arange(len(codes)) + GAP * (1 + np.repeat(np.arange(len(sizes)), sizes))
    line = np.full(len(codes) + GAP * (len(sizes) + 1), blank, np.int32)
    line[at] = codes
    return line, at


def _average(parts: DataFrame) -> DataFrame:
    """Mean of each block of rows, weighted by how often each row was learned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for block, *values in zip(*(c.to_pylist() for c in batch.columns)):
                values = [np.frombuffer(x, np.float32) for x in values]
                sums[block] = [a + b for a, b in zip(sums[block], values)] if block in sums else values
        for block, (weighted, seen) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([weighted.tobytes()], pa.binary()),
                 pa.array([seen.tobytes()], pa.binary())], ["block", "weighted", "seen"])

    return parts.repartition("block").mapInArrow(run, parts.schema)


def train(docs: DataFrame, words: Vocabulary, text_col: str = "text", rounds: int = 2,
          rate: float = 0.1, step: int = 4096) -> WindowNetwork:
    """Fit the network to every word of all documents, in ``rounds`` of averaged local training.

    Each text is learned in one of the rounds, told by its checksum.  In a round every task
    starts from the shared weights, learns its texts and returns the rows it changed; their
    average, weighted by how often each was learned, is the next start.
    """
    network = WindowNetwork(words)
    for number in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(network)

        def run(batches: Iterator[pa.RecordBatch], start=start, number=number) -> Iterator[pa.RecordBatch]:
            local = copy(start.value)
            local.weights = local.weights.copy()
            squares, seen = np.zeros((2, len(local.weights)), np.float32)
            for batch in slices(batches, text_col, 2 << 20):
                texts = [_words(t) for t in batch[text_col].to_pylist()
                         if t and zlib.crc32(t.encode()) % rounds == number]
                codes = local.words.encode(list(chain.from_iterable(texts)))[0]
                line, _ = _line(codes, np.array([len(x) for x in texts], int), local.words.size)
                for lo in range(0, len(line) - 2 * GAP, step):
                    local.learn(line[lo:lo + step + 2 * GAP], squares, seen, rate)
            weighted = local.weights * seen[:, None]
            for block in np.unique(np.flatnonzero(seen) // _BLOCK).tolist():
                part = slice(block * _BLOCK, (block + 1) * _BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), pa.array([weighted[part].tobytes()], pa.binary()),
                     pa.array([seen[part].tobytes()], pa.binary())], ["block", "weighted", "seen"])

        learned = _average(docs.select(text_col).mapInArrow(run, "block int, weighted binary, seen binary"))
        network = copy(network)
        network.weights = network.weights.copy()
        for block, weighted, seen in zip(*(c.to_pylist() for c in learned.toArrow().columns)):
            seen = np.frombuffer(seen, np.float32)
            rows = np.flatnonzero(seen)
            network.weights[block * _BLOCK + rows] = (
                np.frombuffer(weighted, np.float32).reshape(len(seen), -1)[rows] / seen[rows, None])
    return network


def score(docs: DataFrame, network: WindowNetwork, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``log_likelihood`` (the sum over all words of the natural log
    of their probability given the words on both sides) and ``mean_log_likelihood`` (per
    word, null without words)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = T.StructType([T.StructField(id_col, texts.schema["id"].dataType),
                           T.StructField("n_words", T.LongType()),
                           T.StructField("log_likelihood", T.DoubleType()),
                           T.StructField("mean_log_likelihood", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in slices(batches, "text", 2 << 20):
            texts = [_words(t) for t in batch["text"].to_pylist()]
            sizes = np.array([len(x) for x in texts])
            codes, at, rare = network.words.encode(list(chain.from_iterable(texts)))
            line, places = _line(codes, sizes, network.words.size)
            found = np.concatenate([network.log_likelihood(line[lo:lo + (1 << 13) + 2 * GAP])
                                    for lo in range(0, max(len(line) - 2 * GAP, 1), 1 << 13)])[places - GAP]
            found[at] += network.words.spell(codes[at], rare)
            ends = np.cumsum(sizes)
            running = np.r_[0, np.cumsum(found)]
            total = running[ends] - running[ends - sizes]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes), pa.array(total),
                 pa.array(total / np.maximum(sizes, 1), mask=sizes == 0)], schema.names)

    return texts.mapInArrow(run, schema)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words, train the network and score every document of ``docs``.

    The network gives the probability of a frequent word, or of the first bytes of a rare one,
    whose other bytes follow from the spelling of all rare words.  A null or empty text has no
    words and a log-likelihood of 0.  Repeated rows are scored alike.
    """
    words = vocabulary(cut(word_counts(docs, text_col)))
    return score(docs, train(docs, words, text_col), id_col, text_col)
