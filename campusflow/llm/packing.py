"""Packing of tokenised documents into training sequences of balanced cost."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import slices

# Words whose tokens each worker remembers; others are tokenised again.
_MEMORY = 150_000
# Letters whose lower case is one letter each, so that a run of them is one word to the
# tokenizer, and marks after it, which are tokens of their own.
_LETTERS = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+"
_PLAIN = rf"^(?P<word>{_LETTERS})(?P<marks>[.,;:!?*#%]*)$"


def _runs(data: np.ndarray, heads: np.ndarray, sizes: np.ndarray,
          codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``data`` that ``codes`` name, one after another, and their bounds."""
    n = sizes[codes]
    bounds = np.r_[0, np.cumsum(n)]
    return data[np.repeat(heads[codes] - bounds[:-1], n) + np.arange(bounds[-1])], bounds


class WordTokenizer:
    """Token ids of whole texts, with each distinct chunk between blanks tokenised once.

    Only for tokenizers that drop white space and never join what it separates, such as BPE
    with word ends.  ``end`` is the suffix of a token that ends a word.
    """

    def __init__(self, path: str, end: str = "</w>"):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(end)]] = True
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers

    def _encode(self, chunks: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts.  Plain words go in long lines, which their word ends part again."""
        plain = pc.match_substring_regex(pa.array(parts, pa.string()), f"^{_LETTERS}$").to_numpy(zero_copy_only=False).tolist()
        words = [x for x, ok in zip(parts, plain) if ok]
        others = [x for x, ok in zip(parts, plain) if not ok]
        ids = []
        for start in range(0, len(words), 500):
            some = words[start:start + 500]
            line = self._encode([" ".join(some)])[0]
            stops = (4 * np.flatnonzero(self.ends[np.frombuffer(line, np.uint32)]) + 4).tolist()
            ids += ([line[a:b] for a, b in zip([0, *stops], stops)] if len(stops) == len(some)
                    else self._encode(some))
        return dict(zip(words + others, ids + self._encode(others)))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; a null text is empty."""
        texts = pc.fill_null(texts, "")
        chunks = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = chunks.values.dictionary_encode()
        # A chunk is a plain word in any case with its marks, or else one part as it stands.
        split = pc.extract_regex(coded.dictionary, _PLAIN)
        words = pc.coalesce(pc.utf8_lower(pc.struct_field(split, "word")), coded.dictionary)
        marks = pc.fill_null(pc.struct_field(split, "marks"), "")
        parts = pa.concat_arrays([words, marks]).dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.known
        missing = [x for x in names if x not in known]
        new = self._learn(missing) if missing else {}
        table = [known[x] if x in known else new[x] for x in names]
        for x in missing[:max(0, _MEMORY - len(known))]:
            known[x] = new[x]
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        pairs = parts.indices.to_numpy().reshape(2, -1).T.ravel()  # each word, then its marks
        ids, bounds = _runs(np.frombuffer(b"".join(table), np.uint32), np.cumsum(sizes) - sizes, sizes, pairs)
        ids, bounds = _runs(ids, bounds[:-1:2], np.diff(bounds[::2]), coded.indices.to_numpy())
        return np.split(ids, bounds[chunks.offsets.to_numpy()[1:-1]]) if len(texts) else []


def balance(lengths: list[int], capacity: int, linear: float = 1.0,
            quadratic: float = 1 / 4096) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths in sequences with no token left over.

    Attention within a piece of n tokens costs ``linear * n + quadratic * n ** 2``.  Whole
    sequences are cut from longer documents first.  The rest go, longest first, each to the
    sequence of lowest cost that has room for it; one that fits nowhere is cut to fill the
    cheapest open sequences.  Sequences hold ``capacity`` tokens, but for the last ones,
    whose sizes are the powers of two that make up the remainder, so that none needs padding.

    Returns (document, start, length, sequence, offset) for every piece.
    """
    whole, rest = divmod(sum(lengths), capacity)
    sizes = [capacity] * whole + [1 << b for b in reversed(range(capacity.bit_length())) if rest >> b & 1]
    pieces, full, items = [], 0, []
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, full, 0))
            full += 1
        if n % capacity:
            items.append((n % capacity, doc, n - n % capacity))
    free = np.array(sizes[full:], np.int64)
    room = free.copy()
    cost = np.zeros(len(room))
    for n, doc, start in sorted(items, key=lambda x: (-x[0], x[1])):
        while n:
            fits = np.where(free >= n, cost, np.inf)
            to = int(fits.argmin())
            if fits[to] == np.inf:
                to = int(np.where(free > 0, cost, np.inf).argmin())
            take = min(n, int(free[to]))
            pieces.append((doc, start, take, full + to, int(room[to] - free[to])))
            free[to] -= take
            cost[to] += linear * take + quadratic * take * take
            start, n = start + take, n - take
    return pieces


_TOKENIZERS: dict[str, WordTokenizer] = {}


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 4096, end_id: int = 2, group_tokens: int = 1 << 21,
         with_ids: bool = True) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Each text is followed by ``end_id``; a null text is empty.  Tasks pack groups of about
    ``group_tokens`` tokens as they read them, so nothing is shuffled and memory is bounded
    by a group and one document.  ``tokenizer`` is the path of a tokenizer file present on
    all machines; ``capacity`` must be a power of two.

    Returns one row for each piece: ``id_col``, ``start`` and ``length`` in its document,
    ``ids`` (the tokens), ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Without ``with_ids`` the tokens are left out; they make up nearly
    all of the result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["start", "length", *(["ids"] if with_ids else []), "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField(id_col, texts.schema["id"].dataType)] + [
        T.StructField(x, T.ArrayType(T.IntegerType()) if x == "ids" else T.LongType()) for x in names])

    def packed(docs: list, kind: pa.DataType, ids: list[np.ndarray],
               first: int) -> tuple[pa.RecordBatch, int]:
        pieces = balance([len(x) for x in ids], capacity)
        cut = [ids[d][s:s + n] for d, s, n, _, _ in pieces]
        tokens = []
        if with_ids:
            offsets = np.cumsum([0] + [len(x) for x in cut])
            tokens = [pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.concatenate(cut).astype(np.int32)))]
        columns = [pa.array([docs[p[0]] for p in pieces], kind),
                   pa.array([p[1] for p in pieces], pa.int64()),
                   pa.array([p[2] for p in pieces], pa.int64()), *tokens,
                   pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in cut], pa.int64()),
                   pa.array([len(ids[p[0]]) for p in pieces], pa.int64()),
                   pa.array([first + p[3] for p in pieces], pa.int64()),
                   pa.array([p[4] for p in pieces], pa.int64())]
        return (pa.RecordBatch.from_arrays(columns, [id_col, *names]),
                first + max(p[3] for p in pieces) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _TOKENIZERS.get(tokenizer) or _TOKENIZERS.setdefault(tokenizer, WordTokenizer(tokenizer))
        sequence = TaskContext.get().partitionId() << 32
        ends = np.array([end_id], np.uint32)
        docs, ids, size = [], [], 0
        for batch in slices(batches, "text", 4 << 20):
            kind = batch["id"].type
            docs += batch["id"].to_pylist()
            for found in encode(batch["text"]):
                ids.append(np.concatenate([found, ends]))
                size += len(ids[-1])
            if size >= group_tokens:
                out, sequence = packed(docs, kind, ids, sequence)
                yield out
                docs, ids, size = [], [], 0
        if docs:
            yield packed(docs, kind, ids, sequence)[0]

    return texts.mapInArrow(run, schema)
