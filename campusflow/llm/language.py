"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import slices

UNDETERMINED = "und"
_ORDER = 3
_PAD = b"\n" * _ORDER
_STEP = 1 << 20
# ASCII upper case is scored as lower case.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each after a pad that serves as its first context, and
    the start of every pad, with the array's length at the end."""
    raw = [_PAD + (x or "").encode() for x in texts.to_pylist()]
    starts = np.cumsum([0] + [len(x) for x in raw])
    return _FOLD[np.frombuffer(b"".join(raw), np.uint8)], starts


def _grams(data: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """For positions lo..hi the byte and the three before it, as one number each."""
    part = data[lo - _ORDER:hi].astype(np.uint32)
    n = hi - lo
    return (part[:n] << 24) | (part[1:n + 1] << 16) | (part[2:n + 2] << 8) | part[3:]


def gram_counts(docs: DataFrame) -> DataFrame:
    """Counts of every byte with its three predecessors in ``text``, for each ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs = batch["lang"]
            for lang in pc.unique(langs).to_pylist():
                data, starts = _padded(batch["text"].filter(pc.equal(langs, lang)))
                own = np.ones(len(data), bool)
                own[(starts[:-1, None] + np.arange(_ORDER)).ravel()] = False
                for lo in range(_ORDER, len(data), _STEP):
                    hi = min(len(data), lo + _STEP)
                    grams, n = np.unique(_grams(data, lo, hi)[own[lo:hi]], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()),
                         pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                        ["lang", "gram", "n"])

    return (docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class PpmModel:
    """Frozen context trees of several languages as one table of code lengths.

    A context of up to three bytes exists if any language saw it at least ``min_context``
    times.  Its distribution gives a seen byte its count over total plus distinct bytes, and
    escapes with the rest to the next shorter context, among the bytes not seen here; below
    the empty context all 256 bytes are equally likely.  Every distribution sums to one, so
    the logarithms are exact code lengths.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], min_context: int = 4):
        self.langs = sorted(counts)
        grams = np.concatenate([counts[x][0] for x in self.langs]).astype(np.uint32)
        seen = np.unique(np.concatenate([grams >> 24, grams >> 16, grams >> 8, grams]) & 255)
        # Bytes that no language has seen share one symbol.
        self.symbol = np.full(256, len(seen), np.int64)
        self.symbol[seen] = np.arange(len(seen))
        size = self.size = len(seen) + 1
        unseen = 256 - len(seen)
        root = np.full((1, size), 1 / 256)
        root[0, -1] = unseen / 256

        tables = [(np.zeros(1, np.int64), [root] * len(self.langs))]  # keys, one array a language
        parts = {x: [self.symbol[(counts[x][0].astype(np.int64) >> s) & 255] for s in (24, 16, 8, 0)]
                 for x in self.langs}
        for order in range(_ORDER + 1):
            codes = {}
            for x in self.langs:
                code = np.zeros(len(counts[x][0]), np.int64)
                for part in parts[x][_ORDER - order:_ORDER]:
                    code = code * size + part
                codes[x] = code
            sums = {}
            for x in self.langs:
                key, at = np.unique(codes[x], return_inverse=True)
                sums[x] = key[np.bincount(at, counts[x][1]) >= min_context]
            keys = np.unique(np.concatenate([np.zeros(1, np.int64) if not order else sums[x]
                                             for x in self.langs] or [np.zeros(0, np.int64)]))
            above_keys, above = tables[-1]
            parent = keys % size ** max(0, order - 1)  # drops the oldest byte
            rows = np.searchsorted(above_keys, parent) if order else np.zeros(len(keys), np.int64)
            found = []
            for x, shorter in zip(self.langs, above):
                at = np.searchsorted(keys, codes[x])
                at[at == len(keys)] = 0
                ok = keys[at] == codes[x] if len(keys) else np.zeros(len(at), bool)
                n = np.bincount(at[ok] * size + parts[x][_ORDER][ok], counts[x][1][ok],
                                len(keys) * size).reshape(-1, size)
                base = shorter[rows]
                kinds, total = (n > 0).sum(1, keepdims=True), n.sum(1, keepdims=True)
                rest = np.where(n > 0, 0, base).sum(1, keepdims=True)
                escape = np.where(rest > 0, kinds / np.maximum(total + kinds, 1), 0)
                own = n / np.maximum(total, 1) * (1 - escape)
                p = np.where(n > 0, own, escape * base / np.where(rest > 0, rest, 1))
                found.append(np.where(total > 0, p, base))
            tables.append((keys, found))
        # Longest existing context for each triple of symbols.
        self.context = np.zeros(size ** _ORDER, np.int32)
        costs, offset = [], 0
        for order, (keys, found) in enumerate(tables[1:]):
            span = size ** order
            lookup = np.full(span, -1, np.int32)
            lookup[keys] = offset + np.arange(len(keys), dtype=np.int32)
            grid = self.context.reshape(-1, span)
            grid[:, lookup >= 0] = lookup[lookup >= 0]
            cost = -np.log2(np.maximum(np.stack(found, axis=-1), 1e-30)).astype(np.float32)
            cost[:, -1] += np.log2(unseen) if unseen else 0
            costs.append(cost.reshape(-1, len(self.langs)))
            offset += len(keys)
        self.cost = np.concatenate(costs)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language's frozen statistics need for every whole text."""
        data, starts = _padded(texts)
        data = self.symbol.astype(np.int32)[data]
        total = np.zeros((len(texts), len(self.langs)))
        pads = (starts[:-1, None] + np.arange(_ORDER)).ravel()
        for lo in range(_ORDER, len(data), _STEP):
            hi = min(len(data), lo + _STEP)
            a, b, c = (data[lo - k:hi - k] for k in (3, 2, 1))
            context = self.context[(a * self.size + b) * self.size + c].astype(np.int64)
            bits = self.cost[context * self.size + data[lo:hi]]
            bits[pads[(pads >= lo) & (pads < hi)] - lo] = 0
            first = np.searchsorted(starts, lo, "right") - 1
            last = np.searchsorted(starts, hi, "left")
            cuts = np.maximum(starts[first:last], lo) - lo
            total[first:last] += np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)
        return total


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", max_docs: int = 2000, min_context: int = 4) -> PpmModel | None:
    """Fit the context trees on labelled rows, or return None if there are none.

    Each language is learned from about ``max_docs`` whole documents, chosen by a hash of
    their id, which bounds the model.  Rows without language or text teach nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).cast("string").alias("lang")).where(
        "lang is not null and text is not null")
    sizes = rows.groupBy("lang").count()
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = rows.join(F.broadcast(sizes), "lang").where(share * F.col("count") < max_docs)
    table = gram_counts(chosen).toArrow()
    if not table.num_rows:
        return None
    counts = {}
    for lang in pc.unique(table["lang"]).to_pylist():
        own = table.filter(pc.equal(table["lang"], lang)).sort_by("gram")
        counts[lang] = own["gram"].to_numpy(), own["n"].to_numpy()
    return PpmModel(counts, min_context)


def identify(docs: DataFrame, model: PpmModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text alone.

    The language whose model codes the text shortest wins, the first in alphabetical order
    if several do; ``score`` is its posterior probability with all languages equally likely
    beforehand.  A text that is null or has no letter, or any text without a model, is
    ``und`` with score 0.  Input columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType(docs.schema.fields + [T.StructField("lang_pred", T.StringType()),
                                                T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, text_col, 4 << 20):
            texts = batch[text_col]
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            if model and pc.any(letters).as_py():
                bits = model.code_lengths(texts.filter(letters))
                best = bits.argmin(axis=1)
                at = letters.to_numpy(zero_copy_only=False)
                lang[at] = np.array(model.langs, object)[best]
                score[at] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score)],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)
