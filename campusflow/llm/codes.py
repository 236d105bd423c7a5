"""Product quantisation: vectors as short codes, one for each part of the vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import cut

# Scaled components count as at most this, so that sums of squares fit in 64 bits.
MAX_COMPONENT = 1 << 27
_STEP = 1 << 13


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct parts in lexicographic order, the nearest of ``entries`` (the first of equal
    ones) and its squared distance.

    Sorted parts are the leaves of a trie with one dimension a level.  A node holds the distances
    to all entries over the dimensions down to it, so parts with the same beginning share them.
    The trie is walked depth first, some thousand leaves at a time: ``path`` keeps the nodes
    above the last leaf for the leaves that follow.
    """
    n, width = parts.shape
    near, least = np.empty(n, np.int64), np.empty(n, np.int64)
    path = np.zeros((width, len(entries)), np.int64)
    for start in range(0, n, _STEP):
        some = parts[start:start + _STEP]
        new = np.ones(some.shape, bool)  # where a leaf has a node that the one before lacks
        new[1:] = some[1:] != some[:-1]
        if start:
            new[0] = some[0] != parts[start - 1]
        new = np.logical_or.accumulate(new, axis=1)
        nodes, of_leaf = np.zeros((1, len(entries)), np.int64), np.zeros(len(some), np.int64)
        for level in range(width):
            first = np.flatnonzero(new[:, level])
            grown = nodes[of_leaf[first]] + (some[first, level, None] - entries[:, level]) ** 2
            nodes = np.concatenate([path[level:level + 1], grown])
            of_leaf = np.cumsum(new[:, level])
            path[level] = nodes[-1]
        found = nodes[of_leaf]
        near[start:start + _STEP] = found.argmin(axis=1)
        least[start:start + _STEP] = found.min(axis=1)
    return near, least


def _scaled(vec: Column, scale: int, width: int) -> Column:
    """Components times ``scale``, rounded down; a shorter vector is filled up with zeros."""
    def whole(i: Column) -> Column:
        x = F.floor(F.coalesce(F.get(vec, i), F.lit(0)).cast("double") * scale)
        return F.greatest(F.least(x, F.lit(MAX_COMPONENT)), F.lit(-MAX_COMPONENT)).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), whole)


def _learn(parts: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of the parts now nearest to them."""
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)  # the last one counts parts
        for batch in batches:
            at = batch["at"].to_numpy()
            values = batch["part"].flatten().to_numpy().reshape(-1, width).astype(np.int64)
            weights = batch["n"].to_numpy()
            for k in np.unique(at):
                mine = at == k
                near, _ = nearest_entries(values[mine], books[k])
                share = (near == np.arange(n_entries)[:, None]) * weights[mine]
                sums[k] += share @ np.c_[values[mine], np.ones(len(near), np.int64)]
        place = np.indices(sums.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(sums.ravel())], ["at", "entry", "i", "x"])

    found = parts.mapInArrow(run, "at long, entry long, i long, x long")
    sums = np.zeros((n_parts, n_entries, width + 1), object)
    for r in found.groupBy("at", "entry", "i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect():
        sums[r["at"], r["entry"], r["i"]] = int(r["x"])  # one number for each of the codebooks' own
    books = books.copy()
    for k, e in zip(*np.nonzero(sums[:, :, -1])):
        books[k, e] = [x // sums[k, e, -1] for x in sums[k, e, :-1]]
    return books


def compress(vectors: DataFrame, id_col: str = "id", vec_col: str = "vec", parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Cut vectors into ``parts`` and replace each part by the number of its codebook's nearest
    entry.

    Components are numbers times ``scale``, rounded down to integers, so that results don't
    depend on the order of sums.  Each part has a codebook of its own.  It starts from the
    vectors of the smallest ids and is moved ``rounds`` times to the means, rounded down, of the
    parts nearest to its entries; an entry without parts stays.  Distinct parts are counted once,
    before the rounds, and every round goes over all of them.

    Returns the columns of ``vectors`` with ``codes`` (an array of entry numbers) and ``error``
    (the squared distance to the entries) in place of the vector, and the codebooks by part,
    entry and position.  Vectors that are null or hold null or non-finite components are left
    out.  Shorter vectors are filled up with zeros, as is the last part.  With fewer vectors than
    ``entries`` there are as many entries as vectors; without any, none.  Null ids come last.
    """
    usable = F.forall(vec_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) != float("inf")))
    kept = vectors.where(usable)
    widest = kept.agg(F.max(F.size(vec_col))).first()[0]
    others = [c for c in vectors.columns if c not in (vec_col, "codes", "error")]
    schema = T.StructType([vectors.schema[c] for c in others] + [
        T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    if widest is None:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    width = max(1, -(-widest // parts))
    whole = kept.select(*others, _scaled(F.col(vec_col), scale, width * parts).alias("_vec"))
    first = whole.orderBy(F.asc_nulls_last(id_col), "_vec").limit(entries).select("_vec").collect()
    books = np.array([r[0] for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    pieces = F.array(*(F.slice("_vec", 1 + k * width, width) for k in range(parts)))
    distinct = cut(whole.select(F.posexplode(pieces).alias("at", "part")).groupBy("at", "part")
                   .agg(F.count("*").alias("n")).sortWithinPartitions("at", "part"))
    for _ in range(rounds):
        books = _learn(distinct, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["_vec"].flatten().to_numpy().reshape(-1, parts, width).astype(np.int64)
            codes, error = np.empty((len(values), parts), np.int32), np.zeros(len(values), np.int64)
            for k in range(parts):
                leaves, back = np.unique(values[:, k], axis=0, return_inverse=True)
                near, least = nearest_entries(leaves, books[k])
                codes[:, k] = near[back]
                error += least[back]
            offsets = pa.array(np.arange(len(values) + 1) * parts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())),
                 pa.array(error)], [*others, "codes", "error"])

    return whole.mapInArrow(encode, schema), books
