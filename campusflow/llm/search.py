"""Exact search for the vectors of largest inner product, by distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.common import cut

# Relative slack for rounding in distances; inner products themselves are exact.
_SLACK = 1e-9


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as 64-bit integers, exact in either branch."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores of a row, equal ones by the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = 32,
          annulus_rows: int = 1024) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, without its own id.

    Both tables have ``id`` (long) and ``vec`` (array of whole numbers).  An extra coordinate
    gives all vectors the same length, so that the largest inner product is the least
    distance.  Vectors are keyed by nearest pivot and distance to it, and cut in that order
    into annuli of ``annulus_rows`` rows.  A query first searches the annulus it would lie
    in; its k-th best distance there is a radius, and the search expands only to annuli
    whose distances to their pivot the triangle inequality can't rule out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by the
    smaller id.  A query has fewer rows if there are fewer vectors.  Rows with a null id or
    vector take no part.  Pivots are a fixed number of vectors chosen by a hash; they steer
    the work, not the result.
    """
    vectors = vectors.select("id", "vec").where("id is not null and vec is not null")
    queries = queries.select("id", "vec").where("id is not null and vec is not null")
    square = F.aggregate("vec", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    bound = vectors.agg(F.max(square), F.max(F.size("vec"))).first()
    longest, width = float(bound[0] or 0), int(bound[1] or 0)
    width = max(width, int(queries.agg(F.max(F.size("vec"))).first()[0] or 0), 1)
    centres = vectors.orderBy(F.xxhash64("vec"), "id").limit(pivots).toArrow()["vec"].combine_chunks()
    centres = np.unique(_matrix(centres, width), axis=0) if len(centres) else np.zeros((1, width))
    lifts = np.sqrt(np.maximum(longest - (centres ** 2).sum(1), 0))

    def distances(points: np.ndarray, lift: np.ndarray) -> np.ndarray:
        square = ((points ** 2).sum(1) + lift ** 2)[:, None] + longest
        return np.sqrt(np.maximum(square - 2 * (points @ centres.T + lift[:, None] * lifts), 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vec"], width)
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            lift = np.where(asks, 0, np.sqrt(np.maximum(longest - (points ** 2).sum(1), 0)))
            far = distances(points, lift)
            near = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.astype(np.int32)),
                 pa.array(far[np.arange(len(near)), near])], [*batch.schema.names, "pivot", "far"])

    both = vectors.withColumn("asks", F.lit(False)).union(queries.withColumn("asks", F.lit(True)))
    keyed = both.mapInArrow(key, "id long, vec array<long>, asks boolean, pivot int, far double")

    def annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            pivot = batch["pivot"].to_numpy()
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            points, ids = _matrix(batch["vec"], width), batch["id"].to_numpy()
            far = batch["far"].to_numpy()
            edges = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1], True])
            for lo, hi in zip(edges[:-1], edges[1:]):
                for start in range(lo, hi, annulus_rows):
                    part = np.arange(start, min(hi, start + annulus_rows))
                    own, ask = part[~asks[part]], part[asks[part]]
                    reach = []
                    for row, q in zip(_products(points[ask], points[own]), ask):
                        row = row[ids[own] != ids[q]]
                        kth = np.partition(row, len(row) - k)[len(row) - k] if len(row) >= k else -np.inf
                        square = (points[q] ** 2).sum() + longest - 2 * kth
                        reach.append(float(np.sqrt(max(square, 0)) * (1 + _SLACK) + _SLACK * longest))
                    out = [{"annulus": number, "pivot": int(pivot[lo]),
                            "low": float(far[own].min()), "high": float(far[own].max()),
                            "ids": ids[own].tolist(), "vecs": points[own].tobytes()}] if len(own) else []
                    out += [{"query": int(ids[q]), "vecs": points[q].tobytes(), "reach": r,
                             "fars": distances(points[q:q + 1], np.zeros(1))[0].tolist()}
                            for q, r in zip(ask, reach)]
                    yield pa.RecordBatch.from_pylist(out, schema)
                    number += 1

    schema = pa.schema([("annulus", pa.int64()), ("pivot", pa.int32()), ("low", pa.float64()),
                        ("high", pa.float64()), ("ids", pa.list_(pa.int64())),
                        ("vecs", pa.binary()), ("query", pa.int64()), ("reach", pa.float64()),
                        ("fars", pa.list_(pa.float64()))])
    index = cut(keyed.repartitionByRange("pivot", "far", "id")
                .sortWithinPartitions("pivot", "far", "id")
                .mapInArrow(annuli, "annulus long, pivot int, low double, high double, "
                                    "ids array<long>, vecs binary, query long, reach double, fars array<double>"))
    blocks = index.where("annulus is not null").select("annulus", "pivot", "low", "high", "ids", "vecs")
    asked = index.where("query is not null").select("query", F.col("vecs").alias("q"), "reach", "fars")

    spans = (asked.select("query", "q", "reach", F.posexplode("fars").alias("pivot", "away"))
             .join(blocks.select("annulus", "pivot", "low", "high"), "pivot")
             .where("low <= away + reach and high >= away - reach"))
    parts = asked.count() // 512 + 1
    grouped = spans.groupBy("annulus", F.pmod(F.xxhash64("query"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("query", "q")).alias("asks"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vecs, asks in zip(batch["ids"], batch["vecs"], batch["asks"].to_pylist()):
                ids = ids.values.to_numpy()
                points = np.frombuffer(vecs.as_py(), np.float64).reshape(-1, width)
                names = np.array([x["query"] for x in asks])
                sought = np.frombuffer(b"".join(x["q"] for x in asks), np.float64).reshape(-1, width)
                found = []
                for name, row in zip(names, _products(sought, points)):
                    other = np.flatnonzero(ids != name)
                    top = other[_best(row[other], ids[other], k)]
                    found.append((np.full(len(top), name), ids[top], row[top]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    scored = (grouped.join(blocks.select("annulus", "ids", "vecs"), "annulus")
              .select("ids", "vecs", "asks")
              .mapInArrow(score, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
