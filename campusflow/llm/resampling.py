"""Importance resampling: draw the documents that look most like a target collection."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import cut, slices

# Runs of ASCII characters that are neither digits nor lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ngram_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, list]:
    """Words of each text, and for every n-gram size the buckets of all n-grams, text by text,
    with the bounds of each text's share.

    Words are encoded as a dictionary, so that an n-gram is a pair of numbers: the n-gram one
    word shorter and the next word.  The CRC-32 of each distinct pair goes on from that of the
    shorter one.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN)
    coded = pc.list_flatten(lists).dictionary_encode()
    names = [x.encode() for x in coded.dictionary.to_pylist()]
    codes = coded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    if b"" in names:  # before a leading and after a trailing separator
        real = codes != names.index(b"")
        codes, owner = codes[real], owner[real]
    n_words = np.bincount(owner, minlength=len(texts))
    grams, found = codes, []
    crcs = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    for size in range(1, longest + 1):
        if size > 1:
            whole = owner[size - 1:] == owner[:len(owner) - size + 1]
            pairs = grams[:-1] * len(names) + codes[size - 1:]
            distinct, grams = np.unique(pairs, return_inverse=True)
            crcs = np.fromiter((zlib.crc32(b" " + names[p % len(names)], int(crcs[p // len(names)]))
                                for p in distinct.tolist()), np.int64, len(distinct))
            taken = (crcs % buckets)[grams][whole]
        else:
            taken = (crcs % buckets)[grams] if len(grams) else grams
        found.append((taken, np.r_[0, np.cumsum(np.maximum(n_words - size + 1, 0))]))
        if len(grams) < 2:
            break
    return n_words, found


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            for taken, _ in ngram_buckets(batch["text"], longest, buckets)[1]:
                total += np.bincount(taken, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # ``buckets`` rows at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target, rounded down.
    One n-gram is added to every bucket on both sides."""
    s_all, t_all, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _ranked(scored: DataFrame, id_col: str, percent: int) -> DataFrame:
    """Number the best ``percent`` of the rows by falling score.  Rows are sorted in ranges;
    each range starts after those before it, so that no task holds them all."""
    order = [F.desc("score"), F.asc_nulls_last(id_col)]
    placed = cut(scored.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))  # one row a partition
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    drawn = placed.count() * percent // 100
    rank = F.col("_start") + F.col("_at") + 1
    return placed.join(starts, "_part").select(*scored.columns, F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", longest: int = 2, buckets: int = 10_000,
             percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, by their likeness to ``target``.

    Features are all runs of 1 to ``longest`` words, hashed to ``buckets``.  A document's weight
    is the sum of its features' gains: the log ratio of their frequencies in the target and in
    the documents, both counted over all texts.  Weights get Gumbel noise that follows from
    ``seed`` and the id alone, and the highest scores are drawn from the documents of at least
    ``least_words`` words; ties go to the smaller id.

    Returns for every row ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank`` (1, 2, ...;
    null if not drawn).  A null or wordless text has no features and the weight 0.  Rows that
    repeat an id get the same noise and are drawn on their own; a null id counts as an empty one.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets),
                         bucket_counts(target, target_text_col, longest, buckets))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_words, found = ngram_buckets(batch["text"], longest, buckets)
            features = weight = np.zeros(len(n_words), np.int64)
            for taken, bounds in found:
                features = features + np.diff(bounds)
                weight = weight + np.diff(np.r_[0, np.cumsum(gains[taken])][bounds])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_words), pa.array(features), pa.array(weight)],
                ["id", "n_words", "n_features", "weight"])

    weighed = texts.mapInArrow(weigh, T.StructType([texts.schema["id"]] + [
        T.StructField(x, T.LongType()) for x in ("n_words", "n_features", "weight")]))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    scored = cut(weighed.select(F.col("id").alias(id_col), "n_words", "n_features", "weight",
                                (F.col("weight") + noise).alias("score")))
    enough = F.col("n_words") >= least_words
    return (_ranked(scored.where(enough), id_col, percent)
            .union(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words"))
