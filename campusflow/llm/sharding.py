"""Extendible hashing: shards of bounded size from a directory of hash prefixes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import cut

# Directory bits beyond those that even shards would need, so that one pass is mostly enough.
SPARE_BITS = 4


def _top(bits: int) -> F.Column:
    """The first ``bits`` bits of the hash as a number."""
    return F.shiftrightunsigned("_hash", 64 - bits)


def assign_shards(rows: DataFrame, key_cols: list[str], size_col: str,
                  max_bytes: int) -> DataFrame:
    """Give every row the shard of its key's hash, with shards of at most ``max_bytes``.

    All rows start in one shard.  A shard over the limit splits on the next bit of the hash,
    others stay, until every shard fits.  The sizes of all prefixes come from one histogram
    over the hash's first bits; where even its finest cells are too large, their rows alone
    go on with more bits.

    Returns the columns of ``rows`` with ``shard`` (the prefix as a bit string, empty for a
    single shard), ``depth`` (its number of bits), ``shard_bytes`` and ``over_limit``; input
    columns with these names are replaced.  Rows with equal keys can't be parted; ``over_limit``
    marks a shard that holds one key alone and is still too large.  A null size counts as 0
    and null keys are values like others.
    """
    result = ["shard", "depth", "shard_bytes", "over_limit"]
    rows = rows.drop(*result)
    left = cut(rows.select("*", F.xxhash64(*key_cols).alias("_hash"),
                           F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("_size")))
    total = left.agg(F.sum("_size")).first()[0] or 0
    bits = min(63, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    base, done = 0, None
    while True:
        cells = left.groupBy(_top(bits).alias("cell")).agg(
            F.sum("_size").alias("bytes"), F.min("_hash").alias("low"), F.max("_hash").alias("high"))
        prefixes = (cells.select("*", F.explode(F.sequence(F.lit(base), F.lit(bits))).alias("depth"))
                    .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
                    .groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"),
                                                    F.min("low").alias("low"), F.max("high").alias("high")))
        prefixes = cut(prefixes.withColumn(
            "whole", (F.col("bytes") <= max_bytes) | (F.col("low") == F.col("high"))
            | (F.col("depth") == 63)))
        # A shard is a prefix that needs no split below one that does.
        parents = prefixes.where("not whole").select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        split = prefixes.withColumn("parent", F.shiftright("prefix", 1)).join(
            parents, ["depth", "parent"], "left_semi")
        first = prefixes.where(F.col("depth") == base)
        leaves = first.where("whole").unionByName(split.where("whole").drop("parent"))
        # The directory: each of its cells points to a shard.
        width = F.expr(f"shiftleft(1L, {bits} - depth)")
        directory = leaves.select(
            "depth", "prefix", F.col("bytes").alias("shard_bytes"),
            (F.col("bytes") > max_bytes).alias("over_limit"),
            F.explode(F.sequence(F.col("prefix") * width, (F.col("prefix") + 1) * width - 1)).alias("cell"))
        found = left.withColumn("cell", _top(bits)).join(directory, "cell").select(
            *rows.columns, F.substring(F.lpad(F.bin("prefix"), 64, "0"), 65 - F.col("depth"),
                                       F.col("depth")).alias("shard"),
            *result[1:])
        done = found if done is None else done.union(found)
        rest = prefixes.where(f"depth = {bits} and not whole").select(F.col("prefix").alias("cell"))
        if bits == 63 or rest.isEmpty():
            return done
        left = cut(left.withColumn("cell", _top(bits)).join(rest, "cell", "left_semi").drop("cell"))
        base, bits = bits, min(63, bits + 2 * SPARE_BITS)
