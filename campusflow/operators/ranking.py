"""Leaderboards: exact global ranks without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Ids per rank block: rows of one block are numbered in one task.
RANK_BLOCK = 1 << 20


def rank_by_count(df: DataFrame, count_col: str, id_col: str, k: int | None = None,
                  rank_col: str = "rank", within: tuple = ()) -> DataFrame:
    """Add ``rank`` = 1, 2, ... by ``count_col`` descending, ties by ascending ``id_col``.

    ``within`` names columns whose values each have a ranking of their own.  With ``k`` only the first ``k`` ranks are kept (a distributed top-k).  Without it every
    row is ranked: rows are cut into blocks of equal count and nearby ids, each block's
    starting rank comes from a running sum over the small table of block sizes, and rows
    are numbered inside their block.  No step holds more than one block per task.
    """
    order = [F.col(count_col).desc(), F.col(id_col).asc()]
    if k is not None and not within:
        top = df.orderBy(*order).limit(int(k))
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    keyed = df.withColumn("_block", F.floor(F.col(id_col) / RANK_BLOCK))
    sizes = keyed.groupBy(*within, count_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy(F.col(count_col).desc(), F.col("_block").asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*within, count_col, "_block").orderBy(F.col(id_col).asc())
    # The block table is small; adaptive execution broadcasts it from its runtime size.
    ranked = (keyed.join(starts, [*within, count_col, "_block"])
              .withColumn(rank_col, (F.col("_start") + F.row_number().over(inside)).cast("bigint"))
              .drop("_block", "_start"))
    return ranked if k is None else ranked.filter(F.col(rank_col) <= k)


def leaderboard(counts: DataFrame, names: DataFrame, id_col: str, name_col: str,
                count_col: str, unit: str, k: int | None = None) -> DataFrame:
    """Inner join of counts to current names, ranked, with a label ``<name> (<n> <unit>)``."""
    joined = counts.join(names, id_col)
    ranked = rank_by_count(joined, count_col, id_col, k)
    label = F.concat(F.col(name_col), F.lit(" ("), F.col(count_col).cast("string"),
                     F.lit(f" {unit})"))
    return ranked.select(F.col("rank").cast("bigint"), id_col, name_col, count_col,
                         label.alias("label"))
