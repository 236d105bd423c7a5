"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass ``cols`` through a one-row-per-input generator.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into it; for an expensive expression (parsing a JSON body) each reference
    in the filter would then parse the body again.  Filters that read the generator's
    output stay above it, so the columns are computed exactly once per row, and filters on
    the remaining columns still reach the scan.
    """
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def in_short_methods(value: Column) -> Column:
    """``value`` unchanged, passed through a lambda.

    Spark generates one Java method for a whole projection, and the JVM never compiles methods of
    more than 8,000 bytes: a record of many fields is then read several times slower.  A projection
    that holds a lambda is generated as many short methods instead.
    """
    return F.get(F.transform(F.array(value), lambda v: v), F.lit(0))
