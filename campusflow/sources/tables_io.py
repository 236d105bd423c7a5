"""Writing warehouse tables: full rebuilds, day-partitioned clustered facts and merges."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str) -> None:
    """Rebuild a staging or dimension table in full."""
    df.write.mode("overwrite").parquet(path)


def in_even_parts(df: DataFrame, by: str, parts: int = 16) -> DataFrame:
    """Deal rows out evenly for a write partitioned by ``by``, which sorts the rows of each task.

    A scan task may read so many small or well compressed files that its rows don't fit its memory.
    Rows with the same ``by`` go to at most ``parts`` tasks, or more where these would be large.
    """
    return (df.withColumn("_part", F.monotonically_increasing_id() % parts)
            .hint("rebalance", by, "_part").drop("_part"))


def write_clustered(df: DataFrame, path: str, day_col: str, cluster_by: tuple,
                    mode: str = "overwrite") -> None:
    """Write a fact partitioned by day and sorted by ``cluster_by`` inside each day.

    Rows are range-partitioned on (day, keys) so each task writes few day folders and
    row groups are ordered on the keys (min/max statistics let filters skip them).  With
    ``mode="overwrite"`` only the day partitions present in ``df`` are replaced.
    """
    keys = [day_col, *cluster_by]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))


def read_if_exists(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet.  Any other failure to read
    it is raised, so that a storage fault is never taken for an empty table."""
    try:
        found = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return spark.read.schema(ddl).parquet(path) if ddl else found


PENDING_DDL = "folder string, day date"


def _pending_path(path: str) -> str:
    return f"{path.rstrip('/')}_pending"


def finish_merge(spark: SparkSession, path: str, day_col: str, cluster_by: tuple, ddl: str) -> None:
    """Finish the merge into the table at ``path`` that an earlier run has begun, if there is one.

    A merge is recorded beside the table, with the folder that holds its finished days, before
    the first day is replaced, and the record is emptied after the last.  Replacing days again
    changes nothing, so a run that stopped in between loses no rows."""
    record = read_if_exists(spark, _pending_path(path), PENDING_DDL)
    rows = record.collect() if record is not None else []  # one short row a day
    if not rows:
        return
    merged = read_if_exists(spark, rows[0].folder, ddl)
    if merged is not None:
        write_clustered(merged, path, day_col, cluster_by)
    kept = {r[0] for r in merged.select(day_col).distinct().collect()} if merged is not None else set()
    columns = spark.createDataFrame([], ddl).drop(day_col)
    for day in {r.day for r in rows} - kept:  # all of its rows have moved to other days
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        columns.write.mode("overwrite").parquet(f"{path}/{day_col}={name}")
    spark.createDataFrame([], PENDING_DDL).write.mode("overwrite").parquet(_pending_path(path))


def stage_merge(spark: SparkSession, updates: DataFrame, path: str, key: str, day_col: str,
                cluster_by: tuple, staging: str, ddl: str, key_has_day: bool = False) -> None:
    """Prepare a merge without touching the table: stage the new state of each day that changes
    and record it for ``finish_merge``.

    The updates are computed once, into a new folder under ``staging``, where repeated keys
    collapse.  Touched are their own days and those of the rows that they replace; only the
    latter need a look at the table's keys, unless ``key_has_day`` says that a key never
    changes its day.
    """
    from campusflow.operators.facts import merge_by_key
    staging = f"{staging}/{uuid.uuid4().hex}"
    merge_by_key(updates.limit(0), updates, key).write.parquet(f"{staging}/updates")
    updates = spark.read.schema(ddl).parquet(f"{staging}/updates")
    target = read_if_exists(spark, path, ddl)
    touched = updates.select(day_col)
    if target is not None and not key_has_day:
        touched = touched.union(target.join(updates.select(key), key, "left_semi").select(day_col))
    days = [r[0] for r in touched.distinct().collect()]  # one short row a day
    if target is None:
        target = updates.limit(0)
    known = F.col(day_col).isin([d for d in days if d is not None])
    existing = target.where(known | F.col(day_col).isNull() if None in days else known)
    write_clustered(merge_by_key(existing, updates, key), f"{staging}/days", day_col, cluster_by)
    if days:
        record = spark.createDataFrame([(f"{staging}/days", d) for d in days], PENDING_DDL)
        record.coalesce(1).write.mode("overwrite").parquet(_pending_path(path))


def merge_into_day_table(spark: SparkSession, updates: DataFrame, path: str, key: str,
                         day_col: str, cluster_by: tuple, staging: str, ddl: str,
                         key_has_day: bool = False) -> None:
    """Upsert ``updates`` into a day-partitioned Parquet table, rewriting only touched days.

    A merge that an earlier run left unfinished is finished first."""
    finish_merge(spark, path, day_col, cluster_by, ddl)
    stage_merge(spark, updates, path, key, day_col, cluster_by, staging, ddl, key_has_day)
    finish_merge(spark, path, day_col, cluster_by, ddl)
