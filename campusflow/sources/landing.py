"""Landing parsed events as Parquet and loading landed files into raw tables once."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.time import LOCAL_TZ
from campusflow.sources.tables_io import in_even_parts, read_if_exists

LANDING_ROWS_PER_FILE = 10
# Files of fewer rows than this cost more to open than to fill.
SMALL_FILE = 1000


def run_stamp(run_ts: dt.datetime, tz: str = LOCAL_TZ) -> tuple[str, str]:
    """``(yyyy-MM-dd, HH)`` of the run time in zone ``tz``."""
    from zoneinfo import ZoneInfo
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    local = run_ts.astimezone(ZoneInfo(tz))
    return local.strftime("%Y-%m-%d"), local.strftime("%H")


def write_sized_files(df: DataFrame, path: str, rows_per_file: int = LANDING_ROWS_PER_FILE,
                      partition_by: tuple = (), mode: str = "append") -> None:
    """Write Parquet files of at most ``rows_per_file`` rows each, with no counting pass."""
    writer = (df.write.mode(mode).option("partitionOverwriteMode", "static")
              .option("maxRecordsPerFile", int(rows_per_file)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_small_files(df: DataFrame, folder: str, rows_per_file: int) -> None:
    """Add Parquet files of at most ``rows_per_file`` rows each to a mounted folder.

    Hadoop starts a process for each new file of a mounted folder, to set its permissions, which
    takes far longer than to write a few rows.  Here tasks write their files themselves.  A file
    appears whole, under a name told by its place in ``df``, so a task that is repeated replaces
    its files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get(), count()
        os.makedirs(folder, exist_ok=True)
        for batch in batches:
            for lo in range(0, batch.num_rows, rows_per_file):
                name = f"part-{task.partitionId():05d}-{next(number):07d}.snappy.parquet"
                hidden = f"{folder}/.{task.taskAttemptId()}-{name}"
                pq.write_table(pa.Table.from_batches([batch.slice(lo, rows_per_file)]), hidden,
                               use_dictionary=False, store_schema=False)
                os.replace(hidden, f"{folder}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([next(number)], pa.int64())], ["files"])

    df.mapInArrow(run, "files long").agg(F.sum("files")).collect()


def land_events(df: DataFrame, path: str, run_ts: dt.datetime, tz: str = LOCAL_TZ,
                rows_per_file: int = LANDING_ROWS_PER_FILE, run: str = "0") -> bool:
    """Write ``df`` under ``run=/date=/hour=`` folders, the time being that of the run in ``tz``.

    ``run`` names what is landed, such as where it was read from: a second attempt at the same
    run replaces what the first has left.  An empty input writes nothing; returns whether
    anything was written.
    """
    if df.isEmpty():
        return False
    date, hour = run_stamp(run_ts, tz)
    stamped = df.withColumn("date", F.lit(date)).withColumn("hour", F.lit(hour))
    target = f"{path}/run={run}"
    if rows_per_file < SMALL_FILE:
        # Spark removes what an earlier attempt has left; if its folder then shows here, it is mounted.
        write_sized_files(stamped.limit(0), target, rows_per_file, ("date", "hour"), "overwrite")
        folder = re.sub("^file:/+", "/", target)
        if os.path.isdir(folder):
            write_small_files(df, f"{folder}/date={date}/hour={hour}", rows_per_file)
            return True
    write_sized_files(stamped, target, rows_per_file, ("date", "hour"), "overwrite")
    return True


def read_landed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a landing folder with its declared schema (``date`` and ``hour`` stay text)."""
    return spark.read.schema(f"{ddl}, run string, date string, hour string").parquet(path).drop("run")


def commit_run(positions: DataFrame, path: str, run: str, number: int) -> None:
    """Save where a finished landing run stopped reading.  This also commits the run: it is one
    write, so that no run is loaded whose messages will be read again."""
    (positions.select("topic", "partition", "next_offset", F.lit(number).alias("number"))
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/run={run}"))


def last_positions(spark: SparkSession, path: str) -> DataFrame | None:
    """Read positions after the latest committed run, or None before the first."""
    runs = read_if_exists(spark, path)
    if runs is None:
        return None
    return runs.filter(F.col("number") == runs.agg(F.max("number")).scalar()).drop("run")


def load_committed_runs(spark: SparkSession, landing: str, positions: str, raw: str, loads: str,
                        schema, archive: str | None = None, transform=lambda rows: rows) -> list[str]:
    """Append every committed landing run to the raw table exactly once; returns their names.

    Folders of runs without saved positions are left alone: the next landing replaces them.
    All new runs are read together.  Each has a folder of its own in the raw table and is noted
    in ``loads`` when that is complete, so a load that failed or stopped is repeated in place.  With ``archive``, the
    landed rows are first copied there in large files and loaded from these, so that the many small
    landing files are opened only once; afterwards they may expire.
    """
    committed = read_if_exists(spark, positions)
    if committed is None:
        return []
    runs = committed.select(F.col("run").cast("string").alias("run"), "number").distinct()
    done = read_if_exists(spark, loads, "run string, loaded_at timestamp")
    if done is not None:
        runs = runs.join(done, "run", "left_anti")
    names = [r.run for r in runs.orderBy("number").collect()]  # one for each daily run
    new_rows = lambda rows: rows.withColumn("run", F.col("run").cast("string")).where(F.col("run").isin(names))
    landed = read_if_exists(spark, landing, schema) if names else None
    if landed is not None and archive:
        (new_rows(landed).hint("rebalance", "run", "date", "hour").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run", "date", "hour").parquet(archive))
        landed = read_if_exists(spark, archive, schema)
    if landed is not None:  # a run may find nothing to land
        (in_even_parts(transform(new_rows(landed)), "run").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(raw))
    if names:
        (spark.createDataFrame([(n,) for n in names], "run string")
         .select("run", F.current_timestamp().alias("loaded_at")).coalesce(1).write.mode("append").parquet(loads))
    return names
