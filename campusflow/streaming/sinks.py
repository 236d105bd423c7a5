"""Replay-safe micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.tables_io import read_if_exists


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``; a replay overwrites it."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def write_generation(df: DataFrame, path: str, batch_id: int, slot: int) -> None:
    """Write ``df`` as the state after a batch, in place of what ``slot`` held before."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).withColumn("slot", F.lit(int(slot)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path))


def read_generation(spark: SparkSession, path: str, ddl: str, batch_id: int, slot: int) -> DataFrame:
    """The state that ``write_generation`` stored for a batch, with the columns of ``ddl``."""
    # An empty state leaves the files of the slot's earlier batch in place; the id tells them apart.
    return (spark.read.schema(f"{ddl}, batch_id bigint, slot int").parquet(path)
            .filter((F.col("slot") == slot) & (F.col("batch_id") == batch_id)).drop("batch_id", "slot"))


def latest_commit(spark: SparkSession, commits: str, before: int | None = None) -> Row | None:
    """Latest batch whose outputs are complete (optionally before ``before``): ``batch_id``,
    ``slot``, ``as_of`` and what else the job noted."""
    log = read_if_exists(spark, commits)
    if log is None:
        return None
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    return log.orderBy(F.desc("batch_id")).first()


def record_commit(spark: SparkSession, commits: str, batch_id: int, slot: int, as_of: Column,
                  **notes: Column) -> None:
    """Mark a batch's outputs as complete (the last write of the batch), with ``notes`` for the
    batches that follow."""
    row = spark.range(1).select(as_of.alias("as_of"), *(value.alias(name) for name, value in notes.items()))
    write_generation(row, commits, batch_id, slot)


def publish_metrics(metrics: DataFrame, path: str, batch_id: int, slot: int, as_of: Column,
                    ttl_seconds: int) -> None:
    """Serve a full set of metric values for one batch, stamped with ``as_of`` and
    ``expires_at``; readers take the latest committed batch."""
    stamped = (metrics.withColumn("as_of", as_of)
               .withColumn("expires_at", as_of + F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")))
    write_generation(stamped, path, batch_id, slot)


def publish_alerts(messages: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's alert messages to the outbox partition of its batch id."""
    write_batch_partition(messages, path, batch_id)
