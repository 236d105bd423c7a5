"""Passing every event on once, however often and however late it is delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.functions.json_values import is_json_number, json_string
from campusflow.operators.relay import DEAD_LETTER_REASONS, ENVELOPE_COLUMNS, clean_messages
from campusflow.sources.tables_io import read_if_exists
from campusflow.streaming.sinks import write_batch_partition

# Keys of events without a usable time of their own, and of those known by their id.
NO_DAY = -1
# Days from 1970 that have a shelf of their own; this bounds the number of shelves.
MAX_DAY = 36_525
KNOWN_DDL = "key binary, partition int, offset bigint, shelf int, batch_id bigint"


def event_keys(env: DataFrame) -> DataFrame:
    """``key, shelf, timestamp, partition, offset`` of each message.

    Messages with one key deliver the same event: they have the same ``id`` or, without one, the
    same bytes.  Equal bytes name the same event time, so such keys are shelved by its day and a
    later copy is looked up there alone.  Dead letters have no key.
    """
    cleaned = clean_messages(env)
    body = F.col("cleaned")
    event_id = json_string(F.try_element_at(body, F.lit("id")))
    named = F.coalesce(event_id != "", F.lit(False))
    # No usable body begins like the marked id.
    identity = F.when(named, F.concat(F.lit("id:"), event_id).cast("binary")).otherwise(F.col("value"))
    created = F.try_element_at(body, F.lit("timecreated"))
    day = F.when(is_json_number(created), F.floor(F.try_variant_get(created, "$", "double") / 86400))
    return cleaned.select(
        F.when(~F.coalesce(F.col("reason").isin(*DEAD_LETTER_REASONS), F.lit(False)),
               F.unhex(F.sha2(identity, 256))).alias("key"),
        F.when(~named & day.between(0, MAX_DAY), day.cast("int")).otherwise(NO_DAY).alias("shelf"),
        "timestamp", "partition", "offset")


def deliver_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Add the first deliveries among ``batch`` to ``path``/events and their keys to ``path``/known.

    Both are written under the batch's id, and only keys of earlier batches count as known, so
    that a batch which is repeated after a stop gives the same rows again.
    """
    spark = batch.sparkSession
    keys = event_keys(batch).persist()
    try:
        firsts = (keys.where("key is not null").groupBy("shelf", "key")
                  .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
                  .select("shelf", "key", "first.partition", "first.offset"))
        known = read_if_exists(spark, f"{path}/known", KNOWN_DDL)
        if known is not None:
            shelves = [r.shelf for r in keys.select("shelf").distinct().collect()]  # days of one batch
            earlier = known.where((F.col("batch_id") < batch_id) & F.col("shelf").isin(shelves))
            firsts = firsts.join(earlier, ["shelf", "key"], "left_anti")
        own = f"{path}/known/batch_id={batch_id}"
        (firsts.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("shelf").parquet(own))
        passed = keys.where("key is null").select("partition", "offset")
        added = read_if_exists(spark, own, "partition int, offset bigint")
        if added is not None:
            passed = passed.union(added.select("partition", "offset"))
        write_batch_partition(batch.select(*ENVELOPE_COLUMNS).join(passed, ["partition", "offset"], "left_semi"),
                              f"{path}/events", batch_id)
    finally:
        keys.unpersist()


def run_delivery(env: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query that passes each event of the stream on once, to ``path``/events.

    Every batch makes folders of its own, so the trigger should be minutes rather than seconds."""
    return (env.writeStream.foreachBatch(lambda batch, batch_id: deliver_batch(batch, path, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"})).start())


def delivered(spark: SparkSession, path: str) -> DataFrame | None:
    """The messages passed on so far, or None before the first batch."""
    found = read_if_exists(spark, f"{path}/events")
    return found.select(*ENVELOPE_COLUMNS) if found is not None else None
