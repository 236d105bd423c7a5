"""The relay as a continuous job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.operators import relay
from campusflow.sources.tables_io import read_if_exists

DEFAULT_TOPICS = {relay.LMS_ROUTE: "lms.events", relay.PAYMENT_ROUTE: "payment.events",
                  relay.ERROR_ROUTE: "lms.errors"}


def publish_records(routed: DataFrame, topics: dict | None = None) -> DataFrame:
    """Kafka records for routed rows: ``topic`` from the route, ``value`` the cleaned body,
    or on the error route ``{error, original_message, original_base64}``: the reason, the
    original text and its exact bytes."""
    topics = topics or DEFAULT_TOPICS
    pairs = [F.lit(x) for kv in topics.items() for x in kv]
    dead = F.to_json(F.struct(F.col("reason").alias("error"),
                              F.col("original").cast("string").alias("original_message"),
                              F.base64("original").alias("original_base64")))
    value = F.when(F.col("route") == relay.ERROR_ROUTE, dead).otherwise(F.col("body"))
    return routed.select(F.try_element_at(F.create_map(*pairs), F.col("route")).alias("topic"),
                         value.alias("value"))


def run_relay_stream(env: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                     kafka_options: dict | None = None) -> StreamingQuery:
    """Start the relay: each route goes to its own folder (or Kafka topic).

    The file sink and the checkpoint together give exactly-once output: after a stop, the
    query resumes from the last committed batch, losing and repeating nothing.
    """
    routed = relay.relay_events(env)
    if kafka_options is not None:
        writer = (publish_records(routed).writeStream.format("kafka").options(**kafka_options)
                  .option("checkpointLocation", checkpoint))
    else:
        writer = (routed.writeStream.format("parquet").partitionBy("route")
                  .option("checkpointLocation", checkpoint).option("path", out))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def replay_published(spark: SparkSession, errors: str, out: str, routes: dict) -> DataFrame:
    """Relay the error records in the folder ``errors`` again with wider ``routes``.

    Bodies that now have a route are added to its folder under ``out``, unless an earlier
    replay has put them there.  Returns every record with its old and its new fate.
    """
    replayed = relay.replay_errors(spark.read.parquet(errors), routes)
    routed = replayed.where(F.col("route") != relay.ERROR_ROUTE).select("partition", "offset", "route", "body")
    known = read_if_exists(spark, out)
    if known is not None:
        routed = routed.join(known.select("partition", "offset"), ["partition", "offset"], "left_anti")
    routed.write.mode("append").partitionBy("route").parquet(out)
    return replayed
