"""Reading topics: bounded reads from saved positions and unbounded stream reads.

A topic is either a Kafka topic (``format="kafka"``, options passed through) or a folder
of Parquet files holding message envelopes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow import schemas


def next_offsets(read: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Read position to save after a run: ``topic, partition, next_offset``.

    ``next_offset`` is the largest offset read in a partition plus one; partitions with
    nothing read keep their previous value.
    """
    fresh = read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_new"))
    if previous is None:
        return fresh.select("topic", "partition", F.col("_new").alias("next_offset"))
    prev = previous.select("topic", "partition", F.col("next_offset").alias("_old"))
    return (fresh.join(prev, ["topic", "partition"], "full_outer")
            .select("topic", "partition",
                    F.coalesce(F.col("_new"), F.col("_old")).cast("bigint").alias("next_offset")))


def after_positions(env: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Rows at or after the saved next offset of their partition (from 0 when unsaved).

    The position table has one row per topic partition, so it is broadcast.
    """
    if previous is None:
        return env
    pos = F.broadcast(previous.select("topic", "partition", F.col("next_offset").alias("_from")))
    return (env.join(pos, ["topic", "partition"], "left")
            .filter(F.col("offset") >= F.coalesce(F.col("_from"), F.lit(0)))
            .drop("_from"))


def fix_end_positions(env: DataFrame) -> dict:
    """End of the read, fixed once before writing: ``{(topic, partition): next_offset}``.

    Only one row per partition reaches the driver.
    """
    rows = next_offsets(env).collect()
    return {(r["topic"], r["partition"]): r["next_offset"] for r in rows}


def before_end(env: DataFrame, ends: dict) -> DataFrame:
    """Rows before the fixed end positions; messages arriving later wait for the next run.

    Partitions that appeared after the end positions were fixed are left for the next run.
    """
    spark = env.sparkSession
    rows = [(t, int(p), int(e)) for (t, p), e in ends.items()]
    stops = spark.createDataFrame(rows, "topic string, partition int, _end bigint")
    return (env.join(F.broadcast(stops), ["topic", "partition"])
            .filter(F.col("offset") < F.col("_end")).drop("_end"))


def offsets_json(positions: dict, partitions: dict | None = None, missing: int = -2) -> str:
    """Kafka's JSON of offsets for ``{(topic, partition): offset}``.

    ``partitions`` gives the number of partitions of each topic.  Those without a position, such
    as ones added since the last run, get ``missing``: -2 for the earliest offset, -1 for the
    latest."""
    offsets: dict[str, dict[str, int]] = {}
    for topic, count in (partitions or {}).items():
        offsets[topic] = {str(p): missing for p in range(count)}
    for (topic, partition), offset in positions.items():
        offsets.setdefault(topic, {})[str(partition)] = offset
    return json.dumps(offsets, sort_keys=True)


def scan_topic(spark: SparkSession, source: str, previous: DataFrame | None = None,
               fmt: str = "parquet", options: dict | None = None,
               ends: dict | None = None, partitions: dict | None = None) -> DataFrame:
    """Bounded read of a topic from saved positions (or from the earliest).

    For Kafka, positions become ``startingOffsets`` and ``endingOffsets``, and ``partitions``
    (their number by topic) brings in those that were added since; for an envelope folder
    positions become a filter on ``offset`` that reaches the scan.
    """
    options = dict(options or {})
    if fmt == "kafka":
        if previous is not None:
            starts = {(r["topic"], r["partition"]): r["next_offset"] for r in previous.collect()}
            options.setdefault("startingOffsets", offsets_json(starts, partitions))
        if ends:
            # Partitions that appeared after the end was fixed end where they start.
            options.setdefault("endingOffsets", offsets_json(ends))
        return (spark.read.format("kafka").options(**options).load()
                .select("value", "topic", "partition", "offset", "timestamp"))
    env = spark.read.schema(schemas.ENVELOPE).options(**options).parquet(source)
    env = after_positions(env, previous)
    if ends is not None:
        env = before_end(env, ends)
    return env


def stream_topic(spark: SparkSession, source: str, fmt: str = "parquet",
                 options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a topic: Kafka, or new envelope files appearing in a folder."""
    options = dict(options or {})
    if fmt == "kafka":
        return (spark.readStream.format("kafka").options(**options).load()
                .select("value", "topic", "partition", "offset", "timestamp"))
    reader = spark.readStream.schema(schemas.ENVELOPE).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
