"""Parsed live events kept by day, with their counts by minute.

Each message is parsed once, by the run that first reads it.  A run writes its events and the
minutes that they touch under its own number, and then the read positions.  Only runs with
saved positions count: one that fails half-way is not seen, and the next replaces it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.time import utc_date
from campusflow.operators import minutes, parse, relay
from campusflow.sources import topics
from campusflow.sources.tables import share_out
from campusflow.sources.tables_io import read_if_exists

LMS_FIELDS = ("eventname string, action string, userid bigint, courseid bigint, objectid bigint, "
              "timecreated timestamp")
PAYMENT_FIELDS = ("id string, eventname string, created timestamp, amount double, currency string, "
                  "userid string, itemid string")
_EVENTS_DDL = (f"partition int, offset bigint, lms struct<{LMS_FIELDS.replace(' ', ':').replace(',:', ',')}>, "
               f"payment struct<{PAYMENT_FIELDS.replace(' ', ':').replace(',:', ',')}>, "
               "run int, feed string, day date")


@dataclass(frozen=True)
class EventStore:
    """The store at ``path`` as it was after ``run`` (-1: nothing loaded)."""

    spark: SparkSession
    path: str
    run: int

    def _events(self, feed: str, time_col: str, since: int | None, until: int | None) -> DataFrame:
        if self.run < 0:
            return self.spark.createDataFrame([], _EVENTS_DDL).select("partition", "offset", f"{feed}.*")
        rows = (self.spark.read.schema(_EVENTS_DDL).parquet(f"{self.path}/events")
                .filter((F.col("run") <= self.run) & (F.col("feed") == feed)))
        # Days are partitions, so files of other days are not opened.
        if since is not None:
            rows = rows.filter(F.col("day") >= utc_date(F.timestamp_micros(F.lit(since))))
        if until is not None:
            rows = rows.filter(F.col("day") <= utc_date(F.timestamp_micros(F.lit(until))))
        return rows.select("partition", "offset", f"{feed}.*")

    def lms_events(self, since: int | None = None, until: int | None = None) -> DataFrame:
        """Narrow LMS events, of the days from ``since`` to ``until`` (microseconds) if given."""
        return self._events(relay.LMS_ROUTE, "timecreated", since, until)

    def payment_events(self, since: int | None = None, until: int | None = None) -> DataFrame:
        """Narrow payment events, of the days from ``since`` to ``until`` if given."""
        return self._events(relay.PAYMENT_ROUTE, "created", since, until)

    def minutes(self) -> DataFrame:
        """Views by minute.  A minute that several runs touched counts as the last one left it."""
        if self.run < 0:
            return self.spark.createDataFrame([], minutes.MINUTES_DDL)
        rows = (self.spark.read.schema(f"{minutes.MINUTES_DDL}, run int").parquet(f"{self.path}/minutes")
                .filter(F.col("run") <= self.run))
        if self.run == 0:
            return rows.drop("run")
        last = rows.groupBy("minute").agg(F.max("run").alias("run"))
        return rows.join(last, ["minute", "run"], "left_semi").drop("run")


def open_store(spark: SparkSession, path: str) -> EventStore:
    """The store at ``path`` with all runs that are complete."""
    positions = read_if_exists(spark, f"{path}/positions")
    last = positions.agg(F.max("run")).first()[0] if positions is not None else None
    return EventStore(spark, path, -1 if last is None else last)


def add_messages(env: DataFrame, path: str) -> EventStore:
    """Parse the messages that the store hasn't read yet and add them as one run."""
    spark, store = env.sparkSession, open_store(env.sparkSession, path)
    run, previous = store.run + 1, None
    if run:
        previous = spark.read.parquet(f"{path}/positions").filter(F.col("run") == store.run).drop("run")
    env = topics.after_positions(env, previous)
    ends = topics.fix_end_positions(env)  # one row a partition
    if not ends:
        return store
    _write_run(share_out(topics.before_end(env, ends)), store, run)

    read = spark.createDataFrame([(t, p, e) for (t, p), e in ends.items()],
                                 "topic string, partition int, next_offset bigint")
    if previous is not None:
        old = previous.select("topic", "partition", F.col("next_offset").alias("_old"))
        read = read.join(old, ["topic", "partition"], "full_outer").select(
            "topic", "partition", F.coalesce("next_offset", "_old").alias("next_offset"))
    read.write.mode("overwrite").parquet(f"{path}/positions/run={run}")
    return EventStore(spark, path, run)


def add_batch(env: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch of a stream as the run of its number.  A batch that is replayed after it
    was completed changes nothing; one that stopped before is written again."""
    store = open_store(env.sparkSession, path)
    if batch_id > store.run and not env.isEmpty():
        _write_run(env, store, batch_id)
        topics.next_offsets(env).write.mode("overwrite").parquet(f"{path}/positions/run={batch_id}")


def _write_run(env: DataFrame, store: EventStore, run: int) -> None:
    """Write the events of new messages, and anew the minutes that they touch."""
    spark, path = store.spark, store.path
    parsed = parse.parse_live_events(relay.clean_messages(env))
    day = utc_date(F.coalesce("lms.timecreated", "payment.created"))
    # Even files, however events are spread over the days.
    (parsed.withColumn("day", day).hint("rebalance", F.col("feed"), F.col("day"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("feed", "day").parquet(f"{path}/events/run={run}"))

    now = EventStore(spark, path, run)
    events = now.lms_events()
    if store.run >= 0:
        touched = (spark.read.schema(_EVENTS_DDL).parquet(f"{path}/events")
                   .filter((F.col("run") == run) & (F.col("feed") == relay.LMS_ROUTE)).select("lms.*"))
        bounds = touched.agg(F.unix_micros(F.min("timecreated")), F.unix_micros(F.max("timecreated"))).first()
        touched = touched.select(minutes.minute_of().alias("_minute")).distinct()
        events = now.lms_events(*bounds).join(touched, minutes.minute_of() == F.col("_minute"), "left_semi")
    (minutes.minute_counts(events).repartitionByRange("minute").sortWithinPartitions("minute")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/minutes/run={run}"))
