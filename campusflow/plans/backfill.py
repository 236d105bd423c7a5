"""The warehouse built from the whole history of the feed, as daily loads would have built it.

A daily load takes the events that are newer than all it has merged before, so what it takes
follows from the latest event time of each earlier day.  With these times known, all days are
landed, loaded and merged together, in a few passes over the history instead of a few for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.functions.time import local_format, utc_date
from campusflow.operators import facts, models, parse
from campusflow.operators.relay import clean_messages
from campusflow.plans import warehouse
from campusflow.session import new_work_dir, use_utc
from campusflow.sources import landing, tables_io, topics
from campusflow.sources.tables import read_inbound

ROUTES = ("lms", "payment", "error")
REPORT_COUNTS = ("lms_landed", "payments_landed", "errors_landed", "activity_added", "activity_missed",
                 "payments_added", "payments_missed")
RUNS_DDL = "run_date date, topic string, partition int, next_offset bigint"


def daily_runs(env: DataFrame) -> DataFrame:
    """Where each day's run stops reading: ``run_date, topic, partition, next_offset``.  A partition
    without messages on a day keeps its position."""
    ends = env.groupBy(utc_date(F.col("timestamp")).alias("run_date"), "topic", "partition").agg(
        (F.max("offset") + 1).alias("end"))
    order = Window.partitionBy("topic", "partition").orderBy("run_date")
    after_last = F.date_add(ends.agg(F.max("run_date")).scalar(), 1)
    following = F.coalesce(F.lead("run_date").over(order), after_last)
    ends = ends.withColumns({"_next": following, "next_offset": F.max("end").over(order)})
    held = ends.select(F.explode(F.sequence("run_date", F.date_sub("_next", 1))).alias("run_date"), "topic", "partition",
                       "next_offset")
    return held.join(ends.select("run_date").distinct(), "run_date")


def mark_taken(events: DataFrame, time: Column, sets_mark: Column, lookback_seconds: int = 0) -> DataFrame:
    """Add ``taken``: whether the daily load of the event's ``run`` merges it into the fact.

    That is so if its ``time`` is later than the latest of all earlier runs less the look-back, or
    if these have none.  Only events with ``sets_mark`` are merged and count for the latest time.
    An event that a run leaves out is older than that time, so it can't have changed it.
    """
    latest = events.groupBy("run").agg(F.max(F.when(sets_mark, time)).alias("latest"))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("run", F.max("latest").over(earlier).alias("_mark"))  # one row a day
    newer = time > F.col("_mark") - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS")
    return (events.join(marks, "run")
            .withColumn("taken", sets_mark & (F.col("_mark").isNull() | F.coalesce(newer, F.lit(False))))
            .drop("_mark"))


def payment_loads(paid: DataFrame) -> DataFrame:
    """Per ``run``, payments new to the fact (``added``) and those that it doesn't hold after the
    run (``missed``), from paid events with ``id``, ``run`` and ``taken``."""
    by_run = paid.where("id IS NOT NULL").groupBy("id", "run").agg(F.max("taken").alias("taken"))
    so_far = Window.partitionBy("id").orderBy("run")
    held = F.max("taken").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("taken").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    return (by_run.select("run", held.alias("held"), F.coalesce(before, F.lit(False)).alias("before"))
            .groupBy("run").agg(F.count_if(F.col("held") & ~F.col("before")).alias("added"),
                                F.count_if(~F.col("held")).alias("missed")))


def _land_history(spark: SparkSession, env: DataFrame, runs: DataFrame, kind: str, folder: str) -> None:
    """Land one route of all days, each run in its own folder, then save their read positions."""
    if tables_io.read_if_exists(spark, f"{folder}/positions-{kind}") is not None:
        return
    done = F.timestamp_seconds((F.unix_date("run_date") + 1).cast("bigint") * 86400)  # a run follows its day
    stamped = (env.withColumn("run_date", utc_date(F.col("timestamp")))
               .withColumns({"run": F.col("run_date").cast("string"), "date": local_format(done, "yyyy-MM-dd"),
                             "hour": local_format(done, "HH")}))
    rows = warehouse.routed_rows(clean_messages(stamped), kind, (*parse.POSITION, "run", "date", "hour"))
    landing.write_sized_files(rows.hint("rebalance", "run"), f"{folder}/{kind}", warehouse.BUILD_ROWS_PER_FILE,
                              ("run", "date", "hour"), "overwrite")
    (runs.select("topic", "partition", "next_offset", F.unix_date("run_date").alias("number"),
                 F.col("run_date").cast("string").alias("run"))
     .coalesce(1).write.mode("overwrite").partitionBy("run").parquet(f"{folder}/positions-{kind}"))


def backfill_warehouse(spark: SparkSession, root: str, warehouse_root: str | None = None,
                       lookback_seconds: int = 0) -> DataFrame:
    """Build a new warehouse from the whole history, and report what each daily run landed, added to
    the facts and missed because it came too late.

    The end of the history is fixed first and stored.  After a stop, the same call goes on from there
    and ends with the same tables.  Once finished, it only returns its report, and daily loads
    (``build_warehouse``) continue where the history ends.  Charges without an id share one row of the
    payment fact, as in a full build.
    """
    use_utc(spark)
    wh = warehouse_root or new_work_dir(spark, "backfill")
    report, plan = f"{wh}/backfill/report", f"{wh}/backfill/runs"
    if (finished := tables_io.read_if_exists(spark, report)) is not None:
        return finished
    if tables_io.read_if_exists(spark, plan) is None:
        if tables_io.read_if_exists(spark, f"{wh}/landing/positions-lms") is not None:
            raise ValueError(f"{wh} has daily loads already")
        daily_runs(read_inbound(spark, root)).coalesce(1).write.mode("overwrite").parquet(plan)
    runs = spark.read.schema(RUNS_DDL).parquet(plan)
    ends = {(r.topic, r.partition): r.end for r in
            runs.groupBy("topic", "partition").agg(F.max("next_offset").alias("end")).collect()}
    env = topics.before_end(read_inbound(spark, root), ends)
    for kind in ROUTES:
        _land_history(spark, env, runs, kind, f"{wh}/landing")
    raw, mart = f"{wh}/raw_layer", f"{wh}/mart_layer"
    warehouse.load_raw_events(spark, "lms", f"{wh}/landing", wh, f"{raw}/moodle_events")
    warehouse.load_raw_events(spark, "payment", f"{wh}/landing", wh, f"{raw}/stripe_events")
    staged = warehouse.rebuild_models(spark, root, wh)

    days = runs.select("run_date").distinct()
    counts = []
    lms = tables_io.read_if_exists(spark, f"{raw}/moodle_events", f"{schemas.LMS_EVENT}, run string")
    if lms is not None:
        lms = mark_taken(lms, F.col("timecreated"), F.lit(True), lookback_seconds)
        fact = facts.fact_lms_events(models.stg_lms_events(lms.where("taken")), staged["stg_course"],
                                     staged["stg_category"])
        tables_io.write_clustered(fact, f"{mart}/fact_moodle_events", "date_key", warehouse.LMS_CLUSTER)
        counts.append(lms.groupBy("run").agg(
            F.count("*").alias("lms_landed"), F.count_if("taken").alias("activity_added"),
            F.count_if(~F.col("taken")).alias("activity_missed")))
    payments = tables_io.read_if_exists(spark, f"{raw}/stripe_events")
    if payments is not None:
        payments = payments.withColumn("run", F.col("run").cast("string"))
        counts.append(payments.groupBy("run").agg(F.count("*").alias("payments_landed")))
        paid = F.coalesce(F.col("data.object.paid"), F.lit(False))
        payments = mark_taken(payments, F.col("created"), paid, lookback_seconds)
        fact = facts.fact_payments(models.stg_payment_events(payments.where("taken")), staged["stg_enrol"],
                                   staged["stg_course"])
        tables_io.write_clustered(fact, f"{mart}/fact_stripe_events", "date_key", warehouse.PAYMENT_CLUSTER)
        counts.append(payment_loads(payments.where(paid)).select(
            "run", F.col("added").alias("payments_added"), F.col("missed").alias("payments_missed")))
    errors = tables_io.read_if_exists(spark, f"{wh}/landing/error", f"{schemas.DEAD_LETTER}, run string")
    if errors is not None:
        counts.append(errors.groupBy("run").agg(F.count("*").alias("errors_landed")))

    out = days.withColumn("run", F.col("run_date").cast("string"))
    for found in counts:
        out = out.join(found, "run", "left")
    (out.select("run_date", *(F.coalesce(F.col(c) if c in out.columns else F.lit(None), F.lit(0)).cast("bigint").alias(c)
                              for c in REPORT_COUNTS))
     .coalesce(1).write.mode("overwrite").parquet(report))
    return spark.read.parquet(report)
