"""Warehouse jobs: raw, staging, dimensions, facts, incremental loads and reports."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.operators import dropout, facts, income, learning, models, parse, reports
from campusflow.operators.relay import ERROR_ROUTE
from campusflow.plans.feed import cleaned_feed
from campusflow.session import new_work_dir, use_utc
from campusflow.sources import landing, snapshot, tables_io, topics
from campusflow.sources.tables import (
    CATEGORIES, COURSES, DISCUSSIONS, ENROL_METHODS, INBOUND, REFERENCE_TABLES, USERS,
    read_inbound, read_table, share_out, table_path)

FACT_LMS_DDL = ("moodle_event_id string, user_id bigint, course_id bigint, discussion_id bigint, "
                "category_id bigint, eventname string, created_at timestamp, date_key date")
FACT_PAYMENT_DDL = ("stripe_event_id string, user_id bigint, course_id bigint, category_id bigint, "
                    "amount bigint, amount_captured bigint, amount_refunded bigint, currency string, "
                    "billing_country string, billing_email string, billing_name string, "
                    "billing_phone string, card_brand string, card_last4 string, "
                    "card_country string, card_funding string, receipt_url string, "
                    "created_at timestamp, date_key date")
LMS_CLUSTER = ("eventname", "user_id", "course_id")
PAYMENT_CLUSTER = ("user_id", "course_id")
# Run 1 of the incremental examples sees the messages that arrived before this instant.
INCREMENTAL_SPLIT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
# Learners' activity before this instant tells who stays away in the week after it.
DROPOUT_AS_OF = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


# ---- raw events straight from the feed -------------------------------------------------

def raw_lms_events(spark: SparkSession, root: str) -> DataFrame:
    """Every LMS-routed message parsed into the 19 raw columns."""
    return parse.parse_lms_events(cleaned_feed(spark, root)).drop("partition", "offset")


def raw_payment_events(spark: SparkSession, root: str) -> DataFrame:
    """Every payment-routed message parsed into the nested raw record."""
    return parse.parse_payment_events(cleaned_feed(spark, root)).drop("partition", "offset")


# ---- staging and dimensions ---------------------------------------------------------

def stg_course(spark, root):
    use_utc(spark)
    return models.stg_course(read_table(spark, root, COURSES))


def stg_category(spark, root):
    use_utc(spark)
    return models.stg_category(read_table(spark, root, CATEGORIES))


def stg_enrol(spark, root):
    use_utc(spark)
    return models.stg_enrol(read_table(spark, root, ENROL_METHODS))


def stg_discussion(spark, root):
    use_utc(spark)
    return models.stg_discussion(read_table(spark, root, DISCUSSIONS))


def stg_user(spark, root):
    use_utc(spark)
    return models.stg_user(read_table(spark, root, USERS))


def stg_lms_events(spark, root):
    return models.stg_lms_events(raw_lms_events(spark, root))


def stg_payment_events(spark, root):
    return models.stg_payment_events(raw_payment_events(spark, root))


def dim_course(spark, root):
    return models.dim_course(stg_course(spark, root))


def dim_category(spark, root):
    return models.dim_category(stg_category(spark, root))


def dim_discussion(spark, root):
    return models.dim_discussion(stg_discussion(spark, root))


def dim_user(spark, root):
    return models.dim_user(stg_user(spark, root))


def dim_date(spark, root, start=models.DIM_DATE_START, end=models.DIM_DATE_END):
    """Calendar from ``start`` to ``end``, widened to every day on which messages arrived."""
    use_utc(spark)
    return models.dim_date(spark, start, end, read_inbound(spark, root).select("timestamp"))


# ---- facts -------------------------------------------------------------------------

def fact_lms_events(spark, root):
    return facts.fact_lms_events(stg_lms_events(spark, root), stg_course(spark, root),
                                 stg_category(spark, root))


def fact_payments(spark, root):
    return facts.fact_payments(stg_payment_events(spark, root), stg_enrol(spark, root),
                               stg_course(spark, root))


def _feed_before(spark, root, until):
    env = read_inbound(spark, root)
    return env if until is None else env.filter(F.col("timestamp") < F.lit(until))


def _lms_fact_from(spark, root, env):
    from campusflow.operators.relay import clean_messages
    raw = parse.parse_lms_events(clean_messages(env)).drop("partition", "offset")
    return facts.fact_lms_events(models.stg_lms_events(raw), stg_course(spark, root),
                                 stg_category(spark, root))


def _payment_fact_from(spark, root, env):
    from campusflow.operators.relay import clean_messages
    raw = parse.parse_payment_events(clean_messages(env)).drop("partition", "offset")
    return facts.fact_payments(models.stg_payment_events(raw), stg_enrol(spark, root),
                               stg_course(spark, root))


def load_fact_incremental(spark: SparkSession, fact: DataFrame, path: str, key: str,
                          cluster_by: tuple, ddl: str, staging: str, lookback_seconds: int = 0,
                          key_has_day: bool = False) -> None:
    """One daily run: keep rows newer than the table's latest ``created_at`` less
    ``lookback_seconds`` (all rows when the table is missing or empty) and merge them by
    ``key`` into the touched days.  A merge that was interrupted is finished first, since its
    rows set the latest time."""
    tables_io.finish_merge(spark, path, "date_key", cluster_by, ddl)
    target = tables_io.read_if_exists(spark, path, ddl)
    new_rows = facts.rows_after_high_water(fact, target, lookback_seconds=lookback_seconds)
    tables_io.merge_into_day_table(spark, new_rows, path, key, "date_key", cluster_by, staging, ddl,
                                   key_has_day)


def fact_lms_events_incremental(spark, root, split=INCREMENTAL_SPLIT, lookback_seconds=0):
    """Two daily runs of the activity fact; returns the table after the second."""
    use_utc(spark)
    work = new_work_dir(spark, "fact-lms")
    path = f"{work}/fact_lms_events"
    for until in (split, None):
        fact = _lms_fact_from(spark, root, _feed_before(spark, root, until))
        load_fact_incremental(spark, fact, path, "moodle_event_id", LMS_CLUSTER, FACT_LMS_DDL,
                              f"{work}/staging", lookback_seconds, key_has_day=True)
    return spark.read.schema(FACT_LMS_DDL).parquet(path).select(*facts.FACT_LMS_COLUMNS)


def fact_payments_incremental(spark, root, split=INCREMENTAL_SPLIT, lookback_seconds=0):
    """Two daily runs of the payment fact; returns the table after the second."""
    use_utc(spark)
    work = new_work_dir(spark, "fact-payments")
    path = f"{work}/fact_payments"
    for until in (split, None):
        fact = _payment_fact_from(spark, root, _feed_before(spark, root, until))
        load_fact_incremental(spark, fact, path, "stripe_event_id", PAYMENT_CLUSTER,
                              FACT_PAYMENT_DDL, f"{work}/staging", lookback_seconds)
    return (spark.read.schema(FACT_PAYMENT_DDL).parquet(path)
            .select("stripe_event_id", "date_key", "user_id", "course_id", "category_id", "amount",
                    "amount_captured", "amount_refunded", "currency", "created_at"))


# ---- reports over the stars ------------------------------------------------------------

def activity_star_report(spark, root):
    return reports.activity_star_report(fact_lms_events(spark, root), dim_category(spark, root))


def payment_star_report(spark, root):
    return reports.payment_star_report(fact_payments(spark, root))


def daily_active_users(spark, root):
    return reports.daily_active_users(fact_lms_events(spark, root))


def course_activity_daily(spark, root):
    return reports.course_activity_daily(fact_lms_events(spark, root))


def course_conversion(spark, root):
    return reports.course_conversion(fact_lms_events(spark, root), fact_payments(spark, root))


def user_spend(spark, root):
    return reports.user_spend(fact_payments(spark, root))


def course_funnel(spark, root):
    """Viewers, discussion viewers and buyers of each course and day."""
    return reports.course_funnel(fact_lms_events(spark, root), fact_payments(spark, root))


def payment_failures(spark, root):
    """Failed and refunded charges per day, card brand and currency."""
    return reports.payment_failures(cleaned_feed(spark, root))


def course_income(spark, root):
    """Charges, refunds and what remains of them per course, month and currency."""
    return income.course_income(income.paid_charges(cleaned_feed(spark, root)), stg_enrol(spark, root))


def dropout_risk(spark, root, as_of=DROPOUT_AS_OF, work=None):
    """Risk of each learner to stay away in the week from ``as_of``.

    Every fifth user is held out from training.  The folder ``work`` keeps the ``model``, for
    the weeks to come, and its ``quality`` on the held-out users.
    """
    use_utc(spark)
    work = work or new_work_dir(spark, "dropout")
    (dropout.activity_before(fact_lms_events(spark, root), as_of)
     .withColumn("held_out", F.col("user_id") % 5 == 0).write.mode("overwrite").parquet(f"{work}/activity"))
    users = spark.read.parquet(f"{work}/activity")
    learners = users.where("not held_out")
    if learners.isEmpty():  # nothing to learn from: either outcome is as likely
        return users.select("user_id", "held_out", "away", F.lit(0.5).alias("risk"))
    dropout.train_dropout(learners, f"{work}/model")
    scored = dropout.dropout_risk(users, f"{work}/model").select("user_id", "held_out", "away", "risk")
    dropout.dropout_quality(scored.where("held_out")).write.mode("overwrite").parquet(f"{work}/quality")
    return scored


def weekly_retention(spark, root):
    """Users of each starting week that are active again in later weeks."""
    return learning.weekly_retention(fact_lms_events(spark, root))


def active_user_trend(spark, root):
    """Distinct active users per day, trailing week and trailing month, from daily summaries."""
    path = new_work_dir(spark, "active-days")
    learning.add_active_days(fact_lms_events(spark, root), path)
    summaries = tables_io.read_if_exists(spark, path, "bucket bigint, users binary, date_key date")
    return learning.active_user_trend(summaries if summaries is not None else spark.createDataFrame(
        [], "bucket bigint, users binary, date_key date"))


def purchase_journey(spark, root):
    """What each buyer looked at in the course before the purchase, and since when."""
    return learning.purchase_journey(fact_payments(spark, root), fact_lms_events(spark, root))


def related_courses(spark, root, k=10):
    """The ``k`` courses that share most viewers with each course."""
    return learning.related_courses(fact_lms_events(spark, root), dim_course(spark, root), k)


def category_rollup(spark, root):
    """Courses, activity and purchases of each category with all its subcategories."""
    categories = dim_category(spark, root)
    branches = learning.category_branches(categories, new_work_dir(spark, "branches"))
    return learning.category_rollup(categories, branches, stg_course(spark, root),
                                    fact_lms_events(spark, root), fact_payments(spark, root))


def star_report(spark, root, by=("day_of_week", "country", "category_name")):
    """Activity, users and money by any columns of the dimensions."""
    dimensions = {"date_key": dim_date(spark, root), "user_id": dim_user(spark, root),
                  "course_id": dim_course(spark, root), "category_id": dim_category(spark, root)}
    return reports.star_report(fact_lms_events(spark, root), fact_payments(spark, root), dimensions, by)


def check_warehouse(spark, root):
    """Missing and dangling references in every key column of both stars."""
    day, user = (dim_date(spark, root), "date_key"), (dim_user(spark, root), "user_id")
    course, category = (dim_course(spark, root), "course_id"), (dim_category(spark, root), "category_id")
    discussion = dim_discussion(spark, root), "discussion_id"
    return reports.check_references([
        ("fact_lms_events", fact_lms_events(spark, root), {
            "date_key": day, "user_id": user, "course_id": course, "discussion_id": discussion,
            "category_id": category}),
        ("fact_payments", fact_payments(spark, root), {
            "date_key": day, "user_id": user, "course_id": course, "category_id": category}),
        ("dim_discussion", discussion[0], {
            "course_id": course, "creator_user_id": user, "last_modified_by": user}),
        ("dim_category", category[0], {"parent": category})])


def recover_late_events(spark, root, split=INCREMENTAL_SPLIT, lookback_seconds=30 * 86400):
    """Two daily runs of both facts, the second with a look-back that picks up late events.

    Returns per fact and day the rows held after each run, and how many the second run added
    that are no newer than the latest event of the first.
    """
    use_utc(spark)
    work = new_work_dir(spark, "late-events")
    kinds = [("activity", _lms_fact_from, "moodle_event_id", LMS_CLUSTER, FACT_LMS_DDL, True),
             ("payment", _payment_fact_from, "stripe_event_id", PAYMENT_CLUSTER, FACT_PAYMENT_DDL, False)]
    out = None
    for name, build, key, cluster, ddl, key_has_day in kinds:
        path = f"{work}/{name}"

        def load(until):
            load_fact_incremental(spark, build(spark, root, _feed_before(spark, root, until)), path, key,
                                  cluster, ddl, f"{work}/staging", lookback_seconds, key_has_day)
            return tables_io.read_if_exists(spark, path, ddl) or spark.createDataFrame([], ddl)

        load(split).select(key, "date_key", "created_at").write.parquet(f"{path}-before")
        before = spark.read.parquet(f"{path}-before")
        after = load(None).select(key, "date_key", "created_at")
        known = before.select(key, F.lit(True).alias("known"))
        recovered = F.col("known").isNull() & (F.col("created_at") <= before.agg(F.max("created_at")).scalar())
        rows = (before.select("date_key", F.lit(1).alias("b"), F.lit(0).alias("a"), F.lit(0).alias("r"))
                .union(after.join(known, key, "left").select(
                    "date_key", F.lit(0), F.lit(1), F.coalesce(recovered.cast("int"), F.lit(0)))))
        counts = rows.groupBy(F.lit(name).alias("fact"), "date_key").agg(
            F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"), F.sum("r").alias("recovered"))
        out = counts if out is None else out.union(counts)
    return out


# ---- landing, positions, raw loads, snapshots ------------------------------------------

def _default_run_ts(spark, root) -> dt.datetime:
    # The run happens once every message of the feed has arrived.
    # Read as a number, since a collected timestamp is in the zone of this host.
    seconds = read_table(spark, root, INBOUND).agg(F.unix_seconds(F.max("timestamp"))).first()[0]
    return dt.datetime.fromtimestamp(seconds or 0, dt.timezone.utc)


def next_offsets(spark, root, read: DataFrame | None = None, previous: DataFrame | None = None):
    """Positions to save after reading ``read`` (default: the whole feed)."""
    use_utc(spark)
    return topics.next_offsets(read if read is not None else read_inbound(spark, root), previous)


def routed_rows(cleaned: DataFrame, kind: str, keys: tuple = parse.POSITION) -> DataFrame:
    """The rows that land for one route of the cleaned feed: ``lms``, ``payment`` or ``error``,
    after the columns ``keys`` of the feed."""
    if kind == "lms":
        return parse.parse_lms_events(cleaned, keys)
    if kind == "payment":
        return parse.parse_payment_events(cleaned, keys)
    return (cleaned.filter(F.col("route") == ERROR_ROUTE)
            .select(*keys, "reason", F.to_json(F.col("cleaned")).alias("body"),
                    F.col("value").alias("original"), "timestamp"))


def _land(spark, root, kind: str, run_ts=None, previous=None, work=None,
          rows_per_file: int = landing.LANDING_ROWS_PER_FILE, source: dict | None = None) -> tuple[str, str]:
    """One landing run of a route; returns (landing folder, positions folder).

    ``source`` takes the arguments of ``topics.scan_topic`` that name another topic than the
    feed of ``root``, such as ``source``, ``fmt``, ``options`` and ``partitions`` for Kafka."""
    from campusflow.operators.relay import clean_messages, may_take
    use_utc(spark)
    run_ts = run_ts or _default_run_ts(spark, root)
    work = work or new_work_dir(spark, f"landing-{kind}")
    out, positions = f"{work}/{kind}", f"{work}/positions-{kind}"
    topic = {"source": table_path(root, INBOUND)} | (source or {})
    # Fix the end positions once, before writing.
    ends = topics.fix_end_positions(topics.scan_topic(spark, previous=previous, **topic))
    if not ends:
        return out, positions
    env = topics.scan_topic(spark, previous=previous, ends=ends, **topic).where(may_take(kind))
    if rows_per_file < landing.SMALL_FILE:
        env = share_out(env)
    rows = routed_rows(clean_messages(env), kind)
    # A run is named by where it starts, so that a retry before the positions are saved
    # replaces its rows instead of landing them twice.
    starts = sorted((r["topic"], r["partition"], r["next_offset"]) for r in previous.collect()) if previous is not None else []
    run = hashlib.md5(repr(starts).encode()).hexdigest()
    landing.land_events(rows, out, run_ts, rows_per_file=rows_per_file, run=run)
    # Save the read position only after the write has committed.
    saved = spark.createDataFrame(
        [(t, p, e) for (t, p), e in ends.items()], "topic string, partition int, next_offset bigint")
    number = 0
    if previous is not None:
        number = 1 + (previous.agg(F.max("number")).first()[0] if "number" in previous.columns else 0)
        prev = previous.select("topic", "partition", F.col("next_offset").alias("_old"))
        saved = (saved.join(prev, ["topic", "partition"], "full_outer")
                 .select("topic", "partition",
                         F.coalesce("next_offset", "_old").alias("next_offset")))
    landing.commit_run(saved, positions, run, number)
    return out, positions


LANDED_LMS_DDL = "partition int, offset bigint, " + schemas.LMS_EVENT


def land_lms_events(spark, root, run_ts=None, previous=None):
    """One daily landing run of LMS events; returns the rows it landed."""
    out, _ = _land(spark, root, "lms", run_ts, previous)
    return landing.read_landed(spark, out, LANDED_LMS_DDL)


def land_payment_events(spark, root, run_ts=None, previous=None):
    """One daily landing run of payment events; returns the rows it landed."""
    out, _ = _land(spark, root, "payment", run_ts, previous)
    return spark.read.parquet(out).drop("run")


def land_dead_letters(spark, root, run_ts=None, previous=None):
    """One daily landing run of the error route with the dead-letter schema."""
    out, _ = _land(spark, root, "error", run_ts, previous)
    return landing.read_landed(spark, out, schemas.DEAD_LETTER)


def load_raw_events(spark, kind: str, landed: str, warehouse: str, raw: str) -> None:
    """Load the committed landing runs of one route into its raw table, with the columns that
    the table declares, and archive them."""
    if kind == "lms":
        schema = f"{LANDED_LMS_DDL}, run string, date string, hour string"
        transform = lambda rows: models.conform_raw_table(rows, f"{schemas.LMS_EVENT}, run string")
    else:
        schema, transform = None, lambda rows: rows.drop("partition", "offset", "date", "hour")
    landing.load_committed_runs(spark, f"{landed}/{kind}", f"{landed}/positions-{kind}", raw,
                                f"{warehouse}/loads/{kind}", schema, f"{warehouse}/archive/{kind}", transform)


def load_raw_lms_events(spark, root, run_ts=None):
    """Land the LMS events, then load the committed landing runs into the raw table once."""
    work = new_work_dir(spark, "raw-lms")
    _land(spark, root, "lms", run_ts, None, work)
    load_raw_events(spark, "lms", work, work, f"{work}/raw/moodle_events")
    raw = tables_io.read_if_exists(spark, f"{work}/raw/moodle_events", schemas.LMS_EVENT)
    return raw.drop("run") if raw is not None else spark.createDataFrame([], schemas.LMS_EVENT)


def load_raw_payment_events(spark, root, run_ts=None):
    """Land the payment events, then load them into the raw payment table once."""
    work = new_work_dir(spark, "raw-payments")
    _land(spark, root, "payment", run_ts, None, work)
    load_raw_events(spark, "payment", work, work, f"{work}/raw/stripe_events")
    return spark.read.parquet(f"{work}/raw/stripe_events").drop("run")


def snapshot_reference_tables(spark, root, dest=None):
    """Copy the five reference tables whole into the raw layer, without credentials;
    returns the users copy."""
    from campusflow.schemas import CREDENTIAL_COLUMNS
    use_utc(spark)
    dest = dest or new_work_dir(spark, "raw-reference")
    for name in REFERENCE_TABLES:
        snapshot.snapshot_table(lambda n=name: read_table(spark, root, n), f"{dest}/{name}",
                                CREDENTIAL_COLUMNS.get(name, ()))
    return spark.read.parquet(f"{dest}/{USERS}")


def conform_raw_tables(spark, root):
    """The seven raw tables with their declared columns; returns rows and columns per table."""
    conformed = conformed_raw_tables(spark, root)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in conformed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conformed_raw_tables(spark, root) -> dict:
    """Declared-schema versions of the seven raw tables (credential columns left out)."""
    from campusflow.schemas import CREDENTIAL_COLUMNS
    use_utc(spark)
    pay = raw_payment_events(spark, root)
    out = {
        "moodle_events": models.conform_raw_table(raw_lms_events(spark, root), schemas.LMS_EVENT),
        "stripe_events": pay,
        "mdl_user": models.conform_raw_table(read_table(spark, root, USERS), schemas.RAW_USER,
                                             CREDENTIAL_COLUMNS[USERS]),
        "mdl_course": models.conform_raw_table(read_table(spark, root, COURSES), schemas.RAW_COURSE),
        "mdl_course_categories": models.conform_raw_table(read_table(spark, root, CATEGORIES),
                                                          schemas.RAW_CATEGORY),
        "mdl_enrol": models.conform_raw_table(read_table(spark, root, ENROL_METHODS),
                                              schemas.RAW_ENROL, CREDENTIAL_COLUMNS[ENROL_METHODS]),
        "mdl_forum_discussions": models.conform_raw_table(read_table(spark, root, DISCUSSIONS),
                                                          schemas.RAW_DISCUSSION),
    }
    return out


# ---- the daily build ----------------------------------------------------------------

# Landing file size of the daily build: large files for the warehouse path (the small
# landing jobs keep about ten rows per file, as the downstream loader expects).
BUILD_ROWS_PER_FILE = 500_000


STAGED = ("stg_course", "stg_category", "stg_enrol", "stg_discussion", "stg_user",
          "stg_moodle_events", "stg_stripe_events")
DIMENSIONS = ("dim_course", "dim_category", "dim_discussion", "dim_user", "dim_date")


def rebuild_models(spark, root, wh: str) -> dict[str, DataFrame]:
    """Copy the reference tables into the warehouse ``wh``, without credentials, and rebuild its
    staging and dimension tables in full; returns the stored staging tables by name."""
    raw, stg = f"{wh}/raw_layer", f"{wh}/staging_layer"
    declared = {USERS: schemas.RAW_USER, COURSES: schemas.RAW_COURSE, CATEGORIES: schemas.RAW_CATEGORY,
                ENROL_METHODS: schemas.RAW_ENROL, DISCUSSIONS: schemas.RAW_DISCUSSION}
    ref = {}
    for name, ddl in declared.items():
        secret = schemas.CREDENTIAL_COLUMNS.get(name, ())
        snapshot.snapshot_table(lambda n=name: read_table(spark, root, n), f"{raw}/{name}", secret)
        ref[name] = models.conform_raw_table(spark.read.parquet(f"{raw}/{name}"), ddl, secret)
    tables_io.materialize(models.stg_course(ref[COURSES]), f"{stg}/stg_course")
    tables_io.materialize(models.stg_category(ref[CATEGORIES]), f"{stg}/stg_category")
    tables_io.materialize(models.stg_enrol(ref[ENROL_METHODS]), f"{stg}/stg_enrol")
    tables_io.materialize(models.stg_discussion(ref[DISCUSSIONS]), f"{stg}/stg_discussion")
    tables_io.materialize(models.stg_user(ref[USERS]), f"{stg}/stg_user")
    lms = tables_io.read_if_exists(spark, f"{raw}/moodle_events", schemas.LMS_EVENT)
    if lms is not None:
        (tables_io.in_even_parts(models.stg_lms_events(lms).withColumn("day", F.to_date("timecreated")), "day")
         .write.mode("overwrite").partitionBy("day").parquet(f"{stg}/stg_moodle_events"))
    payments = tables_io.read_if_exists(spark, f"{raw}/stripe_events")
    if payments is not None:
        (tables_io.in_even_parts(models.stg_payment_events(payments).withColumn("day", F.to_date("created")), "day")
         .write.mode("overwrite").partitionBy("day").parquet(f"{stg}/stg_stripe_events"))
    found = {n: tables_io.read_if_exists(spark, f"{stg}/{n}") for n in STAGED}
    staged = {n: df.drop("day") for n, df in found.items() if df is not None}
    dims = {
        "dim_course": models.dim_course(staged["stg_course"]),
        "dim_category": models.dim_category(staged["stg_category"]),
        "dim_discussion": models.dim_discussion(staged["stg_discussion"]),
        "dim_user": models.dim_user(staged["stg_user"]),
        "dim_date": models.dim_date(spark, messages=read_inbound(spark, root).select("timestamp")),
    }
    for name, df in dims.items():
        tables_io.materialize(df, f"{wh}/mart_layer/{name}")
    return staged


def build_warehouse(spark, root, run_ts=None, warehouse_root=None,
                    rows_per_file: int = BUILD_ROWS_PER_FILE, source: dict | None = None):
    """Daily build: land the routes from the saved positions, snapshot the reference tables,
    load raw once, rebuild staging and dimensions, and merge new rows into both facts.

    Re-running on the same ``warehouse_root`` lands only newer messages and leaves the
    facts unchanged when nothing is new.  ``source`` names the topic if it is not the feed of
    ``root``.  Returns one row per table with its row count.
    """
    use_utc(spark)
    wh = warehouse_root or new_work_dir(spark, "warehouse")
    run_ts = run_ts or _default_run_ts(spark, root)
    raw, mart = f"{wh}/raw_layer", f"{wh}/mart_layer"

    # Land the three routes from the saved positions; positions are saved after the write.
    for kind in ("lms", "payment", "error"):
        previous = landing.last_positions(spark, f"{wh}/landing/positions-{kind}")
        _land(spark, root, kind, run_ts, previous, f"{wh}/landing", rows_per_file, source)

    load_raw_events(spark, "lms", f"{wh}/landing", wh, f"{raw}/moodle_events")
    load_raw_events(spark, "payment", f"{wh}/landing", wh, f"{raw}/stripe_events")
    s = rebuild_models(spark, root, wh)

    # Facts: rows newer than each table's latest time, merged by key into touched days.
    if "stg_moodle_events" in s:
        fact = facts.fact_lms_events(s["stg_moodle_events"], s["stg_course"], s["stg_category"])
        load_fact_incremental(spark, fact, f"{mart}/fact_moodle_events", "moodle_event_id",
                              LMS_CLUSTER, FACT_LMS_DDL, f"{wh}/_staging/fact_moodle_events",
                              key_has_day=True)
    if "stg_stripe_events" in s:
        fact = facts.fact_payments(s["stg_stripe_events"], s["stg_enrol"], s["stg_course"])
        load_fact_incremental(spark, fact, f"{mart}/fact_stripe_events", "stripe_event_id",
                              PAYMENT_CLUSTER, FACT_PAYMENT_DDL, f"{wh}/_staging/fact_stripe_events")

    tables = [("raw_layer", n, f"{raw}/{n}") for n in (*REFERENCE_TABLES, "moodle_events", "stripe_events")]
    tables += [("staging_layer", n, f"{wh}/staging_layer/{n}") for n in STAGED]
    tables += [("mart_layer", n, f"{mart}/{n}") for n in (*DIMENSIONS, "fact_moodle_events", "fact_stripe_events")]
    found = [(layer, n, tables_io.read_if_exists(spark, p)) for layer, n, p in tables]
    counts = [df.agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(layer).alias("layer"), F.lit(n).alias("table"), "rows")
              for layer, n, df in found if df is not None]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# staging, dimension and position queries return; the tests compare with it.
STG_COURSE_SQL = """
SELECT id, category, shortname, fullname, format, visible <> 0 AS visible,
       make_timestamp(startdate * 1000000) AS startdate, make_timestamp(enddate * 1000000) AS enddate,
       make_timestamp(timecreated * 1000000) AS timecreated,
       make_timestamp(timemodified * 1000000) AS timemodified
FROM courses
"""

STG_CATEGORY_SQL = """
SELECT id, name, parent, coursecount, visible <> 0 AS visible,
       make_timestamp(timemodified * 1000000) AS timemodified
FROM course_categories
"""

STG_ENROL_SQL = """
SELECT id, enrol, status, courseid, name, enrolperiod, enrolstartdate, enrolenddate, cost, currency,
       make_timestamp(timecreated * 1000000) AS timecreated,
       make_timestamp(timemodified * 1000000) AS timemodified
FROM enrol_methods
"""

STG_DISCUSSION_SQL = """
SELECT id, course, name, userid, usermodified, make_timestamp(timemodified * 1000000) AS timemodified
FROM forum_discussions
"""

STG_USER_SQL = """
SELECT id, auth, deleted <> 0 AS deleted, username, firstname, lastname, email,
       emailstop <> 0 AS emailstop, phone1, phone2, institution, city, country,
       make_timestamp(firstaccess * 1000000) AS firstaccess,
       make_timestamp(lastlogin * 1000000) AS lastlogin,
       make_timestamp(timecreated * 1000000) AS timecreated,
       make_timestamp(timemodified * 1000000) AS timemodified
FROM lms_users
"""

DIM_COURSE_SQL = """
SELECT id AS course_id, shortname, fullname, format, make_timestamp(startdate * 1000000) AS startdate,
       make_timestamp(enddate * 1000000) AS enddate, visible <> 0 AS visible
FROM courses WHERE format = 'topics'
"""

DIM_CATEGORY_SQL = """
SELECT id AS category_id, name AS category_name, parent, coursecount, visible <> 0 AS visible
FROM course_categories
"""

DIM_DISCUSSION_SQL = """
SELECT id AS discussion_id, course AS course_id, name AS discussion_name, userid AS creator_user_id,
       usermodified AS last_modified_by, make_timestamp(timemodified * 1000000) AS last_modified_at
FROM forum_discussions
"""

DIM_USER_SQL = """
SELECT id AS user_id, username, firstname, lastname, email, phone1, institution, city, country,
       make_timestamp(firstaccess * 1000000) AS firstaccess,
       make_timestamp(lastlogin * 1000000) AS lastlogin,
       make_timestamp(timecreated * 1000000) AS timecreated,
       make_timestamp(timemodified * 1000000) AS timemodified,
       CAST(make_timestamp(lastlogin * 1000000) AS DATE) AS lastlogin_date
FROM lms_users WHERE deleted = 0
"""

DIM_DATE_SQL = """
WITH bounds AS (
  SELECT least(DATE '2025-01-01', min(CAST(timezone('UTC', "timestamp") AS DATE))) AS lo,
         greatest(DATE '2026-01-01', max(CAST(timezone('UTC', "timestamp") AS DATE))) AS hi
  FROM inbound_messages
), days AS (
  SELECT CAST(d AS DATE) AS d
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT d AS date_key, strftime(d, '%Y-%m-%d') AS full_date, strftime(d, '%A') AS day_of_week,
       strftime(d, '%a') AS day_of_week_short, strftime(d, '%Y-%m') AS year_month,
       strftime(d, '%B') AS month, strftime(d, '%Y') AS year, CAST(year(d) AS BIGINT) AS year_number,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS is_weekday_or_weekend
FROM days
"""

NEXT_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset
FROM inbound_messages GROUP BY topic, "partition"
"""

SNAPSHOT_USERS_SQL = """
SELECT * EXCLUDE (password, secret) FROM lms_users
"""
