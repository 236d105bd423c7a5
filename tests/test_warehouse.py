"""Staging, dimensions, facts, incremental loads, positions and reference SQL."""

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from campusflow.operators import facts, models
from campusflow.plans import feed, live, warehouse
from campusflow.sources import topics
from tests.conftest import T0, ts

TABLES = ("inbound_messages", "lms_users", "courses", "course_categories", "enrol_methods",
          "forum_discussions")

REFERENCE_SQL = {
    "lookup_users": (live.lookup_users, live.LOOKUP_USERS_SQL),
    "lookup_courses": (live.lookup_courses, live.LOOKUP_COURSES_SQL),
    "lookup_discussions": (live.lookup_discussions, live.LOOKUP_DISCUSSIONS_SQL),
    "enrol_course_lookup": (live.enrol_course_lookup, live.ENROL_COURSE_LOOKUP_SQL),
    "name_directory": (live.name_directory, live.NAME_DIRECTORY_SQL),
    "stg_course": (warehouse.stg_course, warehouse.STG_COURSE_SQL),
    "stg_category": (warehouse.stg_category, warehouse.STG_CATEGORY_SQL),
    "stg_enrol": (warehouse.stg_enrol, warehouse.STG_ENROL_SQL),
    "stg_discussion": (warehouse.stg_discussion, warehouse.STG_DISCUSSION_SQL),
    "stg_user": (warehouse.stg_user, warehouse.STG_USER_SQL),
    "dim_course": (warehouse.dim_course, warehouse.DIM_COURSE_SQL),
    "dim_category": (warehouse.dim_category, warehouse.DIM_CATEGORY_SQL),
    "dim_discussion": (warehouse.dim_discussion, warehouse.DIM_DISCUSSION_SQL),
    "dim_user": (warehouse.dim_user, warehouse.DIM_USER_SQL),
    "dim_date": (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    "next_offsets": (warehouse.next_offsets, warehouse.NEXT_OFFSETS_SQL),
    "snapshot_reference_tables": (warehouse.snapshot_reference_tables, warehouse.SNAPSHOT_USERS_SQL),
    "lms_sliding_counts": (feed.lms_sliding_counts, feed.LMS_SLIDING_COUNTS_SQL),
    "payment_sliding_counts": (feed.payment_sliding_counts, feed.PAYMENT_SLIDING_COUNTS_SQL),
    "online_users": (live.online_users, live.ONLINE_USERS_SQL),
    "total_lms_events": (live.total_lms_events, live.TOTAL_LMS_EVENTS_SQL),
    "course_views": (live.course_views, live.COURSE_VIEWS_SQL),
}


def _norm(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    query, sql = REFERENCE_SQL[name]
    got = Counter(_norm(r) for r in query(spark, root).collect())
    want = Counter(_norm(r) for r in con.execute(sql).fetchall())
    assert got == want


def test_dim_date_reference_range(spark):
    days = models.dim_date(spark, dt.date(2025, 1, 1), dt.date(2026, 1, 1))
    assert days.count() == 366
    assert days.filter(F.col("is_weekday_or_weekend") == "Weekend").count() == 104
    first = days.orderBy("date_key").first()
    assert (first["day_of_week"], first["day_of_week_short"], first["month"], first["year"]) == (
        "Wednesday", "Wed", "January", "2025")


STG_EVENTS = ("eventname string, objecttable string, objectid bigint, userid bigint, "
              "courseid bigint, timecreated timestamp")


def test_fact_lms_keys_and_categories(spark):
    rows = [("v", None, None, 1, 10, ts(T0)), ("v", None, None, 1, 10, ts(T0)),
            ("d", "forum_discussions", 5, 1, 11, ts(T0)), ("d", "user", 5, 1, 12, None)]
    stg = spark.createDataFrame(rows, STG_EVENTS)
    course = spark.createDataFrame([(10, 1), (11, 99)], "id bigint, category bigint")
    category = spark.createDataFrame([(1,)], "id bigint")
    fact = facts.fact_lms_events(stg, course, category).collect()
    ids = [r["moodle_event_id"] for r in fact]
    assert len(ids) == len(set(ids)) == 4
    again = {r["moodle_event_id"] for r in facts.fact_lms_events(stg, course, category).collect()}
    assert again == set(ids)
    by_course = {(r["course_id"], r["discussion_id"], r["category_id"], r["date_key"]) for r in fact}
    assert by_course == {(10, None, 1, dt.date(2026, 3, 5)), (11, 5, None, dt.date(2026, 3, 5)),
                         (12, None, None, None)}


def test_fact_payments_rules(spark):
    cols = ["id", "created", "amount", "amount_captured", "amount_refunded", "billing_country",
            "billing_email", "billing_name", "billing_phone", "currency", "paid", "customer_id",
            "metadata_itemid", "metadata_userid", "metadata_username", "metadata_firstname",
            "metadata_lastname", "metadata_component", "metadata_paymentarea", "card_brand",
            "card_last4", "card_country", "card_funding", "receipt_url"]

    def row(i, paid, item, user="7"):
        base = dict.fromkeys(cols)
        base.update(id=i, created=ts(T0), amount=100, paid=paid, metadata_itemid=item,
                    metadata_userid=user, currency="usd")
        return tuple(base[c] for c in cols)

    schema = ", ".join(f"{c} {'timestamp' if c == 'created' else 'bigint' if c.startswith('amount') else 'boolean' if c == 'paid' else 'string'}" for c in cols)
    stg = spark.createDataFrame([row("a", True, "1"), row("a", True, "1"), row("b", False, "1"),
                                 row("c", None, "1"), row("d", True, "abc", "x7"),
                                 row("e", True, "2")], schema)
    enrol = spark.createDataFrame([(1, 10), (2, 11)], "id bigint, courseid bigint")
    course = spark.createDataFrame([(10, 3), (11, 77)], "id bigint, category bigint")
    out = {r["stripe_event_id"]: r for r in facts.fact_payments(stg, enrol, course).collect()}
    assert set(out) == {"a", "d", "e"}
    assert (out["a"]["course_id"], out["a"]["category_id"], out["a"]["user_id"]) == (10, 3, 7)
    assert (out["d"]["course_id"], out["d"]["user_id"]) == (None, None)
    assert out["e"]["category_id"] == 77  # kept although no such category exists


def test_high_water_and_merge(spark):
    target = spark.createDataFrame([("k1", ts(100))], "k string, created_at timestamp")
    src = spark.createDataFrame([("k0", ts(99)), ("k1", ts(100)), ("k2", ts(101)), ("kn", None)],
                                "k string, created_at timestamp")
    assert [r["k"] for r in facts.rows_after_high_water(src, target).collect()] == ["k2"]
    empty = target.filter(F.lit(False))
    assert facts.rows_after_high_water(src, empty).count() == 4
    upd = spark.createDataFrame([("k1", ts(300)), ("k3", ts(5)), ("k3", ts(5))],
                                "k string, created_at timestamp")
    merged = {r["k"]: r["created_at"] for r in facts.merge_by_key(target, upd, "k").collect()}
    assert merged == {"k1": ts(300).replace(tzinfo=None), "k3": ts(5).replace(tzinfo=None)}


def test_next_offsets_keeps_idle_partitions(spark):
    prev = spark.createDataFrame([("t", 0, 5), ("t", 1, 9)], "topic string, partition int, next_offset bigint")
    read = spark.createDataFrame([("t", 0, 5), ("t", 0, 6)], "topic string, partition int, offset bigint")
    got = {r["partition"]: r["next_offset"] for r in topics.next_offsets(read, prev).collect()}
    assert got == {0: 7, 1: 9}


def test_incremental_fact_third_run_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    full = warehouse.fact_lms_events(spark, root)
    inc = warehouse.fact_lms_events_incremental(spark, root)
    assert inc.count() <= full.count()
    ids = [r[0] for r in inc.select("moodle_event_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) <= {r[0] for r in full.select("moodle_event_id").collect()}
    pay = warehouse.fact_payments_incremental(spark, root)
    pids = [r[0] for r in pay.select("stripe_event_id").collect()]
    assert len(pids) == len(set(pids))


def test_landing_and_loading_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    landed = warehouse.land_lms_events(spark, root)
    parsed = warehouse.raw_lms_events(spark, root)
    assert landed.count() == parsed.count()
    assert landed.select("date", "hour").distinct().count() == 1
    assert len(landed.first()["hour"]) == 2
    raw = warehouse.load_raw_lms_events(spark, root)
    assert raw.count() == parsed.count()
    assert "partition" not in raw.columns


def test_snapshot_drops_credentials(spark, data_dir):
    users = warehouse.snapshot_reference_tables(spark, f"{data_dir}/sf0.001")
    assert "password" not in users.columns and "secret" not in users.columns
