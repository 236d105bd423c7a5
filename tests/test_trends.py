"""Queries over the sample tables against plain Python on the same events."""

import datetime as dt
import json
import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.operators import alerts, learning, minutes, models
from campusflow.plans import feed, live, streams, warehouse
from campusflow.sources.event_store import add_batch, open_store
from tests.conftest import COURSE_VIEWED, LOGIN, T0, envelope, lms, payment, ts

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def seconds(df, time_col="timecreated"):
    """Rows with the time as whole seconds, which don't depend on this machine's zone."""
    return df.withColumn(time_col, F.unix_seconds(time_col)).collect()


def views(spark, root, kind):
    return [r for r in seconds(live.classified_events(spark, root)) if r.kind == kind]


def test_last_login(spark, root):
    want = {}
    for r in seconds(live.lms_events(spark, root)):
        if r.eventname == LOGIN and r.userid is not None and r.timecreated is not None:
            want[r.userid] = max(want.get(r.userid, 0), r.timecreated)
    assert {r.user_id: r.last_login for r in seconds(live.last_login(spark, root), "last_login")} == want != {}


@pytest.mark.parametrize("kind, query, key, ref", [
    ("course_view", "course_view_timeline", "course_id", "courseid"),
    ("discussion_view", "discussion_view_timeline", "discussion_id", "objectid")])
def test_view_timelines(spark, root, kind, query, key, ref):
    seen = views(spark, root, kind)
    times = sorted(r.timecreated for r in seen if r.timecreated is not None)
    start, end = times[len(times) // 4], times[len(times) // 2]
    for bounds in ((None, None), (start, end)):
        want = {(r[ref], r.timecreated) for r in seen if r.timecreated is not None
                and (bounds[0] is None or start <= r.timecreated <= end)}
        limits = [None if x is None else dt.datetime.fromtimestamp(x, UTC) for x in bounds]
        found = seconds(getattr(live, query)(spark, root, *limits), "viewed_at")
        assert len(found) == len(want) > 0 and {(r[key], r.viewed_at) for r in found} == want


def test_hourly_trend_in_local_hours(spark, root):
    want = Counter()
    for r in views(spark, root, "course_view"):
        local = None if r.timecreated is None else dt.datetime.fromtimestamp(
            r.timecreated, dt.timezone(dt.timedelta(hours=7))).strftime("%Y-%m-%d-%H")
        want[r.courseid, local] += 1
    assert {(r.course_id, r.hour): r["views"] for r in live.hourly_course_trend(spark, root).collect()} == want


def test_purchases_and_their_board(spark, root):
    items = {r.id: r.courseid for r in spark.read.parquet(f"{root}/enrol_methods.parquet").collect()}
    names = {r.id: r.fullname for r in spark.read.parquet(f"{root}/courses.parquet").collect() if r.format == "topics"}
    paid = seconds(live.payment_events(spark, root), "created")
    enriched = {(r.partition, r.offset): (r.course_id, r.course_name) for r in live.enrich_payments(spark, root).collect()}
    latest, bought = max(r.created for r in paid if r.created is not None), defaultdict(set)
    for r in paid:
        text = r.itemid or ""
        course = items.get(int(text)) if text.lstrip("+-").isdecimal() else None
        assert enriched[r.partition, r.offset] == (course, names.get(course))
        if course and names.get(course) and r.userid and r.created is not None and r.created > latest - 86400:
            bought[course].add((r.userid, r.created))
    want = {k: len(v) for k, v in bought.items()}
    assert {r.course_id: r.purchases for r in live.course_purchases(spark, root).collect()} == want != {}
    board = [(r.course_id, r.purchases) for r in live.top_courses_by_purchases(spark, root).orderBy("rank").collect()]
    assert board == sorted(want.items(), key=lambda x: (-x[1], x[0]))


def test_staged_payments_take_the_right_values(spark, root):
    routed = {(r.partition, r.offset) for r in live.payment_events(spark, root).collect()}
    bodies = {(r.partition, r.offset): json.loads(r.value) for r in spark.read.parquet(
        f"{root}/inbound_messages.parquet").collect() if b'"charge.succeeded"' in (r.value or b"") and (r.partition, r.offset) in routed}
    paths = {"amount": "amount", "amount_captured": "amount_captured", "amount_refunded": "amount_refunded",
             "billing_country": "billing_details.address.country", "currency": "currency", "paid": "paid",
             "customer_id": "customer", "receipt_url": "receipt_url"}
    paths |= {f"billing_{x}": f"billing_details.{x}" for x in ("email", "name", "phone")}
    paths |= {f"metadata_{x}": f"metadata.{x}" for x in (
        "itemid", "userid", "username", "firstname", "lastname", "component", "paymentarea")}
    paths |= {f"card_{x}": f"payment_method_details.card.{x}" for x in ("brand", "last4", "country", "funding")}

    def at(value, path):
        for part in path.split("."):
            value = value.get(part) if isinstance(value, dict) else None
        return value

    staged = warehouse.stg_payment_events(spark, root)
    assert set(staged.columns) == {"id", "created", *paths} and len(staged.columns) == 24
    want = Counter((b["id"], b["created"], *(at(b["data"]["object"], p) for p in paths.values())) for b in bodies.values())
    found = Counter((r.id, r.created, *(r[x] for x in paths)) for r in seconds(staged, "created"))
    assert found == want and len(want) > 3


def test_conformed_columns(spark):
    rows = spark.createDataFrame([("7", 2, "x", 1.9), ("abc", 0, None, None)], "id string, visible int, extra string, category double")
    found = models.conform_raw_table(rows, "id bigint, category bigint, visible boolean, theme string, password string", ("password",))
    assert found.dtypes == [("id", "bigint"), ("category", "bigint"), ("visible", "boolean"), ("theme", "string")]
    assert [tuple(r) for r in found.collect()] == [(7, 1, True, None), (None, None, False, None)]
    assert "password" not in models.conform_raw_table(rows, schemas.RAW_USER, ("password", "secret")).columns


def test_alert_message_text(spark):
    windows = spark.createDataFrame([(ts(T0 + 60), ts(T0 + 360), 12), (ts(T0), ts(T0 + 300), 2)],
                                    "window_start timestamp, window_end timestamp, events bigint")
    text = alerts.alert_message_text(alerts.alert_lines(windows, "lms")).first().message
    assert text == ("[Sliding Moodle Alert]\n"
                    "• 2 events from 2026-03-05 07:00:00+07:00 to 2026-03-05 07:05:00+07:00\n"
                    "• 12 events from 2026-03-05 07:01:00+07:00 to 2026-03-05 07:06:00+07:00")


def test_active_users_of_trailing_days(spark, root):
    fact = warehouse.fact_lms_events(spark, root).select("user_id", "date_key").distinct().collect()
    active = defaultdict(set)
    for r in fact:
        if r.user_id is not None and r.date_key is not None:
            active[r.date_key].add(r.user_id)
    last = lambda day, n: len(set().union(*(u for d, u in active.items() if 0 <= (day - d).days < n)))
    found = {r.date_key: tuple(r)[1:] for r in warehouse.active_user_trend(spark, root).collect()}
    assert found == {d: (last(d, 1), last(d, 7), last(d, 30), last(d, 1) / last(d, 30)) for d in active}


def test_active_days_are_added_to_older_ones(spark):
    path, day = tempfile.mkdtemp(prefix="active-"), dt.date(2026, 3, 1)
    rows = [(u, day + dt.timedelta(d)) for d, users in {0: [1, 2, 40000], 3: [2], 33: [2, -5]}.items() for u in users]
    for part in (rows[:3], rows[3:], rows[3:4] + [(None, day)]):
        learning.add_active_days(spark.createDataFrame(part, "user_id bigint, date_key date"), path)
    found = learning.active_user_trend(spark.read.schema("bucket bigint, users binary, date_key date").parquet(path))
    assert [tuple(r)[1:4] for r in found.orderBy("date_key").collect()] == [(3, 3, 3), (1, 3, 3), (2, 2, 2)]


def test_arrival_delays(spark, root):
    arrived = {(r.partition, r.offset): r.t for r in spark.read.parquet(f"{root}/inbound_messages.parquet").select(
        "partition", "offset", F.unix_micros("timestamp").alias("t")).collect()}
    delays = defaultdict(list)
    day = lambda s: dt.datetime.fromtimestamp(s, UTC).date()
    for name, rows, col in (("lms", live.lms_events(spark, root), "timecreated"), ("payment", live.payment_events(spark, root), "created")):
        for r in seconds(rows, col):
            if r[col] is not None:
                t = arrived[r.partition, r.offset]
                delays[name, day(r[col])].append(((t - r[col] * 10 ** 6) // 10 ** 6, day(t // 10 ** 6) > day(r[col])))
    want = {}
    for key, found in delays.items():
        d = sorted(x for x, _ in found)
        want[key] = (len(d), d[math.ceil(len(d) / 2) - 1], d[math.ceil(len(d) * 99 / 100) - 1], d[-1],
                     sum(x > 120 for x in d), sum(x for _, x in found))
    assert {(r.feed, r.day): tuple(r)[2:] for r in feed.arrival_delays(spark, root).collect()} == want


def runs_of(rows, ttl):
    """Runs of (course, user, microseconds) views, by going through them in order."""
    out = {}
    for course in {r[0] for r in rows}:
        seen = sorted((t, -1 if u is None else u) for c, u, t in rows if c == course)
        start = last = None
        for t, user in seen:
            if last is None or t - last > ttl * 10 ** 6:
                start = t
            out.setdefault((course, start), [t, set()])
            out[course, start][0] = last = t
            out[course, start][1].add((user, t // 10 ** 6))
    return {k: (last, len(users)) for k, (last, users) in out.items()}


def test_streamed_view_runs(spark, root):
    found = streams.course_view_runs(spark, root)
    rows = live.classified_events(spark, root).where("kind = 'course_view' AND timecreated IS NOT NULL").select(
        "courseid", "userid", F.unix_micros("timecreated")).collect()
    got = {(r.course_id, r.s): (r.e, r["views"]) for r in found.select(
        "course_id", F.unix_micros("started_at").alias("s"), F.unix_micros("last_view_at").alias("e"), "views").collect()}
    assert got == runs_of([tuple(r) for r in rows], 86400) != {}
    current = {r.course_id: r["views"] for r in live.course_views_idle_expiry(spark, root).collect()}
    last = {c: v for (c, s), (_, v) in sorted(got.items())}
    assert current == {c: last[c] for c in current}


def test_late_views_join_runs_whatever_the_batches(spark):
    times = {0: [0, 100, 1000, 5000], 1: [400, 400, 5300], 2: [700, 5301.5], 4: [10000]}
    work, rows = tempfile.mkdtemp(prefix="runs-"), []
    courses = spark.createDataFrame([(5, "A")], "course_id bigint, course_name string")
    for batch, found in times.items():
        new = [(5, 1 if t % 200 else None, t) for t in found]
        events = [(0, 100 - batch * 10 + i, lms(COURSE_VIEWED, u, T0 + t, courseid=5), T0) for i, (_, u, t) in enumerate(new)]
        env = envelope(spark, events + [(0, 200 + batch, payment("x", T0, 1), T0)])
        for _ in range(2):  # a replayed batch changes nothing
            add_batch(env, work, batch)
        rows += [(c, u, int((T0 + t) * 10 ** 6)) for c, u, t in new]
        got = minutes.view_runs(open_store(spark, work).minutes(), COURSE_VIEWED, courses, 300).select(
            "course_id", F.unix_micros("started_at").alias("s"), F.unix_micros("last_view_at").alias("e"), "views").collect()
        assert {(r[0], r.s): (r.e, r["views"]) for r in got} == runs_of(rows, 300)
    assert len(got) == 3  # a gap of exactly 300 seconds continues a run
