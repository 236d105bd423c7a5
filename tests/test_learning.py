"""Learning and buying reports against plain Python over both stars."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from campusflow.operators import learning, relay
from campusflow.plans import feed, warehouse
from campusflow.streaming.relay_stream import replay_published


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stars(spark, data_dir, request):
    root = f"{data_dir}/{request.param}"
    return root, warehouse.fact_lms_events(spark, root).collect(), warehouse.fact_payments(spark, root).collect()


def test_weekly_retention(spark, stars):
    root, lms, _ = stars
    weeks = defaultdict(set)
    for r in lms:
        if r.user_id is not None and r.date_key:
            weeks[r.user_id].add(r.date_key - timedelta(r.date_key.weekday()))
    want = defaultdict(int)
    for found in weeks.values():
        for week in found:
            want[min(found), (week - min(found)).days // 7] += 1
    got = warehouse.weekly_retention(spark, root).collect()
    assert {(r.cohort_week, r.weeks_later): (r.users, r.cohort_users, r.share) for r in got} == {
        k: (n, want[k[0], 0], n / want[k[0], 0]) for k, n in want.items()}


def test_purchase_journey(spark, stars):
    root, lms, pay = stars
    looks = defaultdict(list)
    for r in lms:
        if r.created_at and (r.eventname == relay.COURSE_VIEWED or r.discussion_id is not None):
            looks[r.user_id, r.course_id].append(r)
    want = {}
    for p in pay:
        own = [r for r in looks[p.user_id, p.course_id] if p.created_at and r.created_at <= p.created_at
               ] if p.user_id is not None and p.course_id is not None else []
        times = [r.created_at for r in own]
        want[p.stripe_event_id] = (
            len({r.created_at for r in own if r.eventname == relay.COURSE_VIEWED}),
            len({(r.discussion_id, r.created_at) for r in own if r.discussion_id is not None}),
            min(times, default=None), max(times, default=None),
            int((p.created_at - min(times)).total_seconds()) if own else None)
    got = warehouse.purchase_journey(spark, root).collect()
    assert len(got) == len(pay)
    assert {r.stripe_event_id: tuple(r)[4:] for r in got} == want


@pytest.mark.parametrize("block", [2, 256])
def test_related_courses(spark, stars, monkeypatch, block):
    monkeypatch.setattr(learning, "PAIR_BLOCK", block)
    root, lms, _ = stars
    known = {r.course_id for r in warehouse.dim_course(spark, root).collect()}
    viewers = defaultdict(set)
    for r in lms:
        if r.eventname == relay.COURSE_VIEWED and r.user_id is not None and r.course_id in known:
            viewers[r.course_id].add(r.user_id)
    want = set()
    for a, own in viewers.items():
        near = sorted((-len(own & v) / len(own | v), -len(own & v), b)
                      for b, v in viewers.items() if a != b and own & v)
        want |= {(a, i, b, -n, -s) for i, (s, n, b) in enumerate(near[:10], 1)}
    assert {tuple(r) for r in warehouse.related_courses(spark, root).collect()} == want


def test_category_rollup(spark, stars):
    root, lms, pay = stars
    rows = warehouse.dim_category(spark, root).collect()
    parent = {r.category_id: r.parent for r in rows}
    branch = defaultdict(set)
    for c in parent:
        top = c
        while top in parent and top != 0 and c not in branch[top]:
            branch[top].add(c)
            top = parent[top]
    courses = [r.category for r in warehouse.stg_course(spark, root).collect()]
    want = {}
    for r in rows:
        own = branch[r.category_id]
        events, paid = ([x for x in t if x.category_id in own] for t in (lms, pay))
        want[r.category_id] = (r.category_name, len(own) - 1, sum(c in own for c in courses), len(events),
                               len({x.user_id for x in events} - {None}), len(paid),
                               len({x.user_id for x in paid} - {None}))
    assert {r[0]: tuple(r)[1:] for r in warehouse.category_rollup(spark, root).collect()} == want


def test_branches_of_a_loop_and_a_long_chain(spark, tmp_path):
    rows = [(1, 2), (2, 3), (3, 1), (4, 1), (10, 0)] + [(i, i - 1) for i in range(11, 20)] + [(30, 99)]
    found = defaultdict(set)
    table = spark.createDataFrame(rows, "category_id bigint, parent bigint")
    for r in learning.category_branches(table, f"{tmp_path}/rounds").collect():
        found[r.top].add(r.category_id)
    assert found[1] == found[2] == found[3] == {1, 2, 3, 4}
    assert found[10] == set(range(10, 20)) and found[15] == set(range(15, 20)) and found[30] == {30}


def test_replay_equals_one_relay_with_the_wider_table(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    key = lambda r: (r.partition, r.offset)
    first = feed.relay_events(spark, root)
    again = {key(r): r for r in feed.replay_dead_letters(spark, root).collect()}
    routes = relay.DEFAULT_ROUTES | relay.FAILED_CHARGE_ROUTES
    wide = {key(r): r for r in relay.relay_events(feed.read_inbound(spark, root), routes).collect()}
    errors = {key(r): r.reason for r in first.where("route = 'error'").collect()}
    assert {k: r.old_reason for k, r in again.items()} == errors
    for k, r in again.items():
        assert (r.route, r.reason, r.body, r.original) == tuple(wide[k])[2:]
    assert any(r.route == relay.PAYMENT_ROUTE for r in again.values())
    assert all(r.route == relay.ERROR_ROUTE for r in feed.replay_dead_letters(spark, root, {}).collect())

    published, out = f"{tmp_path}/errors", f"{tmp_path}/out"
    first.where("route = 'error'").write.parquet(published)
    for _ in range(2):  # the second replay adds nothing
        replay_published(spark, published, out, routes)
        sent = spark.read.parquet(out).groupBy("partition", "offset").agg(F.count("*").alias("n")).collect()
        assert {key(r): r.n for r in sent} == {k: 1 for k, r in again.items() if r.route != relay.ERROR_ROUTE}


def test_purchase_without_an_id_keeps_its_looks(spark):
    paid = spark.sql("select string(null) stripe_event_id, 7L user_id, 3L course_id, timestamp_seconds(500) created_at"
                     " union all select 'evt_1', 7L, 4L, timestamp_seconds(500)")
    looks = spark.sql("select 7L user_id, 3L course_id, 9L discussion_id, 'viewed' eventname,"
                      " timestamp_seconds(440) created_at")
    found = {r.stripe_event_id: (r.discussion_views, r.seconds_to_buy)
             for r in learning.purchase_journey(paid, looks).collect()}
    assert found == {None: (1, 60), "evt_1": (0, None)}
