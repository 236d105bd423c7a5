"""Live metrics, boards, presence, sessions and timelines on small hand-built inputs,
plus brute-force checks on the sample tables."""


import pandas as pd
from pyspark.sql import functions as F

from campusflow.operators import enrich, metrics, presence, ranking, timelines
from campusflow.plans import live
from tests.conftest import COURSE_VIEWED, LOGIN, LOGOUT, T0, ts

H = 3600

CLASSIFIED = ("partition int, offset bigint, eventname string, userid bigint, courseid bigint, "
              "objectid bigint, timecreated timestamp, kind string")


def classified(spark, rows):
    return spark.createDataFrame(rows, CLASSIFIED)


def test_views_are_distinct_user_seconds(spark):
    # One user views courses 2 and 3 in one second, each sent twice; a null user counts.
    rows = [(0, i, COURSE_VIEWED, 9, c, None, ts(T0), "course_view")
            for i, c in enumerate([2, 2, 3, 3])]
    rows += [(0, 10, COURSE_VIEWED, None, 2, None, ts(T0 + 1), "course_view"),
             (0, 11, COURSE_VIEWED, 9, 2, None, None, "course_view")]
    df = classified(spark, rows)
    per = {r["course_id"]: r["views"] for r in metrics.course_views(df, ts(T0 + 1)).collect()}
    assert per == {2: 2, 3: 1}
    assert metrics.total_course_views(df, ts(T0 + 1)).first()["views"] == 2
    empty = df.filter(F.lit(False))
    assert metrics.total_course_views(empty, ts(T0)).first()["views"] == 0


def test_trailing_window_bounds(spark):
    rows = [(0, i, COURSE_VIEWED, i, 4, None, ts(T0 + s), "course_view")
            for i, s in enumerate([0, 1, 86400, 86401])]
    df = classified(spark, rows)
    got = metrics.course_views(df, ts(T0 + 86400)).first()["views"]
    assert got == 2  # (as_of - 24h, as_of]: times 1 and 86400


def test_revenue_counts_each_id_once(spark):
    schema = ("partition int, offset bigint, id string, created timestamp, amount double, "
              "currency string")
    rows = [(0, 1, "a", ts(T0), 12.5, "usd"), (0, 2, "a", ts(T0), 12.5, "usd"),
            (0, 3, "b", ts(T0), 5.0, "eur"), (0, 4, "c", ts(T0), None, "usd"),
            (0, 0, "d", ts(T0), 1.0, None), (0, 5, "d", ts(T0), 99.0, None)]
    df = spark.createDataFrame(rows, schema)
    assert metrics.revenue_total(df, ts(T0)).first()["revenue"] == 18.5
    by = {r["currency"]: r["revenue"] for r in metrics.revenue_by_currency(df, ts(T0)).collect()}
    assert by == {"usd": 12.5, "eur": 5.0, None: 1.0}
    assert metrics.revenue_total(df, ts(T0 - 86400)).first()["revenue"] == 0.0


def test_board_ties_by_id_and_equal_names(spark):
    counts = spark.createDataFrame([(4, 3), (2, 3), (7, 5), (9, 1)], "course_id bigint, views bigint")
    names = spark.createDataFrame([(4, "Same"), (2, "Same"), (7, "Other")],
                                  "course_id bigint, course_name string")
    board = metrics.top_courses_by_views(counts, names).orderBy("rank").collect()
    assert [(r["rank"], r["course_id"]) for r in board] == [(1, 7), (2, 2), (3, 4)]
    assert board[1]["label"] == "Same (3 views)"
    top1 = metrics.top_courses_by_views(counts, names, k=1).collect()
    assert [(r["rank"], r["course_id"]) for r in top1] == [(1, 7)]


def test_global_rank_matches_sort(spark):
    pdf = pd.DataFrame({"id": range(5000), "n": [(i * 7919) % 37 for i in range(5000)]})
    df = spark.createDataFrame(pdf).repartition(7)
    got = ranking.rank_by_count(df, "n", "id").toPandas().sort_values("rank")
    want = pdf.sort_values(["n", "id"], ascending=[False, True])
    assert list(got["id"]) == list(want["id"])
    assert list(got["rank"]) == list(range(1, 5001))


def test_online_users_and_namesakes(spark):
    rows = [(0, 0, LOGIN, 1, 0, 1, ts(T0), "login"), (0, 1, LOGIN, 2, 0, 2, ts(T0 + 1), "login"),
            (0, 2, LOGOUT, 2, 0, 2, ts(T0 + 2), "logout"),
            # Same second: position decides.
            (0, 3, LOGOUT, 3, 0, 3, ts(T0 + 5), "logout"), (1, 0, LOGIN, 3, 0, 3, ts(T0 + 5), "login"),
            (0, 4, LOGIN, 99, 0, 99, ts(T0 + 9), "login")]
    events = classified(spark, rows)
    online = sorted(r[0] for r in presence.online_users(events).collect())
    assert online == [1, 3, 99]
    assert sorted(r[0] for r in presence.online_users(events, ts(T0 + 1)).collect()) == [1, 2]
    users = spark.createDataFrame([(1, "Ann", "Le"), (2, "Ann", "Le"), (3, None, "X")],
                                  "id bigint, firstname string, lastname string")
    names = [r[0] for r in presence.online_user_names(presence.online_users(events), users).collect()]
    assert names == ["Ann Le"]


def test_sessions_pairing(spark):
    seq = [(0, LOGIN), (50, LOGIN), (170, LOGOUT), (200, LOGOUT), (300, LOGIN)]
    rows = [(0, i, e, 5, 0, 5, ts(T0 + s), None) for i, (s, e) in enumerate(seq)]
    sessions = presence.user_sessions(classified(spark, rows))
    assert [(r["user_id"], r["seconds"]) for r in sessions.collect()] == [(5, 120)]
    assert presence.user_active_seconds(sessions).first()["active_seconds"] == 120
    assert presence.user_session_count(sessions).first()["sessions"] == 1


def test_sessions_across_buckets_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows, o = [], 0
    for user in (1, 2, 3):
        for _ in range(300):
            o += 1
            rows.append((rnd.randint(0, 2), o, rnd.choice([LOGIN, LOGOUT]), user, 0, user,
                         ts(T0 + rnd.randint(0, 40 * H)), None))
    df = classified(spark, rows)
    got = sorted((r["user_id"], r["login_at"], r["logout_at"])
                 for r in presence.user_sessions(df, bucket_seconds=H).collect())
    want = []
    for user in (1, 2, 3):
        seq = sorted((r for r in rows if r[3] == user), key=lambda r: (r[6], r[0], r[1]))
        for a, b in zip(seq, seq[1:]):
            if a[2] == LOGIN and b[2] == LOGOUT:
                want.append((user, a[6].replace(tzinfo=None), b[6].replace(tzinfo=None)))
    assert got == sorted(want)


def test_idle_expiry_runs(spark):
    rows = [(0, i, COURSE_VIEWED, 1, 6, None, ts(T0 + h * H), "course_view")
            for i, h in enumerate([0, 20, 40])]
    df = classified(spark, rows)
    at41 = timelines.course_views_idle_expiry(df, ts(T0 + 41 * H)).collect()
    assert [(r["course_id"], r["views"]) for r in at41] == [(6, 3)]
    assert metrics.course_views(df, ts(T0 + 41 * H)).first()["views"] == 2
    assert timelines.course_views_idle_expiry(df, ts(T0 + 65 * H)).count() == 0
    gap = classified(spark, [(0, 0, COURSE_VIEWED, 1, 6, None, ts(T0), "course_view"),
                             (0, 1, COURSE_VIEWED, 2, 6, None, ts(T0 + 25 * H), "course_view")])
    assert timelines.course_views_idle_expiry(gap, ts(T0 + 25 * H)).first()["views"] == 1


def test_sliding_counts_sum_to_five_per_event(spark):
    rows = [(0, i, LOGIN, 1, 0, 1, ts(T0 + 37 * i), "login") for i in range(100)]
    rows.append((0, 999, LOGIN, 1, 0, 1, None, "login"))
    counts = timelines.sliding_event_counts(classified(spark, rows), "timecreated")
    assert counts.agg(F.sum("events")).first()[0] == 500
    alerts = timelines.threshold_alerts(counts).collect()
    assert all(r["events"] > 1 for r in alerts)


def test_classification_rules(spark):
    events = spark.createDataFrame(
        [(0, 0, COURSE_VIEWED, 1, 0, None, ts(T0)), (0, 1, COURSE_VIEWED, 1, 5, None, ts(T0)),
         (0, 2, COURSE_VIEWED, 1, 6, None, ts(T0)), (0, 3, COURSE_VIEWED, 1, 1, None, ts(T0)),
         (0, 4, "\\mod_forum\\event\\discussion_viewed", 1, 6, 8, ts(T0)),
         (0, 5, "\\mod_forum\\event\\discussion_viewed", 1, 6, 9, ts(T0))],
        "partition int, offset bigint, eventname string, userid bigint, courseid bigint, "
        "objectid bigint, timecreated timestamp")
    users = spark.createDataFrame([(1, "A", "B")], "id bigint, firstname string, lastname string")
    courses = spark.createDataFrame([(5, "C5", "topics"), (6, "", "topics"), (1, "Site", "site")],
                                    "id bigint, fullname string, format string")
    disc = spark.createDataFrame([(8, "  "), (9, "")], "id bigint, name string")
    kinds = {r["offset"]: r["kind"] for r in enrich.classify_lms_events(
        enrich.enrich_lms_events(events, users, courses, disc)).collect()}
    assert kinds == {0: "other", 1: "course_view", 2: "other", 3: "other", 4: "discussion_view",
                     5: "other"}


def test_course_views_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = live.classified_events(spark, root).toPandas()
    as_of = df["timecreated"].max()
    win = df[(df["timecreated"] > as_of - pd.Timedelta(hours=24)) & (df["timecreated"] <= as_of)
             & (df["kind"] == "course_view")]
    win = win.assign(u=win["userid"].fillna(-1), s=win["timecreated"].astype("int64"))
    want = win.drop_duplicates(["courseid", "u", "s"]).groupby("courseid").size().to_dict()
    got = {r["course_id"]: r["views"] for r in live.course_views(spark, root).collect()}
    assert got == want
    total = live.total_course_views(spark, root).first()["views"]
    assert total == len(win.drop_duplicates(["u", "s"])) <= sum(got.values())


def test_presence_and_sessions_match_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    ev = live.lms_events(spark, root).toPandas()
    ev = ev[ev["eventname"].isin([LOGIN, LOGOUT]) & ev["userid"].notna() & ev["timecreated"].notna()]
    ev = ev.sort_values(["userid", "timecreated", "partition", "offset"])
    last = ev.groupby("userid").tail(1)
    want_online = set(last[last["eventname"] == LOGIN]["userid"].astype(int))
    got_online = {r[0] for r in live.online_users(spark, root).collect()}
    assert got_online == want_online
    nxt = ev.groupby("userid").shift(-1)
    pairs = ev[(ev["eventname"] == LOGIN) & (nxt["eventname"] == LOGOUT)]
    secs = (nxt.loc[pairs.index, "timecreated"] - pairs["timecreated"]).dt.total_seconds()
    want = pd.Series(secs.values, index=pairs["userid"].astype(int).values).groupby(level=0).sum()
    got = {r[0]: r[1] for r in live.user_active_seconds(spark, root).collect()}
    assert got == {k: int(v) for k, v in want.items()}
