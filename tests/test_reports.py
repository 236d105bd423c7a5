"""Reports over the stars, against counts in plain Python on the small tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.operators import relay, reports
from campusflow.plans import warehouse
from tests.conftest import T0, envelope, payment


@pytest.fixture(scope="module")
def stars(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lms, pay = warehouse.fact_lms_events(spark, root), warehouse.fact_payments(spark, root)
    return root, [r.asDict() for r in lms.collect()], [r.asDict() for r in pay.collect()]


def _people(rows, *keys):
    found = defaultdict(set)
    for r in rows:
        found[tuple(r[k] for k in keys)] |= {r["user_id"]} - {None}
    return found


def test_course_funnel(spark, stars):
    root, lms, pay = stars
    usable = lambda rows: [r for r in rows if r["course_id"] and r["date_key"] and r["user_id"] is not None]
    steps = [_people(x, "course_id", "date_key") for x in (
        [r for r in usable(lms) if r["eventname"] == relay.COURSE_VIEWED],
        [r for r in usable(lms) if r["discussion_id"] is not None], usable(pay))]
    want = {(*key, *(len(s.get(key, ())) for s in steps)) for key in set().union(*steps)}
    assert {tuple(r) for r in warehouse.course_funnel(spark, root).collect()} == want


def test_star_report_by_any_columns(spark, stars):
    root, lms, pay = stars
    country = {r.user_id: r.country for r in warehouse.dim_user(spark, root).collect()}
    want, users, money = Counter(), defaultdict(set), Counter()
    for star, rows in (("activity", lms), ("payment", pay)):
        for r in rows:
            key = star, country.get(r["user_id"]), r.get("currency")
            want[key] += 1
            users[key] |= {r["user_id"]} - {None}
            money[key] += r.get("amount") or 0
    got = warehouse.star_report(spark, root, by=("country",)).collect()
    assert {(r.star, r.country, r.currency): (r.events, r.users, r.amount) for r in got} == {
        k: (n, len(users[k]), money[k]) for k, n in want.items()}
    with pytest.raises(ValueError):
        warehouse.star_report(spark, root, by=("shoe_size",))


def test_references(spark, stars):
    root, lms, _ = stars
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in warehouse.check_warehouse(spark, root).collect()}
    assert len(got) == 13
    known = {r.user_id for r in warehouse.dim_user(spark, root).collect()}
    lost = [r["user_id"] for r in lms if r["user_id"] and r["user_id"] not in known]
    assert got["fact_lms_events", "user_id"] == (
        len(lms), sum(not r["user_id"] for r in lms), len(lost), len(set(lost)))


def test_daily_reports(spark, stars):
    root, lms, pay = stars
    days = _people([r for r in lms if r["date_key"]], "date_key")
    got = {(r.date_key,): r.users for r in warehouse.daily_active_users(spark, root).collect()}
    assert got == {k: len(v) for k, v in days.items()}
    spend = Counter()
    for r in pay:
        spend[r["user_id"], r["currency"]] += r["amount"] or 0
    assert {(r.user_id, r.currency): r.amount for r in warehouse.user_spend(spark, root).collect()} == spend
    assert warehouse.payment_star_report(spark, root).agg(F.sum("payments")).first()[0] == len(pay)
    assert warehouse.activity_star_report(spark, root).agg(F.sum("events")).first()[0] == len(lms)


def test_payment_failures_count_an_id_once(spark):
    rows = [payment("a", T0, 500, type_="charge.failed"), payment("a", T0, 900, type_="charge.failed"),
            *[payment("", T0, 1, type_="charge.failed") | {"id": None}] * 2,
            payment("b", T0, 700, type_="charge.refunded"), payment("c", T0, 1), payment("d", "x", 2, type_="Charge.failed")]
    env = envelope(spark, [(0, i, r, T0) for i, r in enumerate(rows)])
    found = reports.payment_failures(relay.clean_messages(env)).collect()
    assert [tuple(r)[2:] for r in found] == [("usd", 3, 1, 502, 0)]


def test_late_events_are_recovered_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = warehouse.recover_late_events(spark, root).collect()
    after = {(r.fact, r.date_key): r.rows_after for r in rows if r.date_key and r.rows_after}
    lms = warehouse.fact_lms_events(spark, root).where("date_key is not null").groupBy("date_key").count()
    assert {k[1]: n for k, n in after.items() if k[0] == "activity"} == dict(map(tuple, lms.collect()))
    assert all(r.rows_before + r.recovered <= r.rows_after for r in rows if r.fact == "activity")
