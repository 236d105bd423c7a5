"""Single delivery of events and net income, against plain Python on the same messages."""

import datetime as dt
import json
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.operators import income
from campusflow.operators.relay import DEAD_LETTER_REASONS, clean_messages
from campusflow.plans import feed, streams, warehouse
from campusflow.streaming.delivery import deliver_batch, delivered
from tests.conftest import COURSE_VIEWED, T0, envelope, lms, payment


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def first_deliveries(spark, root):
    """Places of the messages that pass, told from the raw bodies."""
    dead = {(r.partition, r.offset) for r in feed.relay_events(spark, root)
            .where(F.col("reason").isin(*DEAD_LETTER_REASONS)).collect()}
    rows = spark.read.parquet(f"{root}/inbound_messages.parquet").orderBy("timestamp", "partition", "offset")
    seen, passed = set(), []
    for r in rows.collect():
        place = r.partition, r.offset
        if place not in dead:
            name = json.loads(bytes(r.value)).get("id")
            key = name if isinstance(name, str) and name else bytes(r.value)
            if key in seen:
                continue
            seen.add(key)
        passed.append(place)
    return sorted(passed), rows.count()


def test_every_event_is_delivered_once(spark, root):
    want, messages = first_deliveries(spark, root)
    found = streams.deliver_once(spark, root)
    assert found.columns == ["value", "topic", "partition", "offset", "timestamp"]
    assert sorted((r.partition, r.offset) for r in found.collect()) == want
    assert len(want) < messages


def test_batches_and_repeats_of_a_batch_change_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    want, _ = first_deliveries(spark, root)
    env = spark.read.parquet(f"{root}/inbound_messages.parquet")
    edges = env.agg(F.percentile_approx(F.unix_micros("timestamp"), [0.3, 0.6])).first()[0]
    bounds = [0, *edges, 2 ** 62]
    path = tempfile.mkdtemp(prefix="delivery-")
    for number, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        batch = env.where(F.unix_micros("timestamp").between(lo + 1, hi))
        for _ in range(1 + (number == 1)):  # the second batch stops after its last write and is repeated
            deliver_batch(batch, path, number)
    assert sorted((r.partition, r.offset) for r in delivered(spark, path).collect()) == want


def test_what_counts_as_the_same_event(spark):
    # Made-up messages for this test.
    view = lms(COURSE_VIEWED, 7, T0, courseid=3)
    late = json.dumps(view).encode()
    charge = payment("evt_1", T0, 500)
    rows = [(0, 0, view, T0), (0, 1, charge, T0 + 1), (1, 0, late, T0 - 5), (1, 1, b"{broken", T0 + 2),
            (1, 2, b"{broken", T0 + 3), (0, 2, charge | {"pending_webhooks": 0}, T0 + 4), (0, 3, None, T0 + 5),
            (0, 4, None, T0 + 5), (0, 5, view | {"id": ""}, T0 + 6), (0, 6, view | {"id": 5}, T0 + 6),
            (0, 7, view | {"timecreated": None}, T0 + 7), (0, 8, view | {"timecreated": None}, T0 + 8)]
    path = tempfile.mkdtemp(prefix="delivery-")
    deliver_batch(envelope(spark, rows), path, 0)
    deliver_batch(envelope(spark, [(2, 0, view, T0 + 10 ** 7), (2, 1, b"", T0 + 10 ** 7)]), path, 1)
    assert sorted((r.partition, r.offset) for r in delivered(spark, path).collect()) == [
        (0, 1), (0, 3), (0, 4), (0, 5), (0, 6), (0, 7), (1, 0), (1, 1), (1, 2), (2, 1)]


def plain_income(events, courses):
    """Totals by course, month and currency; ``events`` are (place, cleaned body)."""
    charges = defaultdict(list)
    for place, body in sorted(events, key=lambda x: x[0]):
        kind = body.get("eventname")
        kind = body.get("type") if kind is None else kind
        charge = (body.get("data") or {}).get("object") or {}
        if kind in ("charge.succeeded", "charge.refunded") and charge.get("paid") is True:
            key = (("charge", charge["id"]) if charge.get("id") is not None
                   else ("event", body["id"]) if body.get("id") is not None else place)
            charges[key].append(charge)
    total = defaultdict(lambda: [0, 0, 0])
    for copies in charges.values():
        created, item = copies[0].get("created"), (copies[0].get("metadata") or {}).get("itemid")
        month = (dt.datetime.fromtimestamp(created, dt.timezone.utc).strftime("%Y-%m")
                 if type(created) in (int, float) else None)
        course = courses.get(int(item)) if isinstance(item, str) and item.isdigit() else None
        row = total[course, month, copies[0].get("currency")]
        row[0] += 1
        row[1] += max(x.get("amount_captured") or 0 for x in copies)
        row[2] += max(x.get("amount_refunded") or 0 for x in copies)
    return {k: (n, a, b, a - b) for k, (n, a, b) in total.items()}


def by_key(df):
    rows = df.collect()
    found = {(r.course_id, r.year_month, r.currency): (r.charges, r.captured, r.refunded, r.net) for r in rows}
    assert len(found) == len(rows)
    return found


def test_income_of_the_feed(spark, root):
    events = [((r.partition, r.offset), json.loads(r.body))
              for r in feed.relay_events(spark, root).where("body is not null").collect()]
    courses = {r.id: r.courseid for r in spark.read.parquet(f"{root}/enrol_methods.parquet").collect()}
    want = plain_income(events, courses)
    assert by_key(warehouse.course_income(spark, root)) == want != {}


def test_refunds_join_their_charge(spark):
    # Made-up payments for this test.
    def event(name, charge, captured, refunded, kind="charge.succeeded", **more):
        out = payment(name or "", T0, captured, type_=kind) | {"id": name}
        out["data"]["object"] |= {"id": charge, "created": T0, "amount_captured": captured,
                                  "amount_refunded": refunded} | more
        return out

    bodies = [event("e1", "c1", 500, 0), event("e2", "c1", 500, 200, "charge.refunded", currency="eur"),
              event("e3", None, 70, None), event("e3", None, 70, 70, "charge.refunded"),
              event(None, None, 5, 0), event(None, None, 5, 0),
              event("e4", "c4", 900, 0, paid="true"), event("e5", "c5", 900, 0, "charge.failed"),
              event("e6", "c6", 30, 0, created="1", metadata=None)]
    env = envelope(spark, [(0, i, x, T0) for i, x in enumerate(bodies)])
    enrol = spark.createDataFrame([(1, 11)], "id bigint, courseid bigint")
    assert by_key(income.course_income(income.paid_charges(clean_messages(env)), enrol)) == {
        (11, "2026-03", "usd"): (4, 580, 270, 310), (None, None, "usd"): (1, 30, 0, 30)}
