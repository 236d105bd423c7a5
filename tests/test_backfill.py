"""The warehouse built from the whole history, against daily loads counted in plain Python."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.operators.relay import clean_messages
from campusflow.plans import backfill, warehouse
from campusflow.sources import tables_io
from campusflow.sources.tables import read_inbound
from tests.conftest import T0, envelope, lms, payment

DAY = 86400


def plain_report(spark, root, lookback=0):
    """Each day's counts, and the payment ids and number of activity events held in the end."""
    cleaned = clean_messages(read_inbound(spark, root)).withColumn("arrived", F.unix_seconds("timestamp"))
    report = defaultdict(lambda: dict.fromkeys(backfill.REPORT_COUNTS, 0))
    arrived = {}
    for kind, name, time in (("lms", "lms_landed", "timecreated"), ("payment", "payments_landed", "created"),
                             ("error", "errors_landed", None)):
        rows = warehouse.routed_rows(cleaned, kind, ("arrived",))
        fields = ["arrived"] if time is None else ["arrived", F.unix_seconds(time)]
        if kind == "payment":
            fields += ["id", "data.object.paid"]
        arrived[kind] = defaultdict(list)
        for at, *rest in rows.select(*fields).collect():
            day = dt.date(1970, 1, 1) + dt.timedelta(at // DAY)
            arrived[kind][day].append(rest)
            report[day][name] += 1
    mark, events, newest, held = None, 0, None, set()
    for day in sorted(report):
        came = arrived["lms"][day]
        taken = [t for t, in came if mark is None or t is not None and t > mark - lookback]
        mark = max((t for t in [mark, *taken] if t is not None), default=None)
        events += len(taken)
        paid = [(t, key) for t, key, ok in arrived["payment"][day] if ok]
        merged = [(t, key) for t, key in paid if newest is None or t is not None and t > newest - lookback]
        newest = max((t for t in [newest, *(t for t, _ in merged)] if t is not None), default=None)
        fresh = {key for _, key in merged if key is not None} - held
        held |= fresh
        report[day].update(activity_added=len(taken), activity_missed=len(came) - len(taken), payments_added=len(fresh),
                           payments_missed=len({key for _, key in paid if key is not None} - held))
    return {(day, *found.values()) for day, found in report.items()}, events, held


def stored(spark, work):
    mart = f"{work}/mart_layer"
    events = tables_io.read_if_exists(spark, f"{mart}/fact_moodle_events")
    payments = tables_io.read_if_exists(spark, f"{mart}/fact_stripe_events")
    return events.count(), {r[0] for r in payments.select("stripe_event_id").collect()} - {None}


def test_backfill_that_stopped_equals_daily_loads(spark, data_dir, monkeypatch):
    root, work = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="backfill-")

    def stop(*args):
        raise RuntimeError("made up for the test")

    for module, name in ((warehouse, "load_raw_events"), (backfill, "payment_loads")):
        with monkeypatch.context() as patch:
            patch.setattr(module, name, stop)
            with pytest.raises(RuntimeError):
                backfill.backfill_warehouse(spark, root, work)
    found = backfill.backfill_warehouse(spark, root, work)
    report, events, payments = plain_report(spark, root)
    assert {tuple(r) for r in found.collect()} == report
    assert stored(spark, work) == (events, payments)
    assert {tuple(r) for r in backfill.backfill_warehouse(spark, root, work).collect()} == report
    # A daily load goes on from there and finds nothing new.
    warehouse.build_warehouse(spark, root, None, work)
    assert stored(spark, work) == (events, payments)


def test_backfill_of_late_events(spark, data_dir):
    """Made-up messages: late ones, re-sent ones, one without a time and unpaid or unnamed charges."""
    root, work = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="backfill-")
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name != "inbound_messages.parquet":
            os.symlink(f"{data_dir}/sf0.001/{name}", f"{root}/{name}")
    view = lambda t: lms("\\core\\event\\course_viewed", 7, t, 3)
    bodies = [
        (0, view(None)), (0, view(T0 + 50)), (0, payment("a", T0 + 10, 5)), (0, payment("b", T0 + 9 * DAY, 5, paid=False)),
        (2, view(None)), (2, view(T0 + 50)), (2, view(T0 + 2 * DAY)), (2, payment("a", T0 + 10, 5)),
        (2, payment("c", T0 + 5, 5)), (2, payment("d", T0 + 2 * DAY, 5)), (2, b"no object"),
        (3, view(T0 + 2 * DAY - 100)), (3, payment("c", T0 + 5, 5)), (3, payment("e", T0 + 2 * DAY - 100, 5)),
        (3, payment("f", T0 + 2 * DAY - 50, 5) | {"id": None})]
    envelope(spark, [(i % 2, i, value, T0 + day * DAY + 1000 + i) for i, (day, value) in enumerate(bodies)]) \
        .write.parquet(f"{root}/inbound_messages.parquet")
    for lookback in (0, 3600):
        found = backfill.backfill_warehouse(spark, root, f"{work}/{lookback}", lookback)
        report, events, payments = plain_report(spark, root, lookback)
        assert {tuple(r) for r in found.collect()} == report
        assert stored(spark, f"{work}/{lookback}") == (events, payments)
        assert ("e" in payments) == (lookback > 0)
