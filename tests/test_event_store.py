"""The store of parsed events and its minute counts against direct counts."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from campusflow.operators import enrich, metrics, minutes, parse, relay
from campusflow.plans import live
from campusflow.sources import event_store
from campusflow.sources.event_store import add_messages, open_store
from campusflow.sources.topics import stream_topic
from campusflow.streaming import event_stream
from tests.conftest import COURSE_VIEWED, DISCUSSION_VIEWED, LOGIN, T0, envelope, lms, payment

COURSES = "id long, format string, fullname string"


@pytest.fixture(scope="module")
def feed(spark):
    """Views made up for the test: some in the same second, some sent again, some late."""
    draw, rows = random.Random(4), []
    for n in range(900):
        t = T0 + n * 7 - draw.choice([0, 0, 0, 0, 30, 3000])
        name = draw.choice([COURSE_VIEWED] * 4 + [DISCUSSION_VIEWED, LOGIN])
        rows.append(lms(name, draw.choice([2, 2, 3, 4, None]), draw.choice([t, t - t % 60, t - t % 5]),
                        courseid=draw.choice([0, 5, 6, 7, 8]), objectid=draw.choice([1, 2, 0])))
        if n % 9 == 0:
            rows += [rows[-1], payment(f"e{n}", t, 100 + n)]
    rows += [lms(COURSE_VIEWED, 3, None, courseid=5), b"[]"]
    return envelope(spark, [(n % 3, n // 3, r, T0 + n) for n, r in enumerate(rows)]).persist()


def text(df):
    return sorted(map(str, df.collect()))


def test_runs_add_up_to_one_parse(spark, feed):
    work = tempfile.mkdtemp(prefix="store-")
    courses = spark.createDataFrame([(5, "topics", "A"), (6, "topics", "B"), (7, "weeks", "C"), (8, "topics", "")], COURSES)
    discussions = spark.createDataFrame([(1, "one"), (2, "")], "id long, name string")
    names = enrich.lookup_courses(courses)
    for upto in (100, 200, 1000):
        seen = feed.where(F.col("offset") < upto)
        store = add_messages(seen, work)
        events = parse.parse_lms_stream(relay.clean_messages(seen)).persist()
        assert text(store.lms_events()) == text(events)
        assert text(store.payment_events()) == text(parse.parse_payment_stream(relay.clean_messages(seen)))
        kinds = enrich.classify_lms_events(enrich.add_titles(events, courses, discussions))
        last = events.agg(F.unix_micros(F.max("timecreated"))).first()[0]
        for as_of, horizon in ((last, 86400), (last, 1500), (last - 100_500_000, 600), (last, 20), ((T0 + 600) * 10 ** 6, 300)):
            counts = minutes.window_counts(store.minutes(), store.lms_events(as_of - horizon * 10 ** 6, as_of), as_of, horizon)
            at = F.timestamp_micros(F.lit(as_of))
            assert text(minutes.views_by_id(counts, COURSE_VIEWED, names)) == text(metrics.course_views(kinds, at, horizon))
            assert text(minutes.total_views(counts, COURSE_VIEWED, names)) == text(metrics.total_course_views(kinds, at, horizon))
            assert text(minutes.total_events(counts)) == text(metrics.total_lms_events(events, at, horizon))
            assert text(minutes.views_by_id(counts, DISCUSSION_VIEWED, enrich.lookup_discussions(discussions))) == \
                text(metrics.discussion_views(kinds, at, horizon))
    assert add_messages(feed, work).run == store.run == 2  # nothing new


def test_run_without_positions_is_not_seen(spark, feed):
    work = tempfile.mkdtemp(prefix="store-")
    first = add_messages(feed.where("offset < 50"), work)
    before = text(first.minutes())
    # A second run that stopped before saving its positions, made up by copying the first.
    for part in ("events", "minutes"):
        spark.read.parquet(f"{work}/{part}/run=0").write.parquet(f"{work}/{part}/run=1")
    assert open_store(spark, work).run == 0 and text(open_store(spark, work).minutes()) == before
    whole = add_messages(feed, work)
    assert whole.run == 1 and whole.lms_events().count() == parse.parse_lms_stream(relay.clean_messages(feed)).count()


def test_empty_feed(spark, feed):
    store = add_messages(feed.limit(0), tempfile.mkdtemp(prefix="store-"))
    assert store.run == -1 and store.minutes().count() == store.lms_events().count() == store.payment_events().count() == 0


def test_session_store_follows_the_feed(spark, feed, data_dir):
    root = tempfile.mkdtemp(prefix="feed-")
    path = f"{root}/inbound_messages.parquet"
    count = lambda: live.lms_events(spark, root).count()
    feed.where("offset < 50").write.parquet(path)
    few, store = count(), live.event_store(spark, root)
    feed.where("offset >= 50").write.mode("append").parquet(path)
    every = count()
    assert 0 < few < every and live.event_store(spark, root).path == store.path
    feed.where("offset < 20").write.mode("overwrite").parquet(path)
    assert 0 < count() < few and live.event_store(spark, root).path != store.path


def test_trailing_counts_open_few_days(spark, data_dir, capsys):
    live.course_views(spark, f"{data_dir}/sf0.01").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "(day" in plan and "GreaterThanOrEqual(minute" in plan


def test_streamed_batches_are_not_cached(spark, tmp_path, monkeypatch):
    """A cached batch is read back unpacked, a whole input split by each task."""
    envelope(spark, [(0, 0, lms(COURSE_VIEWED, 1, T0, courseid=5), T0)]).write.parquet(str(tmp_path / "feed"))
    cached = []

    def add(batch, path, batch_id):
        cached.append(batch.storageLevel.useMemory or batch.storageLevel.useDisk)
        event_store.add_batch(batch, path, batch_id)

    monkeypatch.setattr(event_stream, "add_batch", add)
    event_stream.run_event_store(stream_topic(spark, str(tmp_path / "feed")), str(tmp_path / "store"),
                                 str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
    assert cached == [False]
    assert open_store(spark, str(tmp_path / "store")).lms_events().count() == 1


def test_messages_are_parsed_in_even_tasks(spark, feed, tmp_path, monkeypatch):
    """With a file more than cores, one core would parse two and the others wait."""
    cores, parsed = spark.sparkContext.defaultParallelism, []
    feed.repartition(cores + 1).write.parquet(str(tmp_path / "inbound_messages.parquet"))
    write = event_store._write_run

    def write_run(env, *rest):
        parsed.append(env.rdd.getNumPartitions())
        write(env, *rest)

    monkeypatch.setattr(event_store, "_write_run", write_run)
    live.event_store(spark, str(tmp_path))
    assert parsed == [4 * cores]
