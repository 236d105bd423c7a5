"""Landing in files of a few rows."""

import pytest
from pyspark.sql import functions as F

from campusflow.operators import relay
from campusflow.plans import warehouse
from campusflow.sources import landing, tables
from tests.conftest import COURSE_VIEWED, T0, body, envelope, lms, payment


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """One file of messages made up for the test."""
    folder = str(tmp_path_factory.mktemp("feed"))
    rows = [(0, n, payment(f"e{n}", T0 + n, 100) if n % 3 == 0 else lms(COURSE_VIEWED, n % 7, T0 + n, 5), T0 + n)
            for n in range(900)]
    envelope(spark, rows).coalesce(1).write.parquet(f"{folder}/inbound_messages.parquet")
    return folder


def test_one_large_file_is_landed_by_many_tasks(spark, root, tmp_path):
    for _ in range(2):  # a second attempt at the same run replaces the first
        out, _ = warehouse._land(spark, root, "lms", None, None, str(tmp_path))
    landed = landing.read_landed(spark, out, warehouse.LANDED_LMS_DDL).drop("date", "hour")
    parsed = warehouse.routed_rows(relay.clean_messages(tables.read_inbound(spark, root)), "lms")
    assert landed.exceptAll(parsed).isEmpty() and parsed.exceptAll(landed).isEmpty()
    sizes = landed.groupBy(F.input_file_name().alias("file")).count().collect()
    assert max(r["count"] for r in sizes) == landing.LANDING_ROWS_PER_FILE
    tasks = {r["file"].rsplit("/", 1)[1].split("-")[1] for r in sizes}
    assert len(tasks) >= spark.sparkContext.defaultParallelism


def test_a_repeated_task_replaces_its_files(spark, tmp_path):
    data = F.struct(F.timestamp_seconds("id").alias("at"), F.array("id").alias("ids"))
    rows = spark.range(0, 95, 1, 3).select("id", data.alias("data"))
    for _ in range(2):
        landing.write_small_files(rows, str(tmp_path / "landed"), 10)
    found = spark.read.parquet(str(tmp_path / "landed"))
    assert found.dtypes == rows.dtypes
    assert sorted(found.collect()) == sorted(rows.collect())
    assert len(found.inputFiles()) == 12


def test_small_files_are_opened_only_for_the_archive(spark, root, tmp_path):
    work, read_from = str(tmp_path), []
    warehouse._land(spark, root, "payment", None, None, work)

    def transform(rows):
        read_from.extend(rows.inputFiles())
        return rows

    landing.load_committed_runs(spark, f"{work}/payment", f"{work}/positions-payment", f"{work}/raw",
                                f"{work}/loads", None, f"{work}/archive", transform)
    assert len(read_from) == 1 and "/archive/" in read_from[0]
    assert spark.read.parquet(f"{work}/raw").count() == spark.read.parquet(f"{work}/payment").count() > 0


def test_only_messages_that_can_land_are_parsed(spark, tmp_path, monkeypatch):
    """Event names may be written with escaped characters; all messages are made up for the test."""
    paid, viewed = body(payment("e1", T0, 100)), body(lms(COURSE_VIEWED, 1, T0, 5))
    bodies = [paid, paid.replace(b"charge.", b"\\u0063harge."), viewed, viewed.replace(b"course_", b"\\u0063ourse_"),
              viewed.replace(b"course_viewed", b"course_deleted"), b"not JSON", None]
    envelope(spark, [(0, n, value, T0 + n) for n, value in enumerate(bodies)]).write.parquet(
        f"{tmp_path}/inbound_messages.parquet")
    parsed, clean = {}, relay.clean_messages

    def clean_messages(env):
        parsed[kind] = {r["offset"] for r in env.collect()}
        return clean(env)

    monkeypatch.setattr(relay, "clean_messages", clean_messages)
    landed = {}
    for kind in ("payment", "lms", "error"):
        out, _ = warehouse._land(spark, str(tmp_path), kind, None, None, f"{tmp_path}/{kind}")
        landed[kind] = {r["offset"] for r in spark.read.parquet(out).collect()}
    assert landed == {"payment": {0, 1}, "lms": {2, 3}, "error": {4, 5, 6}}
    assert parsed == {"payment": {0, 1, 3}, "lms": {1, 2, 3}, "error": set(range(7))}
