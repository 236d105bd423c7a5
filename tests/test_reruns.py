"""Jobs repeated after a stop, and tables stored as folders of files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campusflow.plans import live, streams, warehouse
from campusflow.sources import landing, tables_io, topics
from tests.conftest import T0, ts


@pytest.fixture(scope="module")
def folder_root(spark, data_dir):
    """The small tables, with the feed as a folder of four files."""
    root = tempfile.mkdtemp(prefix="folder-")
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name != "inbound_messages.parquet":
            os.symlink(f"{data_dir}/sf0.001/{name}", f"{root}/{name}")
    env = spark.read.parquet(f"{data_dir}/sf0.001/inbound_messages.parquet")
    env.repartition(4).write.parquet(f"{root}/inbound_messages.parquet")
    return root


@pytest.mark.parametrize("name", ["relay_events_stream", "lms_alert_stream", "payment_alert_stream",
                                  "online_users_stream", "live_activity_metrics", "live_payment_metrics"])
def test_streams_read_folders_like_files(spark, data_dir, folder_root, name):
    one, many = (getattr(streams, name)(spark, root) for root in (f"{data_dir}/sf0.001", folder_root))
    assert many.count() == one.count() > 0
    assert many.exceptAll(one).count() == 0


def test_streamed_presence_equals_batch(spark, folder_root):
    want = {r[0] for r in live.online_users(spark, folder_root).collect()}
    assert {r[0] for r in streams.online_users_stream(spark, folder_root).collect()} == want


def test_landing_again_before_positions_are_saved(spark, data_dir):
    work = tempfile.mkdtemp(prefix="landing-")
    root = f"{data_dir}/sf0.001"
    for _ in range(2):  # the second attempt knows of no saved position
        out, saved = warehouse._land(spark, root, "lms", None, None, work, 1000)
    landed = spark.read.parquet(out)
    assert landed.count() == landed.select("partition", "offset").distinct().count() > 0
    warehouse._land(spark, root, "lms", None, spark.read.parquet(saved), work, 1000)
    assert spark.read.parquet(out).count() == landed.count()


DDL = "k string, v int, day date"


def test_merge_moves_a_key_to_its_new_day(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/table"
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]

    def merge(rows):
        tables_io.merge_into_day_table(spark, spark.createDataFrame(rows, DDL), path, "k", "day", ("v",),
                                       f"{path}-staging", DDL)
        return sorted(map(tuple, spark.read.schema(DDL).parquet(path).collect()), key=str)

    merge([("a", 1, days[0]), ("b", 1, days[1]), ("c", 1, days[1]), ("n", 1, None)])
    assert merge([("a", 2, days[2]), ("b", 2, days[2])]) == [
        ("a", 2, days[2]), ("b", 2, days[2]), ("c", 1, days[1]), ("n", 1, None)]
    assert merge([("n", 3, days[0])]) == [
        ("a", 2, days[2]), ("b", 2, days[2]), ("c", 1, days[1]), ("n", 3, days[0])]
    assert merge([]) == merge([("n", 3, days[0])])


def test_merge_stopped_between_two_days_loses_nothing(spark):
    from campusflow.plans.warehouse import FACT_PAYMENT_DDL, PAYMENT_CLUSTER, load_fact_incremental
    work = tempfile.mkdtemp(prefix="stopped-")
    path, staging = f"{work}/fact", f"{work}/staging"

    def rows(values):
        return spark.createDataFrame([(k, day) for k, day in values], "stripe_event_id string, d int").selectExpr(
            "stripe_event_id", *(f"CAST(NULL AS {x.split()[1]}) AS {x.split()[0]}"
                                 for x in FACT_PAYMENT_DDL.split(", ")[1:-2]),
            "make_timestamp(2026, 3, d, 12, 0, 0) AS created_at", "make_date(2026, 3, d) AS date_key")

    def run(values):
        load_fact_incremental(spark, rows(values), path, "stripe_event_id", PAYMENT_CLUSTER, FACT_PAYMENT_DDL,
                              staging, lookback_seconds=5 * 86400)
        return sorted((r[0], r[1].day) for r in spark.read.schema(FACT_PAYMENT_DDL).parquet(path)
                      .select("stripe_event_id", "date_key").collect())

    assert run([("a", 1), ("b", 2)]) == [("a", 1), ("b", 2)]
    # The next run stops with only its latest day in place, and the old day of "a" already emptied.
    tables_io.stage_merge(spark, rows([("a", 3), ("c", 2), ("d", 4)]), path, "stripe_event_id", "date_key",
                          PAYMENT_CLUSTER, staging, FACT_PAYMENT_DDL)
    record = spark.read.parquet(f"{path}_pending").first().folder
    merged = spark.read.schema(FACT_PAYMENT_DDL).parquet(record)
    tables_io.write_clustered(merged.where("day(date_key) = 4"), path, "date_key", PAYMENT_CLUSTER)
    rows([]).drop("date_key").write.mode("overwrite").parquet(f"{path}/date_key=2026-03-01")
    want = [("a", 3), ("b", 2), ("c", 2), ("d", 4)]
    assert run([]) == want == run([("d", 4)])


def test_fact_days_are_sorted_for_skipping(spark):
    import pyarrow.parquet as pq
    path = tempfile.mkdtemp(prefix="sorted-") + "/table"
    rows = spark.range(4000).selectExpr("CAST(id % 50 AS STRING) AS k", "CAST(id AS INT) AS v",
                                        "make_date(2026, 3, 1 + CAST(id % 2 AS INT)) AS day")
    tables_io.write_clustered(rows.repartition(7), path, "day", ("v",))
    spans = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                values = pq.read_table(f"{folder}/{name}", columns=["v"]).column(0).to_pylist()
                assert values == sorted(values)
                spans.setdefault(folder, []).append((values[0], values[-1]))
    assert len(spans) == 2
    for found in spans.values():  # no two files of a day overlap, so a filter on v opens one of them
        found.sort()
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))


def test_only_committed_landing_runs_are_loaded(spark, data_dir):
    work, root = tempfile.mkdtemp(prefix="loads-"), f"{data_dir}/sf0.001"

    def load():
        warehouse.load_raw_events(spark, "lms", work, work, f"{work}/raw")
        found = tables_io.read_if_exists(spark, f"{work}/raw")
        return found.count() if found is not None else 0

    env = spark.read.parquet(f"{root}/inbound_messages.parquet")
    cut = env.selectExpr("percentile(unix_seconds(timestamp), 0.5) AS t").first().t
    early = {"source": f"{work}/early"}
    env.where(F.unix_seconds("timestamp") < cut).write.parquet(early["source"])
    warehouse._land(spark, root, "lms", None, None, work, 1000, early)
    first = load()
    assert 0 < first == load()

    # The second run writes its files and stops before it saves the positions.
    saved = landing.last_positions(spark, f"{work}/positions-lms")
    commit, landing.commit_run = landing.commit_run, lambda *args: None
    try:
        warehouse._land(spark, root, "lms", None, saved, work, 1000)
    finally:
        landing.commit_run = commit
    assert spark.read.parquet(f"{work}/lms").select("run").distinct().count() == 2
    assert load() == first
    warehouse._land(spark, root, "lms", None, saved, work, 1000)
    everything = warehouse.raw_lms_events(spark, root)
    assert load() == everything.count() == load()
    raw = spark.read.parquet(f"{work}/raw").drop("run")
    assert raw.columns == everything.columns and raw.exceptAll(everything).isEmpty()
    # The archive has every landed row, in one file for each run and hour.
    assert spark.read.parquet(f"{work}/archive/lms").count() == raw.count()
    assert len(spark.read.parquet(f"{work}/archive/lms").inputFiles()) == 2
    warehouse._land(spark, root, "lms", None, landing.last_positions(spark, f"{work}/positions-lms"), work)
    assert load() == raw.count()


def test_load_that_stopped_is_repeated_in_place(spark, data_dir):
    work, root = tempfile.mkdtemp(prefix="loads-"), f"{data_dir}/sf0.001"
    warehouse._land(spark, root, "payment", None, None, work, 1000)
    for attempt in range(2):  # the first one is not noted
        landing.load_committed_runs(spark, f"{work}/payment", f"{work}/positions-payment", f"{work}/raw",
                                    f"{work}/loads-{attempt}", None)
    assert spark.read.parquet(f"{work}/raw").count() == spark.read.parquet(f"{work}/payment").count() > 0


def test_kafka_offsets_cover_new_partitions():
    import json
    saved = {("events", 0): 17, ("events", 2): 5}
    assert json.loads(topics.offsets_json(saved, {"events": 4, "new": 1})) == {
        "events": {"0": 17, "1": -2, "2": 5, "3": -2}, "new": {"0": -2}}
    assert json.loads(topics.offsets_json(saved)) == {"events": {"0": 17, "2": 5}}


def test_missing_table_is_none_and_other_failures_are_raised(spark):
    folder = tempfile.mkdtemp(prefix="broken-")
    assert tables_io.read_if_exists(spark, f"{folder}/none") is None
    with open(f"{folder}/part.parquet", "wb") as file:
        file.write(b"no parquet, made up for the test")
    with pytest.raises(Exception):
        tables_io.read_if_exists(spark, folder)


def test_third_daily_run_changes_nothing_and_lookback_recovers(spark):
    from campusflow.plans.warehouse import FACT_LMS_DDL, LMS_CLUSTER, load_fact_incremental
    work = tempfile.mkdtemp(prefix="fact-")

    def run(times, **options):
        rows = [(f"e{t}", 1, 1, None, None, "x", ts(T0 + t), dt.date(2026, 3, 5)) for t in times]
        load_fact_incremental(spark, spark.createDataFrame(rows, FACT_LMS_DDL), f"{work}/fact", "moodle_event_id",
                              LMS_CLUSTER, FACT_LMS_DDL, f"{work}/staging", key_has_day=True, **options)
        return sorted(r[0] for r in spark.read.parquet(f"{work}/fact").select("moodle_event_id").collect())

    assert run([1, 100]) == ["e1", "e100"]
    assert run([1, 50, 100, 200]) == ["e1", "e100", "e200"]
    assert run([1, 50, 100, 200]) == ["e1", "e100", "e200"]
    assert run([1, 50, 100, 200], lookback_seconds=160) == ["e1", "e100", "e200", "e50"]


def test_daily_build_twice(spark, data_dir):
    work = tempfile.mkdtemp(prefix="build-")
    first = {r["table"]: r["rows"] for r in warehouse.build_warehouse(spark, f"{data_dir}/sf0.001", None, work).collect()}
    again = {r["table"]: r["rows"] for r in warehouse.build_warehouse(spark, f"{data_dir}/sf0.001", None, work).collect()}
    assert first == again
    assert first["moodle_events"] == first["stg_moodle_events"] == first["fact_moodle_events"]
    parsed = warehouse.raw_lms_events(spark, f"{data_dir}/sf0.001").agg(F.count("*")).first()[0]
    assert first["moodle_events"] == parsed


def test_a_large_run_is_loaded_in_even_parts(spark, tmp_path):
    """One scan task may read far more rows than it can sort."""
    landed, positions, raw = (str(tmp_path / n) for n in ("landed", "positions", "raw"))
    spark.range(0, 20000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(
        f"{landed}/run=a/date=2026-03-05/hour=07")
    landing.commit_run(spark.createDataFrame([("t", 0, 20000)], "topic string, partition int, next_offset bigint"),
                       positions, "a", 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a small run stands for a large one
    try:
        landing.load_committed_runs(spark, landed, positions, raw, str(tmp_path / "loads"), None)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    loaded = spark.read.parquet(raw)
    assert loaded.count() == loaded.select("id").distinct().count() == 20000
    assert loaded.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 20000
