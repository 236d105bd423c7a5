"""Dropout risk: outcomes against plain Python, and quality on the users held out."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusflow.plans import warehouse


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_dropout_risk(spark, data_dir, size):
    start, work = int(warehouse.DROPOUT_AS_OF.timestamp()), tempfile.mkdtemp(prefix="dropout-")
    times = defaultdict(list)
    for r in (warehouse.fact_lms_events(spark, f"{data_dir}/{size}").where("user_id is not null")
              .select("user_id", F.unix_micros("created_at").alias("at")).collect()):
        if r["at"] is not None:
            times[r.user_id].append(r["at"] / 1e6)
    want = {user: (user % 5 == 0, not any(start <= t < start + 7 * 86400 for t in seen))
            for user, seen in times.items() if min(seen) < start}
    found = warehouse.dropout_risk(spark, f"{data_dir}/{size}", work=work).collect()
    assert len(found) == len(want) and {r.user_id: (r.held_out, r.away) for r in found} == want != {}
    assert all(0 <= r.risk <= 1 for r in found)

    held = [r for r in found if r.held_out]
    pairs = [(a, b) for a in held if a.away for b in held if not b.away]

    def ranking(risk):
        return sum((risk(a) > risk(b)) + (risk(a) == risk(b)) / 2 for a, b in pairs) / len(pairs)

    if pairs:
        quality = spark.read.parquet(f"{work}/quality").first()
        assert quality.users == len(held) and abs(quality.ranking - ranking(lambda r: r.risk)) < 1e-6
    if size != "odd":  # as good as the plain count of events, and no bolder than the outcomes
        by_count = ranking(lambda r: -sum(t < start for t in times[r.user_id]))
        assert quality.ranking >= by_count - 0.03
        assert abs(quality.mean_risk - quality.share_away) < 0.1
