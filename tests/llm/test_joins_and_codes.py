"""The n-gram join, importance resampling and vector codes against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.llm import codes, ngram_join, resampling
from tests.llm import brute
from tests.llm.test_operators import DOCS, PASSAGE, docs, none, prose


def changed(text, seed, n):
    draw, w = random.Random(seed), text.split()
    for _ in range(n):
        w[draw.randrange(len(w))] = f"new{draw.randrange(9999)}"
    return " ".join(w)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_lose_no_link(spark, size, percent):
    base = prose(120, 40)
    texts = [changed(base, i, i % 9) for i in range(150)]  # one large group, where not all pairs are similar
    chain = prose(200, 41).split()
    texts += [" ".join(chain[i * 4:i * 4 + 100]) for i in range(20)]  # only neighbours are similar
    texts += [changed(prose(n, n), i, 1) for n in (8, 9, 10, 11, 30, 60) for i in range(4)]
    texts += [f"{PASSAGE} {prose(3, i)}" for i in range(30)] + [base] * 40 + [base.upper() + "\n"]
    rows = DOCS + list(enumerate(texts, 1000))
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x")).repartition(5)
    found = ngram_join.link_similar(table, size=size, percent=percent)
    got = {r.doc_id: (r.n_ngrams, r.component_id) for r in found.collect()}
    assert got == brute.similar(rows, size, percent)


def test_similar_documents_of_rows_with_one_id_or_none(spark, none):
    text = prose(60, 1)
    rows = [(None, text)] * 5 + [(None, text + " more")] * 5 + [(7, text), (7, text), (7, prose(50, 2)), (None, None), (9, "")]
    found = ngram_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    got = [tuple(r) for r in found.collect()]
    assert sorted(x[2] for x in got if x[1] in (56, 57)) == [7] * 12
    assert sorted((x for x in got if x[1] in (0, 46)), key=str) == [(7, 46, 7), (9, 0, 9), (None, 0, None)]
    assert ngram_join.link_similar(none).count() == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_plain_counts(spark, docs, none, longest):
    target = [PASSAGE, None, "", "Cc by"]
    items = spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.resample(docs, items, longest=longest, buckets=500, percent=30, least_words=12)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert got == brute.resampled(DOCS, target, longest, 500, 30, 12, 2024)
    assert max(r[3] or 0 for r in got.values()) > 3
    assert resampling.resample(none, items).count() == 0
    assert resampling.resample(docs, items.limit(0)).count() == len(DOCS)


def test_resampling_prefers_the_target(spark):
    like = lambda i: " ".join(random.Random(i).choices(PASSAGE.split(), k=60))
    rows = [(i, prose(60, i) if i % 10 else like(i)) for i in range(400)]
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string").repartition(6),
                                spark.createDataFrame([(like(-i),) for i in range(1, 300)], "text string"))
    drawn = [r.doc_id for r in found.where("rank IS NOT NULL").orderBy("rank").collect()]
    assert len(drawn) == 40 and all(i % 10 == 0 for i in drawn)


def test_resampling_of_rows_with_one_id_or_none(spark):
    rows = [(1, PASSAGE)] * 6 + [(None, PASSAGE)] * 6
    found = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"),
                                spark.createDataFrame([(PASSAGE,)], "text string"), percent=50)
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == [1, 2, 3, 4, 5, 6]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, vec array<double>, codes string, tag int")


def test_codes_match_plain_quantisation(spark):
    draw = random.Random(2)
    rows = [(i, [round(draw.gauss(0, 1), draw.choice([0, 1, 9])) for _ in range(12)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 600)] + [(i, [0.0] * 12) for i in range(600, 620)]
    odd = [(-1, None), (-2, [1.0, None] + [0.0] * 10), (-3, [float("nan")] * 12), (-4, [float("inf")] * 12)]
    table = vectors(spark, [(*r, "x", 1) for r in rows + odd]).repartition(5)
    found, books = codes.compress(table, parts=4, entries=8, rounds=5, scale=100)
    assert found.columns == ["id", "tag", "codes", "error"]
    want, entries = brute.quantised(rows, 4, 8, 5, 100)
    assert books.tolist() == entries
    assert {r.id: (r["codes"], r.error) for r in found.collect()} == want


def test_codes_of_few_short_and_large_vectors(spark):
    rows = [(1, [0.5]), (1, [0.5]), (None, []), (2, [1e300, -1e300, 3.0]), (3, [1.0, 2.0, 3.0])]
    table = vectors(spark, [(*r, None, None) for r in rows])
    found, books = codes.compress(table, parts=2, entries=16, scale=10)
    assert books.shape == (2, 5, 2) and [r.error for r in found.collect()] == [0] * 5
    assert books[:, 2].ravel().tolist() == [codes.MAX_COMPONENT, -codes.MAX_COMPONENT, 30, 0]
    found, books = codes.compress(table.limit(0))
    assert found.count() == 0 == books.size and found.columns == ["id", "tag", "codes", "error"]


def test_walk_goes_on_between_blocks(monkeypatch):
    draw = np.random.default_rng(1)
    parts = np.unique(draw.integers(-3, 3, (500, 5)), axis=0)
    entries = draw.integers(-3, 3, (7, 5))
    monkeypatch.setattr(codes, "_STEP", 13)
    near, least = codes.nearest_entries(parts, entries)
    apart = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (near == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()
