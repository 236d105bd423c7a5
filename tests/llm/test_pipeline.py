"""The stages of the corpus pipeline on rows with nulls, repeats and clashing columns."""

import pytest

import corpus_pipeline as pipeline
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, items string"


def table(spark, rows):
    return spark.createDataFrame(
        [(i, t, "en", None, len(t or ""), f"own {i}", "mine") for i, t in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (prose(200, seed) for seed in range(4))
    rows = [(1, a), (2, a), (None, a), (3, b), (3, b), (3, c), (None, d), (None, d), (5, None), (4, "")]
    kept = pipeline.one_of_each(spark, table(spark, rows), "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted(
        [(1, a), (3, b), (3, c), (None, d), (4, "")], key=repr)


def test_stages_keep_clean_rows_and_their_columns(spark, tmp_path):
    passage, menu = prose(30, 90), "Home - Products - About us - Contact - Imprint"
    rows = [(i, f"{prose(120, i)}\n{menu}") for i in range(6)]
    rows += [(6, f"{prose(50, 6)} {passage} {prose(50, 7)}"), (7, "12 34"), (8, None), (9, menu)]
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = table(spark, rows)
    for n, (name, stage) in enumerate(pipeline.STAGES[:-1]):
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
    found = {r.doc_id: r for r in docs.collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5, 9}  # the menu stays in the last document that holds it
    for i, r in found.items():
        assert (r.score, r["items"], r.n_chars) == (f"own {i}", "mine", len(r.text))
        assert r.text == (menu if i == 9 else prose(120, i))


def test_missing_languages_are_filled_in(spark):
    texts = {"aa": "krato tiku onokra", "bb": "lüm seifra fralüm"}  # made-up languages
    rows = [(i, " ".join([texts[x]] * 9), None if i < 4 else x) for i, x in enumerate(sorted(texts) * 30)]
    docs = spark.createDataFrame([(*r, None, 1) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.lang for r in pipeline.known_language(spark, docs, "").collect()}
    assert found == {i: "ab"[i % 2] * 2 for i in range(60)}


@pytest.mark.parametrize("stage", [f for _, f in pipeline.STAGES[:-1]])
def test_stages_of_no_documents(spark, tmp_path, stage):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert stage(spark, table(spark, []), str(tmp_path)).count() == 0
