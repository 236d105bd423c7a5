"""The corpus operators against plain versions, on small tables made up here."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campusflow.llm import (common, components, decontaminate, fixity, language, licenses, line_dedup,
                            packing, scoring, search, sharding, simhash)
from tests.llm import brute

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefgihjklmnopé", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


FOOTER = "Contact us for more information about this site"
PASSAGE = prose(30, 77)
ODD_TEXTS = [None, "", "   \n\t ", "\n", "7", "ß", "one", "\x1c a b ", "A" * 5000, prose(20000, 8)]
TEXTS = ODD_TEXTS + [
    *(f"{prose(20, i)}\n {FOOTER.upper() if i % 2 else FOOTER}\t\n{prose(9, i + 50)}" for i in range(7)),
    prose(80, 1), prose(80, 1), prose(80, 1) + " x", prose(40, 2) + ". " + PASSAGE + "! " + prose(10, 3),
    PASSAGE.upper(), "Cc By, all rights\nreserved; cc by CC BY", "GNU General  Public-License",
    "Licensed under the Apache License, Version 2.0.\n" + prose(5, 4),
    "It is licensed under the old Apache License version 2.0"]
DOCS = list(enumerate(TEXTS, 100))


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names clash with results."""
    return spark.createDataFrame(
        [(i, t, "en" if i % 2 else None, i) for i, t in DOCS],
        "doc_id long, text string, lang string, n_words long").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_words_match_pattern(spark, docs):
    found = docs.select("doc_id", common.words(F.col("text"))).collect()
    assert {r[0]: r[1] for r in found} == {i: brute.words(t) for i, t in DOCS}


def test_repeated_lines_stay_once(docs, none):
    found = line_dedup.drop_repeated_lines(docs, min_chars=40, min_docs=5)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found.collect()}
    assert got == brute.kept_lines(DOCS)
    assert sum(x[1] for x in got.values()) == 6
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_lines_of_rows_with_one_id_or_none(spark):
    line = "x" * 40
    same = spark.createDataFrame([(1, line)] * 9 + [(None, line)] * 9, "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(same).agg(F.sum("n_dropped")).first()[0] == 0


def test_benchmark_windows_match_brute_force(spark, docs, none):
    items = [(1, PASSAGE), (2, "one"), (10, PASSAGE[10:]), (3, None), (4, "!"), (5, prose(12, 1)), (5, "ß")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == brute.leaks(DOCS, items)
    assert all(r.n_items == len(r["items"]) and r.contaminated == (r.n_hit > 0) for r in found.collect())
    assert decontaminate.find_contamination(none, benchmark).count() == 0
    clean = decontaminate.find_contamination(docs, benchmark.limit(0))
    assert clean.columns == found.columns and clean.where("contaminated").count() == 0


def test_benchmark_on_rows_with_one_id_or_none(spark):
    rows = [(1, PASSAGE), (1, prose(30, 9)), (None, PASSAGE), (None, None)]
    found = decontaminate.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"))
    assert sorted(r.n_hit for r in found.collect()) == [0, 0, 30, 30]


def test_license_phrases_and_notices(docs, none):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(found) == len(DOCS)
    for i, text in DOCS:
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == \
            brute.phrase_places(text, licenses.PHRASES)
        assert set(r.base_labels) <= set(r["labels"]) and 0 <= r.score <= 1
        near = {label for label, notices in licenses.TEMPLATES.items() for notice in notices.split("\n")
                for line in (text or "").split("\n")
                if len(set(brute.words(notice)) & set(brute.words(line))) >= 0.8 * len(set(brute.words(notice)))}
        assert set(r["labels"]) == near | set(r.base_labels)
    assert sum("apache-2.0" in r["labels"] for r in found.values()) == 2
    assert licenses.scan_licenses(none).count() == 0


def test_license_notices_wrapped_over_lines(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions\n# are met:")
    far = mit.replace("\n", "\n" + prose(30, 6) + "\n")
    texts = [mit, bsd, prose(500, 1) + "\n" + mit + "\n" + prose(500, 2) + bsd, far,
             "\n".join(licenses.TEMPLATES["gpl"].split())]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: (r["labels"], r.score) for r in found.collect()}
    assert got == {0: (["mit"], 1.0), 1: (["bsd"], 1.0), 2: (["bsd", "mit"], 1.0), 3: ([], 0.0),
                   4: (["gpl"], 1.0)}


def test_license_notices_of_similar_licenses(spark):
    texts = ["Licensed under CC BY 4.0", "Licensed under CC\nBY-NC 4.0",
             "This work is licensed under a Creative Commons Attribution 4.0 International License",
             "Licensed under the Mozilla License, Version 2.0",
             *(f"This work is licensed under a Creative Commons\nAttribution-{terms} 4.0 International License."
               for terms in ("NonCommercial-ShareAlike", "NonCommercial-NoDerivatives", "NoDerivatives",
                             "ShareAlike", "NonCommercial")),
             "Licensed under CC BY-NC-ND 4.0", "Licensed under CC BY-SA 4.0.\n" + prose(30, 1)
             + "\nLicensed under CC BY-NC 4.0"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r["labels"] for r in found.collect()} == {
        0: ["cc-by"], 1: ["cc-by", "cc-by-nc"], 2: [], 3: [], 4: ["cc-by-nc-sa"], 5: ["cc-by-nc-nd"],
        6: ["cc-by-nd"], 7: ["cc-by-sa"], 8: ["cc-by-nc"], 9: ["cc-by", "cc-by-nc-nd"],
        10: ["cc-by", "cc-by-nc", "cc-by-sa"]}


def test_simhash_groups_match_all_pairs(spark, docs, none):
    prints = {i: brute.fingerprint(t) for i, t in DOCS}
    groups = brute.components(prints)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fp % 2 ** 64, r.component_id) for r in found} == \
        {i: (prints[i], groups[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_near_fingerprints_lose_no_link(spark, distance):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for _ in range(4):  # chains and clouds of fingerprints a few bits apart
        prints |= {x ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for x in prints}
    prints = sorted(prints)[:300]
    signed = [(x - 2 ** 64 if x >> 63 else x,) for x in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long"), distance)
    got = {r.node % 2 ** 64: r.component % 2 ** 64 for r in components.connected_components(links).collect()}
    want = brute.components({x: x for x in prints}, distance)
    same = lambda of: {frozenset(x for x in prints if of.get(x, x) == root) for root in map(lambda x: of.get(x, x), prints)}
    assert same(got) == same(want)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 1), (200, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_languages_held_out(spark):
    stems = {"aa": ["kra", "tik", "ono"], "bb": ["lüm", "sei", "fra"], "cc": ["tik", "sei", "paq"]}
    rows = [(i, " ".join("".join(random.Random(i * 99 + k).choices(stems[x], k=2)) for k in range(12)), x)
            for i, x in enumerate(sorted(stems) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 > 0"))
    odd = spark.createDataFrame([(-1, None, "aa"), (-2, "12 !", "aa"), (-3, "", None), (-4, "日本", None)], docs.schema)
    found = {r.doc_id: r for r in language.identify(docs.where("doc_id % 4 = 0").union(odd), model).collect()}
    assert [found[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3 and found[-4].lang_pred in stems
    held_out = [r for i, r in found.items() if i >= 0]
    assert np.mean([r.lang_pred == r.lang for r in held_out]) > 0.95
    assert language.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_code_lengths_are_those_of_a_distribution():
    text = b"abracadabra alakazam " * 5
    padded = np.frombuffer(b"\n\n\n" + text, np.uint8)
    grams, n = np.unique(language._grams(padded, 3, len(padded)), return_counts=True)
    model = language.PpmModel({"x": (grams.astype(np.int64), n)}, min_context=2)
    for context in ("abr", "zzz", "a a", ""):
        ends = pa.array([context + chr(b) for b in range(128)])
        bits = model.code_lengths(ends)[:, 0] - model.code_lengths(pa.array([context]))[0, 0]
        folded = [b for b in range(128) if not 65 <= b <= 90]
        unseen = bits[1]  # stands for the bytes outside ASCII and upper case, never seen here
        assert np.exp2(-bits[folded]).sum() + (128 + 26) * np.exp2(-unseen) == pytest.approx(1, abs=1e-4)


def test_long_texts_are_coded_whole(monkeypatch):
    counts = {"x": (np.array([0x61626364, 0x62636465]), np.array([5, 7]))}
    texts = pa.array(["abcde" * 50, "", None, "e", "dcba" * 30])
    whole = language.PpmModel(counts).code_lengths(texts)
    monkeypatch.setattr(language, "_STEP", 7)
    assert np.allclose(language.PpmModel(counts).code_lengths(texts), whole)


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    found = packing.pack(docs, path, capacity=256).toPandas()
    for i, text in DOCS:
        pieces = found[found.doc_id == i].sort_values("start")
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [x for part in pieces.ids for x in part] == ids
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all() and set(pieces.doc_tokens) == {len(ids)}
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in found.itertuples())
    for _, rows in found.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows.offset == rows.length.cumsum() - rows.length).all()
        assert rows.length.sum().bit_count() == 1 and rows.length.sum() <= 256  # no padding
    assert packing.pack(none, path).count() == 0


@pytest.mark.parametrize("text", ["İstanbul ΣΑΣ éa", "it's we'll O'Neil 's", "<|endoftext|> <|ENDOFTEXT|>a.",
                                  "word., word.. .a a.b,", "\x1c\x85 x\ty\r\nz", "ÀÉß æØ 12.5 漢字 🙂"])
def test_tokens_equal_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours = packing.WordTokenizer(path)(pa.array([text, None, text + " " + text]))
    plain = [ours[k].tolist() for k in range(3)]
    encode = lambda x: packing.WordTokenizer(path).tokenizer.encode(x, add_special_tokens=False).ids
    assert plain == [encode(text), [], encode(text + " " + text)]


def test_balance_evens_out_cost():
    lengths = [random.Random(i).randint(1, 3000) for i in range(400)]
    pieces = packing.balance(lengths, 4096)
    assert sum(p[2] for p in pieces) == sum(lengths)
    assert len(pieces) <= len(lengths) + len({p[3] for p in pieces})  # a cut fills a sequence
    cost = np.bincount([p[3] for p in pieces], [p[2] + p[2] ** 2 / 4096 for p in pieces])
    room = np.bincount([p[3] for p in pieces], [p[2] for p in pieces])
    assert np.std(cost[room == 4096]) < 0.2 * np.mean(cost[room == 4096])


def test_search_matches_brute_force(spark):
    draw = random.Random(1)
    rows = [(i, [draw.randint(-9, 9) for _ in range(6)]) for i in range(500)]
    rows += [(i, [3, 3, 3, 3, 3, 3]) for i in range(500, 700)] + [(800, [900, 0, 0, 0, 0, 0]), (900, [1])]
    table = spark.createDataFrame(rows + [(None, [1]), (7000, None)], "id long, vec array<long>").repartition(4)
    found = search.top_k(table.where("id % 20 = 0"), table, k=5, pivots=8, annulus_rows=50)
    padded = [(i, v + [0] * (6 - len(v))) for i, v in rows]
    want = brute.top_k([x for x in padded if x[0] % 20 == 0], padded, 5)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert search.top_k(table.limit(0), table).count() == 0 == search.top_k(table.limit(0), table.limit(0)).count()
    few = table.where("id < 3")
    assert search.top_k(few, few, k=5).count() == 6


def test_shards_fit_and_split_only_when_needed(spark):
    rows = [(i, None if i == 5 else 10 + i % 7) for i in range(3000)] + [(-1, 5000)] + [(-2, 400)] * 5 + [(None, 1)] * 3
    table = spark.createDataFrame(rows, "key long, size long").repartition(5)
    found = sharding.assign_shards(table, ["key"], "size", 1000).toPandas()
    assert len(found) == len(rows)
    sums = found.groupby("shard")["size"].sum()
    assert (found.groupby("shard").shard_bytes.first() == sums).all()
    assert (found.depth == found.shard.str.len()).all()
    large = found[found.over_limit]
    assert set(large.key) == {-1, -2} and large.groupby("shard").key.nunique().max() == 1
    assert (sums[~sums.index.isin(large.shard)] <= 1000).all()
    for shard in sums.index:  # the shard it was split from was too large
        assert shard == "" or sums[sums.index.str.startswith(shard[:-1])].sum() > 1000
    assert sharding.assign_shards(table.limit(0), ["key"], "size", 10).count() == 0
    assert {r.shard for r in sharding.assign_shards(table, ["key"], "size", 10 ** 9).collect()} == {""}


def test_scores_tell_order_from_shuffled_words(spark):
    def text(seed):
        draw, at, out = random.Random(seed), 0, []
        for _ in range(300):
            at = (at + draw.choice([1, 1, 1, 2])) % 40
            out.append(f"w{at}")
        return out

    ordered = [text(i) for i in range(200)]
    rows = [(i, " ".join(x)) for i, x in enumerate(ordered)] + [(-1, None), (-2, "..."), (-3, "unseen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2).persist()
    network = scoring.train(docs, scoring.vocabulary(scoring.word_counts(docs)))
    fresh = [(i, " ".join(text(1000 + i))) for i in range(20)]
    mixed = [(100 + i, " ".join(random.Random(i).sample(t.split(), 300))) for i, t in fresh]
    found = {r.doc_id: r for r in scoring.score(spark.createDataFrame(fresh + mixed, docs.schema), network).collect()}
    assert all(found[i].log_likelihood > found[100 + i].log_likelihood + 100 for i in range(20))
    odd = {r.doc_id: r for r in scoring.score(docs.where("doc_id < 0"), network).collect()}
    assert (odd[-1].n_words, odd[-1].log_likelihood, odd[-1].mean_log_likelihood) == (0, 0.0, None)
    assert odd[-3].n_words == 2 and odd[-3].log_likelihood < 0
    assert scoring.score_documents(docs.limit(0)).count() == 0


def test_scores_tell_order_among_words_of_one_frequency(spark):
    def text(seed):
        draw, out = random.Random(seed), []
        for _ in range(100):
            at = draw.randrange(500)
            out += [f"a{at}", f"b{at}", f"c{at}", f"d{at}"]
        return out

    docs = spark.createDataFrame([(i, " ".join(text(i))) for i in range(1500)], "doc_id long, text string")
    network = scoring.train(docs, scoring.vocabulary(scoring.word_counts(docs)))
    fresh = [(i, text(5000 + i)) for i in range(20)]
    # The same letters in the same order, but with the numbers mixed.
    mixed = [(100 + i, [x[0] + y[1:] for x, y in zip(t, random.Random(i).sample(t, len(t)))]) for i, t in fresh]
    rows = [(i, " ".join(t)) for i, t in fresh + mixed]
    found = {r.doc_id: r.mean_log_likelihood for r in scoring.score(spark.createDataFrame(rows, docs.schema), network).collect()}
    assert all(found[i] > found[100 + i] + 0.5 for i in range(20))


def test_words_without_a_code_are_spelled(spark):
    texts = [" ".join(random.Random(i).choices(VOCABULARY, k=300)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = scoring.word_counts(docs)
    assert len(scoring.vocabulary(counts, size=5, least=10).code) > 300
    words = scoring.vocabulary(counts, size=5, least=10 ** 9)
    assert len(words.code) >= 5 and set(words.prefix) == {
        w.encode()[:3] for t in texts for w in t.split() if w.encode() not in words.code}
    # Words made up for the test: one that is known, one with its first letters, one like no other.
    known = max((w for w in VOCABULARY if w.encode() not in words.code and w in " ".join(texts).split()), key=len)
    rows = [(0, known), (1, known[:3] + "zzzz"), (2, "zzzzzzz")]
    found = scoring.score(spark.createDataFrame(rows, docs.schema), scoring.train(docs, words)).collect()
    likely = [r.log_likelihood for r in sorted(found)]
    assert likely == sorted(likely, reverse=True) and len(set(likely)) == 3


def test_audit_finds_each_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é" * (i % 90)) for i in range(800)] + [(None, None, None)],
                                  "page_id long, url string, html string").repartition(3)
    good = fixity.warc_records(pages, file_bytes=40_000).persist()
    rows = sorted((r.file, r.offset, bytes(r.record)) for r in good.collect())
    for (file, offset, record), after in zip(rows, rows[1:]):
        assert after[:2] == (file, offset + len(record)) or after[1] == 0
    # Damage made up for the test.
    bad = [(f, o, r[:-1] + b"?" if n == 5 else r) for n, (f, o, r) in enumerate(rows) if n != 400] + [("new", 0, b"x")]
    other = spark.createDataFrame(bad + bad[:3] + [(None, 1, b"x"), ("a", None, b"y")], good.schema)
    found = {(r.file, r.offset): r.status for r in fixity.audit_replicas(good, other, 2000, 4).collect()}
    assert found == {rows[5][:2]: "changed", rows[400][:2]: "missing", ("new", 0): "extra"}
    assert fixity.audit_replicas(good, good).count() == 0
    assert fixity.audit_replicas(good.limit(0), good.limit(0)).count() == 0
