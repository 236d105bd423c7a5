"""Scan of texts for licence notices: fixed phrases, and near copies of notice templates."""

from __future__ import annotations

from functools import reduce
from itertools import islice, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import broadcast_counted, cut, words

# Phrases that always count, with the label of each.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices of common licences, one a line, with the label of each.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0\n"
                "This work is licensed under a Creative Commons Attribution-NonCommercial "
                "International License",
    "cc-by-nc-nd": "Licensed under CC BY-NC-ND 4.0\n"
                   "This work is licensed under a Creative Commons "
                   "Attribution-NonCommercial-NoDerivatives International License",
    "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0\n"
                   "This work is licensed under a Creative Commons "
                   "Attribution-NonCommercial-ShareAlike International License",
    "cc-by-nd": "Licensed under CC BY-ND 4.0\n"
                "This work is licensed under a Creative Commons Attribution-NoDerivatives "
                "International License",
    "cc-by-sa": "Licensed under CC BY-SA 4.0\n"
                "This work is licensed under a Creative Commons Attribution-ShareAlike "
                "International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
           "terms of the GNU General Public License",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
           "this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

# Words that tell a licence from others with nearly the same notice, by lines as above.  Without
# them the notice does not count.
MARKS = {
    "apache-2.0": "apache 2",
    "cc-by-nc": "nc\nnoncommercial",
    "cc-by-nc-nd": "nc nd\nnoncommercial noderivatives",
    "cc-by-nc-sa": "nc sa\nnoncommercial sharealike",
    "cc-by-nd": "nd\nnoderivatives",
    "cc-by-sa": "sa\nsharealike",
    "gpl": "gnu",
    "mpl-2.0": "mozilla",
}

# Words that make the notice that of another licence, with other terms.
BARS = {
    "cc-by-nc": "nd sa\nnoderivatives noderivs sharealike",
    "cc-by-nd": "nc\nnoncommercial",
    "cc-by-sa": "nc\nnoncommercial",
}


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _places(tokens: Column, phrase: str) -> Column:
    """Positions where the words of ``phrase`` stand consecutively."""
    parts = phrase.split()

    def start(_: Column, i: Column) -> Column:
        return F.when(reduce(lambda a, b: a & b, [
            F.get(tokens, i + k) == p for k, p in enumerate(parts)]), i)

    found = F.filter(F.transform(tokens, start), lambda i: i.isNotNull())
    possible = reduce(lambda a, b: a & b, [F.array_contains(tokens, p) for p in parts])
    return F.when(possible, found).otherwise(F.array().cast("array<int>"))


def _surroundings(tokens: Column, rare: list[str], reach: int) -> Column:
    """Each place of a ``rare`` word, with the words less than ``reach`` away on both sides."""

    def around(token: Column, i: Column) -> Column:
        start = F.greatest(i - (reach - 1), F.lit(0))
        return F.when(token.isin(rare), F.struct(
            token.alias("token"), F.slice(tokens, start + 1, i - start + reach).alias("near")))

    return F.filter(F.transform(tokens, around), lambda x: x.isNotNull())


def _common(block: Column, tokens: Column, marks: Column, bars: Column) -> Column:
    """How many of the distinct ``tokens`` are in ``block``; 0 if one of ``marks`` is not, or one
    of ``bars`` is."""
    return F.when((F.size(F.array_except(marks, block)) == 0) & ~F.arrays_overlap(bars, block),
                  F.size(F.array_intersect(block, tokens))).otherwise(0)


def _most_common(near: Column, tokens: Column, marks: Column, bars: Column, width: Column) -> Column:
    """The largest ``_common`` of any ``width`` consecutive words of ``near``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(near) - width + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda i: _common(F.slice(near, i, width), tokens, marks, bars)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text",
                  marks: dict[str, str] | None = None, bars: dict[str, str] | None = None) -> DataFrame:
    """Label documents by the licence notices in their whole text.

    ``phrases`` (lower-case words to label) count wherever their words stand consecutively.
    ``templates`` (label to notices, one a line) count where a block of the document holds at
    least ``threshold`` of a notice's distinct words, all words that ``marks`` has on that line
    for the label, and none that ``bars`` has (default: ``MARKS`` and ``BARS`` with the default
    templates, else none).  A block is one line, or a window of
    consecutive words across line ends, as long as the template divided by ``threshold``.
    Blocks are found by an exact set join: template words are ordered from rare to frequent
    in the whole corpus; a block that reaches the threshold must hold one of the rarest words
    of the template (prefix), so windows are only tried around these.  A line must also have
    enough words (length) and have enough of them after the first common one (position).
    Candidates are verified by their true overlap.  A line counts as a whole, so one that names
    two licences can also get the label of one that has the terms of both.

    Returns for each row: ``id_col``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their least and greatest position, else null),
    ``base_labels`` and ``labels`` (sorted arrays, the latter with the templates' labels) and
    ``score``: 1 with a phrase, else the largest share of a template found, else 0.  A null
    text is empty.
    """
    phrases = PHRASES if phrases is None else phrases
    marks = (MARKS if templates is None else {}) if marks is None else marks
    bars = (BARS if templates is None else {}) if bars is None else bars
    templates = TEMPLATES if templates is None else templates
    spark = docs.sparkSession
    notices = [(label, notice, (needed or "").split(), (barred or "").split())
               for label, text in templates.items()
               for notice, needed, barred in islice(
                   zip_longest(text.split("\n"), marks.get(label, "").split("\n"),
                               bars.get(label, "").split("\n")), text.count("\n") + 1)]
    table = spark.createDataFrame(
        notices, "label string, text string, marks array<string>, bars array<string>").select(
        "label", "marks", "bars", F.array_distinct(words(F.col("text"))).alias("tokens"),
        F.ceil(F.size(words(F.col("text"))) / F.lit(threshold)).cast("int").alias("width"),
    ).where(F.size("tokens") > 0)
    table = table.withColumn("need", F.ceil(F.size("tokens") * F.lit(threshold)).cast("int"))
    patterns = table.collect()  # as many rows as the parameter has notices
    vocabulary = sorted({t for r in patterns for t in [*r.tokens, *r.marks, *r.bars]})

    found = F.array(*(F.struct(F.lit(label).alias("label"), _places(F.col("w"), phrase).alias("at"))
                      for phrase, label in phrases.items()))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        words(F.col(text_col)).alias("w"))
    base = cut(texts.select("id", "text_hash", F.size("w").cast("long").alias("n_words"),
                            found.alias("found"),
                            F.array_intersect("w", _strings(vocabulary)).alias("present"))
               .withColumn("at", F.flatten("found.at")))

    counts = dict(base.select(F.explode("present")).groupBy("col").count().collect())
    ordered = sorted(vocabulary, key=lambda t: (counts.get(t, 0), t))
    rank = {t: i for i, t in enumerate(ordered)}
    prefixes = []
    for r in patterns:
        tokens = sorted(r.tokens, key=rank.get)
        prefixes += [(r.label, tokens, r.marks, r.bars, r.need, r.width, token, i)
                     for i, token in enumerate(tokens[:len(tokens) - r.need + 1])]
    rare = sorted({p[6] for p in prefixes})
    reach = max((r.width for r in patterns), default=1)
    prefixes = F.broadcast(spark.createDataFrame(
        prefixes, "label string, tokens array<string>, marks array<string>, bars array<string>, "
                  "need int, width int, token string, place int"))

    # A block can only hold what its document holds: other documents are not read again.
    possible = reduce(lambda a, b: a | b, [
        F.size(F.array_intersect("present", _strings(r.tokens))) >= r.need for r in patterns],
        F.lit(False))
    keys = broadcast_counted(base.where(possible).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    kept = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
            .join(keys, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))))
    lines = (kept.select("id", "text_hash", F.explode(F.split("text", "\n")).alias("line"))
             .select("id", "text_hash",
                     F.array_intersect(_strings(ordered), words(F.col("line"))).alias("held")))
    in_lines = (lines.select("*", F.posexplode("held").alias("at", "token"))
                .join(prefixes, "token")
                .where((F.size("held") >= F.col("need"))
                       & (F.size("held") - F.col("at") >= F.col("need") - F.col("place")))
                .withColumn("common", _common(F.col("held"), F.col("tokens"), F.col("marks"), F.col("bars"))))
    in_windows = (kept.select("id", "text_hash", words(F.col("text")).alias("w"))
                  .select("id", "text_hash", F.explode(_surroundings(F.col("w"), rare, reach)).alias("spot"))
                  .select("id", "text_hash", "spot.*").join(prefixes, "token")
                  .where(F.size(F.array_intersect("near", "tokens")) >= F.col("need"))
                  .withColumn("common", _most_common(
                      F.col("near"), F.col("tokens"), F.col("marks"), F.col("bars"), F.col("width"))))
    columns = ["id", "text_hash", "label", "tokens", "need", "common"]
    matches = in_lines.select(columns).union(in_windows.select(columns)).where("common >= need")
    labelled = matches.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set("label").alias("more"), F.max(F.col("common") / F.size("tokens")).alias("share"))

    base_labels = F.array_sort(F.array_distinct(F.transform(
        F.filter("found", lambda f: F.size(f["at"]) > 0), lambda f: f["label"])))
    return (base.join(labelled, F.col("id").eqNullSafe(F.col("_id"))
                      & (F.col("text_hash") == F.col("_hash")), "left")
            .select(F.col("id").alias(id_col), "n_words", F.size("at").cast("long").alias("n_base"),
                    F.array_min("at").cast("long").alias("first_word"),
                    F.array_max("at").cast("long").alias("last_word"),
                    base_labels.alias("base_labels"),
                    F.array_sort(F.array_union(base_labels, F.coalesce(
                        "more", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
                    .alias("score")))
