"""Benchmark decontamination: documents that contain passages of benchmark items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import broadcast_counted, cut, words

RESULT = ["n_words", "n_hit", "n_items", "items", "contaminated"]


def _shingle(tokens: Column, at: Column, size: int) -> Column:
    """Hash of the ``size`` words from position ``at`` (fewer at the end of the text)."""
    return F.xxhash64(F.lit(size), *(F.get(tokens, at + i) for i in range(size)))


def _windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Every run of ``window`` consecutive words of an item; a shorter item is one window."""
    texts = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return (texts.select("item", "w", F.explode(starts).alias("start"))
            .select("item", F.slice("w", F.col("start"), window).alias("window")).distinct())


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = 10,
                       shingle: int = 5) -> DataFrame:
    """Find benchmark passages of ``window`` words in whole documents.

    A set join with prefix filter: windows and documents are sets of placed word shingles.
    A document holds a window only if it holds all its shingles, so the window's rarest
    shingle in the corpus is a sufficient prefix.  Only documents with that shingle are
    candidates, and only where the rest of the window fits before and after it; each is then
    compared word by word.

    Returns the columns of ``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``n_items`` and ``items`` (ids of the items found, as sorted strings) and
    ``contaminated``; input columns with these names are replaced.  Null texts and texts
    without words hold nothing, and neither do such items.  An item without an id is counted
    but not listed.
    """
    docs = docs.drop(*RESULT, "_w", "_found")
    windows = cut(_windows(benchmark, item_col, item_text_col, window))
    lengths = windows.select(F.least(F.size("window"), F.lit(shingle)).alias("k")).distinct()
    sizes = [r.k for r in lengths.collect()]  # at most ``shingle`` values
    if not sizes:
        return docs.select("*", F.size(words(F.col(text_col))).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_hit"),
                           F.lit(0).cast("long").alias("n_items"),
                           F.array().cast("array<string>").alias("items"),
                           F.lit(False).alias("contaminated"))

    def of_window(k: int) -> DataFrame:
        of_size = windows.where(F.least(F.size("window"), F.lit(shingle)) == k)
        places = F.transform(F.sequence(F.lit(0), F.size("window") - k),
                             lambda i: _shingle(F.col("window"), i, k))
        return of_size.select("item", "window", F.posexplode(places).alias("offset", "token"))

    tokens = of_window(sizes[0])
    for k in sizes[1:]:
        tokens = tokens.union(of_window(k))
    tokens = cut(tokens)

    texts = docs.select(F.col(id_col).alias("_id"), words(F.col(text_col)).alias("w"))

    def of_text(k: int) -> Column:
        return F.transform("w", lambda _, i: F.struct(
            i.alias("at"), _shingle(F.col("w"), i, k).alias("token")))

    hashed = F.concat(*map(of_text, sizes))
    placed = texts.select("_id", F.explode(hashed).alias("s")).select("_id", "s.at", "s.token")
    hits = cut(placed.join(broadcast_counted(cut(tokens.select("token").distinct())), "token"))

    counts = hits.groupBy("token").count()
    rarest = (tokens.join(counts, "token", "left")
              .groupBy("item", "window")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token", "offset"))
                   .alias("rare"))
              .where("rare.n > 0").select("item", "window", "rare.token", "rare.offset"))
    candidates = (hits.join(rarest, "token").where("at >= offset")
                  .groupBy("_id").agg(F.collect_list(F.struct(
                      (F.col("at") - F.col("offset")).alias("start"), "window", "item"))
                      .alias("_found")))
    candidates = cut(candidates)

    placed_docs = (docs.join(candidates, docs[id_col].eqNullSafe(candidates["_id"]), "left")
                   .drop("_id").withColumn("_w", words(F.col(text_col))))
    exact = F.filter(F.coalesce("_found", F.array()), lambda c: F.slice(
        F.col("_w"), c["start"] + 1, F.size(c["window"])) == c["window"])
    covered = F.flatten(F.transform("_found", lambda c: F.sequence(
        c["start"], c["start"] + F.size(c["window"]) - 1)))
    items = F.array_sort(F.array_distinct(F.transform("_found", lambda c: c["item"])))
    return (placed_docs.withColumn("_found", exact)
            .select(*docs.columns, F.size("_w").cast("long").alias("n_words"),
                    F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                    items.alias("items"))
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", F.col("n_hit") > 0)
            .select(*docs.columns, *RESULT))
