"""The corpus operators applied to a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import (codes, decontaminate, language, licenses, line_dedup, ngram_join, packing,
                            resampling, scoring, search, sharding, simhash)
from campusflow.llm.common import broadcast_counted, cut
from campusflow.sources.tables import read_table

SHARD_BYTES = 4 << 20
TOKENIZER = "word_bpe_49k.json"


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Assign every document to a shard of at most 4 MiB of text."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sharding.assign_shards(docs, ["doc_id", "text_hash"], "n_bytes", SHARD_BYTES).drop("text_hash")


def dedup_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that recur across documents; the kept text is returned as its SHA-256."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words and items of the benchmark that each document repeats."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    return found.withColumns({x: F.array_join(x, ",") for x in ("base_labels", "labels")})


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Masked pseudo-likelihood of each document under a network trained on all of them."""
    return scoring.score_documents(read_table(spark, root, "documents"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document.  One third of the ids is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings of largest inner product with each one whose id divides by 50."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    vectors = read_table(spark, root, "embeddings").where(usable).select(
        F.col("vec_id").alias("id"), scaled.alias("vec"))
    return search.top_k(vectors.where("id % 50 = 0"), vectors)


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(read_table(spark, root, "documents"), path, with_ids=False)


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents by the likeness of their words to the benchmark's."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"),
                               longest=1)


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings as codes of eight parts, with the error of each one and of all with its label."""
    found, books = codes.compress(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    found = cut(found)
    labels = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.ravel().tolist()))
    digits = F.transform("codes", lambda x: F.lower(F.lpad(F.hex(x), 2, "0")))
    return (found.join(broadcast_counted(cut(labels)), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
                    F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word n-grams."""
    found = ngram_join.link_similar(read_table(spark, root, "documents"), size=3, percent=90)
    return found.withColumnRenamed("n_ngrams", "n_shingles")
