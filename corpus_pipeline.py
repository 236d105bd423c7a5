"""A corpus prepared for training in stages: raw documents to packed sequences.

``STAGES`` names the stages in order.  Each takes (spark, docs, root) and returns a DataFrame;
all but the last keep the columns of the documents.  ``run`` applies them to the documents
table of a folder, with each stage's result written and read again in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import decontaminate, language, line_dedup, packing, simhash
from campusflow.llm.jobs import TOKENIZER
from campusflow.session import new_work_dir
from campusflow.sources.tables import read_table


def _carry(docs: DataFrame) -> DataFrame:
    """Columns other than id and text as one, out of the way of those that operators add."""
    return docs.select("doc_id", "text", F.struct(
        *(x for x in docs.columns if x not in ("doc_id", "text"))).alias("_other"))


def _restore(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*(F.col(x) if x in ("doc_id", "text") else F.col("_other")[x].alias(x)
                          for x in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Label documents that have no language with the predicted one; where none can be told,
    as for texts without letters, the document goes."""
    found = language.identify(_carry(docs), language.train(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    label = F.coalesce(F.col("_other.lang"), F.col("lang_pred"))
    return _restore(found.withColumn("_other", F.col("_other").withField("lang", label)), docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of which nothing is left."""
    found = line_dedup.drop_repeated_lines(_carry(docs)).where("n_dropped = 0 or trim(text) <> ''")
    return _restore(found, docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of smallest id of every group of near duplicates."""
    return simhash.one_of_each_group(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    found = decontaminate.find_contamination(_carry(docs), read_table(spark, root, "benchmark"))
    return _restore(found.where(~F.col("contaminated")), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("near_duplicates", one_of_each),
    ("benchmark", free_of_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents of ``root``; intermediate results go to the shared folder."""
    docs = read_table(spark, root, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, root)
