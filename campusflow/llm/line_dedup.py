"""Removal of lines that recur across documents: menus, footers, notices."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import broadcast_counted, cut, slices

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_BLANK = b" \t\n\v\f\r"


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None if the key is shorter than ``min_chars``."""
    key = line.strip(_BLANK)
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, hashes = [], []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                found = {_line_hash(x, min_chars)
                         for x in text.encode().translate(_LOWER).split(b"\n")} - {None}
                ids += [doc] * len(found)
                hashes += found
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch["id"].type), pa.array(hashes, pa.binary())], ["id", "line"])
    return run


def _drop_lines(min_chars: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts, totals, drops = [], [], []
            for text, repeated in zip(batch[text_col].to_pylist(),
                                      batch["_repeated"].to_pylist()):
                lines = (text or "").split("\n")
                kept = lines
                if repeated:
                    gone = set(repeated)
                    kept = [x for x in lines if _line_hash(
                        x.encode().translate(_LOWER), min_chars) not in gone]
                texts.append("\n".join(kept))
                totals.append(len(lines))
                drops.append(len(lines) - len(kept))
            out = {name: batch[name] for name in batch.schema.names if name != "_repeated"}
            out |= {text_col: pa.array(texts, batch[text_col].type),
                    "n_lines": pa.array(totals, pa.int64()),
                    "n_dropped": pa.array(drops, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))
    return run


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, but for one copy.

    Lines are compared by their key: blanks stripped at both ends, A-Z in lower case.  Keys
    of fewer than ``min_chars`` characters never count.  A repeated line stays in the
    document with the largest id that holds it (wherever it stands there) and goes from all
    others; the remaining lines are joined again in their order.

    Returns the columns of ``docs`` with the new text, ``n_lines`` (before dropping) and
    ``n_dropped``; input columns with these two names are replaced.  A null text becomes
    empty and has one line.  Rows with the same id count as one document; rows without an
    id keep all their lines and don't count.
    """
    docs = docs.drop("n_lines", "n_dropped", "_repeated")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null")
    schema = T.StructType([texts.schema["id"], T.StructField("line", T.BinaryType())])
    lines = texts.mapInArrow(_hash_lines(min_chars), schema)
    # Rows are counted first, as that combines before the shuffle; documents are then
    # counted exactly among the few lines that can reach the threshold.
    often = lines.groupBy("line").count().where(F.col("count") >= min_docs).select("line")
    holders = cut(lines.join(broadcast_counted(cut(often)), "line"))
    repeated = holders.groupBy("line").agg(F.count_distinct("id").alias("n"),
                                           F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    drops = (holders.join(broadcast_counted(cut(repeated)), "line").where("id < keeper")
             .groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_repeated")))
    joined = docs.join(drops, docs[id_col] == drops["_id"], "left").drop("_id")
    kept = [f for f in docs.schema.fields]
    out = T.StructType(kept + [T.StructField("n_lines", T.LongType()),
                               T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(_drop_lines(min_chars, text_col), out)
