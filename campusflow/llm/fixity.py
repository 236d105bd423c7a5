"""Fixity audit of WARC replicas by Merkle trees over offset ranges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.common import cut


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 body_col: str = "html", file_bytes: int = 64 << 20) -> DataFrame:
    """Pages as WARC response records: ``file``, ``offset`` and ``record`` (its bytes).

    Tasks lay out records one after another and begin a new file at ``file_bytes``.  The
    layout follows the order of the input's partitions.  Null addresses and pages are empty.
    """
    pages = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"),
                         F.col(body_col).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, offset = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            files, offsets, records = [], [], []
            for page, url, body in zip(*(batch[x].to_pylist() for x in ("id", "url", "body"))):
                payload = (body or "").encode()
                head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{page}>\r\n"
                        f"WARC-Target-URI: {url or ''}\r\nContent-Type: text/html\r\n"
                        f"Content-Length: {len(payload)}\r\n\r\n")
                if offset >= file_bytes:
                    number, offset = number + 1, 0
                files.append(f"pages-{part:06d}-{number:04d}.warc")
                offsets.append(offset)
                records.append(head.encode() + payload + b"\r\n\r\n")
                offset += len(records[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(records, pa.binary())], ["file", "offset", "record"])

    return pages.mapInArrow(run, "file string, offset long, record binary")


def _nodes(children: DataFrame, node: F.Column, order: str) -> DataFrame:
    """One node for each range: the hash over its children in order."""
    parts = F.array_sort(F.collect_set(F.struct(order, "digest")))
    joined = F.array_join(F.transform(parts, lambda c: F.concat_ws(
        ":", c[order].cast("string"), F.hex(c["digest"]))), ",")
    return (children.groupBy("file", node.alias("node"))
            .agg(F.unhex(F.sha2(joined, 256)).alias("digest")))


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digest differs between two tables or that one of them lacks."""
    other = right.withColumnRenamed("digest", "other")
    return left.join(other, keys, "full").where(~F.col("digest").eqNullSafe(F.col("other")))


def audit_replicas(left: DataFrame, right: DataFrame, range_bytes: int = 1 << 18,
                   fanout: int = 16) -> DataFrame:
    """Find the records in which two replicas of WARC files differ.

    Both tables have ``file``, ``offset`` and ``record``.  Records are hashed; the hashes of
    each range of ``range_bytes`` in a file form a node, ``fanout`` adjoining nodes the next,
    up to one root for each file.  Only files whose roots differ are searched further, and in
    them only branches that differ, down to the records.

    Returns ``file``, ``offset``, ``status`` (``changed``, ``missing`` or ``extra`` in the
    right replica) and both SHA-256 hashes in hex, null where a record is absent.  Equal
    replicas give no rows.  A null record is empty; rows without file or offset can't be
    placed and are ignored; repeated rows count once.
    """
    replicas = [df.where("file is not null and offset is not null").select(
        "file", "offset", F.unhex(F.sha2(F.coalesce("record", F.lit(b"")), 256)).alias("digest"))
        for df in (left, right)]
    leaves = [cut(df) for df in replicas]
    last = max(df.agg(F.max("offset")).first()[0] or 0 for df in leaves) // range_bytes
    trees = [[cut(_nodes(df, F.floor(F.col("offset") / range_bytes), "offset"))] for df in leaves]
    while last:
        last //= fanout
        for tree in trees:
            tree.append(cut(_nodes(tree[-1], F.floor(F.col("node") / fanout), "node")))
    bad = _differing(trees[0].pop(), trees[1].pop(), ["file", "node"]).select("file", "node")
    while trees[0]:
        branches = [tree.pop().withColumn("parent", F.floor(F.col("node") / fanout)).join(
            bad.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi").drop("parent")
            for tree in trees]
        bad = _differing(*branches, ["file", "node"]).select("file", "node")
    suspect = [df.withColumn("node", F.floor(F.col("offset") / range_bytes)).join(
        bad, ["file", "node"], "left_semi").groupBy("file", "offset").agg(
        F.array_join(F.array_sort(F.collect_set(F.lower(F.hex("digest")))), ",").alias("digest"))
        for df in leaves]
    status = (F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "extra")
              .otherwise("changed"))
    return _differing(*suspect, ["file", "offset"]).select(
        "file", "offset", status.alias("status"), F.col("digest").alias("left_sha256"),
        F.col("other").alias("right_sha256"))
