"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import cut, slices
from campusflow.llm.components import connected_components

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_STEP = 1 << 16
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint: each bit is the majority over the XXH64 values of all word
    shingles, repeats included.  A text shorter than a shingle counts as one; one without
    words gives zero."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, _STEP):
        part = words[start:start + _STEP + shingle - 1]
        if len(part) < shingle:
            values = [digest(b" ".join(part), seed)]
        else:
            values = [digest(b" ".join(x), seed)
                      for x in zip(*(part[i:] for i in range(shingle)))]
        raw = np.array(values, ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(raw, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3, seed: int = 42) -> DataFrame:
    """``id``, ``text_hash`` and ``fp``, the signed 64-bit fingerprint, of every row."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([simhash(x, shingle, seed) for x in batch["text"].to_pylist()],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(found.view(np.int64))],
                ["id", "text_hash", "fp"])

    return texts.mapInArrow(run, T.StructType([
        texts.schema["id"], T.StructField("text_hash", T.LongType()), T.StructField("fp", T.LongType())]))


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links a-b, every end that isn't the smallest of its component, and that one."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = flat[:len(a)], flat[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, root):
            break
        root = new
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def _bucket_links(key: np.ndarray, fp: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a bucket.  ``key`` is sorted: the number of the
    half (0 high, 1 low) above 32 bits of a variant's value in that half."""
    none = np.array([], np.uint64)
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[first, len(key)])
    several = np.minimum.reduceat(fp, first) != np.maximum.reduceat(fp, first)
    keep = np.repeat(several, sizes)
    if not keep.any():
        return none, none
    bucket = np.repeat(np.arange(len(first), dtype=np.uint64), sizes)[keep]
    key, fp = key[keep], fp[keep]
    low_half = (key >> _HALF) == 1
    own = np.where(low_half, fp & _LOW, fp >> _HALF)
    rest = np.where(low_half, fp >> _HALF, fp & _LOW)
    point = (bucket << _HALF) | rest
    if distance >= 2:  # variants that differ in the half which the bucket leaves open
        home = own == (key & _LOW)
        flips = np.uint64(1) << np.arange(32, dtype=np.uint64)
        point = np.concatenate([point, (point[home][:, None] ^ flips).ravel()])
        fp = np.concatenate([fp, np.repeat(fp[home], 32)])
    order = np.argsort(point, kind="stable")
    point, fp = point[order], fp[order]
    at, where = np.unique(point, return_index=True)
    first_of = np.repeat(fp[where], np.diff(np.r_[where, len(point)]))
    a, b = [fp], [first_of]
    if distance % 2:  # an odd radius leaves one bit between two variants
        for bit in range(32):
            up = at[(at >> np.uint64(bit)) & np.uint64(1) == 0]
            to = np.searchsorted(at, up | (np.uint64(1) << np.uint64(bit)))
            hit = to < len(at)
            hit[hit] = at[to[hit]] == (up | (np.uint64(1) << np.uint64(bit)))[hit]
            a.append(fp[where[np.searchsorted(at, up[hit])]])
            b.append(fp[where[to[hit]]])
    a, b = np.concatenate(a), np.concatenate(b)
    near = (a != b) & (np.bitwise_count(a ^ b) <= distance)
    return _roots(a[near], b[near]) if near.any() else (none, none)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` within ``distance`` bits.

    Every fingerprint emits its variants within half the radius (for 2 and 3 bits: itself
    and all with one bit changed).  Two fingerprints within an even radius share a variant;
    an odd radius leaves one more bit, which lies in one half of the 64.  Variants therefore
    meet in buckets by either half, where the other half is compared exactly or up to that
    bit.  Colliding pairs are verified by their true distance, and each batch of buckets
    passes on one link for each fingerprint, never all pairs.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3 bits")
    flips = [0] + ([1 << i for i in range(32)] if distance >= 2 else [])
    high = F.shiftrightunsigned("fp", 32)
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    masks = F.array(*(F.lit(x).cast("long") for x in flips))
    sides = F.array(high, low.bitwiseOR(F.lit(1 << 32).cast("long")))
    variants = (prints.select("fp", F.explode(sides).alias("side"))
                .select("fp", "side", F.explode(masks).alias("mask"))
                .select(F.col("side").bitwiseXOR(F.col("mask")).alias("key"), "fp"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.array([], np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            a, b = _bucket_links(keys[:upto], prints[:upto], distance)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy().view(np.uint64)])
            prints = np.concatenate([prints, batch["fp"].to_numpy().view(np.uint64)])
            if len(keys) >= 1 << 18:
                whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
                if whole:
                    yield links(whole)
                    keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links(len(keys))

    return (variants.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked within ``distance`` bits.

    Returns ``id_col``, ``text_hash`` (XXH64 of the text), ``fp`` (signed 64-bit fingerprint),
    ``component`` (a fingerprint that names the group) and ``component_id``, the smallest id
    reachable over such links, for every row.  Equal fingerprints are always
    linked, also the zero of texts without words.  Rows with a null id take part with their
    text but never name a component, unless it has no other id.
    """
    prints = cut(fingerprints(docs, id_col, text_col, shingle, seed))
    groups = cut(prints.groupBy("fp").agg(F.min("id").alias("least")))
    labels = connected_components(near_links(groups.select("fp"), distance))
    labelled = groups.join(labels, groups["fp"] == labels["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(smallest, "component").select("fp", "component", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "text_hash", "fp", "component",
                                           "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """Keep one row of each group of near duplicates: that of the smallest id.

    A row without an id stays only if its whole group has none.  Of rows that repeat the same
    id and text, one stays.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, distance, seed)
    texts = groups.groupBy("component", F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count("*").alias("_rows"))
    first = cut(texts.groupBy("component").agg(F.min(F.struct(
        F.col("_id").isNull().alias("_none"), "_id", "_hash", "_rows")).alias("f")).select("f.*"))

    def rows_of(keys: DataFrame) -> DataFrame:
        return docs.join(keys, F.col(id_col).eqNullSafe(F.col("_id"))
                         & (F.xxhash64(text_col) == F.col("_hash")), "left_semi")

    repeated = rows_of(first.where("_rows > 1")).dropDuplicates([id_col, text_col])
    return rows_of(first.where("_rows = 1")).union(repeated)
