"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.common import broadcast_counted, cut, slices
from campusflow.llm.components import connected_components

# Some n-grams, chosen by their hash, come first in the order of n-grams and have their sets
# counted. They are this many times as many as a prefix holds, so that the others, which follow,
# are only reached by sets with few of the first kind.
_COUNTED = 1.7
# Rows of one n-gram that meet all its other rows in one task.
_BLOCK = 512
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word n-grams of each text as sorted 64-bit hashes.  A text with
    fewer words has one n-gram, all of it; one without words has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = pc.list_flatten(lists).dictionary_encode()
    names = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
    codes = coded.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    if "" in names:  # before leading and after trailing white space
        real = codes != names.index("")
        codes, owner = codes[real], owner[real]
    words = hashes[codes]
    bounds = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))].tolist()
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(rolled) else 0):
        rolled = _scrambled(rolled * _MIX + words[i:len(rolled) + i])
    found = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= size:
            found.append(np.unique(rolled[start:end - size + 1]))
        else:
            whole = np.zeros(min(1, end - start), np.uint64)
            for word in words[start:end]:
                whole = _scrambled(whole * _MIX + word)
            found.append(whole)
    return found


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0] + [len(x) for x in arrays])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _name(ngrams: np.ndarray) -> int | None:
    """A number that stands for the set; equal sets have the same one."""
    return np.uint64(xxhash.xxh64_intdigest(ngrams.tobytes())).view(np.int64).item() if len(ngrams) else None


def _profiles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """For each text: ``node`` (names its set), ``n`` (its size), the n-grams ``counted``, those
    of the prefix beyond them (``spare``) and ``odd``: 512 bits, each set if the set has an odd
    number of n-grams in that class of hashes."""
    share = np.uint64(min(1024, 1024 * _COUNTED * (100 - percent) / 100))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets, counted, spare, odd = ngram_sets(batch["text"], size), [], [], []
            for s in sets:
                n = len(s)
                # Even with one n-gram more or less, a smaller set would be too different.
                linkable = 100 * n >= percent * (n + 1)
                first = s % np.uint64(1024) < share
                prefix = n - (percent * n + 99) // 100 + 1
                counted.append(s[first] if linkable else s[:0])
                spare.append(s[~first][:max(0, prefix - first.sum())] if linkable else s[:0])
                odd.append(np.packbits(np.bincount((s >> np.uint64(55)).astype(np.int64), minlength=512)
                                       .astype(np.uint8) & 1).view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["hash"], pa.array(map(_name, sets), pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 _lists(counted), _lists(spare), _lists(odd)], ["id", "hash", "node", "n", "counted", "spare", "odd"])

    longs = T.ArrayType(T.LongType())
    return texts.mapInArrow(run, T.StructType(
        [texts.schema["id"]] + [T.StructField(x, T.LongType()) for x in ("hash", "node", "n")]
        + [T.StructField(x, longs) for x in ("counted", "spare", "odd")]))


def _prefixes(nodes: DataFrame, percent: int) -> DataFrame:
    """The prefix of each set: its rarest n-grams, with their positions from 0.

    The order is the same for all sets: counted n-grams by rising number of sets, then the rest.
    Two similar sets share an n-gram of their prefixes.  N-grams of one set alone can't link it,
    so they only take up room."""
    tokens = nodes.select("node", F.explode("counted").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    seen = tokens.join(shared, "token").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("seen"))
    all_seen = F.coalesce("seen", F.array().cast("array<struct<sets:long,token:long>>"))
    n_counted = F.size("counted")
    alone = n_counted - F.size(all_seen)
    prefix = F.col("n") - F.floor((F.lit(percent) * F.col("n") + 99) / 100) + 1
    rare = F.transform(F.slice(all_seen, F.lit(1), F.greatest(prefix - alone, F.lit(0)).cast("int")),
                       lambda x, i: F.struct((alone + i).alias("at"), x["token"].alias("token")))
    rest = F.transform("spare", lambda x, i: F.struct((n_counted + i).alias("at"), x.alias("token")))
    return (nodes.join(seen, "node", "left")
            .select("node", "n", "odd", F.explode(F.concat(rare, rest)).alias("p"))
            .select("p.token", F.struct("node", "n", "p.at", "odd").alias("s")))


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Length, positional and suffix filter for two sets that share an n-gram at these places.

    The positional bound holds at the first n-gram that they share.  The suffix filter needs no
    n-grams: each one that only one set has changes one bit of ``odd``."""
    total = a["n"] + b["n"]
    overlap = F.ceil(total * percent / (100 + percent))
    after = F.least(a["n"] - a["at"], b["n"] - b["at"])
    differing = sum((F.bit_count(a["odd"][i].bitwiseXOR(b["odd"][i])) for i in range(8)), F.lit(0))
    return ((100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"]))
            & (after >= overlap) & (differing <= total - 2 * overlap))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, each compared once."""
    left = sets.select(F.col("node").alias("a"), F.col("ngrams").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("ngrams").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - both
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b"))


def _across(places: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share an n-gram and pass the filters.

    Of any such pair, at least one set is outside the n-gram's largest group.  Those sets are
    dealt into blocks, and each block meets all sets of the n-gram."""
    rows = places.join(labels, F.col("s.node") == F.col("of"), "left").select(
        "token", "s", F.coalesce("component", "s.node").alias("group"))
    sizes = rows.groupBy("token", "group").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("token").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("all"))
             .where("all > top.n")
             .select("token", F.col("top.group").alias("top"),
                     F.ceil((F.col("all") - F.col("top.n")) / _BLOCK).alias("blocks")))
    rows = cut(rows.join(mixed, "token"))
    few = rows.where(F.col("group") != F.col("top")).select(
        "token", F.pmod(F.xxhash64("s.node"), "blocks").alias("block"), F.col("s").alias("x"), F.col("group").alias("g"))
    every = rows.select("token", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                        F.col("s").alias("y"), F.col("group").alias("h"))
    return (few.join(every, ["token", "block"]).where((F.col("g") != F.col("h")) & _may_link(F.col("x"), F.col("y"), percent))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                 percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams are similar: of all n-grams of two
    sets, at least ``percent`` in a hundred are in both.

    Equal sets count as one.  Sets that share one of their rarest n-grams are candidates if
    their sizes, the places of that n-gram and the parities of their hashes allow enough
    overlap; candidates are then compared in full.  To keep large groups of near copies from
    forming all their pairs, the sets of an n-gram first meet six of them only.  After that only
    pairs of different groups are left to compare, so that no link between groups is lost.

    Returns ``id_col``, ``n_ngrams`` (the size of the set) and ``component_id`` (the smallest id
    reachable over links, its own included) for every row.  Words end at ASCII white space, and
    A-Z count as lower case.  A text with fewer words than ``size`` is one n-gram; a null or
    wordless one has none and is linked with nothing.  Rows with a null id take part with their
    text but never name a group, unless it has no other id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    rows = cut(_profiles(texts, size, percent))
    nodes = cut(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("least"), F.min(F.struct("id", "hash")).alias("copy"), *(F.first(x).alias(x) for x in ("n", "counted", "spare", "odd"))))
    places = cut(_prefixes(nodes, percent))
    # Another order for each n-gram, so that the sets of a group meet many of its sets.
    orders = [F.struct(F.xxhash64("token", "s.node", F.lit(i)).alias("h"), F.col("s").alias("s")) for i in range(3)]
    hubs = (places.groupBy("token").agg(F.count("*").alias("sets"), F.array(
        *(end(order)["s"] for order in orders for end in (F.min, F.max))).alias("hubs")).where("sets > 1").drop("sets"))
    places = cut(places.join(hubs, "token"))

    # The n-grams of the sets that have candidates, from one text each.
    wanted = places.select("s.node").distinct().join(nodes, "node").select(
        "node", F.col("copy.id").alias("_id"), F.col("copy.hash").alias("_hash"))
    chosen = texts.join(broadcast_counted(cut(wanted)), F.col("id").eqNullSafe(F.col("_id"))
                        & (F.col("hash") == F.col("_hash"))).select("node", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["node"], _lists(ngram_sets(batch["text"], size))],
                                             ["node", "ngrams"])

    # Repeated rows bring a set more than once.
    sets = cut(chosen.mapInArrow(read, "node long, ngrams array<long>").dropDuplicates(["node"]))
    near = (places.select("s", F.explode("hubs").alias("hub")).where("s.node <> hub.node")
            .where(_may_link(F.col("s"), F.col("hub"), percent)).select(F.col("s.node").alias("a"), F.col("hub.node").alias("b")))
    links = cut(_verified(near, sets, percent))
    groups = connected_components(links).withColumnRenamed("node", "of")
    links = links.union(_verified(_across(places.drop("hubs"), groups, percent), sets, percent))
    labels = connected_components(links).withColumnRenamed("node", "of")

    labelled = cut(nodes.join(labels, F.col("node") == F.col("of"), "left").select(
        "node", "least", F.coalesce("component", "node").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(smallest, "component").select("node", "component_id")
    found = rows.select("id", "node", "n").join(named, "node", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_ngrams"),
                        F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
