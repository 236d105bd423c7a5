"""Text expressions and storage helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.session import shared_root

# Largest table shipped to every task, in rows of a few dozen bytes each. Larger ones are
# joined by shuffle.
MAX_BROADCAST_ROWS = 500_000

# ASCII characters that separate words: everything but digits and letters.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: Column) -> Column:
    """The words of a text as an array: runs of digits, letters and characters outside
    ASCII, with A-Z in lower case.  A null text has no words."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SEPARATORS + string.ascii_uppercase,
                         " " * len(SEPARATORS) + string.ascii_lowercase)
    return F.array_remove(F.split(spaced, " "), "")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder, so that
    it survives lost executors and is not computed again."""
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def broadcast_counted(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows.  A larger one
    is returned as it is and joins by shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text in ``column`` stays near ``max_bytes`` for each
    slice.  A longer text forms a slice of its own."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()  # workers stay alive between tasks
