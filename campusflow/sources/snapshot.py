"""Whole-table copies of the LMS database into the raw layer."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_ATTEMPTS = 3


def jdbc_reader(spark: SparkSession, url: str, table: str, properties: dict,
                partition_column: str = "id", num_partitions: int = 8) -> Callable[[], DataFrame]:
    """A reader that copies ``table`` over JDBC in ``num_partitions`` parallel id ranges."""
    def read() -> DataFrame:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table}) b", properties=properties).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=properties)
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                               upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                               properties=properties)
    return read


def snapshot_table(read: Callable[[], DataFrame], dest: str, drop: tuple = (),
                   attempts: int = SNAPSHOT_ATTEMPTS, wait_seconds: float = 1.0) -> None:
    """Copy a whole table to ``dest``, replacing the previous copy; credentials in ``drop``
    are never written.  Up to ``attempts`` tries, waiting 1 s, then 2 s, ..."""
    for attempt in range(1, attempts + 1):
        try:
            read().drop(*drop).write.mode("overwrite").parquet(dest)
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(wait_seconds * attempt)
