"""Reading the feed and the LMS reference tables from a folder of Parquet tables.

A data root holds one ``<name>.parquet`` per table: ``inbound_messages`` (the message
envelope) and the five LMS reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INBOUND = "inbound_messages"
USERS = "lms_users"
COURSES = "courses"
CATEGORIES = "course_categories"
ENROL_METHODS = "enrol_methods"
DISCUSSIONS = "forum_discussions"
REFERENCE_TABLES = (USERS, COURSES, CATEGORIES, ENROL_METHODS, DISCUSSIONS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data root.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of a table: ``path, modificationTime, length``.  Their content is not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(table_path(root, name)).select("path", "modificationTime", "length"))


# A scan of at most this many splits, so a few hundred MB, may be dealt out anew.
MAX_SPREAD_SPLITS = 4


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of very few input splits over the cores.

    A small feed in one or two files would otherwise be parsed by as many tasks.  Anything
    beyond ``MAX_SPREAD_SPLITS`` is left as it is, whatever the cluster's size, so that large
    inputs are never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= min(MAX_SPREAD_SPLITS, cores - 1):
        return df.repartition(cores)
    return df


def share_out(env: DataFrame) -> DataFrame:
    """Deal messages that will all be parsed out over all cores, in even tasks.

    Parsing takes far longer than moving messages.  With few splits for each core, most cores
    would wait for those that parse one split more.
    """
    tasks = 4 * env.sparkSession.sparkContext.defaultParallelism
    return env.repartition(tasks) if env.rdd.getNumPartitions() < tasks else env


def read_inbound(spark: SparkSession, root: str) -> DataFrame:
    """The inbound message envelope: ``value, topic, partition, offset, timestamp``."""
    env = read_table(spark, root, INBOUND).select(
        "value", "topic", "partition", "offset", "timestamp")
    return spread(env)
