"""Jobs over a data root: each function takes ``(spark, root)`` and returns a DataFrame.

A data root is a folder of Parquet tables (``inbound_messages`` and the five LMS reference
tables).  Jobs that write (landing, loading, snapshots, incremental facts, streams) put
their tables under the session's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""
