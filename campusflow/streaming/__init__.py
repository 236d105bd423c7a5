"""Structured Streaming jobs: relay, sliding-window alerts, presence and live metrics.

Every query is checkpointed; sinks are either exactly-once file sinks or ``foreachBatch``
writers that overwrite the partition of their batch id, so replaying a batch after a
restart changes nothing.
"""
