"""campusflow: Spark-native processing of learning-platform activity and payment events.

The library cleans and routes a mixed inbound message feed, parses LMS activity and
card-payment events, loads them into raw, staging and star-schema tables, and computes
live metrics (presence, views, revenue, leaderboards) and sliding-window alerts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs in batch jobs and in Structured Streaming
micro-batches.
"""

__version__ = "0.1.0"
