"""tributary: change-data-capture ingestion and rule-driven dimension tables on Spark.

The library reads landed message-queue topics (or live Kafka topics), parses
row-change and connector change events, routes inserts and updates through a
table of routing rules that can change while a job runs, prunes each change to
its rule's columns and keeps the latest row per key in the target dimension
tables.  Every transform is a ``DataFrame -> DataFrame`` function that batch
and Structured Streaming jobs share; reading and writing stay at the edges
(``sources``, ``sinks``, ``plans`` and ``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
