"""clickpulse: clickstream analytics on Spark DataFrames and Structured Streaming.

The library decodes JSON activity events read from a Kafka topic (or a parquet
snapshot of one, or a folder of uploaded JSON-lines files), and computes per-user
analytics over them: running counts, event-time tumbling and sliding window counts,
click-burst alerts, gap-based session timeouts, re-armed inactivity timers and
late-data reports.  Every analytic is a ``DataFrame -> DataFrame`` function, so it
runs the same on a table and, where Spark allows, on a stream.
"""

__version__ = "0.1.0"
