"""tagstream: batch and streaming analytics over short social posts on Spark.

The library validates and cleans incoming statuses, keeps the latest version of
each post in a keyed table, maintains all-time hashtag totals that survive
restarts, and offers word counts, keyword filters and hashtag analytics. Every
transform takes and returns DataFrames, so batch jobs and Structured Streaming
queries share one definition.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
