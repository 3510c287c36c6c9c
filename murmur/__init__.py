"""murmur: social-post analytics on Spark.

Posts land as nested objects (``statuses``) or as scored, delimited feed
records (``feed_lines``).  Jobs in :mod:`murmur.plans` turn them into a
per-sentence table and a per-keyword table, answer dashboard search and
facet queries over the keyword table, build a user/post/sentence/keyword
graph and rank over it.  :mod:`murmur.streaming` runs the ingest and the
live panels as Structured Streaming jobs.

Every such job is a plain ``DataFrame -> DataFrame`` composition of built-in
Spark SQL expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
