"""searchlens: search click-log analytics on Spark.

The package turns raw click-log lines (from log folders, zipped archives or a
message topic carrying JSON envelopes) into typed click records, sets
malformed lines aside, segments queries into terms, and keeps three count
views -- clicks per query, per (user, query) and per (term, user).  From those
views it answers the report pages: the hottest queries, one user's top
queries, each term's most active users and a paged user list.

Layout:

* ``functions``  -- column expressions (line splitting, integer checks, JSON
  envelope unwrapping, event-time reconstruction, glob matching).
* ``sources``    -- readers and writers: log folders, archives, topics, the
  sorted-set store dump and its export.
* ``operators``  -- DataFrame-to-DataFrame building blocks (parse, count,
  rank, segment, sketch, sessionize, ...).
* ``plans``      -- end-to-end jobs over a folder of tables, each a function
  ``(spark, data_dir) -> DataFrame``.
* ``streaming``  -- Structured Streaming jobs with an exactly-once per-batch
  delta store.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
