"""Event time: late lines, hourly counts and user sessions.

A log line carries only a clock time (``HH:mm:ss``).  Its date comes from
where it landed: the hourly file ``<YYYY-MM-DD>/clicks-HH.log`` for the log
folder, or the broker timestamp for the topic.  The event time is the latest
date-time at or before that bound whose clock reads the time field, so a
line logged before midnight and filed after it goes back one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.text import file_hour_start, latest_time_at_or_before, start_of_hour
from searchlens.session import materialize


def with_file_event_time(searches: DataFrame) -> DataFrame:
    """Add ``file_hour`` and ``event_time`` from the file name and time field;
    both are null where the file name or the time is malformed."""
    fh = file_hour_start(F.col("file_name"))
    return (searches.select("*", fh.alias("file_hour"))
            .select("*", latest_time_at_or_before(
                F.timestamp_add("SECOND", F.lit(3599), F.col("file_hour")),
                F.col("time")).alias("event_time")))


def late_lines(searches: DataFrame) -> DataFrame:
    """Per file: clicks whose event time is before the file's hour, and the
    largest lateness in whole minutes."""
    timed = with_file_event_time(searches).where(
        F.col("event_time").isNotNull() & (F.col("event_time") < F.col("file_hour")))
    return timed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late"),
        F.max(F.timestamp_diff("MINUTE", F.col("event_time"), F.col("file_hour")))
        .cast("bigint").alias("max_minutes"))


def hourly_query_counts(timed: DataFrame) -> DataFrame:
    """Searches per (event hour, query); rows without an event time are left out."""
    return (timed.where(F.col("event_time").isNotNull())
            .groupBy(start_of_hour(F.col("event_time")).alias("hour"),
                     "query")
            .agg(F.count(F.lit(1)).alias("cnt")))


def sessionize(timed: DataFrame, gap_seconds: int = 1800, bucket: str = "hour") -> DataFrame:
    """Cut each user's clicks into sessions split by gaps over ``gap_seconds``.

    Returns ``user_id, session_start, session_end, clicks, queries``.

    A crawler can own a large share of all clicks, so no step puts one
    user's clicks in one task:

    1. clicks collapse to (user, second, query) counts, then to (user,
       second) points, each with a map-side partial count;
    2. points are ordered only within (user, hour bucket) windows;
    3. the gap before a bucket's first point comes from a window over one
       summary row per (user, bucket);
    4. the session a bucket starts in is carried in the same way;
    5. distinct queries per session are counted after a join on
       (user, second), which spreads a hot user over many tasks.

    The (user, second, query) counts and the flagged points are written as
    tables under the session's checkpoint folder: each is read by several later
    steps, and cutting the lineage keeps a lost executor from replaying the
    whole chain.
    """
    t = F.col("event_time")
    per_query = (timed.where(t.isNotNull())
                 .groupBy("user_id", "event_time", "query").agg(F.count(F.lit(1)).alias("n")))
    per_query = materialize(per_query, "clicks_per_second")
    points = (per_query.groupBy("user_id", "event_time").agg(F.sum("n").alias("clicks"))
              .select("*", F.date_trunc(bucket, t).cast("timestamp_ntz").alias("_b")))
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("event_time")
    per_user = Window.partitionBy("user_id").orderBy("_b")
    last_in_bucket = (points.groupBy("user_id", "_b").agg(F.max("event_time").alias("_last"))
                      .select("user_id", "_b", F.lag("_last").over(per_user).alias("_prev_last")))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    starts = F.when(prev.isNull() | (t > F.timestamp_add("SECOND", F.lit(gap_seconds), prev)), t)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = (points.join(last_in_bucket, ["user_id", "_b"])
               .select("*", F.lag("event_time").over(in_bucket).alias("_prev"))
               .select("*", starts.alias("_start"))
               .select("user_id", "_b", "event_time", "clicks", "_start",
                       F.max("_start").over(running).alias("_local_start")))
    flagged = materialize(flagged, "session_starts")

    earlier = per_user.rowsBetween(Window.unboundedPreceding, -1)
    carry = (flagged.groupBy("user_id", "_b").agg(F.max("_start").alias("_bucket_start"))
             .select("user_id", "_b", F.max("_bucket_start").over(earlier).alias("_carry")))
    assigned = flagged.join(carry, ["user_id", "_b"]).select(
        "user_id", "event_time", "clicks",
        F.coalesce(F.col("_local_start"), F.col("_carry")).alias("session_start"))

    sessions = assigned.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.sum("clicks").alias("clicks"))
    distinct_queries = (per_query.join(assigned.select("user_id", "event_time", "session_start"),
                                       ["user_id", "event_time"])
                        .select("user_id", "session_start", "query").distinct()
                        .groupBy("user_id", "session_start")
                        .agg(F.count(F.lit(1)).alias("queries")))
    return sessions.join(distinct_queries, ["user_id", "session_start"]).select(
        "user_id", "session_start", "session_end", "clicks", "queries")
