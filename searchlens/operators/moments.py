"""Rankings as they stood at many moments, without counting anew for each of them.

A count stands from the click that made it until the next one for the same member, so it is
valid over a range of moments.  Each range is cut into a few blocks of a binary tree over all
moments, and a block keeps only its best counts.  Handed down the tree, these give the ranking
of every single moment.  The work grows with the clicks and with the rows returned, not
with clicks times moments, and no step follows the clicks one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.operators import rank
from searchlens.session import materialize

#: Levels of the tree that counts are handed down at a time: one row becomes 64 at most.
STEP = 6


def number_moments(events: DataFrame, moments: DataFrame) -> DataFrame:
    """Every time ``at`` of both tables, and the number (from 0) of the first of the ``moments``
    at or after it as ``moment``.

    Times are put in order within each hour only; one row an hour carries the numbers on."""
    at = F.col("at")
    times = (events.select("at", F.lit(0).alias("n")).unionByName(moments.select("at", F.lit(1).alias("n")))
             .where(at.isNotNull()).groupBy("at").agg(F.max("n").alias("n"))
             .withColumn("hour", F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), at)))
    times = materialize(times, "times")
    earlier = lambda window: F.coalesce(
        F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = times.groupBy("hour").agg(F.sum("n").alias("n")).select(
        "hour", earlier(Window.orderBy("hour")).alias("before"))
    return times.select("at", "hour", earlier(Window.partitionBy("hour").orderBy("at")).alias("within")).join(
        hours, "hour").select("at", (F.col("before") + F.col("within")).alias("moment"))


def _blocks(valid: DataFrame) -> DataFrame:
    """Cut each range of moments from ``start`` to before ``end`` into blocks: block ``b`` of a
    ``level`` holds the 2^level moments from b * 2^level on."""
    level = F.col("level")
    shift = lambda number: F.call_function("shiftright", number, level)
    first, last = F.col("first"), F.col("last")
    odd = lambda number: (number % 2 == 1) & (first < last)
    levels = F.sequence(F.lit(0), F.length(F.bin(F.col("end") - F.col("start"))) - 1)
    return (valid.select("*", F.explode(levels).alias("level"))
            .select("*", (-shift(-F.col("start"))).alias("first"), shift(F.col("end")).alias("last"))
            .select("level", "member", "cnt", F.explode(F.array_compact(F.array(
                F.when(odd(first), first), F.when(odd(last), last - 1)))).alias("block")))


def _hand_down(blocks: DataFrame, level: int, k: int) -> DataFrame:
    """Give the counts of ``blocks`` to the blocks of a lower ``level`` within them."""
    down = F.col("level") - level
    start = F.call_function("shiftleft", F.col("block"), down)
    end = F.call_function("shiftleft", F.col("block") + 1, down) - 1
    inner = blocks.select(F.lit(level).alias("level"), F.explode(F.sequence(start, end)).alias("block"),
                          "member", "cnt")
    return rank.top_k_per_key(inner, "block", k, "cnt", "member")


def top_k_at(events: DataFrame, moments: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent members among the ``events`` (``at``, ``member``) up to each of the
    ``moments`` (``at``), its own time included.

    Returns ``at, pos, member, cnt``, once for equal moments.  A moment before the first event
    has no rows."""
    numbered = materialize(number_moments(events, moments), "moments")
    asked = moments.select("at").distinct().join(numbered, "at")
    n = asked.count()
    # One row per member and time, then per member and moment: a hot member has few rows.
    counted = events.groupBy("member", "at").agg(F.count(F.lit(1)).alias("n")).join(numbered, "at").where(
        F.col("moment") < n).groupBy("member", "moment").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("member").orderBy("moment")
    valid = counted.select("member", F.sum("n").over(own).alias("cnt"), F.col("moment").alias("start"),
                           F.lead("moment", 1, n).over(own).alias("end"))
    blocks = materialize(rank.top_k_per_key(_blocks(valid), ["level", "block"], k, "cnt", "member")
                         .drop("pos"), "blocks")
    found = None
    for level in reversed(range(0, max(n.bit_length(), 1), STEP)):
        here = blocks.where(F.col("level").between(level, level + STEP - 1))
        found = _hand_down(here if found is None else here.unionByName(found.drop("pos")), level, k)
    return found.join(asked, F.col("block") == F.col("moment")).select(
        "at", F.col("pos").cast("int"), "member", "cnt")
