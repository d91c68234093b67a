"""Approximate answers with bounded memory: distinct counts, heavy hitters,
quantiles.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).  Sketches
  start in a compact list mode and grow to a fixed size, so millions of
  small groups stay cheap while a hot group stays bounded.  Values are
  hashed first so the empty user id counts as a user.
* Heavy hitters use frequent-items sketches (``approx_top_k``), one for each
  hash bucket of the values: one pass, a fixed number of tracked items.
* Quantiles use ``percentile_approx`` with a fixed accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators import rank

# HLL precision: 2**14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# Precision for a single global estimate: about 0.4% relative standard error.
HLL_LG_K_GLOBAL = 16
# Frequent-items sketches, and items that each tracks: 262,144 in all.
TOP_K_BUCKETS = 64
TOP_K_TRACKED = 4096
# Rank accuracy of percentile_approx: error about 1/10000 of n.
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(col), lg_k)).cast("double")


def approx_reach(searches: DataFrame, key: str, counted: str, out: str,
                 clicks: str = "cnt") -> DataFrame:
    """Per ``key``: exact clicks and an estimate of distinct ``counted``
    values, never more than the clicks."""
    per = searches.groupBy(key).agg(F.count(F.lit(1)).alias(clicks),
                                    distinct_estimate(counted).alias("_est"))
    return per.select(key, clicks, F.least(F.col("_est"), F.col(clicks).cast("double")).alias(out))


def approx_distinct(searches: DataFrame, col: str, out: str) -> DataFrame:
    return searches.agg(distinct_estimate(col, HLL_LG_K_GLOBAL).alias(out))


def approx_top(searches: DataFrame, col: str, k: int, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` most frequent values with estimated counts, in one pass.

    Values are dealt into ``TOP_K_BUCKETS`` buckets by hash, each with a sketch
    of its own, so that sketches are merged in as many tasks.  Each sketch is asked for twice as many items so ties at the cut are
    settled by the same rule as exact rankings (count, then value, both
    descending).
    """
    sketch = searches.groupBy(
        F.pmod(F.xxhash64(col), F.lit(TOP_K_BUCKETS)).alias("_bucket")).agg(
        F.expr(f"approx_top_k(`{col}`, {2 * k}, {tracked})").alias("_top"))
    items = sketch.select(F.explode("_top").alias("_i")).select(
        F.col("_i.item").alias(col), F.col("_i.count").cast("double").alias("cnt"))
    return rank.top_k(items, k, "cnt", col).select(F.col("pos").cast("int"), col, "cnt")


def approx_quantiles(values: DataFrame, col: str, qs: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``q, value`` for each requested quantile; values occur in the input."""
    arr = values.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return arr.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.value").cast("bigint").alias("value"))
