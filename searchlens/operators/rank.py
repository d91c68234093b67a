"""Rankings: global top-k, top-k per key, and exact pages of a sorted list.

Ties are broken by the member in descending code-point order (Spark compares
strings by UTF-8 bytes, which is the same order), so every ranking is total.

* A global top-k is ``orderBy(...).limit(k)``, which plans as a
  ``TakeOrderedAndProject``: each task keeps its own k best rows and only
  those reach the final merge -- no global sort.
* A per-key top-k is ``row_number`` over a window partitioned by the key and
  filtered to ``<= k``; Spark adds a partial ``WindowGroupLimit`` before the
  shuffle, so a hot key sends at most k rows per task.
* Positions in a sorted list use a range-partitioned sort plus per-partition
  offsets (the DataFrame form of ``zipWithIndex``), never a window without a
  partition key, which would pull every row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _order(score: str, tie: str) -> list[Column]:
    return [F.col(score).desc(), F.col(tie).desc()]


def top_k(df: DataFrame, k: int, score: str, tie: str, pos: str = "pos") -> DataFrame:
    """The k highest rows by ``score`` then ``tie`` (both descending), with
    positions 1..k."""
    best = df.orderBy(*_order(score, tie)).limit(k)
    # The window runs over at most k rows that already sit in one partition.
    return best.select(F.row_number().over(Window.orderBy(*_order(score, tie))).alias(pos), *df.columns)


def top_k_per_key(df: DataFrame, key: str | list[str], k: int, score: str, tie: str,
                  pos: str = "pos") -> DataFrame:
    """The k highest rows of every key, with positions 1..k per key."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*_order(score, tie))
    return (df.select("*", F.row_number().over(w).alias(pos))
            .where(F.col(pos) <= k))


def page_of_sorted(values: DataFrame, col: str, page: int, size: int) -> DataFrame:
    """One page of the distinct ``col`` values in ascending order.

    ``page`` below 1 means 1.  Returns ``pos`` (1..size), the value,
    ``has_prev`` and ``has_next``.  Only the first ``page * size + 1`` values
    are ever kept per task, so this suits the interactive case of reading
    near the top; ``with_positions`` serves arbitrary pages in bulk.
    """
    page = max(int(page), 1)
    start = (page - 1) * size
    head = values.select(col).orderBy(col).limit(start + size + 1)
    w = Window.orderBy(col)
    numbered = head.select(col, F.row_number().over(w).alias("_rn"))
    last = F.max("_rn").over(Window.partitionBy())
    return (numbered.select("*", last.alias("_last"))
            .where((F.col("_rn") > start) & (F.col("_rn") <= start + size))
            .select((F.col("_rn") - start).cast("int").alias("pos"), col,
                    F.lit(page > 1).alias("has_prev"),
                    (F.col("_last") > start + size).alias("has_next")))


def with_positions(spark: SparkSession, values: DataFrame, col: str,
                   pos: str = "pos", total: str | None = None) -> DataFrame:
    """Number the rows of ``values`` 1..n in ascending order of ``col``.

    The rows are range-partitioned and sorted, numbered within each
    partition, and shifted by the sizes of the partitions before them.  The
    partition id and in-partition index are written with the rows first, so
    counting and numbering see the same values.  Only one small row per partition is
    broadcast, a size bounded by the partition count.  ``total``, if given,
    names a column holding n.
    """
    from searchlens.session import materialize

    sorted_rows = values.repartitionByRange(col).sortWithinPartitions(col)
    tagged = materialize(sorted_rows.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")), "numbered")
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                           F.sum("_n").over(everything).alias("_total"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid").select(
        *values.columns, (F.col("_off") + local_index + 1).alias(pos),
        F.col("_total").alias(total or "_total"))
    return out if total else out.drop("_total")
