"""Live running counts kept in Spark's state store, with leaderboards.

``start_live_counts`` runs a streaming ``groupBy(keys).count()`` in update
mode: Spark keeps the all-time count of every key in its checkpointed state
store, and each micro-batch emits only the keys whose count changed, with
their new totals.  The sink writes those rows under the batch id
(overwritten on replay) and then a commit marker.

Running counts only grow, so a key's latest total is its largest emitted
value.  Every ``compact_every`` batches the sink folds the updates into a
snapshot of totals (the largest value per key), and readers take the newest
snapshot plus the updates after it, so reading never scans every batch.

A leaderboard is maintained from the same rows.  Counts only grow, so a key
that did not change in this batch and was not on the previous board cannot
overtake the 101 keys that beat it before.  The new board is therefore the
top k of (previous board) plus (best changed keys), each with its newest count -- work
proportional to the batch, not to the number of keys ever seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.operators import rank
from searchlens.streaming.deltas import DeltaStore

SNAPSHOTS = "totals"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _snapshot_id(store: DeltaStore) -> int:
    done = store.ids_in(f"{SNAPSHOTS}/_done", "upto=")
    return done[-1] if done else -1


def _totals(store: DeltaStore, keys: list[str], upto: int | None = None) -> DataFrame | None:
    """Largest emitted value per key: newest snapshot plus later updates."""
    snap = _snapshot_id(store)
    ids = [i for i in store.committed_ids() if i > snap and (upto is None or i <= upto)]
    parts = []
    updates = store.read_batches("updates", ids)
    if updates is not None:
        parts.append(updates.select(*keys, "cnt"))
    if snap >= 0:
        parts.append(store.spark.read.parquet(f"{store.root}/{SNAPSHOTS}/upto={snap}")
                     .select(*keys, "cnt"))
    if not parts:
        return None
    unioned = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return unioned.groupBy(*keys).agg(F.max("cnt").alias("cnt"))


def next_board(changed: DataFrame, board: DataFrame | None, keys: list[str], size: int,
               tie: str) -> DataFrame:
    """The ``size`` highest keys after a batch that gave ``changed`` keys their new counts.

    A key's larger count is its newest.  If that one is not among the best changed keys,
    these beat its older count as well, so only as many rows as the board has are compared."""
    best = rank.top_k(changed, size, "cnt", tie).select(*keys, "cnt")
    if board is not None:
        best = best.unionByName(board.select(*keys, "cnt")).groupBy(*keys).agg(F.max("cnt").alias("cnt"))
    return rank.top_k(best, size, "cnt", tie).select(F.col("pos").cast("int"), *keys, "cnt")


class LiveSink:
    def __init__(self, store: DeltaStore, keys: list[str], board_size: int | None,
                 tie: str | None, compact_every: int | None = 360,
                 publish: Callable[[DataFrame], None] | None = None):
        self.store = store
        self.keys = keys
        self.board_size = board_size
        self.tie = tie
        self.compact_every = compact_every
        self.publish = publish

    def compact(self, upto: int) -> None:
        if upto <= _snapshot_id(self.store):
            return
        totals = _totals(self.store, self.keys, upto)
        if totals is None:
            return
        totals.write.mode("overwrite").parquet(f"{self.store.root}/{SNAPSHOTS}/upto={upto}")
        self.store.touch(f"{SNAPSHOTS}/_done/upto={upto}")

    def previous_board(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        earlier = [i for i in self.store.committed_ids() if i < batch_id]
        if not earlier:
            return None
        return spark.read.parquet(f"{self.store.root}/board/batch_id={earlier[-1]}")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        updates = updates.select(*self.keys, "cnt")
        if self.store.is_committed(batch_id):
            # All is written, but Spark stopped before its own commit.  It saves the
            # counts in its state store only if the batch is read.
            updates.write.format("noop").mode("overwrite").save()
        else:
            self._write(updates, batch_id)
        if self.compact_every and batch_id - _snapshot_id(self.store) >= self.compact_every:
            self.compact(batch_id)

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        self.store.write_output("updates", batch_id, updates)
        written = spark.read.schema(updates.schema).parquet(
            f"{self.store.root}/updates/batch_id={batch_id}")
        if self.publish:
            self.publish(written)
        if self.board_size:
            self.store.write_output("board", batch_id, next_board(
                written, self.previous_board(spark, batch_id), self.keys, self.board_size, self.tie))
        self.store.commit(batch_id)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, which spills to
    disk, so the number of keys is not bound by executor memory.

    A micro-batch saves only its changes; whole copies of the state are saved in the background."""
    wanted = {STATE_STORE: ROCKSDB, CHANGELOG: "true"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_live_counts(rows: DataFrame, keys: list[str], root: str, checkpoint: str,
                      board_size: int | None = None, tie: str | None = None,
                      trigger: dict | None = None,
                      compact_every: int | None = 360) -> StreamingQuery:
    """Keep all-time counts per ``keys`` over a streaming DataFrame.

    The folder ``root`` belongs to the checkpoint; with another one, this fails."""
    totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    sink = LiveSink(DeltaStore(rows.sparkSession, root, {}), keys, board_size, tie, compact_every)
    return start_live_totals(totals, sink, checkpoint, trigger)


def start_live_totals(totals: DataFrame, sink: LiveSink, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write the totals of a streaming aggregation to ``sink`` as they change."""
    sink.store.claim(checkpoint)
    writer = (totals.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "10 seconds"})))
    with state_on_disk(totals.sparkSession):
        return writer.start()


def live_totals(spark: SparkSession, root: str, keys: list[str], schema: str,
                value: str = "bigint") -> DataFrame:
    """The newest total of every key over the committed batches."""
    totals = _totals(DeltaStore(spark, root, {}), keys)
    if totals is None:
        return spark.createDataFrame([], ", ".join(filter(None, [schema, f"cnt {value}"])))
    return totals


def latest_board(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The board of the newest committed batch."""
    store = DeltaStore(spark, root, {})
    ids = store.committed_ids()
    if not ids:
        return spark.createDataFrame([], "pos int, " + schema + ", cnt bigint")
    return spark.read.parquet(f"{store.root}/board/batch_id={ids[-1]}")
