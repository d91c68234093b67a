"""The sorted-set store: reading its dump, merging into it, exporting to it.

The store keeps one sorted set per key in three databases:

* db 0 -- key a user id, members that user's queries (``user_query_counts``);
* db 1 -- key a term, members the users of it (``term_user_counts``);
* db 2 -- key ``hotwordlist``, members queries (``query_counts``).

Scores are running counts.  A dump of the store is a table
``db, zkey, member, score``; other databases are carried along untouched.

Writes always carry absolute scores, never increments, so a retried task or
a replayed batch leaves the store in the same state.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators.counts import HOT_LIST_KEY

STORE_COLUMNS = ["db", "zkey", "member", "score"]


def view_of_db() -> F.Column:
    return (F.when(F.col("db") == 0, "user_query_counts")
            .when(F.col("db") == 1, "term_user_counts")
            .when(F.col("db") == 2, "query_counts"))


def store_views(dump: DataFrame) -> DataFrame:
    """The dump's three databases as ``view, zkey, member, cnt``."""
    return dump.where(F.col("db").isin(0, 1, 2)).select(
        view_of_db().alias("view"), "zkey", "member",
        F.col("score").cast("bigint").alias("cnt"))


def to_store_layout(views: DataFrame) -> DataFrame:
    """``view, zkey, member, cnt`` to ``db, zkey, member, score``."""
    db = (F.when(F.col("view") == "user_query_counts", 0)
          .when(F.col("view") == "term_user_counts", 1)
          .when(F.col("view") == "query_counts", 2))
    return views.select(db.cast("int").alias("db"), "zkey", "member",
                        F.col("cnt").cast("double").alias("score"))


def hot_list(dump: DataFrame) -> DataFrame:
    return dump.where((F.col("db") == 2) & (F.col("zkey") == HOT_LIST_KEY)).select(
        F.col("member").alias("query"), "score")


def merge_scores(store: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` scores to ``store``; a missing entry counts 0 and
    nothing is removed."""
    both = store.select(*STORE_COLUMNS).unionByName(delta.select(*STORE_COLUMNS))
    return both.groupBy("db", "zkey", "member").agg(F.sum("score").alias("score"))


def consistency(dump: DataFrame) -> DataFrame:
    """Queries whose hot-list score differs from the sum of their per-user
    scores: ``query, hot_score, user_sum``.  One aggregation, no join."""
    hot = hot_list(dump).select("query", F.col("score").alias("h"), F.lit(0.0).alias("u"))
    users = dump.where(F.col("db") == 0).select(F.col("member").alias("query"),
                                                F.lit(0.0).alias("h"), F.col("score").alias("u"))
    sums = hot.unionByName(users).groupBy("query").agg(
        F.sum("h").alias("hot_score"), F.sum("u").alias("user_sum"))
    return sums.where(F.col("hot_score") != F.col("user_sum"))


def without_users(dump: DataFrame, users: DataFrame) -> DataFrame:
    """The store as if the given users (``user_id``) had never searched.

    Their sets go, they leave the sets of terms, and the hot list loses their clicks; queries
    that nobody else searched leave it.  All else stays, other databases included."""
    gone = users.select(F.col("user_id").alias("erased")).distinct()
    theirs = F.col("erased") == F.when(F.col("db") == 0, F.col("zkey")).when(F.col("db") == 1, F.col("member"))
    left = dump.select(*STORE_COLUMNS).join(gone, theirs, "left_anti")
    searched = dump.where("db = 0").join(gone, F.col("zkey") == F.col("erased"), "left_semi")
    less = searched.groupBy("member").agg(F.sum("score").alias("less")).select(
        F.lit(2).alias("db"), F.lit(HOT_LIST_KEY).alias("zkey"), "member", "less")
    lowered = left.join(less, ["db", "zkey", "member"], "left")
    return lowered.where("less IS NULL OR score > less").select(
        "db", "zkey", "member", (F.col("score") - F.coalesce("less", F.lit(0.0))).alias("score"))


# --- an upsertable store folder --------------------------------------------

class StoreTable:
    """A store kept as versioned Parquet snapshots plus a ledger of merged
    inputs.

    ``<root>/v=<n>`` holds the totals after the n-th merge and
    ``<root>/_ledger/<input id>`` records each merged input.  Merging an input
    whose id is already in the ledger does nothing, so rerunning a job after
    a failure cannot add its counts twice.  A new version is complete before
    its ledger entry is written; readers take the newest version that has one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm_fs = None

    # Filesystem access goes through Hadoop so it works on any shared storage.
    def _fs(self):
        if self._jvm_fs is None:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            self._jvm_fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(conf)
        return self._jvm_fs

    def _path(self, rel: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def _ledger(self) -> dict[str, int]:
        fs = self._fs()
        ledger = self._path("_ledger")
        if not fs.exists(ledger):
            return {}
        out = {}
        for status in fs.listStatus(ledger):
            name = status.getPath().getName()
            stream = fs.open(status.getPath())
            try:
                body = json.loads(stream.readUTF())
            finally:
                stream.close()
            out[name] = int(body["version"])
        return out

    def _write_ledger(self, input_id: str, version: int) -> None:
        stream = self._fs().create(self._path(f"_ledger/{input_id}"), True)
        try:
            stream.writeUTF(json.dumps({"version": version}))
        finally:
            stream.close()

    def version(self) -> int:
        ledger = self._ledger()
        return max(ledger.values()) if ledger else -1

    def read(self) -> DataFrame:
        v = self.version()
        if v < 0:
            return self.spark.createDataFrame([], "db int, zkey string, member string, score double")
        return self.spark.read.parquet(f"{self.root}/v={v}")

    def merge(self, delta: DataFrame, input_id: str) -> DataFrame:
        """Add ``delta`` (store layout) once per ``input_id``; return totals."""
        key = hashlib.sha256(input_id.encode("utf-8")).hexdigest()
        if key in self._ledger():
            return self.read()
        nxt = self.version() + 1
        merged = merge_scores(self.read(), delta)
        merged.write.mode("overwrite").parquet(f"{self.root}/v={nxt}")
        self._write_ledger(key, nxt)
        return self.read()


# --- export to a live store -------------------------------------------------

class SortedSetWriter(Protocol):
    """What the export needs from a store client (one per partition)."""

    def apply(self, entries: list[tuple[int, str, str, float]]) -> None:
        """Set the given (db, key, member, score) entries in one transaction."""

    def close(self) -> None: ...


def export_sorted_sets(entries: DataFrame, connect: Callable[[], SortedSetWriter],
                       chunk_size: int = 1000) -> None:
    """Write ``db, zkey, member, score`` rows through ``connect()``.

    One connection per non-empty partition; entries go in chunks of at most
    ``chunk_size``, each applied as one transaction.  Scores are absolute,
    so a retried task rewrites the same values.
    """

    def write_partition(rows: Iterable) -> None:
        client = None
        try:
            chunk: list[tuple[int, str, str, float]] = []
            for r in rows:
                chunk.append((int(r["db"]), r["zkey"], r["member"], float(r["score"])))
                if len(chunk) >= chunk_size:
                    client = client or connect()
                    client.apply(chunk)
                    chunk = []
            if chunk:
                client = client or connect()
                client.apply(chunk)
        finally:
            if client is not None:
                client.close()

    entries.select(*STORE_COLUMNS).foreachPartition(write_partition)


class RedisSortedSetWriter:
    """A ``SortedSetWriter`` over the ``redis`` package (imported lazily, so
    the library works without it): ``ZADD`` with absolute scores inside a
    ``MULTI``/``EXEC`` pipeline per database."""

    def __init__(self, host: str = "localhost", port: int = 6379, **kwargs):
        import redis

        self._factory = lambda db: redis.Redis(host=host, port=port, db=db, **kwargs)
        self._clients: dict[int, object] = {}

    def apply(self, entries: list[tuple[int, str, str, float]]) -> None:
        by_db: dict[int, list[tuple[str, str, float]]] = {}
        for db, key, member, score in entries:
            by_db.setdefault(db, []).append((key, member, score))
        for db, items in by_db.items():
            client = self._clients.setdefault(db, self._factory(db))
            pipe = client.pipeline(transaction=True)
            for key, member, score in items:
                pipe.zadd(key, {member: score})
            pipe.execute()

    def close(self) -> None:
        for client in self._clients.values():
            client.close()
