"""An exactly-once store of per-micro-batch count deltas.

Layout under one root (shared storage, owned by one streaming checkpoint,
because a new checkpoint restarts batch ids at 0):

    <root>/deltas/batch_id=<N>/view=<V>/    deltas of batch N, all views in one write
    <root>/<output>/batch_id=<N>/           other per-batch outputs (quarantine, sketches)
    <root>/_commits/batch_id=<N>            marker: every output of batch N is written
    <root>/_snapshots/upto=<N>/view=<V>/    totals of all committed batches <= N
    <root>/_snapshots/_done/upto=<N>        marker: snapshot N is complete (-1: before any batch)

Every view is stored in the sorted-set layout ``zkey, member, cnt`` (keys
as text, the second key empty for one-key views) and typed again on read.
A batch writes its folder with ``overwrite``, so a replayed batch id
replaces its output instead of adding to it.  The commit marker is written
only after every output, and readers take only marked batches, so all views
always reflect the same set of batches.  A batch whose marker already exists
is skipped on replay.

Readers combine the newest complete snapshot with the committed batches after
it; compaction folds those batches into a new snapshot so readers never scan
thousands of small batch folders.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORED = ["view", "zkey", "member", "cnt"]
STORED_SCHEMA = "zkey string, member string, cnt bigint, view string"


class DeltaStore:
    def __init__(self, spark: SparkSession, root: str, views: dict[str, list[tuple[str, str]]]):
        """``views`` maps a view name to its typed key columns (one or two),
        e.g. ``[("query", "string")]``; every view also has a summed ``cnt``.
        Other per-batch outputs are written with ``write_output`` and read
        back unsummed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_types = {v: list(k) for v, k in views.items()}
        self.views = {v: [name for name, _ in k] for v, k in views.items()}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # --- markers ----------------------------------------------------------

    def ids_in(self, rel: str, prefix: str) -> list[int]:
        path = self._Path(f"{self.root}/{rel}")
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(prefix):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def touch(self, rel: str) -> None:
        self._fs.create(self._Path(f"{self.root}/{rel}"), True).close()

    def _exists(self, rel: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/{rel}"))

    def committed_ids(self) -> list[int]:
        return self.ids_in("_commits", "batch_id=")

    def is_committed(self, batch_id: int) -> bool:
        return self._exists(f"_commits/batch_id={batch_id}")

    def snapshot_id(self) -> int:
        done = self.ids_in("_snapshots/_done", "upto=")
        return done[-1] if done else -1

    def claim(self, checkpoint: str) -> None:
        """Tie the store to a checkpoint, or fail if it belongs to another, or
        if the checkpoint was emptied since batches were committed."""
        owner = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()
        owners = self._fs.exists(self._Path(f"{self.root}/_owner"))
        begun = self._Path(f"{checkpoint}/offsets")
        begun = begun.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(begun)
        if (owners and not self._exists(f"_owner/{owner}")) or (self.committed_ids() and not begun):
            raise ValueError(f"{self.root} holds counts of another checkpoint than {checkpoint}")
        self.touch(f"_owner/{owner}")

    # --- layout conversion -------------------------------------------------

    def to_stored(self, view: str, df: DataFrame) -> DataFrame:
        keys = self.views[view]
        member = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit("")
        return df.select(F.lit(view).alias("view"), F.col(keys[0]).cast("string").alias("zkey"),
                         member.alias("member"), F.col("cnt").cast("bigint").alias("cnt"))

    def from_stored(self, view: str, df: DataFrame) -> DataFrame:
        typed = self.key_types[view]
        cols = [F.col("zkey").cast(typed[0][1]).alias(typed[0][0])]
        if len(typed) > 1:
            cols.append(F.col("member").cast(typed[1][1]).alias(typed[1][0]))
        extra = ["batch_id"] if "batch_id" in df.columns else []
        return df.where(F.col("view") == view).select(*extra, *cols, "cnt")

    # --- writing a batch -------------------------------------------------------

    def write_views(self, batch_id: int, deltas: dict[str, DataFrame]) -> None:
        """All summed views of one batch in a single write."""
        stored = reduce(lambda a, b: a.unionByName(b),
                        [self.to_stored(v, df) for v, df in deltas.items()])
        (stored.where(F.col("cnt") != 0).write.mode("overwrite").partitionBy("view")
         .parquet(f"{self.root}/deltas/batch_id={batch_id}"))

    def write_output(self, name: str, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def has_base(self) -> bool:
        return self._exists("_snapshots/_done/upto=-1")

    def write_base(self, views: dict[str, DataFrame]) -> None:
        """Counts from before the first batch, as the snapshot that all batches follow.

        Once they are complete, they stay as they are; a new try replaces a broken one."""
        if not self.has_base():
            stored = reduce(lambda a, b: a.unionByName(b),
                            [self.to_stored(v, df) for v, df in views.items()])
            stored.write.mode("overwrite").partitionBy("view").parquet(f"{self.root}/_snapshots/upto=-1")
            self.touch("_snapshots/_done/upto=-1")

    def commit(self, batch_id: int) -> None:
        self.touch(f"_commits/batch_id={batch_id}")

    # --- reading -----------------------------------------------------------

    def read_batches(self, name: str, ids: list[int], schema: str | None = None
                     ) -> DataFrame | None:
        """The folders of the given batches only, each opened by its path, so
        the cost of listing does not grow with every batch ever written."""
        paths = [f"{self.root}/{name}/batch_id={i}" for i in ids
                 if self._exists(f"{name}/batch_id={i}")]
        if not paths:
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        if schema:  # else read from the files, of which an empty output may have none
            reader = reader.schema(f"{schema}, batch_id bigint")
        return reader.parquet(*paths).withColumn("batch_id", F.col("batch_id").cast("bigint"))

    def outputs(self, name: str, schema: str) -> DataFrame:
        """Rows of a per-batch output over every committed batch, with batch_id."""
        df = self.read_batches(name, self.committed_ids(), schema)
        if df is None:
            return self.spark.createDataFrame([], "batch_id bigint, " + schema)
        return df

    def _stored_deltas(self, after: int, upto: int | None = None) -> DataFrame | None:
        ids = [i for i in self.committed_ids() if i > after and (upto is None or i <= upto)]
        df = self.read_batches("deltas", ids, STORED_SCHEMA)
        return None if df is None else df.select("batch_id", *STORED)

    def batch_deltas(self, view: str, after: int = -1) -> DataFrame:
        """Committed deltas of ``view`` with ``batch_id`` (batches > ``after``)."""
        stored = self._stored_deltas(after)
        if stored is None:
            cols = [f"{k} {t}" for k, t in self.key_types[view]]
            return self.spark.createDataFrame([], ", ".join(["batch_id bigint"] + cols + ["cnt bigint"]))
        return self.from_stored(view, stored)

    def _stored_totals(self, upto: int | None = None) -> DataFrame | None:
        snap = self.snapshot_id()
        parts = []
        stored = self._stored_deltas(snap, upto)
        if stored is not None:
            parts.append(stored.drop("batch_id"))
        if self._exists(f"_snapshots/_done/upto={snap}"):
            parts.append(self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.root}/_snapshots/upto={snap}")
                         .select(*STORED))
        if not parts:
            return None
        if stored is None:  # a snapshot has every key once
            return parts[0]
        unioned = reduce(lambda a, b: a.unionByName(b), parts)
        return unioned.groupBy("view", "zkey", "member").agg(F.sum("cnt").alias("cnt"))

    def totals(self, view: str) -> DataFrame:
        """All-time totals of ``view``: newest snapshot plus later batches."""
        stored = self._stored_totals()
        if stored is None:
            cols = [f"{k} {t}" for k, t in self.key_types[view]]
            return self.spark.createDataFrame([], ", ".join(cols + ["cnt bigint"]))
        return self.from_stored(view, stored)

    def compact(self, upto: int | None = None) -> int:
        """Fold committed batches up to ``upto`` (default: the newest) into a
        snapshot; returns the snapshot's batch id.  Idempotent."""
        ids = self.committed_ids()
        if upto is None:
            upto = ids[-1] if ids else -1
        snap = self.snapshot_id()
        if upto <= snap:
            return snap
        stored = self._stored_totals(upto)
        if stored is None:
            return snap
        (stored.write.mode("overwrite").partitionBy("view")
         .parquet(f"{self.root}/_snapshots/upto={upto}"))
        self.touch(f"_snapshots/_done/upto={upto}")
        return upto
