"""Archives built in the test, the store's merge ledger and its export."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from searchlens.operators import counts
from searchlens.sources import archives, store


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def archive_rows(spark):
    good = _zip([("2026-12-01/clicks-00.log", "a\r\nb\n\nc"),
                 ("2026-12-01/clicks-01.log", "d\n"),
                 ("MANIFEST.txt", "not a log\n"),
                 ("2026-12-01/empty.log", "")])
    no_logs = _zip([("MANIFEST.txt", "x\n")])
    cut = good[: len(good) // 2]
    t = dt.datetime(2026, 12, 16)
    rows = [("/arc/a.zip", t, len(good), bytearray(good)),
            ("/arc/b.zip", t, len(no_logs), bytearray(no_logs)),
            ("/arc/c.zip", t, len(cut), bytearray(cut)),
            ("/arc/d.zip.part", t, len(good), bytearray(good))]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp_ntz, length long, content binary")


def test_unpack_lines_and_inventory(spark):
    unpacked = archives.unpack_archives(archive_rows(spark))
    lines = sorted((r["member"], r["line"]) for r in archives.archive_lines(unpacked).collect())
    assert lines == [("2026-12-01/clicks-00.log", ""), ("2026-12-01/clicks-00.log", "a"),
                     ("2026-12-01/clicks-00.log", "b"), ("2026-12-01/clicks-00.log", "c"),
                     ("2026-12-01/clicks-01.log", "d")]
    inv = {r["path"]: (r["readable"], r["log_members"], r["lines"])
           for r in archives.archive_inventory(unpacked).collect()}
    assert inv == {"/arc/a.zip": (True, 3, 5), "/arc/b.zip": (True, 0, 0),
                   "/arc/c.zip": (False, None, None), "/arc/d.zip.part": (False, None, None)}


def test_member_lines():
    lines = lambda data: list(archives.member_lines(io.BytesIO(data)))
    assert lines(b"x\r\ny\r") == ["x", "y\r"]
    assert lines(b"") == []
    assert lines(b"\n") == [""]
    # Made-up damage: a character cut off by the line's end.
    assert lines("天\n气".encode()[:-1]) == ["天", "�"]
    assert lines("天".encode()[:2] + b"\r\nx") == ["�", "x"]


def test_merge_counts_is_order_free(spark):
    a = spark.createDataFrame([("u", "q", 2), ("v", "q", 1)], "user_id string, query string, cnt long")
    b = spark.createDataFrame([("u", "q", 3), ("w", "r", 4)], "user_id string, query string, cnt long")
    empty = a.limit(0)
    ab = sorted(tuple(r) for r in counts.merge_counts([a, b], ["user_id", "query"]).collect())
    ba = sorted(tuple(r) for r in counts.merge_counts([b, a], ["user_id", "query"]).collect())
    assert ab == ba == [("u", "q", 5), ("v", "q", 1), ("w", "r", 4)]
    assert sorted(tuple(r) for r in counts.merge_counts([a, empty], ["user_id", "query"]).collect()) \
        == sorted(tuple(r) for r in a.collect())


def test_store_merge_is_idempotent(spark, scratch):
    table = store.StoreTable(spark, scratch)
    dump = spark.createDataFrame([(0, "u", "q", 2.0), (3, "junk", "x", 1.0)],
                                 "db int, zkey string, member string, score double")
    delta = spark.createDataFrame([(0, "u", "q", 1.0), (2, "hotwordlist", "q", 1.0)],
                                  "db int, zkey string, member string, score double")
    table.merge(dump, "dump")
    first = sorted(tuple(r) for r in table.merge(delta, "batch-1").collect())
    again = sorted(tuple(r) for r in table.merge(delta, "batch-1").collect())
    assert first == again == [(0, "u", "q", 3.0), (2, "hotwordlist", "q", 1.0), (3, "junk", "x", 1.0)]


def test_export_one_connection_per_partition_in_bounded_chunks(spark, tmp_path):
    import json
    import os

    class FileWriter:
        """Stands in for a live store client: appends each transaction it gets
        to its own file, so the test can see what every connection sent."""

        def __init__(self, folder):
            import os
            import uuid

            self.path = os.path.join(folder, uuid.uuid4().hex + ".json")

        def apply(self, entries):
            import json

            with open(self.path, "a") as fh:
                fh.write(json.dumps(entries) + "\n")

        def close(self):
            pass

    rows = [(i % 3, f"k{i}", f"m{i}", float(i)) for i in range(25)]
    df = spark.createDataFrame(rows, "db int, zkey string, member string, score double").repartition(2)
    folder = str(tmp_path)
    store.export_sorted_sets(df, lambda: FileWriter(folder), chunk_size=4)
    files = os.listdir(folder)
    assert 1 <= len(files) <= 2
    sent = []
    for name in files:
        with open(os.path.join(folder, name)) as fh:
            for line in fh:
                chunk = json.loads(line)
                assert 1 <= len(chunk) <= 4
                sent += [tuple(e) for e in chunk]
    assert sorted(sent) == sorted(rows)


def test_consistency_finds_disagreements(spark):
    dump = spark.createDataFrame(
        [(2, "hotwordlist", "a", 3.0), (0, "u1", "a", 1.0), (0, "u2", "a", 2.0),
         (2, "hotwordlist", "b", 5.0), (0, "u1", "b", 4.0), (0, "u1", "c", 1.0)],
        "db int, zkey string, member string, score double")
    got = sorted(tuple(r) for r in store.consistency(dump).collect())
    assert got == [("b", 5.0, 4.0), ("c", 0.0, 1.0)]
    assert store.store_views(dump).where(F.col("view") == "query_counts").count() == 2


def test_archive_hot_queries_match_a_count_of_the_archived_lines(spark, small_dir):
    from searchlens.operators import parse
    from searchlens.plans import archives as plans
    from searchlens.sources import tables

    lines = archives.archive_lines(archives.unpack_archives(tables.log_archives(spark, small_dir)))
    exact = {}
    for r in parse.search_records(lines).select("query").collect():
        exact[r["query"]] = exact.get(r["query"], 0) + 1
    by_query = sorted(exact.items(), key=lambda kv: kv[0].encode("utf-8"), reverse=True)
    ranked = sorted(by_query, key=lambda kv: -kv[1])[:101]
    got = plans.archive_hot_queries(spark, small_dir).orderBy("pos").collect()
    assert [(r["query"], r["cnt"]) for r in got] == ranked
    assert [r["pos"] for r in got] == list(range(1, len(ranked) + 1))
