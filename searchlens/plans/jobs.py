"""The count-views batch job shared by the log-folder and archive backfills.

Steps:

1. parse every input line once (a narrow projection is written for the next
   two steps); rejected lines go to a ``quarantine`` table with their
   reason, and the job carries on;
2. searches are counted per (user, query) and written as
   ``user_query_counts``;
3. ``query_counts`` and ``term_user_counts`` are derived from that written
   table, so the raw lines are parsed once for the counts and the derived
   views never re-read them;
4. the three views are returned as one ``view, zkey, member, cnt`` table.

All tables go to a fresh folder under the session's checkpoint root (shared
storage on a cluster), so a lost executor only re-runs its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import counts, parse, segment
from searchlens.session import materialize, work_dir


def segment_once(queries: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                 split: segment.RunSplitter = segment.segment_runs) -> DataFrame:
    """Terms of every distinct query, as a written table.

    The pieces of the queries are written too, as segmentation reads them
    several times.  A later join on ``query`` gets a plain scan on this side, so
    that adaptive execution can split a hot query."""
    pieces = materialize(segment.query_pieces(queries), "pieces")
    return materialize(segment.segment_pieces(pieces, dictionary, stop_words, split), "terms")


def write_count_views(spark: SparkSession, lines: DataFrame, dictionary: DataFrame,
                      stop_words: DataFrame, out: str,
                      keep=("file_name", "line")) -> dict[str, str]:
    """Run the job into folder ``out``; returns the path of every table."""
    paths = {name: f"{out}/{name}" for name in
             ("quarantine", "user_query_counts", "query_counts", "term_user_counts")}
    # Written once for both outputs, so the raw lines are read and parsed once.
    narrow = materialize(parse.for_counting(parse.parse_lines(lines), keep), "parsed")
    parse.rejected(narrow, keep).write.mode("overwrite").parquet(paths["quarantine"])
    searches = parse.searches(parse.valid_records(narrow))
    counts.user_query_counts(searches).write.mode("overwrite").parquet(paths["user_query_counts"])
    uqc = spark.read.parquet(paths["user_query_counts"])
    counts.query_counts_from_user_counts(uqc).write.mode("overwrite").parquet(paths["query_counts"])
    terms = segment_once(uqc.select("query").distinct(), dictionary, stop_words)
    counts.term_user_counts(uqc, terms).write.mode("overwrite").parquet(paths["term_user_counts"])
    return paths


def read_views(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return counts.as_views(spark.read.parquet(paths["query_counts"]),
                           spark.read.parquet(paths["user_query_counts"]),
                           spark.read.parquet(paths["term_user_counts"]))


def count_views_job(spark: SparkSession, lines: DataFrame, dictionary: DataFrame,
                    stop_words: DataFrame, job: str, keep=("file_name", "line")) -> DataFrame:
    paths = write_count_views(spark, lines, dictionary, stop_words, work_dir(spark, job), keep)
    return read_views(spark, paths).select(*counts.VIEW_COLUMNS).where(F.col("cnt") > 0)


def count_log_folder(spark: SparkSession, folder: str, lexicon: DataFrame,
                     stop_words: DataFrame, pattern: str = "*.log") -> DataFrame:
    """The count-views job over a folder of log files on shared storage:
    every line of every file matching ``pattern`` (found recursively)."""
    from searchlens.sources.logfolder import read_log_folder

    return count_views_job(spark, read_log_folder(spark, folder, pattern),
                           segment.clean_lexicon(lexicon).select("word"),
                           segment.clean_stop_words(stop_words), "count_log_folder")
