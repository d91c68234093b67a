"""Turning log lines into typed click records.

A line has six fields separated by single ASCII white-space characters:
time, user id, ``[query]``, URL rank, click order and URL.  A line that does
not parse is kept with a reason instead of failing the job:

* ``no_message``  -- there is no line at all (null), e.g. a bad envelope;
* ``field_count`` -- not exactly six tokens;
* ``short_query`` -- the query token has fewer than two characters;
* ``bad_int``     -- rank or click order is not a 32-bit integer.

The token array and the reject reason are each produced once per row
through a generator, so Catalyst cannot copy the split or the checks into
every derived column and predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import (
    int32_token,
    name_matches,
    not_empty,
    split_fields,
    strip_ends,
)

RECORD_COLUMNS = ["time", "user_id", "query", "url_rank", "click_order", "url"]


def scan_log_folder(lines: DataFrame, pattern: str = "*.log") -> DataFrame:
    """Keep rows whose file's base name matches the glob ``pattern``.

    With the default, rotated (``.log.1``) and partial (``.log.tmp``) copies
    are skipped.  Rows, repeats and empty lines are otherwise unchanged.
    """
    return lines.where(name_matches(F.col("file_name"), pattern))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the six record columns and ``reject_reason`` to every row.

    Rejected rows keep null record columns; accepted rows have a null reason.
    """
    tok = F.col("_tok")
    t = [F.get(tok, i) for i in range(6)]
    rank, click = int32_token(t[3]), int32_token(t[4])
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("no_message"))
        .when(F.size(tok) != 6, F.lit("field_count"))
        .when(F.length(t[2]) < 2, F.lit("short_query"))
        .when(rank.isNull() | click.isNull(), F.lit("bad_int"))
    )
    tokenized = (lines.select("*", F.explode(F.array(split_fields(F.col(line_col)))).alias("_tok"))
                 .select("*", F.explode(F.array(reason)).alias("reject_reason")))
    ok = F.col("reject_reason").isNull()
    return tokenized.select(
        *lines.columns,
        F.when(ok, t[0]).alias("time"),
        F.when(ok, t[1]).alias("user_id"),
        F.when(ok, strip_ends(t[2])).alias("query"),
        F.when(ok, rank).alias("url_rank"),
        F.when(ok, click).alias("click_order"),
        F.when(ok, t[5]).alias("url"),
        "reject_reason",
    )


def valid_records(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows that parsed, without the raw line and the reject column."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason", line_col)


def rejected(parsed: DataFrame, keep=("file_name", "line")) -> DataFrame:
    """Quarantine view: the original columns and why each row failed."""
    cols = [c for c in keep if c in parsed.columns]
    return parsed.where(F.col("reject_reason").isNotNull()).select(*cols, "reject_reason")


def for_counting(parsed: DataFrame, keep=("file_name", "line"), always=()) -> DataFrame:
    """What the quarantine and the counts need of parsed lines, to be kept while both are written.

    Rejected rows have their original columns ``keep``, valid rows only the user and the query.
    Both have the columns ``always``."""
    bad = F.col("reject_reason").isNotNull()
    return parsed.select(*[F.when(bad, F.col(c)).alias(c) for c in keep if c in parsed.columns],
                         *always, "reject_reason", "user_id", "query")


def searches(records: DataFrame) -> DataFrame:
    """Records with a non-empty query; every count is built from these."""
    return records.where(not_empty(F.col("query")))


def search_records(lines: DataFrame) -> DataFrame:
    """Lines to searches: parse, keep valid rows, drop empty queries."""
    return searches(valid_records(parse_lines(lines)))
