"""Removing lines that repeat, exactly or within a few edits, in a corpus.

The first line stays, by document id and place in the document; later ones
that equal it, or that ``EDITS`` insertions, deletions or replacements of a character turn into
it, go.  Lines under ``LEAST_CHARS`` characters also repeat by chance: they
go only if they are equal, and only if ``LEAST_DOCS`` documents or more hold the line, as
menus and footers do.  Blank ones stay.

Each distinct longer line is reduced to hashes of its segments and of the places
where segments of a similar line could be (see :mod:`line_keys`).  Only the
few lines that share a hash with another are read again and compared, by the
edit distance within a band of ``EDITS`` around the diagonal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.line_keys import own_keys, probe_keys
from searchlens.llm.tables import broadcast_if_small
from searchlens.session import materialize

EDITS = 2
LEAST_CHARS = 24
LEAST_DOCS = 3


def _lines(docs: DataFrame) -> DataFrame:
    """All but short blank lines: ``key``, ``place`` (document and line number in one value that sorts
    like the pair), ``line``, ``chars`` and ``h``, the line's hash."""
    rows = docs.select("key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return rows.where((F.length("line") >= LEAST_CHARS) | F.col("line").rlike(r"\S")).select(
        "key", (F.col("key").cast("decimal(20,0)") * F.lit(1 << 32) + F.col("at"))
        .cast("decimal(38,0)").alias("place"),
        "line", F.length("line").alias("chars"), F.xxhash64("line").alias("h"))


def _letters(line: Column) -> Column:
    """How often eight common letters stand in the line."""
    return F.array(*[F.length(line) - F.length(F.replace(line, F.lit(x))) for x in "eatinosr"])


def _similar(line: Column, letters: Column, line2: Column, letters2: Column) -> Column:
    """Within ``EDITS`` of each other.  An edit changes two letters' counts by
    one at most; few other pairs pass that test and are compared in full."""
    apart = F.aggregate(F.zip_with(letters, letters2, lambda x, y: F.abs(x - y)), F.lit(0),
                        lambda total, x: total + x)
    return F.when(apart <= 2 * EDITS, F.levenshtein(line, line2, EDITS) >= 0).otherwise(False)


def _edited_lines(distinct: DataFrame, lines: DataFrame, keys: int, own: int) -> DataFrame:
    """Links between different lines within ``EDITS``: ``h`` goes, as ``like``
    stands earlier."""
    spread = distinct.select("h", "place", F.posexplode(F.array(
        *[F.col(f"k{i}") for i in range(keys)])).alias("i", "k"))
    shared = materialize(
        spread.groupBy("k").agg(F.count_if(F.col("i") < own).alias("own"), F.count("*").alias("n"))
        .where("own > 0 AND n > 1").select("k"), "shared")
    members = materialize(spread.join(broadcast_if_small(shared), "k").groupBy("k", "h").agg(
        F.min("i").alias("i"), F.min("place").alias("place")), "members")
    wanted = materialize(members.select("h").distinct(), "wanted")
    texts = materialize(lines.select("h", "line").join(broadcast_if_small(wanted), "h")
                        .groupBy("h").agg(F.min("line").alias("line"))
                        .withColumn("letters", _letters(F.col("line"))), "texts")
    rows = members.join(texts, "h").select("k", "h", "place", "line", "letters", (F.col("i") < own).alias("own"))
    # Lines like the first of their group are settled by it, so a family of
    # thousands makes as many links, not all its pairs.
    first = materialize(rows.where("own").groupBy("k").agg(F.min_by(
        F.struct("h", "place", "line", "letters"), "place").alias("first")), "first")
    rows = materialize(rows.join(first, "k").select(
        "*", ((F.col("h") == F.col("first.h")) | _similar(*map(F.col, (
            "line", "letters", "first.line", "first.letters")))).alias("settled")), "rows")
    led = rows.where("settled AND h <> first.h").select(
        "h", "place", F.col("first.h").alias("h2"), F.col("first.place").alias("place2"))
    one = rows.where("own").select("k", "h", "place", "line", "letters", "settled")
    other = rows.where("NOT settled").select("k", *[F.col(c).alias(f"{c}2") for c in
                                                     ("h", "place", "line", "letters", "own")])
    similar = _similar(*map(F.col, ("line", "letters", "line2", "letters2")))
    # Every pair with a line that is not settled, whichever of the two is shorter.
    rest = one.join(other, "k").where(
        (F.col("settled") | ~F.col("own2") | (F.col("h") < F.col("h2")))
        & similar).select("h", "place", "h2", "place2")
    probes = rows.where("NOT own AND settled").select("k", "h", "place", "line", "letters")
    rest = rest.union(probes.join(other.where("own2"), "k").where(similar).select("h", "place", "h2", "place2"))
    links = led.union(rest).where("h <> h2")
    later = F.col("place") > F.col("place2")
    return links.select(F.when(later, F.col("h")).otherwise(F.col("h2")).alias("h"),
                        F.least("place", "place2").alias("like")).groupBy("h").agg(
        F.min("like").alias("like"))


def _short_repeats(lines: DataFrame, least_docs: int) -> DataFrame:
    """Short lines that many documents hold: ``h`` and the ``first`` place."""
    return lines.where(F.col("chars") < LEAST_CHARS).groupBy("h", "key").agg(
        F.min("place").alias("place")).groupBy("h").agg(
        F.min("place").alias("first"), F.count("*").alias("docs")).where(
        F.col("docs") >= least_docs).select("h", "first")


def find_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        least_docs: int = LEAST_DOCS) -> DataFrame:
    """Every line that repeats an earlier one.

    Lines under ``LEAST_CHARS`` characters count from ``least_docs`` documents on; with 1, every
    exact repeat is found, however short.

    Returns ``key`` and ``line`` (from 0) of the repeat, and ``like_key`` and ``like_line``
    of the earlier line.  A line that repeats one which itself goes, goes too.
    Keys are integers; rows without key, and null texts, take no part.  Rows
    that share a key count as one document: of equal lines in equal places, all stay or
    all go.  Lines are told apart by a 64-bit hash.
    """
    docs = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text")).where(
        "key IS NOT NULL")
    all_lines = _lines(docs)
    lines = all_lines.where(F.col("chars") >= LEAST_CHARS)
    own, probe = (f(F.col("line"), F.col("chars"), EDITS) for f in (own_keys, probe_keys))
    hashes = {f"k{i}": k for i, k in enumerate(own + probe)}
    distinct = materialize(
        lines.select("h", "place", *[k.alias(name) for name, k in hashes.items()])
        .groupBy("h").agg(F.min("place").alias("place"), F.max("place").alias("last"),
                          *[F.min(name).alias(name) for name in hashes]), "distinct")
    edited = materialize(_edited_lines(distinct, lines, len(hashes), len(own)), "edited")
    marked = materialize(
        distinct.select("h", F.col("place").alias("first"), "last").join(edited, "h", "left")
        .where("last > first OR like IS NOT NULL").select("h", "first", "like")
        .unionByName(_short_repeats(all_lines, least_docs), allowMissingColumns=True), "marked")
    found = all_lines.select("h", "place").join(broadcast_if_small(marked), "h").where(
        "place > first OR like IS NOT NULL").select("place", F.coalesce("like", "first").alias("like"))
    line = lambda place: F.pmod(place, F.lit(1 << 32)).cast("int")
    doc = lambda place: F.floor((place - F.pmod(place, F.lit(1 << 32))) / F.lit(1 << 32)).cast("long")
    return found.distinct().select(
        doc(F.col("place")).alias(key), line(F.col("place")).alias("line"),
        doc(F.col("like")).alias("like_key"), line(F.col("like")).alias("like_line"))


def remove_lines(docs: DataFrame, repeated: DataFrame, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Take the lines of ``repeated`` out of the documents' text.

    Documents of which nothing is left go, too; ones that had no text before
    stay.  Other columns pass through."""
    gone = repeated.groupBy(F.col(key).alias("repeats of")).agg(
        F.collect_list("line").alias("repeated lines"))
    joined = docs.join(gone, docs[key] == gone["repeats of"], "left")
    lines = F.transform(F.array(F.split(docs[text], "\n")), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated lines")),
        lambda i: F.get(lines, i)))[0]
    left = joined.withColumn(text, F.when(F.col("repeated lines").isNull(), docs[text]).otherwise(
        F.array_join(lines, "\n")))
    return left.where(F.col("repeated lines").isNull() | (F.trim(F.col(text)) != "")).select(
        *[F.col(c) for c in docs.columns])
