"""Query segmentation: splitting unspaced Chinese queries into terms.

Rule:

1. Cut the query into maximal runs of Han-script characters and maximal runs
   of other letters or digits (Unicode L and N).  Everything else -- ``+``,
   blanks, punctuation -- separates.
2. A non-Han run is one term, lower-cased.
3. A Han run is split left to right: at each position take the longest
   dictionary word starting there, else the single character.
4. Terms equal to a stop word are dropped.  Order and repeats are kept.

The work is a chain of joins and aggregations, all JVM-side:

* distinct Han runs are taken over all queries, so each run is matched once;
* every place of a run is joined to the lengths of the dictionary words that begin
  alike, and the substrings of these lengths to the dictionary -- Catalyst broadcasts it when
  its statistics say it is small and shuffles both sides when it is not, so
  no dictionary size is assumed;
* the matches are gathered into one small list per run, and a higher-order
  ``aggregate`` walks the run greedily, taking the longest match at each
  position it visits;
* runs are joined back to their queries, stop words are removed with a join,
  and terms are reassembled in order per query.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import ASCII_WS
from searchlens.session import ship_by_value

ship_by_value(__name__)

RunSplitter = Callable[[DataFrame, DataFrame], DataFrame]

HAN_RUN = "\\p{IsHan}+"
OTHER_RUN = "[\\p{L}\\p{N}&&[^\\p{IsHan}]]+"
PIECE = f"({HAN_RUN}|{OTHER_RUN})"
HAN_START = "\\A\\p{IsHan}"
HAN_ONLY = "\\A\\p{IsHan}+\\z"
SINGLE_HAN = "\\A\\p{IsHan}\\z"


def trim_ascii(c: Column) -> Column:
    return F.regexp_replace(c, f"\\A{ASCII_WS}+|{ASCII_WS}+\\z", "")


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Dictionary words trimmed of ASCII white space, empty ones dropped, one
    row per word with the number of raw entries that trim to it."""
    word = trim_ascii(F.col("word"))
    return (lexicon.select(word.alias("word")).where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("entries")))


def weighted_lexicon(lexicon: DataFrame) -> DataFrame:
    """Dictionary words with their ``weight``: the largest frequency given for a word, but
    at least 1."""
    word = trim_ascii(F.col("word"))
    return (lexicon.select(word.alias("word"), "freq").where(F.col("word") != "")
            .groupBy("word").agg(F.greatest(F.max("freq"), F.lit(1)).cast("double").alias("weight")))


def clean_stop_words(stop_words: DataFrame) -> DataFrame:
    """Stop words trimmed and lower-cased, each once."""
    word = F.lower(trim_ascii(F.col("word")))
    return stop_words.select(word.alias("word")).where(F.col("word") != "").distinct()


def _greedy_walk(piece: Column, matches: Column) -> Column:
    """Forward maximum matching over one Han run, given the run's dictionary
    matches as (pos, width) pairs.  The longest match is looked up only at
    the positions the walk visits."""
    n = F.length(piece)

    def step(acc: Column, i: Column) -> Column:
        here = F.transform(F.filter(matches, lambda m: m["pos"] == i), lambda m: m["width"])
        width = F.coalesce(F.array_max(here), F.lit(1))
        moved = F.struct((i + width).alias("nxt"),
                         F.array_append(acc["out"], piece.substr(i + 1, width)).alias("out"))
        return F.when(i == acc["nxt"], moved).otherwise(acc)

    start = F.struct(F.lit(0).alias("nxt"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(F.sequence(F.lit(0), n - 1), start, step, lambda acc: acc["out"])


def run_matches(runs: DataFrame, words: DataFrame, least: int = 2) -> DataFrame:
    """Where words of at least ``least`` characters stand in distinct Han runs: ``piece,
    matches``, an array of ``pos``, ``width`` and what else ``words`` holds besides ``word``.

    At each place, only those lengths are looked up that some word with the same first two
    characters has, so one long entry does not make every long substring a candidate."""
    piece, extra = F.col("piece"), [c for c in words.columns if c != "word"]
    words = words.where(F.col("word").rlike(HAN_ONLY) & (F.length("word") >= least))
    lengths = words.groupBy(F.substring("word", 1, 2).alias("start")).agg(
        F.collect_set(F.length("word")).alias("widths"))
    places = runs.where(F.length(piece) >= least).select(
        "piece", F.explode(F.sequence(F.lit(0), F.length(piece) - least)).alias("pos"))
    starts = F.array_distinct(F.array(*[piece.substr(F.col("pos") + 1, F.lit(n))
                                        for n in range(least, 3)]))
    candidates = (places.select("piece", "pos", F.explode(starts).alias("start"))
                  .join(lengths, "start").select("piece", "pos", F.explode("widths").alias("width"))
                  .where(F.col("pos") + F.col("width") <= F.length(piece)))
    found = candidates.select(
        "*", piece.substr(F.col("pos") + 1, F.col("width")).alias("word")).join(words, "word")
    return found.groupBy("piece").agg(
        F.collect_list(F.struct("pos", "width", *extra)).alias("matches"))


def segment_runs(runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Split distinct Han runs (``piece``) into dictionary words: ``piece, words``."""
    found = runs.join(run_matches(runs, dictionary.select("word")), "piece", "left")
    matches = F.coalesce(F.col("matches"), F.array().cast("array<struct<pos:int,width:int>>"))
    return found.select("piece", _greedy_walk(F.col("piece"), matches).alias("words"))


#: Splits whose products differ by less than this share are equally likely.
EQUALLY_LIKELY = 1e-9


def likeliest_split(piece: str, matches: list[tuple[int, int, float]], total: float) -> list[str]:
    """The pieces of a run whose weights, each divided by ``total``, have the greatest
    product.  ``matches`` holds place, length and weight of the words in the run; other single
    characters weigh 1.  Of equally likely splits, the one whose first differing piece is longer."""
    options = [{1: -log(total)} for _ in piece]
    for pos, width, weight in matches:
        options[pos][width] = log(weight) - log(total)
    best = [0.0] * (len(piece) + 1)
    for i in range(len(piece) - 1, -1, -1):
        best[i] = max(cost + best[i + width] for width, cost in options[i].items())
    words, i, slack = [], 0, EQUALLY_LIKELY
    while i < len(piece):
        loss, width = next((loss, width) for width in sorted(options[i], reverse=True)
                           if (loss := best[i] - options[i][width] - best[i + width]) <= slack)
        words.append(piece[i:i + width])
        i, slack = i + width, slack - loss
    return words


def likeliest_runs(runs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Split distinct Han runs into their likeliest words: ``piece, words``.

    ``dictionary`` has a ``weight`` for every word.  Built-in expressions would copy the
    part solved so far at every character, so the walk over a run is Python."""
    total = float(dictionary.agg(F.sum("weight")).first()[0] or 1)

    @F.pandas_udf("array<string>")
    def split(pieces: pd.Series, matches: pd.Series) -> pd.Series:
        return pd.Series([likeliest_split(p, [(m["pos"], m["width"], m["weight"]) for m in found]
                                          if found is not None else [], total)
                          for p, found in zip(pieces, matches)], dtype=object)

    found = run_matches(runs, dictionary.select("word", "weight"), least=1)
    return runs.join(found, "piece", "left").select("piece", split("piece", "matches").alias("words"))


def segment_queries(queries: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                    split: RunSplitter = segment_runs) -> DataFrame:
    """Terms of every distinct query: ``query, terms array<string>``."""
    return segment_pieces(query_pieces(queries), dictionary, stop_words, split)


def query_pieces(queries: DataFrame) -> DataFrame:
    """Every query's runs of Han and of other letters, in order: ``query, idx,
    piece``.  A query without any has one row with a null piece."""
    return queries.select(
        "query", F.posexplode_outer(F.regexp_extract_all("query", F.lit(PIECE), 0))
        .alias("idx", "piece"))


def segment_pieces(pieces: DataFrame, dictionary: DataFrame, stop_words: DataFrame,
                   split: RunSplitter = segment_runs) -> DataFrame:
    """Terms of every query from its pieces, which are read several times.

    ``dictionary`` and ``stop_words`` are cleaned word tables (see
    ``clean_lexicon`` and ``clean_stop_words``); ``split`` tells how Han runs are split.
    """
    piece = F.col("piece")
    is_han = piece.rlike(HAN_START)
    han_pieces = pieces.where(is_han)
    runs = han_pieces.select("piece").distinct()
    split_runs = split(runs, dictionary)
    han_terms = han_pieces.join(split_runs, "piece").select("query", "idx", "words")
    other_terms = pieces.where(piece.isNull() | ~is_han).select(
        "query", "idx",
        F.when(piece.isNotNull(), F.array(F.lower(piece))).alias("words"))
    exploded = han_terms.unionByName(other_terms).select(
        "query", "idx", F.posexplode_outer("words").alias("wpos", "term"))
    stops = stop_words.select(F.col("word").alias("_stop"))
    flagged = exploded.join(stops, exploded["term"] == stops["_stop"], "left")
    keep = F.col("term").isNotNull() & F.col("_stop").isNull()
    gathered = flagged.groupBy("query").agg(
        F.array_sort(F.collect_list(F.when(keep, F.struct("idx", "wpos", "term")))).alias("_t"))
    return gathered.select("query", F.transform("_t", lambda x: x["term"]).alias("terms"))
