"""New-word discovery: frequent Han sequences the dictionary lacks.

When the dictionary lacks a word, segmentation falls back to single
characters.  Neighbouring ones that recur together across many queries and
clicks are likely a word.  Each round:

1. segment every distinct Han run of the searched queries with the current
   dictionary (``segment_runs``), each run weighted by the clicks of the
   queries containing it;
2. take every two neighbouring tokens as a candidate, with its clicks and the
   number of distinct runs.  Tokens are single characters or words found in
   earlier rounds, so words grow to any length; words of the given dictionary
   and stop words are never joined to anything;
3. keep candidates seen in at least ``min_runs`` runs with ``min_clicks``
   clicks, whose tokens stick together: the candidate's clicks are at least
   ``min_cohesion`` of those of its rarer token;
4. add them to the dictionary and segment again.

Rounds stop when one adds no word (segmentation is stable).  Words that only
occur inside a longer found one are then dropped.  Each round's dictionary is
written to storage, so the loop never grows a long lineage, and only one
number -- the count of new words -- reaches the driver per round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators import segment


def weighted_han_runs(query_clicks: DataFrame) -> DataFrame:
    """Distinct Han runs with the clicks of the queries containing them and
    the number of such queries: ``piece, clicks, queries``."""
    pieces = query_clicks.select(
        "cnt", F.explode(F.regexp_extract_all("query", F.lit(segment.HAN_RUN), 0)).alias("piece"))
    return pieces.groupBy("piece").agg(F.sum("cnt").alias("clicks"),
                                       F.count(F.lit(1)).alias("queries"))


def _neighbours(words: F.Column) -> F.Column:
    """Each two neighbouring words as ``a, b``, every pair once."""
    pairs = F.transform(words, lambda w, i: F.struct(w.alias("a"), F.get(words, i + 1).alias("b")))
    return F.array_distinct(F.filter(pairs, lambda p: p["b"].isNotNull()))


def _inner_substrings(word: F.Column) -> F.Column:
    """Every substring of ``word`` with 2 or more characters, shorter than it."""
    n = F.length(word)
    nested = F.transform(F.sequence(F.lit(2), F.greatest(n - 1, F.lit(2))),
                         lambda width: F.transform(F.sequence(F.lit(0), n - width),
                                                   lambda i: word.substr(i + 1, width)))
    return F.filter(F.flatten(nested), lambda sub: F.length(sub) < n)


def discover_words(spark: SparkSession, query_clicks: DataFrame, dictionary: DataFrame,
                   stop_words: DataFrame, folder: str, min_clicks: int = 20, min_runs: int = 3,
                   min_cohesion: float = 0.3) -> DataFrame:
    """Proposed new words: ``word, clicks, runs, round``."""
    runs_path = f"{folder}/runs"
    weighted_han_runs(query_clicks).write.mode("overwrite").parquet(runs_path)
    runs = spark.read.parquet(runs_path)
    dict_path = f"{folder}/dictionary_0"
    dictionary.select("word").distinct().write.mode("overwrite").parquet(dict_path)
    closed_path = f"{folder}/closed"
    (spark.read.parquet(dict_path).where(F.length("word") > 1).union(stop_words.select("word"))
     .distinct().write.mode("overwrite").parquet(closed_path))
    closed = spark.read.parquet(closed_path)
    found_paths = []
    for rnd in count(1):  # until a round finds nothing new
        words = spark.read.parquet(dict_path)
        split_path = f"{folder}/split_{rnd}"
        (runs.join(segment.segment_runs(runs.select("piece"), words),
                   "piece").select("clicks", "words").write.mode("overwrite").parquet(split_path))
        split = spark.read.parquet(split_path)
        tokens = (split.select("clicks", F.explode(F.array_distinct("words")).alias("token"))
                  .groupBy("token").agg(F.sum("clicks").alias("n")))
        pairs = (split.select("clicks", F.explode(_neighbours(F.col("words"))).alias("p"))
                 .groupBy("p.a", "p.b")
                 .agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("runs"))
                 .where((F.col("clicks") >= min_clicks) & (F.col("runs") >= min_runs)))
        for side in ("a", "b"):
            pairs = (pairs.join(closed.select(F.col("word").alias(side)), side, "left_anti")
                     .join(tokens.select(F.col("token").alias(side), F.col("n").alias(f"n_{side}")),
                           side))
        cohesive = pairs.where(
            F.col("clicks") >= F.lit(min_cohesion) * F.least("n_a", "n_b"))
        accepted = (cohesive.groupBy(F.concat("a", "b").alias("word"))
                    .agg(F.sum("clicks").alias("clicks"), F.sum("runs").alias("runs"))
                    .join(words, "word", "left_anti").join(closed, "word", "left_anti")
                    .withColumn("round", F.lit(rnd)))
        found = f"{folder}/found_{rnd}"
        accepted.write.mode("overwrite").parquet(found)
        if spark.read.parquet(found).count() == 0:
            break
        found_paths.append(found)
        dict_path = f"{folder}/dictionary_{rnd}"
        (words.unionByName(spark.read.parquet(found).select("word"))
         .write.mode("overwrite").parquet(dict_path))
    if not found_paths:
        return spark.createDataFrame([], "word string, clicks bigint, runs bigint, round int")
    proposed = spark.read.parquet(*found_paths)
    inside = proposed.select(F.explode(_inner_substrings(F.col("word"))).alias("word"),
                             "clicks").distinct()
    return proposed.join(inside, ["word", "clicks"], "left_anti").select(
        "word", "clicks", "runs", "round")
