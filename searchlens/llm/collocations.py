"""Mining phrases whose words belong together.

A phrase scores high if it occurs nearly as often as its parts.  Counting all
phrases would cost more than the text; but no phrase occurs more often than its
beginning, so the counts of a beginning bound the score of whatever grows from it:

    score(p + more)  <=  2,000,000 * count(p) / (count(first word of p) + count(p))

Pairs of words are counted first.  A search then takes the most promising
beginnings of each language, counts only what grows from them on either side,
and is done when the phrases that it has settled fill the language's list.
Languages that are not settled go on with lower bounds.

Which phrases a pass over the texts may count is told to its tasks by bitmaps of a
fixed size.  A bit depends on a phrase's words only, so a phrase is counted
everywhere or nowhere, and all counts are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.arrow_text import slices
from searchlens.llm.tables import broadcast_if_small
from searchlens.session import materialize, ship_by_value

ship_by_value(__name__)

#: Bits of a bitmap, as a power of two: 8 MB.
BITS = 26
#: Text that a task counts at once.
COUNTED_BYTES = 2 << 20
SCALE = 2_000_000
#: Lower case, and one sign for what ends a piece of text.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")


def bitmap(phrases: DataFrame) -> np.ndarray:
    """Tells which phrases of a language may be in a table: ``lang, phrase``."""
    bit = F.shiftright(F.crc32(F.concat("lang", F.lit(" "), "phrase")), 32 - BITS) + 1
    bits = np.zeros(1 << BITS - 3, np.uint8)
    for block, held in phrases.groupBy(F.bitmap_bucket_number(bit)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit))).toLocalIterator():
        start = (block - 1) * len(held)
        bits[start:start + len(held)] = np.frombuffer(held, np.uint8)
    return bits


def may_hold(bits: np.ndarray, lang: str, phrases: list[bytes]) -> np.ndarray:
    seed = zlib.crc32(lang.encode() + b" ")
    place = np.fromiter(map(zlib.crc32, phrases, repeat(seed)), np.int64, len(phrases))
    place >>= 32 - BITS
    return bits[place >> 3] >> (place & 7) & 1 > 0


def phrases_of(lang: str, text: bytes, size: int, known: np.ndarray | None,
               growing: np.ndarray | None) -> tuple[list[bytes], list[int]]:
    """Phrases of ``size`` words in a language's text, and how often they occur.

    For single words, all of them, and their total under an empty name.  Longer phrases
    have known words and word pairs only; beyond two words, the phrase without its
    first or its last word has to be a growing one."""
    words = text.translate(PLAIN).replace(b".", b" . ").split()
    if size == 1:
        counts = Counter(words)
        counts.pop(b".", None)
        counts[b""] = counts.total()
        return list(counts), list(counts.values())
    names = [b".", *set(words).difference([b"."])]
    numbers = dict(zip(names, range(len(names))))
    held = may_hold(known, lang, names)
    held[0] = False
    at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    at = np.where(held[at], at, 0)  # the phrase that starts at each place; 0 is none
    last = names
    for length in range(2, size + 1):
        fits = (at[:-1] > 0) & (at[1:] > 0)
        if length == size > 2:
            grows = may_hold(growing, lang, names)
            fits &= grows[at[:-1]] | grows[at[1:]]
        places = np.flatnonzero(fits)
        pairs, which, counts = np.unique(at[places] * len(names) + at[places + 1],
                                         return_inverse=True, return_counts=True)
        left, right = (x.tolist() for x in divmod(pairs, len(names)))
        last = [last[r] for r in right]
        names = [names[i] + b" " + word for i, word in zip(left, last)]
        if length == size:
            return names, counts.tolist()
        held = may_hold(known, lang, names) if length == 2 else np.ones(len(names), bool)
        names, last = [b".", *names], [b".", *last]
        at = np.zeros(len(at) - 1, np.int64)
        at[places] = np.where(held[which], which + 1, 0)
    return [], []


def count_phrases(texts: DataFrame, size: int, least: int, known: np.ndarray | None = None,
                  growing: np.ndarray | None = None) -> DataFrame:
    """A written table of phrases that occur ``least`` times: ``lang, phrase, count``."""
    sets = texts.sparkSession.sparkContext.broadcast((known, growing))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                bodies = defaultdict(list)
                for lang, text in zip(part.column("lang").to_pylist(),
                                      part.column("text").cast(pa.binary()).to_pylist()):
                    bodies[lang].append(text)
                for lang, held in bodies.items():
                    found, counts = phrases_of(lang, b".".join(held), size, *sets.value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()),
                         pa.array(found, pa.binary()).cast(pa.string()),
                         pa.array(counts, pa.int64())], ["lang", "phrase", "count"])

    counted = texts.mapInArrow(run, "lang string, phrase string, count long")
    total = counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return materialize(total.where((F.col("count") >= least) | (F.col("phrase") == "")), "phrases")


def _words(phrase: str, start: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, count), " ")


def _without(phrase: str, last: bool) -> Column:
    """The phrase without its last, or else its first, word."""
    return _words(phrase, 1 if last else 2, F.size(F.split(phrase, " ")) - 1)


def score(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score phrases by the cut into two parts that speaks most against them.

    Adds ``l`` and ``r``, the counts of that cut's parts, ``score``, and ``bound``: no phrase
    that begins with this one scores higher.  Phrases with a cut whose first part is
    not in ``counts`` are left out."""
    n = F.size(F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), n.alias("size"),
                          F.explode(F.sequence(F.lit(1), n - 1)).alias("k"))
    cuts = cuts.select("*", _words("phrase", 1, F.col("k")).alias("first"),
                       _words("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    parts = broadcast_if_small(counts)
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part),
                                      F.col("count").alias(name)), ["lang", part])
    rated = cuts.withColumn("score", F.expr(f"(a * {SCALE}BD) div (l + r)"))
    return materialize(rated.groupBy("lang", "phrase", "a", "size").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("worst"), F.count("*").alias("cuts"),
        F.max(F.when(F.col("k") == 1, F.col("l"))).alias("opening")).where(
        "cuts = size - 1").select(
        "lang", "phrase", "a", "worst.l", "worst.r", "worst.score",
        F.expr(f"(a * {SCALE}BD) div (opening + a)").alias("bound")), "scores")


def _grow(texts: DataFrame, counts: DataFrame, pairs: DataFrame, known: np.ndarray,
          floors: DataFrame, least: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """All phrases that score at least their language's ``floor``, and the counts
    of all longer phrases around them."""
    def promising(rated: DataFrame) -> DataFrame:
        return rated.join(floors, "lang").where("bound >= floor")

    found, longer, rated = [pairs], [], pairs
    for size in range(3, most_words + 1):
        grown = count_phrases(texts, size, least, known, bitmap(promising(rated)))
        if size > 3:
            # Their endings may have grown from nothing promising: count these, too.
            endings = grown.select("lang", _without("phrase", last=False).alias("phrase"))
            missing = endings.join(counts, ["lang", "phrase"], "left_anti")
            for length in range(3, size):
                if missing.limit(1).count():
                    part = missing.select("lang", _words("phrase", 1, length - 1).alias("phrase"))
                    more = count_phrases(texts, length, least, known, bitmap(part))
                    counts = materialize(counts.unionByName(more).distinct(), "counts")
        rated = score(grown, counts)
        counts = materialize(counts.unionByName(grown), "counts")
        found.append(rated)
        longer.append(grown)
    every = reduce(DataFrame.unionByName, found)
    return every.join(floors, "lang").where("score >= floor"), reduce(DataFrame.unionByName, longer)


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, most_words: int = 4,
                 covered: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``most_words`` words of every language.

    Texts are lower-cased (A to Z) and cut at ``.,;:!?`` and line breaks; words lie between
    spaces and tabs.  A phrase must occur ``least`` times.  Its score is 2,000,000 times
    its count by the sum of its parts' counts, rounded down, for the cut that gives the lowest.
    Phrases of which ``covered`` per cent or more stand inside the same longer phrase are left out.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its
    parts' counts), ``n`` (the language's words) and ``score``; equal scores are ranked by ``a``,
    then by the phrase.  Null and empty texts have no words; repeated rows count each time.
    """
    texts = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"),
                        docs[text].alias("text")).where("text IS NOT NULL")
    words = count_phrases(texts, 1, least)
    totals = words.where("phrase = ''").select("lang", F.col("count").alias("n"))
    words = words.where("phrase <> ''")
    counted = count_phrases(texts, 2, least, bitmap(words))
    counts = materialize(words.unionByName(counted), "counts")
    pairs, known = score(counted, counts), bitmap(counts)
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    depth, settled, open_langs = 2 * top, [], totals.select("lang")
    while True:
        # The score down to which this round settles all phrases; 0 once there are no more pairs.
        at_depth = pairs.select("lang", "score", F.row_number().over(by_score).alias("place")).where(
            F.col("place") <= depth).groupBy("lang").agg(
            F.max("place").alias("places"), F.min("score").alias("score"))
        floors = materialize(open_langs.join(at_depth, "lang", "left").select(
            "lang", F.when(F.col("places") == depth, F.col("score")).otherwise(0).alias("floor")), "floors")
        chosen = broadcast_if_small(floors)
        found, longer = _grow(texts.join(chosen.select("lang"), "lang", "left_semi"), counts, pairs,
                              known, chosen, least, most_words)
        around = longer.select("lang", "count", F.explode(F.array(
            _without("phrase", last=True), _without("phrase", last=False))).alias("phrase"))
        covers = around.groupBy("lang", "phrase").agg(F.max("count").alias("cover"))
        alone = found.join(covers, ["lang", "phrase"], "left").where(
            F.coalesce(F.expr(f"cover * 100BD < a * {covered}BD"), F.lit(True)))
        best = materialize(alone.select("*", F.row_number().over(by_score).alias("rank")).where(
            F.col("rank") <= top), "collocations")
        full = best.groupBy("lang").agg(F.max("rank").alias("held"))
        done = floors.join(full, "lang", "left").where((F.col("floor") == 0) | (F.col("held") == top))
        settled.append(best.join(done, "lang", "left_semi"))
        open_langs = materialize(floors.join(done, "lang", "left_anti").select("lang"), "open")
        if not open_langs.limit(1).count():
            break
        depth *= 8
    return reduce(DataFrame.unionByName, settled).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
