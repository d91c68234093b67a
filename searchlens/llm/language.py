"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  One binary classifier per bit, naive
Bayes over hashed byte trigrams, says how likely a text has that bit set.
The language whose codeword costs least wins; each bit's loss counts by how
often its classifier was right for that language.  With more bits than
needed, a few wrong classifiers do not change the answer.

Training gathers counts only: trigrams per language over a sample of at most
``rows_per_language`` texts each.  The model is a table of ``BUCKETS`` weights
per bit, so it is broadcast whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrow_text import flat_bytes, slices, sums_per_text
from searchlens.session import ship_by_value

ship_by_value(__name__)

BUCKETS = 1 << 14
ROWS_PER_LANGUAGE = 5000
UNDETERMINED = "und"
#: A text is ambiguous when the runner-up language costs at most this much more.
CLOSE = 0.3


@dataclass(frozen=True)
class LanguageCodes:
    """languages: the labels; codes: one row of +1/-1 per language;
    weights: ``BUCKETS`` x bits; trust: languages x bits, each row sums to 1."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of ``n`` languages: every split in two up to five languages,
    else random bits, 12 for each doubling of ``n``, with rows far apart."""
    if n < 2:
        return np.ones((n, 1), np.int8)
    if n <= 5:
        splits = np.arange(1, 2 ** (n - 1))
        return (1 - 2 * ((splits[None, :] >> np.arange(n)[:, None]) & 1)).astype(np.int8)
    rng, bits = np.random.default_rng(seed), 12 * int(np.ceil(np.log2(n)))
    tries = []
    for _ in range(20):
        codes = rng.choice(np.array([-1, 1], np.int8), (n, bits))
        codes[0], codes[1] = np.where(np.abs(codes.sum(axis=0, dtype=int)) == n, [[1], [-1]],
                                      codes[:2])
        agree = codes.astype(int) @ codes.T.astype(int)
        np.fill_diagonal(agree, -bits)
        tries.append((agree.max(), len(tries), codes))
    return min(tries)[2]


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of lower-cased texts, and where each text's start.
    Every ASCII character but letters counts as a space."""
    keep = np.full(256, 32, np.uint8)
    keep[97:123] = np.arange(97, 123)
    keep[128:] = np.arange(128, 256)
    data, starts = flat_bytes(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    # A space on both sides of each text: its first and last letters count
    # like those of any word.
    room = starts + 2 * np.arange(len(starts))
    flat = np.full(room[-1], 32, np.uint32)
    flat[np.arange(len(data)) + np.repeat(2 * np.arange(len(starts) - 1) + 1, np.diff(starts))] \
        = keep[data]
    grams = (flat[:-2] << 16 | flat[1:-1] << 8 | flat[2:]) if len(flat) > 2 else flat[:0]
    hashed = (grams * np.uint32(2654435761)) >> np.uint32(18)
    hashed[grams == 0x202020] = BUCKETS  # only spaces: no weight
    hashed = np.append(hashed, [BUCKETS] * (len(flat) - len(hashed))).astype(np.int64)
    hashed[room[1:] - 1] = BUCKETS  # would reach into the next text
    return hashed, room


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            grams, starts = trigrams(part.column("text"))
            langs = part.column("lang").to_pylist()
            for lang in set(langs):
                mine = np.repeat([x == lang for x in langs], np.diff(starts))
                counts[lang] = counts.get(lang, 0) + np.bincount(
                    grams[mine], minlength=BUCKETS + 1)[:BUCKETS]
    for lang, found in counts.items():
        bucket = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(bucket)), pa.array(bucket), pa.array(found[bucket])],
            ["lang", "bucket", "n"])


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """How far each bit's classifier leans to +1 (texts x bits)."""
    grams, starts = trigrams(texts)
    table = np.vstack([weights, np.zeros((1, weights.shape[1]), np.float32)])
    total = sums_per_text(table[grams], starts)
    used = sums_per_text((grams < BUCKETS).astype(np.float32), starts)
    return total / np.sqrt(np.maximum(used, 1))[:, None]


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageCodes:
    """Learn the codes from ``text`` and ``lang``.

    Rows with a null ``text`` or ``lang`` are not used.  Languages with more
    than ``rows_per_language`` rows are thinned out at random to about that
    many; the sample does not grow with the corpus.  Without any
    labelled row there is no language to predict.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in
             labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageCodes([], np.ones((0, 1), np.int8), np.zeros((BUCKETS, 1), np.float32),
                             np.ones((0, 1)))
    share = F.lit(1.0)
    for lang, n in sizes.items():
        if n > rows_per_language:
            share = F.when(F.col("lang") == lang, rows_per_language / n).otherwise(share)
    sample = labelled.where(F.rand(7) < share)
    codes = codewords(len(languages))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((len(languages), BUCKETS), 0.0)
    for row in (sample.mapInArrow(_count_trigrams, "lang string, bucket long, n long")
                .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[place[row["lang"]], row["bucket"]] = row["n"]
    # Languages weigh alike, whatever their share of the corpus.
    shares = (counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True)
    set_, unset = (codes == 1).astype(float), (codes == -1).astype(float)
    mean = lambda side: side.T @ shares / np.maximum(side.sum(axis=0), 1)[:, None] + 1e-12
    weights = np.log(mean(set_) / mean(unset)).T.astype(np.float32)
    if len(languages) == 1:
        return LanguageCodes(languages, codes, np.zeros_like(weights), np.ones((1, 1)))

    def right_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, seen = np.zeros(codes.shape), np.zeros(len(languages))
        for batch in batches:
            for part in slices(batch, "text"):
                lang = np.array([place[x] for x in part.column("lang").to_pylist()])
                hit = (_margins(part.column("text"), weights) > 0) == (codes[lang] > 0)
                np.add.at(right, lang, hit)
                np.add.at(seen, lang, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages), pa.array(list(right)), pa.array(seen)],
            ["lang", "hits", "seen"])

    bits = codes.shape[1]
    rows = (sample.mapInArrow(right_bits, "lang string, hits array<double>, seen double")
            .groupBy("lang").agg(F.sum("seen").alias("seen"),
                                 *[F.sum(F.col("hits")[b]).alias(f"b{b}") for b in range(bits)])
            .collect())
    trust = np.ones(codes.shape)
    for row in rows:
        trust[place[row["lang"]]] = [(row[f"b{b}"] + 1) / (row["seen"] + 2) for b in range(bits)]
    return LanguageCodes(languages, codes, weights, trust / trust.sum(axis=1, keepdims=True))


def decode(margins: np.ndarray, model: LanguageCodes
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The language with the least weighted loss, its share among all, and
    whether another comes close."""
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None]) * model.trust[None]
    cost = loss.sum(axis=2)
    best = cost.argmin(axis=1)
    ahead = cost - cost.min(axis=1, keepdims=True)
    close = (ahead <= CLOSE).sum(axis=1) > 1
    return best, 1 / np.exp(-ahead).sum(axis=1), close


def identify(docs: DataFrame, model: LanguageCodes, text: str = "text",
             into: str = "language") -> DataFrame:
    """Add a struct column ``into`` with the predicted language of ``text``:
    ``lang``, ``score`` (0 to 1) and ``ambiguous``.

    Only the text is looked at.  A null text, one without a letter, or a model
    without languages gives ``und``, score 0 and ambiguous.  All other columns
    pass through; an existing column named ``into`` is replaced.
    """
    if not model.languages:
        return docs.withColumn(into, F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
            F.lit(True).alias("ambiguous")))
    # Plain lists and arrays: workers need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.codes, model.weights, model.trust))

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        codes = LanguageCodes(*shared.value)
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        lang, score, close = [], [], []
        for part in slices(batch, "text"):
            best, share, near = decode(_margins(part.column("text"), codes.weights), codes)
            lang += [codes.languages[i] for i in best]
            score += list(share)
            close += list(near)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(close, pa.bool_())],
            ["lang", "score", "ambiguous"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    # The struct is bound once: without that, each field would run the model.
    found = F.transform(F.array(predict(F.col(text))), lambda p: F.struct(
        F.when(has_letter, p["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(has_letter, p["score"]).otherwise(0.0).alias("score"),
        (~has_letter | p["ambiguous"]).alias("ambiguous")))
    return docs.withColumn(into, found[0])
