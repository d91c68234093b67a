"""Aligning the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes, so the places where tokens end are two
rising lists of numbers.  The shorter one drives a galloping search through the
longer: from the last place found, steps double until they pass the wanted end,
and a binary search finishes between the last two.  Ends that both lists hold
cut the tokens into groups; the ranks found tell which tokens overlap.

How often two tokens overlap in the whole corpus then tells how usual each link is.

Neither tokenizer joins a word to the space or line break after it, so texts are
aligned in stretches from one such place to the next, and a task aligns each
distinct stretch once.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrow_text import slices
from searchlens.llm.kept import kept
from searchlens.llm.tables import BROADCAST_ROWS
from searchlens.llm.word_merges import byte_characters
from searchlens.session import materialize, ship_by_value

ship_by_value(__name__)

SPACE = "▁"
#: Known stretches that a task keeps before it starts afresh, and their longest.
MOST_KNOWN, LONGEST_KNOWN = 300_000, 64
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "groups"]


class ByteTokens:
    """A byte-level vocabulary: ids of texts, and the bytes of ids."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(file)
        self.library.encode_special_tokens = True
        self.library.no_truncation()
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, name))
                         for name, i in self.library.get_vocab(with_added_tokens=False).items()
                         if all(c in byte_of for c in name)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokens:
    """A SentencePiece vocabulary in the same way.  Texts start with the space
    that the library would add."""

    def __init__(self, file: str):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=file)
        names = [lib.id_to_piece(i) for i in range(lib.vocab_size())]
        self.bytes_of = {i: bytes([int(n[3:5], 16)]) if lib.is_byte(i) else
                         n.replace(SPACE, " ").encode() for i, n in enumerate(names)}
        self.separable = not any(SPACE in n.lstrip(SPACE) or "\n" in n for n in names)
        self.lent = lib.encode("a")

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.separable:
            return self.library.encode([t[1:] for t in texts], num_threads=1)
        # Behind a letter, spaces and line breaks stand as they do within a text.
        ids = self.library.encode(["a" + t for t in texts], num_threads=1)
        return [i[len(self.lent):] for i in ids]


def gallop(few: list[int], many: list[int]) -> list[int]:
    """For each of ``few``, how many of ``many`` are smaller.  Both lists rise."""
    ranks, low, size = [], 0, len(many)
    for end in few:
        high, step = low, 1
        while high < size and many[high] < end:
            low, high, step = high + 1, high + step, 2 * step
        low = bisect_left(many, end, low, min(high, size))
        ranks.append(low)
    return ranks


def align(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int]
          ) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Where groups end, as ranks in both lists, and all overlapping pairs of ids."""
    swap = len(a) > len(b)
    few, many = (b, a) if swap else (a, b)
    few_ends, many_ends = (b_ends, a_ends) if swap else (a_ends, b_ends)
    cuts, links, first = [], [], 0
    for i, rank in enumerate(gallop(few_ends, many_ends)):
        links += [(few[i], other) for other in many[first:rank + 1]]
        first = rank
        if many_ends[rank] == few_ends[i]:
            first = rank + 1
            cuts.append((i + 1, first))
    if swap:
        return [(y, x) for x, y in cuts], [(y, x) for x, y in links]
    return cuts, links


class Aligner:
    def __init__(self, files: str):
        a, b = files.split("\n")
        self.a, self.b = ByteTokens(a), PieceTokens(b)
        self.cut = re.compile(r"(?<=\S)(?=[ \n])").split if self.b.separable else lambda t: [t]
        self.known: dict[str, tuple | None] = {}

    def learn(self, stretches: list[str]) -> dict[str, tuple | None]:
        """Counts of tokens and groups, the groups as text, and links, by stretch.
        None for a stretch whose bytes the tokens do not give back."""
        found = {}
        for text, a, b in zip(stretches, self.a.encode(stretches), self.b.encode(stretches)):
            whole = text.encode()
            tokens = [self.a.bytes_of.get(i, b"") for i in a], [self.b.bytes_of[i] for i in b]
            if b"".join(tokens[0]) != whole or b"".join(tokens[1]) != whole:
                found[text] = None
                continue
            cuts, links = align(a, b, *[list(accumulate(map(len, t))) for t in tokens])
            groups, i, j = [], 0, 0
            for x, y in cuts:
                groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
                i, j = x, y
            found[text] = (len(a), len(b), len(cuts), len(links), ";".join(groups),
                           array("i", chain.from_iterable(links)).tobytes())
        return found

    def texts(self, texts: list[str | None]) -> Iterator[tuple | None]:
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        parts = [self.cut(" " + t) if t else [] for t in texts]
        new = self.learn(list(set().union(*parts).difference(self.known)))
        self.known |= {t: found for t, found in new.items() if len(t) <= LONGEST_KNOWN}
        for text in parts:
            found = [new[t] if t in new else self.known[t] for t in text]
            if not found or None in found:
                yield None
                continue
            *counts, groups, links = zip(*found)
            yield *map(sum, counts), ";".join(groups), b"".join(links)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Align the tokens of every whole text, with a space before it.

    A is the byte-level vocabulary of ``byte_file``, B the SentencePiece one of
    ``piece_file``; both files must be readable on every executor.  Special tokens' names
    are ordinary text.  Returns ``key`` and

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    * ``groups``: ``a1,a2|b1;a3|b2,b3``, the ids of each group's tokens
    * ``links``: the distinct pairs of ids that overlap, ``a``, ``b`` and how often (``n``)

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros, '' and
    no links.  Rows with equal or null keys stay separate rows.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    files = f"{byte_file}\n{piece_file}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(Aligner, files)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [x or (0, 0, 0, 0, "", b"") for x in
                         aligner.texts(part.column("text").to_pylist())]
                pairs = [np.unique(np.frombuffer(x[-1], np.int64), return_counts=True)
                         for x in found]
                halves = np.concatenate([p for p, _ in pairs]).view(np.int32).reshape(-1, 2)
                links = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0] + [len(p) for p, _ in pairs]), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                         pa.array(np.concatenate([n for _, n in pairs]), pa.int64())],
                        ["a", "b", "n"]))
                columns = [pa.array(c, pa.string() if name == "groups" else pa.int64())
                           for name, c in zip(COLUMNS, zip(*found))]
                yield pa.RecordBatch.from_arrays([part.column("key"), *columns, links],
                                                 ["key", *COLUMNS, "links"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                "groups string, links array<struct<a:int,b:int,n:long>>"
                           ).withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Over all texts, how often each pair of ids is linked (``count``), and
    whether no other pair of its B id is linked more often (``best``)."""
    counts = materialize(aligned.select(F.inline("links")).groupBy("a", "b").agg(
        F.sum("n").alias("count")), "link_counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return materialize(counts.join(most, "b").select(
        "a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "rated_links")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to a written table of alignments: how
    many of a text's links are the most usual ones of their B id, and the sum of their counts.

    Usual pairs, of which there are at most a million, go to every task; the
    other pairs' links are few and are joined by a shuffle."""
    rated, level = link_counts(aligned), F.floor(F.log2("count"))
    sizes = dict(rated.groupBy(level).count().collect())
    least, held = 64, 0
    while least and held + sizes.get(least - 1, 0) <= BROADCAST_ROWS:
        least -= 1
        held += sizes.get(least, 0)
    # Rows are told apart by number, as their keys may be equal or null.
    kept_columns = ["row", *[c for c in aligned.columns if c != "links"]]
    links = aligned.withColumn("row", F.monotonically_increasing_id()).select(
        *kept_columns, F.inline_outer("links"))
    usual = links.join(F.broadcast(rated.where(level >= least)), ["a", "b"], "left")
    if least:
        seldom = materialize(usual.where("a IS NOT NULL AND count IS NULL").select(
            *kept_columns, "a", "b", "n"), "seldom_links")
        usual = usual.where("a IS NULL OR count IS NOT NULL").unionByName(
            seldom.join(rated.where(level < least), ["a", "b"]))
    return usual.groupBy(*kept_columns).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("n"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("n") * F.col("count")), F.lit(0)).alias("count_sum")).drop("row")
