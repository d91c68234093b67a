"""Packing documents into training sequences of a fixed number of tokens.

Documents keep their order and follow each other as one stream of tokens.
Dynamic programming chooses where to cut it into windows, minimising padding
plus a penalty for each cut inside a document (small at the end of a
sentence, larger elsewhere).  The best earlier cut for each place is the
front of a monotone queue, so the work is linear in the number of places.

Each task packs the rows of its own partition; no text is moved.  Blocks of
``BLOCK`` tokens are solved one after the other; what is left of a block's
last window opens the next block.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from searchlens.llm.arrow_text import slices
from searchlens.llm.kept import kept
from searchlens.session import ship_by_value

ship_by_value(__name__)

BLOCK = 1 << 18
SENTENCE_CUT = 6
WORD_CUT = 24
#: Tokens between places at which a sentence may be cut.
GRAIN = 16
#: How byte-level vocabularies split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("key {key}, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


#: Longer runs of white space are too much for the pattern above in one go.
LONG_SPACE = re.compile(r"\s{100000,}")


def load_encoder(rank_file: str):
    """The tokenizer of a file of ranks, and which ids end a sentence."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ends = np.zeros(max(ranks.values()) + 1, bool)
    for token, i in ranks.items():
        ends[i] = token.rstrip(b"\"')").endswith((b".", b"!", b"?")) or b"\n" in token
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks,
                             special_tokens={}), ends


def encode(tokenizer, text: str, special: dict[str, int]) -> list[int]:
    """The ids of a text, in which the names in ``special`` stand for one id each."""
    ids, start = [], 0
    if any(name in text for name in special):
        for part in re.split(f"({'|'.join(map(re.escape, special))})", text):
            ids += [special[part]] if part in special else encode(tokenizer, part, {})
        return ids
    if len(text) > 100_000:
        # Such a run is one word, but for the last character if another word follows.
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += tokenizer.encode_ordinary(text[start:run.start()])
            ids += tokenizer._encode_single_piece(text[run.start():end])
            start = end
    return ids + tokenizer.encode_ordinary(text[start:])


def best_cuts(places: np.ndarray, penalty: np.ndarray, size: int, closed: bool) -> list[int]:
    """Indexes of the places to cut at, cheapest in all.

    ``places`` rise from 0 in steps of at most ``size`` tokens.  A window
    costs its padding up to ``size`` plus the ``penalty`` of the place where it ends.
    Unless ``closed``, the last cut may leave up to ``size`` tokens uncut.
    """
    at, fees = places.tolist(), (penalty + size).tolist()
    # ends[j] is the least cost up to place j, plus the place itself: a window
    # from i to j adds size and penalty to it, wherever i and j are.
    ends, came = [0] * len(at), [0] * len(at)
    queue = deque([0])  # places that can still begin a best window
    for j in range(1, len(at)):
        least = at[j] - size
        while at[queue[0]] < least:
            queue.popleft()
        came[j] = first = queue[0]
        ends[j] = total = ends[first] + fees[j]
        while queue and ends[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    j = len(at) - 1
    if not closed:
        # What stays uncut is not padded: count it as if it was filled.
        j = min(range(bisect_right(at, at[-1] - size), len(at)),
                key=lambda i: ends[i] - at[i], default=j)
    cuts = []
    while j:
        cuts.append(j)
        j = came[j]
    return cuts[::-1]


def _binary_tail(length: int, size: int) -> list[int]:
    """Cut a last, partly filled window into sequences whose lengths are
    powers of two, as long as that saves more padding than the cuts cost."""
    parts = []
    while length & (length - 1) and size - length > WORD_CUT:
        parts.append(1 << length.bit_length() - 1)
        length -= parts[-1]
    return parts + [length]


class Packer:
    """Collects encoded documents and yields pieces of finished sequences."""

    def __init__(self, size: int, ends: np.ndarray, first_sequence: int):
        self.size, self.ends, self.sequence = size, ends, first_sequence
        self.parts: list[tuple[object, int, np.ndarray, int]] = []
        self.held = 0

    def add(self, key: object, ids: np.ndarray) -> Iterator[tuple]:
        self.parts.append((key, 0, ids, len(ids)))
        self.held += len(ids)
        if self.held >= BLOCK:
            yield from self.flush(closed=False)

    def flush(self, closed: bool = True) -> Iterator[tuple]:
        if not self.parts:
            return
        stream = np.concatenate([ids for _, _, ids, _ in self.parts])
        bounds = np.cumsum([0] + [len(ids) for _, _, ids, _ in self.parts])
        fee = np.full(len(stream) + 1, -1)
        fee[GRAIN::GRAIN] = WORD_CUT
        fee[1:][self.ends[stream]] = SENTENCE_CUT
        fee[bounds] = 0
        places = np.flatnonzero(fee >= 0)
        cuts = places[best_cuts(places, fee[places], self.size, closed)].tolist()
        if closed:
            start = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = (start + np.cumsum(_binary_tail(cuts[-1] - start, self.size))).tolist()
        begin, part = 0, 0
        for end in cuts:
            at = begin
            while at < end:
                while bounds[part + 1] <= at:
                    part += 1
                key, skipped, _, total = self.parts[part]
                stop = min(end, int(bounds[part + 1]))
                yield (key, skipped + at - int(bounds[part]), stop - at,
                       stream[at:stop].tobytes(), total, self.sequence, at - begin)
                at = stop
            begin, self.sequence = end, self.sequence + 1
        rest = []
        for (key, skipped, ids, total), start in zip(self.parts, bounds.tolist()):
            if start + len(ids) > begin:
                cut = max(0, begin - start)
                rest.append((key, skipped + cut, ids[cut:], total))
        self.parts, self.held = rest, len(stream) - begin


def pack(docs: DataFrame, rank_file: str, size: int = 1024, separator: int = 0,
         key: str = "doc_id", text: str = "text",
         special: dict[str, int] | None = None) -> DataFrame:
    """Pack whole documents, in the order of each partition's rows.

    A document is the tokens of its text followed by ``separator``; a null text
    counts as an empty one.  ``special`` gives the ids of special tokens' names; other
    names are ordinary text.
    Returns one row per piece of a document: ``key``, ``start`` and
    ``length`` in the document's tokens, ``ids`` (32-bit little-endian),
    ``doc_tokens`` (the document's length), ``sequence_id`` and the ``offset``
    there.  Every token is in exactly one piece.  Sequences hold at most ``size`` tokens.

    ``rank_file`` must be readable on every executor.
    """

    names = special or {}

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, ends = kept(load_encoder, rank_file)
        ends = np.append(ends, np.zeros(max([*names.values(), 0]) + 1, bool))
        packer = Packer(size, ends, TaskContext.get().partitionId() << 36)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*pieces), kinds)],
                ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("key").type
            for part in slices(batch, "text"):
                pieces = []
                for name, body in zip(*[c.to_pylist() for c in part.columns]):
                    ids = encode(tokenizer, body or "", names)
                    ids.append(separator)
                    pieces += packer.add(name, np.array(ids, "<u4"))
                if pieces:
                    yield rows(pieces)
        if pieces := list(packer.flush()):
            yield rows(pieces)

    chosen = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = PIECES.format(key=chosen.schema["key"].dataType.simpleString())
    return chosen.mapInArrow(pack_rows, schema).withColumnRenamed("key", key)
