"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text starts as single characters.  Of all adjacent pairs that together are
a piece, the one with the best score is merged, the leftmost among equals,
until none is left; characters outside the vocabulary become their bytes.

No piece of the usual vocabularies spans a line break or has a space after
another character, so a text falls apart at these places into segments that
merge independently.  A task encodes each distinct segment once, all new ones
of a batch together, and checks them against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searchlens.llm.arrow_text import slices
from searchlens.llm.kept import kept
from searchlens.session import ship_by_value

ship_by_value(__name__)

SPACE = "▁"
NEVER = np.iinfo(np.int64).max
#: Segments beyond this many characters merge one by one, with a heap.
LONG = 128
#: Known segments that a task keeps before it starts afresh.
MOST_KNOWN = 800_000


class PieceMerger:
    """The merge table of one vocabulary, and the library to check against."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = {lib.id_to_piece(i): i for i in range(lib.vocab_size())
                  if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = lib.is_byte(self.byte_ids[0])
        self.unknown = lib.unk_id()
        # Characters that only occur inside longer pieces can merge, too.
        symbols, self.size = dict(pieces), lib.vocab_size()
        for char in sorted(set(chain.from_iterable(pieces)) - set(pieces)):
            symbols[char] = self.size + len(symbols) - len(pieces)
        self.extra = {i: c for c, i in symbols.items() if i >= self.size}
        self.base = self.size + len(self.extra)
        self.of_char = np.full(0x110000, -1, np.int64)
        for text, i in symbols.items():
            if len(text) == 1:
                self.of_char[ord(text)] = i
        order = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in pieces.values()},
                                                   reverse=True))}
        table = {}
        for text, i in pieces.items():
            for cut in range(1, len(text)):
                left, right = symbols.get(text[:cut]), symbols.get(text[cut:])
                if left is not None and right is not None:
                    table[left * self.base + right] = (i, order[lib.get_score(i)])
        keys = np.array(sorted(table), np.int64)
        self.keys = np.append(keys, NEVER)
        self.merged = np.array([table[k][0] for k in keys.tolist()] + [-1], np.int64)
        self.rank = np.array([table[k][1] for k in keys.tolist()] + [NEVER], np.int64)
        self.separable = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        self.shared = list(range(self.size))  # one object for each id, in all segments
        self.known: dict[str, tuple[int, ...]] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the known segments, except for a space with nothing after it
        (which the library does not encode alone)."""
        self.known = {"": tuple(self._ids(self._merge_one(SPACE)))}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair merges to, and its rank (``NEVER`` if it does not)."""
        key = np.where((left >= 0) & (right >= 0), left * self.base + right, -1)
        at = np.searchsorted(self.keys, key)
        hit = self.keys[at] == key
        return np.where(hit, self.merged[at], -1), np.where(hit, self.rank[at], NEVER)

    def _symbols(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        found = self.of_char[points]
        return np.where(found >= 0, found, -1 - points)

    def _merge_one(self, text: str) -> list[int]:
        """Merge one long segment: a heap holds the pairs by rank and place."""
        sym = self._symbols(text)
        merged, rank = self._pairs(sym[:-1], sym[1:])
        agenda = [(r, i, i + 1, a, b, m) for i, (r, m, a, b) in enumerate(
            zip(rank.tolist(), merged.tolist(), sym[:-1].tolist(), sym[1:].tolist()))
            if r != NEVER]
        heapq.heapify(agenda)
        sym = sym.tolist()
        before, after = list(range(-1, len(sym) - 1)), list(range(1, len(sym) + 1))

        def propose(i: int, j: int) -> None:
            if i >= 0 and j < len(sym) and sym[i] >= 0 and sym[j] >= 0:
                key = sym[i] * self.base + sym[j]
                at = int(np.searchsorted(self.keys, key))
                if self.keys[at] == key:
                    heapq.heappush(agenda, (int(self.rank[at]), i, j, sym[i], sym[j],
                                            int(self.merged[at])))

        while agenda:
            _, i, j, a, b, into = heapq.heappop(agenda)
            if sym[i] != a or sym[j] != b or after[i] != j:
                continue  # one of the two has merged with another
            sym[i], sym[j] = into, None
            after[i] = after[j]
            if after[j] < len(sym):
                before[after[j]] = i
            propose(before[i], i)
            propose(i, after[i])
        return [x for x in sym if x is not None]

    def _merge_all(self, texts: list[str]) -> list[list[int]]:
        """Merge many short segments at once: in each round, every segment
        merges its best pair."""
        sizes = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        sym = self._symbols("".join(texts))
        merged, rank = self._pairs(sym, np.append(sym[1:], -1))
        rank[np.cumsum(sizes) - 1] = NEVER
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(sym):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(sym)))
            active = np.repeat(best != NEVER, lengths)
            if not active.all():
                done.append((owner[~active], sym[~active]))
                best = best[best != NEVER]
                owner, sym, merged, rank = (x[active] for x in (owner, sym, merged, rank))
                if not len(sym):
                    break
                starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                lengths = np.diff(np.append(starts, len(sym)))
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            at = hits[np.append(True, owner[hits][1:] != owner[hits][:-1])]  # leftmost
            sym[at] = merged[at]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # one symbol fewer for each earlier segment
            owner, sym, merged, rank = (x[keep] for x in (owner, sym, merged, rank))
            changed = np.concatenate([at, at[(at > 0) & (owner[at - 1] == owner[at])] - 1])
            right = np.minimum(changed + 1, len(sym) - 1)
            merged[changed], found = self._pairs(sym[changed], sym[right])
            rank[changed] = np.where((right > changed) & (owner[right] == owner[changed]),
                                     found, NEVER)
        owner = np.concatenate([x for x, _ in done])
        sym = np.concatenate([x for _, x in done])[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(texts))).tolist()
        sym, out, start = sym.tolist(), [], 0
        for end in ends:
            out.append(sym[start:end])
            start = end
        return out

    def _ids(self, symbols: list[int]) -> list[int]:
        if not symbols or (min(symbols) >= 0 and max(symbols) < self.size):
            return symbols
        out: list[int] = []
        for s in symbols:
            if 0 <= s < self.size:
                out.append(s)
            elif self.has_bytes:
                char = self.extra[s] if s >= 0 else chr(-1 - s)
                out += [self.byte_ids[b] for b in char.encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def learn(self, segments: list[str]) -> int:
        """Encode new segments (as they stand after a space) and keep their ids.

        Returns how many differ from the library's ids, which only check them."""
        short = [s for s in segments if len(s) < LONG]
        merged = dict(zip(short, self._merge_all([SPACE + s for s in short]))) if short else {}
        wrong = 0
        for segment, truth in zip(segments, self.library.encode(
                [s.replace(SPACE, " ") for s in segments], num_threads=1)):
            symbols = merged.get(segment)
            own = self._ids(self._merge_one(SPACE + segment) if symbols is None else symbols)
            wrong += own != truth
            # A line break needs no space before it: that space was only lent.
            ids = own[1:] if segment[:1] == "\n" else own
            self.known[segment] = tuple([self.shared[i] for i in ids])
        return wrong

    def split(self, text: str) -> list[str]:
        """Cut a text into segments, each without the space it starts with."""
        text = text.replace(SPACE, " ")
        if not text:
            return []
        if not self.separable:
            return [text.replace(" ", SPACE)]
        if "  " not in text and " \n" not in text and text[0] != " " and text[-1] != " " \
                and text[0] != "\n":
            return text.replace("\n", " \n").split(" ")
        found = re.findall(r"\n[^ \n]*| +[^ \n]*", " " + text)
        return [s if s[0] == "\n" else s[1:].replace(" ", SPACE) for s in found]


def merger(model_file: str) -> PieceMerger:
    return kept(PieceMerger, model_file)


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``key``, ``ids`` (no begin or end ids), ``decoded`` and
    ``n_corrected``: how many new segments of the text's slice of rows the library would
    correct (0 unless the merging here is wrong; the ids merged here are
    returned in any case).  A null text counts as an empty one, which has no
    ids.  ``model_file`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = merger(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [model.split(t or "") for t in part.column("text").to_pylist()]
                if len(model.known) > MOST_KNOWN:
                    model.forget()
                new = set(chain.from_iterable(texts)).difference(model.known)
                wrong = model.learn(list(new)) if new else 0
                ids = [list(chain.from_iterable(map(model.known.__getitem__, t))) for t in texts]
                decoded = model.library.decode(ids, num_threads=1) if ids else []
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(decoded, pa.string()),
                     pa.array([wrong] * len(ids), pa.int64())],
                    ["key", "ids", "decoded", "n_corrected"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        encode, f"key {kind}, ids array<int>, decoded string, n_corrected long"
    ).withColumnRenamed("key", key)
