"""Encoding and decoding with BPE vocabularies that mark the ends of words.

A text is normalised and cut into words, and each word's bytes merge by the
vocabulary's order.  A run that nothing splits can be as long as the text.  It
is halved until the parts are short; the parts are encoded on their own, and
joined in pairs up the tree.  At a join, a growing window of tokens on both
sides is encoded again, until its first and last token are those that stood
there before.  Then all neighbours fit, and the joined tokens are exactly those
of the whole run.

Runs beyond ``BLOCK`` bytes are cut into blocks that different tasks encode.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrow_text import slices
from searchlens.llm.kept import kept
from searchlens.session import ship_by_value

ship_by_value(__name__)

#: Bytes of a part that is encoded at once, at the bottom of the tree.
LEAF = 64
#: Bytes of an unsplit run that one task encodes.
BLOCK = 1 << 16
#: Known words that a task keeps before it starts afresh; each has up to LEAF characters.
MOST_KNOWN = 400_000
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
NEVER = sys.maxsize


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it is printable, else the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def unassigned() -> re.Pattern:
    """Characters without a category, on which versions of Unicode differ."""
    ranges = []
    kinds = groupby(range(0x110000), lambda c: unicodedata.category(chr(c)) == "Cn")
    for missing, points in kinds:
        if missing:
            first = last = next(points)
            for last in points:
                pass
            ranges.append(f"\\U{first:08x}-\\U{last:08x}")
    return re.compile(f"[{''.join(ranges)}]")


class WordMerger:
    """One vocabulary: its words, merges and tokens."""

    def __init__(self, vocabulary_file: str):
        import regex
        from tokenizers import Tokenizer

        with open(vocabulary_file, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.names = {i: name for name, i in vocab.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: name for name, i in special.items()}
        self.special = special
        self.cut_special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        shown = byte_characters()
        self.byte_of = {c: b for b, c in enumerate(shown)}
        self.inner = [vocab[c] for c in shown]
        self.last = [vocab[c + self.end] for c in shown]
        self.merges, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.bytes_in = {i: len(name.removesuffix(self.end)) for name, i in vocab.items()}
        self.find_words = regex.compile(WORDS).findall
        self.unsure, self.library = unassigned(), Tokenizer.from_file(vocabulary_file)
        self.known: dict[str, tuple[bytes, str]] = {}
        self.word_ids: dict[str, list[int]] = {}

    # --- merging -----------------------------------------------------------

    def symbols(self, word: bytes, ends: bool = True) -> list[int]:
        """The tokens of single bytes; the last one tells that the word ends."""
        out = [self.inner[b] for b in word]
        if ends:
            out[-1] = self.last[word[-1]]
        return out

    def merge(self, tokens: list[int]) -> list[int]:
        """Merge the pair that was learned first, the leftmost of equals, until none is left."""
        if len(tokens) > LEAF:
            return self.merge_many(tokens)
        rank_of, merged = self.merges.get, self.merged
        ranks = [rank_of(pair, NEVER) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            tokens[at:at + 2] = [merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], tokens[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((tokens[at], tokens[at + 1]), NEVER)
        return tokens

    def merge_many(self, tokens: list[int]) -> list[int]:
        """The same for long windows, which repeat themselves: each round merges
        all occurrences of a pair."""
        while True:
            ranks = [self.merges.get(pair, NEVER) for pair in zip(tokens, tokens[1:])]
            best = min(ranks, default=NEVER)
            if best == NEVER:
                return tokens
            out, done = [], 0
            for at, rank in enumerate(ranks):
                if rank == best and at >= done:
                    out += tokens[done:at]
                    out.append(self.merged[best])
                    done = at + 2
            tokens = out + tokens[done:]

    def join(self, left: list[int], right: list[int], whole: bytes, cut: int,
             ends: bool) -> list[int]:
        """The tokens of ``whole``, given those before and after byte ``cut``."""
        width = 2
        while True:
            before, after = left[-width:], right[:width]
            start = cut - sum(map(self.bytes_in.__getitem__, before))
            stop = cut + sum(map(self.bytes_in.__getitem__, after))
            window = self.merge(self.symbols(whole[start:stop], ends and width >= len(right)))
            if (width >= len(left) or window[0] == before[0]) and (
                    width >= len(right) or window[-1] == after[-1]):
                return left[:-width] + window + right[width:]
            width *= 2

    def encode_run(self, run: bytes, ends: bool = True) -> list[int]:
        """Tokens of one unsplit run; without ``ends``, its word goes on after it."""
        if len(run) <= LEAF:
            return self.merge(self.symbols(run, ends))
        half = len(run) // 2
        return self.join(self.encode_run(run[:half], False), self.encode_run(run[half:], ends),
                         run, half, ends)

    def join_all(self, blocks: list[list[int]], sizes: list[int], run: bytes) -> list[int]:
        """Join the encoded blocks of one word, in pairs up the tree."""
        if len(blocks) == 1:
            return blocks[0]
        half = len(blocks) // 2
        cut = sum(sizes[:half])
        return self.join(self.join_all(blocks[:half], sizes[:half], run[:cut]),
                         self.join_all(blocks[half:], sizes[half:], run[cut:]), run, cut, True)

    # --- texts ---------------------------------------------------------------

    def words(self, text: str) -> list[str]:
        """The normalised words of a text that holds no special token."""
        if not text.isascii():
            if self.unsure.search(text):
                clean = self.library.normalizer.normalize_str(text)
                return [bytes(map(self.byte_of.__getitem__, w)).decode()
                        for w, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.find_words(text.lower())

    def encode(self, text: str) -> list[int]:
        """The ids of a text without special tokens, however long its words are."""
        return list(chain.from_iterable(map(self.encode_word, self.words(text))))

    def encode_word(self, word: str) -> list[int]:
        ids = self.word_ids.get(word)
        if ids is None:
            ids = self.encode_run(word.encode())
            if len(word) <= LEAF:
                self.word_ids[word] = ids
        return ids

    def decode(self, ids: list[int]) -> str:
        """Tokens' names with a space between, special ones included."""
        return " ".join([self.names[i] for i in ids])

    def both(self, ids: list[int]) -> tuple[bytes, str]:
        return np.array(ids, "<u4").tobytes(), self.decode(ids)

    def encode_text(self, text: str) -> tuple[bytes, str]:
        """A text's ids, as 32-bit little-endian numbers, and what they decode to.

        What stands between two spaces is encoded once and remembered."""
        known, found = self.known, []
        if len(known) > MOST_KNOWN:
            known.clear()
            self.word_ids.clear()
        for part in self.cut_special.split(text) if self.cut_special else [text]:
            if part in self.special:
                found.append(self.both([self.special[part]]))
                continue
            chunks = part.replace("\n", " ").split(" ")
            for chunk in set(chunks).difference(known):
                if len(chunk) <= LEAF:
                    known[chunk] = self.both(self.encode(chunk))
            found += [known.get(c) or self.both(self.encode(c)) for c in chunks]
        return b"".join([ids for ids, _ in found]), " ".join([t for _, t in found if t])


ENCODED = "key {key}, ids binary, decoded string"
BLOCKS = "row long, key {key}, place int, word int, ends boolean, body binary, ids binary"


def encode_texts(docs: DataFrame, vocabulary_file: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``key``, ``ids`` (32-bit little-endian numbers in one binary) and
    ``decoded`` (tokens with a space between).  A null or blank text has no ids.
    Special tokens' names in a text are those tokens.  Rows with equal or null
    keys stay separate rows.  ``vocabulary_file`` must be readable on every executor.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    longest = F.array_max(F.transform(F.split("text", "[ \\n]"), F.length))
    unsplit = F.coalesce((F.length("text") > BLOCK) & (longest > BLOCK), F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = kept(WordMerger, vocabulary_file)
        for batch in batches:
            for part in slices(batch, "text"):
                found = [model.encode_text(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([i for i, _ in found], pa.binary()),
                     pa.array([d for _, d in found], pa.string())], ["key", "ids", "decoded"])

    plain = rows.where(~unsplit).mapInArrow(encode, ENCODED.format(key=kind))
    spread = encode_in_blocks(rows.where(unsplit), vocabulary_file, kind)
    return plain.union(spread).withColumnRenamed("key", key)


def encode_in_blocks(rows: DataFrame, vocabulary_file: str, kind: str) -> DataFrame:
    """Encode texts with very long unsplit words: blocks of them in many tasks,
    then the joins, which look at a few tokens each, text by text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = kept(WordMerger, vocabulary_file)
        for batch in batches:
            for row, name, text in batch.itertuples(index=False):
                found, word = [], 0
                for part in model.cut_special.split(text) if model.cut_special else [text]:
                    if part in model.special:
                        ids = model.both([model.special[part]])[0]
                        found.append((word, True, b"", ids))
                        continue
                    for body in map(str.encode, model.words(part)):
                        word += 1
                        found += [(word, at + BLOCK >= len(body), body[at:at + BLOCK], None)
                                  for at in range(0, len(body), BLOCK)]
                    word += 1
                out = pd.DataFrame(found, columns=["word", "ends", "body", "ids"])
                yield out.assign(row=row, key=name, place=range(len(out)))[
                    ["row", "key", "place", "word", "ends", "body", "ids"]]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = kept(WordMerger, vocabulary_file)
        for batch in batches:
            batch["ids"] = [ids if ids is not None else model.both(model.encode_run(body, ends))[0]
                            for ids, body, ends in zip(batch["ids"], batch["body"], batch["ends"])]
            yield batch

    def join(blocks: pd.DataFrame) -> pd.DataFrame:
        model, ids = kept(WordMerger, vocabulary_file), []
        for _, word in blocks.sort_values("place").groupby("word"):
            parts = [np.frombuffer(i, "<u4").tolist() for i in word["ids"]]
            ids += model.join_all(parts, [len(b) for b in word["body"]], b"".join(word["body"]))
        packed, decoded = model.both(ids)
        return pd.DataFrame({"key": blocks["key"].iloc[:1], "ids": [packed], "decoded": [decoded]})

    schema = BLOCKS.format(key=kind)
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "key", "text")
    blocks = numbered.mapInPandas(cut, schema).repartition("row", "place").mapInPandas(encode, schema)
    return blocks.groupBy("row").applyInPandas(join, ENCODED.format(key=kind))
