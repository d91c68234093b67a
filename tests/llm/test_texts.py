"""Language, quality, encoding and packing of single texts.  All texts are made up."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from searchlens.llm import language, packing, pieces, quality

ODD = [None, "", " ", "\n", "\n\n a", "a  b\n c \n\nd", "x▁y <s> ", "é①\n①", " \x00\t\r\n",
       "ab" * 300, "word " * 400, "中文字符 测试", "🙂🙂 a🙂", "123 456", "same text", "same text"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(ODD)] + [(None, "no id", "clash", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, language string, measures int")


def test_languages_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.fit(docs.where("doc_id % 3 <> 0"))
    found = language.identify(docs.where("doc_id % 3 = 0"), model).select("lang", "language").collect()
    assert np.mean([r["lang"] == r["language"]["lang"] for r in found]) > 0.97


def test_language_of_odd_texts(spark, small_dir, odd):
    model = language.fit(spark.read.parquet(f"{small_dir}/documents.parquet"))
    found = {r["doc_id"]: r["language"] for r in language.identify(odd, model).collect()}
    assert len(found) == len(ODD) + 1
    for i, text in enumerate(ODD):
        has_letter = any(c.isalpha() for c in text or "")
        assert (found[i]["lang"] == "und") == (not has_letter)
        assert 0 <= found[i]["score"] <= 1
    assert found[14] == found[15]
    nothing = language.fit(odd.select("text", "language").withColumnRenamed("language", "lang").limit(0))
    assert {r["language"]["lang"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 9, 40):
        codes = language.codewords(n).astype(int)
        apart = (codes[:, None] != codes[None]).sum(axis=2) + 99 * np.eye(n, dtype=int)
        assert apart.min() >= (1 if n == 2 else codes.shape[1] // 4)
        assert (np.abs(codes.sum(axis=0)) < n).all()


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))


def test_measures_equal_a_plain_count(spark, small_dir, odd):
    texts = odd.select("doc_id", "text").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    rows = quality.measure(texts).collect()
    for r in rows:
        assert tuple(r["measures"][c] for c in quality.COUNTS) == _counts(r["text"] or "")


def test_faulty_documents_are_judged_bad(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    judged = quality.judge(quality.measure(docs), into="chance").join(labels, "doc_id").where(
        ~quality.fails_base(quality.F.col("measures"))).collect()
    assert np.mean([(r["chance"] >= 0.5) == (r["quality"] == 1) for r in judged]) > 0.97
    assert quality.judge(quality.measure(docs.limit(0))).count() == 0


def test_pieces_equal_the_library(spark, small_dir, odd):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.merger(model).library
    texts = odd.select("doc_id", "text").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    expected = {r["doc_id"]: library.encode(r["text"] or "") for r in texts.collect()}
    got = pieces.encode_texts(texts, model).collect()
    assert {r["doc_id"]: r["ids"] for r in got} == expected
    assert all(r["decoded"] == library.decode(expected[r["doc_id"]]) for r in got)
    assert sum(r["n_corrected"] for r in got) == 0


def test_long_and_short_segments_merge_alike():
    model = pieces.merger(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["▁" + w for w in ("internationalisation", "a", "thethethe", "①x", "zzzzzz")]
    assert model._merge_all(words) == [model._merge_one(w) for w in words]


def test_the_library_only_checks_the_merged_ids():
    model = pieces.PieceMerger(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    segments = ["internationalisation", "\nnext", "ab" * 100]
    right = model.library.encode(segments)

    class Wrong:
        def encode(self, texts, num_threads):
            return [[0] for _ in texts]

    model.library = Wrong()
    assert model.learn(segments) == 3
    assert [list(model.known[s]) for s in segments] == [right[0], right[1][1:], right[2]]


def test_packing_holds_every_token_once(spark, small_dir, odd):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = odd.where("doc_id IS NOT NULL").select("doc_id", "text").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    packed = packing.pack(texts, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    documents, sequences = {}, {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["start"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == len(documents.get(r["doc_id"], []))
        documents.setdefault(r["doc_id"], []).extend(ids)
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert documents == {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
                         + [0] for r in texts.collect()}
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in sequences.values())
    assert max(sequences.values()) <= 1024 and padding < 0.02 * sum(sequences.values())


def test_packed_ids_are_those_of_the_library_as_it_comes(spark):
    """Special tokens' names, and more white space than a pattern can take at once."""
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b<|endoftext|>", "a" + " " * 1_000_000 + "b", "a" + "\n" * 200_000, "<|endoftext|"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"),
                          special={"<|endoftext|>": 50256}).collect()
    for i, text in enumerate(texts):
        pieces_ = sorted((r["start"], r["ids"]) for r in packed if r["doc_id"] == i)
        assert np.frombuffer(b"".join(ids for _, ids in pieces_), "<u4").tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.append(0, np.cumsum(rng.integers(1, 6, 12)))
        fee = rng.integers(0, 4, 13)
        cost = [0] + [10**9] * 12
        for j in range(1, 13):
            cost[j] = min(cost[i] + 10 - (places[j] - places[i]) + fee[j]
                          for i in range(j) if places[j] - places[i] <= 10)
        cuts = packing.best_cuts(places, fee, 10, True)
        ends = places[[0, *cuts]]
        assert (np.diff(ends) <= 10).all()
        assert (10 - np.diff(ends)).sum() + fee[cuts].sum() == cost[12]


def test_checksum_is_of_little_endian_ids(spark):
    row = spark.createDataFrame([(bytearray(np.array([1, 50256], "<u4").tobytes()),)], "ids binary")
    assert row.selectExpr("crc32(ids) AS c").first()["c"] == zlib.crc32(b"\1\0\0\0\x50\xc4\0\0")
