"""Phrases and tokens, against plain versions and the tokenizers' libraries."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from searchlens.llm import collocations, token_links, word_merges
from searchlens.session import materialize

#: Made up for these tests: odd white space, special tokens' names, characters that Unicode
#: versions disagree on, and words that nothing splits.
ODD_TEXTS = [
    None, "", " ", "  a ", "It's 12 O'Clock, don't!", "Héllo  wörld\n\n next\tline ", "same", "same",
    "<|endoftext|> in <|startoftext|>text", "İstanbul ΟΔΟΣ ñandú", "中文字符的 是 \U0001f600\U0001f600 x",
    "ᲉꟋ ab՘", "á é", "word ▁ piece", "\xa0　x\x1c\x85y", "ab" * 700,
    "中" * 500, "x" * 300 + "." + "y" * 65,
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(None if i % 7 == 3 else i, text, "clash") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def plain_collocations(rows, top, least, most_words=4):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, most_words + 1):
                for i in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, count in found.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in phrases.items() for i in range(len(q))
                  for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= 80 * count[q[i:j]]}
        rated = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k)
                               for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def phrase_rows():
    draw = np.random.default_rng(5)
    vocabulary = ["the", "of", "New", "york", "city", "é", "big apple", "san francisco bay area",
                  *[f"w{i}" for i in range(30)]]
    ends = [" "] * 12 + [", ", ". ", "\n", "\t"]
    rows = [(["en", "fr", None][draw.integers(3)],
             "".join(vocabulary[draw.integers(len(vocabulary))] + ends[draw.integers(len(ends))]
                     for _ in range(draw.integers(0, 50)))) for _ in range(1500)]
    return [*rows, ("en", None), ("en", ""), rows[0], rows[0]]


@pytest.mark.parametrize("top, least", [(2000, 5), (4, 6)])
def test_collocations_equal_those_of_counting_everything(spark, phrase_rows, top, least):
    """With 4 phrases a language, the search has to lower its bounds and go on."""
    docs = spark.createDataFrame(phrase_rows, "lang string, text string").withColumnRenamed(
        "lang", "language").selectExpr("*", "language AS lang", "1 AS phrase").repartition(4)
    found = sorted(map(tuple, collocations.collocations(docs, top, least).collect()))
    assert found == plain_collocations(phrase_rows, top, least)


def test_no_documents_have_no_collocations(spark):
    assert not collocations.collocations(
        spark.createDataFrame([], "lang string, text string")).collect()


def test_word_merges_are_those_of_the_library(spark, odd_documents, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(word_merges, "BLOCK", 256)  # some words are spread over tasks
    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    encoded = word_merges.encode_texts(odd_documents, file).collect()
    truth = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    assert sorted((np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in encoded) == sorted(
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in truth)
    assert {r.doc_id for r in encoded} == {r.doc_id for r in odd_documents.collect()}
    assert not word_merges.encode_texts(odd_documents.where("false"), file).collect()


@pytest.mark.parametrize("run", ["a" * 100_001, "abc" * 30_000, "中" * 30_000,
                                 "thequickbrownfoxjumps" * 4000])
def test_long_unsplit_words_join_exactly(run):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    truth = Tokenizer.from_file(file).encode(run, add_special_tokens=False).ids
    assert word_merges.WordMerger(file).encode(run) == truth


def plain_alignment(text, a_library, b_library):
    """Ids of groups and of overlapping tokens, by comparing all byte ranges."""
    byte_of = {c: b for b, c in enumerate(word_merges.byte_characters())}
    a = a_library.encode(" " + text, add_special_tokens=False).ids
    b = b_library.encode(text)
    a_bytes = [bytes(byte_of[c] for c in a_library.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, map(b_library.id_to_piece, b))]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], 0, 0
    a_ends, b_ends = (np.cumsum([len(t) for t in x]) for x in (a_bytes, b_bytes))
    links = [(x, y) for x, i, size in zip(a, a_ends, map(len, a_bytes))
             for y, j, other in zip(b, b_ends, map(len, b_bytes)) if i - size < j and j - other < i]
    groups, start = [], 0
    for end in sorted({*a_ends} & {*b_ends}):
        held = [",".join(str(x) for x, e in zip(ids, ends) if start < e <= end)
                for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(held))
        start = end
    return groups, links, len(a), len(b)


@pytest.mark.parametrize("usual", [1_000_000, 20])
def test_token_links_equal_those_of_comparing_all_tokens(spark, odd_documents, monkeypatch, usual):
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_links, "BROADCAST_ROWS", usual)  # with 20, most links are shuffled
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    a_library = Tokenizer.from_file(files[0])
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=files[1])
    truth = [plain_alignment(t or "", a_library, b_library) for t in ODD_TEXTS]
    counts = Counter(link for _, links, _, _ in truth for link in links)
    most = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    expected = sorted((";".join(groups), n_a, n_b, len(groups), len(links),
                       sum(counts[link] == most[link[1]] for link in links),
                       sum(counts[link] for link in links)) for groups, links, n_a, n_b in truth)
    aligned = materialize(token_links.align_texts(odd_documents, *files))
    found = token_links.rate_links(aligned).select(
        "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum").collect()
    assert sorted(map(tuple, found)) == expected
    empty = materialize(token_links.align_texts(odd_documents.where("false"), *files))
    assert not token_links.rate_links(empty).collect()
