"""Similar texts, repeated lines, quotations, archives, vectors and hosts.  All
texts, messages and addresses are made up."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlens.llm import (archive, components, hosts, neighbours, quotations, repeated_lines,
                            similar_texts)
from searchlens.session import work_dir


def _similarity(a, b):
    one, two = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
    return len(one & two) / len(one | two)


def test_similar_classes_equal_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(120)) for _ in range(30)]
    family = " ".join(word() for _ in range(120)).split()
    for i in range(600):  # more near copies than one block holds
        copy = list(family)
        for at in rng.sample(range(120), 1 + i % 3):
            copy[at] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(family), *texts[:5], "a few words", "a  few\nwords", "", " ", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, class_id int")
    found = {r["doc_id"]: r for r in similar_texts.similar_classes(docs).collect()}
    assert len(found) == len(texts)
    label = lambda i: found[i]["class_id"]
    whole = [i for i, t in enumerate(texts) if t and len(t.split()) >= 5]
    base = texts.index(" ".join(family))
    for i in whole:
        if _similarity(texts[i], texts[base]) >= 0.8:
            assert label(i) == label(base)
    assert all(label(i) == i and found[i]["n_links"] == 0 for i in range(30))
    copies = range(base + 1, base + 6)
    assert [label(i) for i in copies] == [0, 1, 2, 3, 4]
    few = base + 6
    assert label(few) == label(few + 1) == few
    assert all(label(i) == i for i in range(few + 2, len(texts)))
    assert similar_texts.similar_classes(docs.limit(0)).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template, pages = words(104), []
    for i in range(2000):  # 0.7 alike
        pages.append(template + words(21))
        if i < 100:  # and a copy 0.95 alike
            pages.append(pages[-1][:-3] + words(1) + pages[-1][-2:])
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"])
             for r in similar_texts.similar_classes(docs).collect()}
    assert found == {i: (i - i % 2, 1) if i < 200 else (i, 0) for i in range(len(pages))}


def test_classes_within_a_family_hold_together(spark):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template, pages = words(104), []
    for _ in range(10):  # two tight pairs, 0.84 alike, within a family 0.7 alike
        group = template + words(12)
        for _ in range(2):
            page = group + words(9)
            pages += [page, page[:-1] + words(1)]
    pages += [template + words(21) for _ in range(110)]
    texts = [" ".join(p) for p in pages]
    near = {(a, b) for a in range(len(texts)) for b in range(a) if _similarity(texts[a], texts[b]) >= 0.8}
    assert len(near) == 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"])
             for r in similar_texts.similar_classes(docs).collect()}
    assert found == {i: (i - i % 4, 3) if i < 40 else (i, 0) for i in range(len(texts))}


def test_components_of_a_long_chain(spark):
    links = spark.range(100).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(500, 400), (7, 7)], "a long, b long"))
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 400: 400, 500: 400}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcde é", k=rng.randint(22, 40))) for _ in range(40)]
    for line in lines[:25] * 2:
        line = list(line)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = rng.choices("abcxyz", k=rng.randint(0, 1))
        lines.append("".join(line))
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i * 5:i * 5 + 5])) for i in range(18)]
    table = spark.createDataFrame([*docs, (90, ""), (91, None), (None, docs[0][1]), (92, "short\nshort")],
                                  "doc_id long, text string")
    placed = [(d, i, line) for d, t in docs for i, line in enumerate(t.split("\n")) if len(line) >= 24]
    gone = {(d, i) for n, (d, i, line) in enumerate(placed)
            if any(_edits(line, other) <= 2 for _, _, other in placed[:n])}
    # All copies of a line go if its first copy repeats another line.
    found = repeated_lines.find_repeated_lines(table)
    assert {(r["doc_id"], r["line"]) for r in found.collect()} == gone
    left = {r["doc_id"]: r["text"] for r in repeated_lines.remove_lines(table, found).collect()}
    for d, text in docs:
        kept = "\n".join(x for i, x in enumerate(text.split("\n")) if (d, i) not in gone)
        assert left.get(d, "") == kept
    assert left[90] == "" and left[91] is None and left[92] == "short\nshort"


def test_short_lines_of_many_documents_repeat(spark):
    texts = ["Home | About\nYes.", "One\nHome | About\n\n", "Yes.\n\nHome | About\nHome | About", "\nhome | About",
             "Two\nTwo\nTwo"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(r) for r in repeated_lines.find_repeated_lines(docs).collect()}
    assert found == {(1, 1, 0, 0), (2, 2, 0, 0), (2, 3, 0, 0)}


def test_short_lines_repeat_exactly_on_request(spark):
    docs = spark.createDataFrame([(0, "ab\nx"), (1, "ab\nab\ny"), (2, "z")], "doc_id long, text string")
    assert not repeated_lines.find_repeated_lines(docs).collect()
    found = {tuple(r) for r in repeated_lines.find_repeated_lines(docs, least_docs=1).collect()}
    assert found == {(1, 0, 0, 0), (1, 1, 0, 0)}


def test_a_very_long_line_is_no_obstacle(spark):
    docs = spark.createDataFrame([(i, "a line that stands in all of them\n" + str(i) * 30) for i in range(9)]
                                 + [(9, "a" * 2_000_000)], "doc_id long, text string")
    found = {(r["doc_id"], r["line"]) for r in repeated_lines.find_repeated_lines(docs).collect()}
    assert found == {(i, 0) for i in range(1, 9)}


def test_any_number_of_quote_marks(spark):
    table = spark.createDataFrame([("c", 1, "A line that is quoted."), (
        "c", 2, ">" * 200_000 + "\n> A line that is quoted.\nYes")], "conv_id string, turn long, text string")
    assert [(r["reply_to"], r["text"]) for r in quotations.reply_order(table).collect()] == [
        (None, "A line that is quoted."), (1, "Yes")]


def test_quotations_lead_to_their_messages(spark):
    messages = [  # invented mails
        ("c", 1, "Shall we meet on Monday morning?\nI have a room."),
        ("c", 2, "> Shall we  meet on monday morning?\n> I have a room.\nMonday is fine."),
        ("c", 3, "> > Shall we meet on Monday morning?\n> Monday is fine.\n\nSee you then."),
        ("c", 4, ">I have a room.\n> Shall we meet on Monday morning?\nWhich room is it?"),
        ("c", 5, "> Nobody ever wrote this line.\nWhat?"), ("c", 6, None), ("c", 7, ""),
        ("d", 2, "> Monday is fine.\nOther conversation"), (None, 1, "> a"), ("c", None, "b")]
    table = spark.createDataFrame([(*m, 9) for m in messages],
                                  "conv_id string, turn long, text string, depth int")
    found = {(r["conv_id"], r["turn"]): r for r in quotations.reply_order(table).collect()}
    assert len(found) == len(messages)
    got = {t: (r["reply_to"], r["thread"], r["depth"], r["text"]) for (c, t), r in found.items()
           if c == "c" and t}
    assert got == {
        1: (None, 1, 0, messages[0][2]), 2: (1, 1, 1, "Monday is fine."),
        3: (2, 1, 2, "See you then."), 4: (1, 1, 1, "Which room is it?"), 5: (None, 5, 0, "What?"),
        6: (None, 6, 0, None), 7: (None, 7, 0, "")}
    assert found["d", 2]["reply_to"] is None
    assert quotations.reply_order(table.limit(0)).count() == 0


def test_archive_round_trip(spark):
    long, short = "<p>é</p>" * 30, "<p></p>"
    rows = [(3, "http://a/\r\nX: y", long), (1, None, long), (2, "u", short), (4, "u", short),
            (5, "u", None), (6, "u", ""), (7, "u", long + "!"), (None, "u", long)]
    pages = spark.createDataFrame([(*r, 0) for r in rows],
                                  "page_id long, url string, html string, digest int")
    path = archive.write_archive(pages, work_dir(spark, "archive-test"))
    records = archive.read_archive(spark, path).collect()
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    assert sorted((r["key"] or 0, r["payload"].decode(), r["refers_to"]) for r in records) == sorted(
        (k or 0, h or "", 1 if h == long and k != 1 else None) for k, _, h in rows)
    for r in records:
        assert r["payload_digest"] == hashlib.sha256(r["payload"]).hexdigest()
        assert r["record_type"] == ("revisit" if r["refers_to"] else "response")
        assert bytes(r["header"]).endswith(b"\r\n\r\n") and b"\r\nX: y" not in r["header"]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = centres[np.arange(3000) % 20] + rng.normal(size=(3000, 16))
    vectors[10:40] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(3000, None, 0), (3050, [0.0] * 16, 0), (3100, [float("nan")] * 16, 0),
             (3150, [], 0), (3200, [None] * 16, 0), (None, [1.0] * 16, 0), (3250, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, k=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - score[v]) < 1e-12 for _, v, s in mine)
        hits += sum(s >= np.sort(score)[-5] - 1e-12 for _, _, s in mine)
    assert hits >= 0.9 * 5 * 60
    assert sorted(r["vec_id"] for r in found if r["query_id"] == 0) == [10, 11, 12, 13, 14]
    assert {r["query_id"] for r in found} == set(range(0, 3000, 50))


RULES = [hosts.Rule("allow", "good.org"), hosts.Rule("block", "bad.net"),
         hosts.Rule("allow", "bad.net", "/fine")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Good.org/É?x", "www.good.org", "/É", "good.org/", "allow"),
    ("http://bad.net/fine/1", "bad.net", "/fine/1", "bad.net/fine", "allow"),
    ("http://notgood.org/", "notgood.org", "/", None, "allow"),
    ("http://bad.net", "bad.net", "", None, "block"), ("x://h#/a", "h", "", None, "allow"),
    ("bad.net/", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_address_rules(spark, url, host, path, rule, verdict):
    # bad.net is distrusted, and so is what links to it.
    pages = [(1, url, ""), (2, "http://bad.net/a", ""), (3, "http://bad.net/b", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = next(r for r in hosts.judge_pages(table, RULES).collect() if r["page_id"] == 1)
    assert (got["host"], got["path"], got["rule"], got["verdict"]) == (host, path, rule, verdict)


def test_distrust_reaches_hosts_far_from_any_seed(spark):
    """A made-up chain of hosts, each linking to the one before; the first is blocked."""
    pages = [(0, "http://bad.net/", "")] + [
        (i, f"http://h{i}.com/", f'<a href="http://{"bad.net" if i == 1 else f"h{i - 1}.com"}/">')
        for i in range(1, 16)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r["verdict"] for r in hosts.judge_pages(table, RULES).collect()} == {"block"}


def test_distrust_runs_against_links(spark):
    pages = [(1, "http://bad.net/", ""), (2, "http://farm.com/", '<a href="http://bad.net/x">'),
             (3, "http://good.org/", "<a href='//shop.com/'>"), (4, "http://shop.com/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in hosts.judge_pages(table, RULES).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow"}
