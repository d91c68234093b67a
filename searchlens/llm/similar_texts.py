"""Joining near-duplicate texts by the Jaccard similarity of their shingles.

A text is the set of its five-word shingles.  A signature of ``COORDINATES`` min-hashes
stands for the set: two signatures agree in as many places, on average, as
the sets are similar.

The join has two steps.  The first gathers families: what may be similar, going by
the signatures, ends up in one family.  It follows chosen paths.  A run puts each text
into the bucket of one sampled coordinate; texts of a small bucket are compared with
each other.  A large bucket is split again by sampled coordinates, until all are small.
Runs repeat until a pair at the threshold is missed with a probability under
``1 - recall``.

Thousands of near copies never fall apart that way.  So the most central text
found in a large bucket leads it, and what may be similar to the leader needs no further
splitting.  Whatever may be similar to such a text is at most twice as far from
the leader, so all texts within that distance join the leader's family.

The second step compares all texts of a family by their shingles, each pair once.  It
keeps how many similar texts each one has, and links that connect them without
listing all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.arrow_text import flat_bytes, slices
from searchlens.llm.components import connected_components
from searchlens.llm.tables import broadcast_if_small
from searchlens.session import materialize, ship_by_value

ship_by_value(__name__)

WORDS = 5
SIMILAR = 0.8
COORDINATES = 128
BLOCK = 256
#: Coordinates by which a large bucket is split.
SPLITS = 2
#: Texts of a family that are compared with each other at a time, about.
PART = 512
#: Shingles that are compared at a time.
COLUMNS = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (run of anything but ASCII white space) of all
    texts, and where each text's words start."""
    data, starts = flat_bytes(texts)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)  # no word spans two texts
    edge[starts] = True
    before, after = np.append(False, solid)[:-1], np.append(solid, False)[1:]
    first = np.flatnonzero(solid & (~before | edge[:-1]))
    last = np.flatnonzero(solid & (~after | edge[1:])) + 1
    # Prefix sums of byte * base^place; a word's share, moved back to place 0.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[last] - sums[first]) * _powers(_INVERSE, len(data) + 1)[first]
    return _mix(hashes), np.searchsorted(first, starts)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles and their starts; word hashes and
    their starts.  Texts of fewer words have no shingles."""
    words, starts = word_hashes(texts)
    counts = np.maximum(np.diff(starts) - WORDS + 1, 0)
    bounds = np.append(0, np.cumsum(counts))
    at = np.arange(bounds[-1]) + np.repeat(starts[:-1] - bounds[:-1], counts)
    found = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        found = found * _BASE + words[at + k]
    return _mix(found), bounds, words, starts


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Min-hashes of each non-empty run of shingles (rows x coordinates)."""
    filled = np.flatnonzero(np.diff(bounds) > 0)
    out = np.zeros((len(bounds) - 1, COORDINATES), np.uint32)
    if len(filled):
        low = hashes.astype(np.uint32)
        high = (hashes >> np.uint64(32)).astype(np.uint32)
        rng = np.random.default_rng(11)
        for c, (a, b) in enumerate(rng.integers(1, 2**32, (COORDINATES, 2), np.uint32) | 1):
            mixed = (low * a) ^ (high * b)
            mixed ^= mixed >> np.uint32(15)
            out[filled, c] = np.minimum.reduceat(mixed * np.uint32(2246822519), bounds[filled])
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, bounds, words, starts = shingle_hashes(part.column("text"))
            n, digests = np.diff(starts), []
            place = np.arange(len(words)) - np.repeat(starts[:-1], n)
            longest = int(n.max(initial=0))
            for base in (_BASE, _ODD):
                total = np.append(np.uint64(0), np.cumsum(
                    _mix(words ^ base) * _powers(base, longest + 1)[place], dtype=np.uint64))
                digests.append(pa.array(_mix(total[starts[1:]] - total[starts[:-1]]).view(np.int64)))
            marks = signatures(shingles, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *digests, pa.array(n),
                 pa.array([m.tobytes() for m in marks], pa.binary())],
                ["key", "d1", "d2", "n_words", "marks"])


def _paths(marks: np.ndarray, path: np.ndarray, choices: int, seed: int) -> list[np.ndarray]:
    """Where each text goes next: for each choice, the hash of its path so
    far, a coordinate sampled for that path, and its min-hash there."""
    out = []
    for choice in range(choices):
        salt = np.uint64((seed * 64 + choice + 1) * int(_ODD) % (1 << 64))
        node = _mix(path.view(np.uint64) + salt)
        at = (node % np.uint64(COORDINATES)).astype(np.int64)
        value = marks[np.arange(len(marks)), at].astype(np.uint64)
        out.append(_mix(node ^ (value * _BASE)).view(np.int64))
    return out


def _matrix(marks: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(marks.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _agreement(marks: np.ndarray) -> np.ndarray:
    """In how many coordinates each two rows agree."""
    same = np.zeros((len(marks), len(marks)), np.int16)
    for column in np.ascontiguousarray(marks.T):
        same += column[:, None] == column[None, :]
    return same


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` texts, the first one that the pairs ``a``, ``b`` connect it to."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]
                  ) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Rows that come sorted by ``keys``, and where each group starts and ends.
    No group is torn apart."""
    held: pa.Table | None = None

    def cuts(rows: pa.Table) -> list[int]:
        values = [rows.column(k).to_numpy() for k in keys]
        return (np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1).tolist()

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if found := cuts(held):  # the last group may go on in the next batch
            yield held.slice(0, found[-1]), list(zip([0, *found[:-1]], found))
            held = held.slice(found[-1])
    if held is not None:
        yield held, [(0, held.num_rows)]


def _compare(least: float):
    """Compare the signatures of each block.  Rows come sorted by path and block.

    In a small bucket, texts that may be similar are linked, directly or by way of others.
    Of a large bucket's block, the centre and how many are close to it are returned."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in _whole_groups(batches, ["path", "block"]):
            path, node, large = (rows.column(c).to_numpy() for c in ("path", "node", "large"))
            marks = _matrix(rows.column("marks"))
            out = []
            for start, end in groups:
                near = _agreement(marks[start:end]) >= least
                nodes = node[start:end]
                if large[start]:
                    close = near.sum(axis=1)
                    centre = int(close.argmax())
                    out.append((int(nodes[centre]), None, int(close[centre]), int(path[start]),
                                marks[start + centre].tobytes()))
                    continue
                root = _roots(len(nodes), *np.nonzero(np.triu(near, 1)))
                linked = root != np.arange(len(nodes))
                out += [(a, b, None, None, None) for a, b in zip(
                    nodes[linked].tolist(), nodes[root[linked]].tolist())]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)],
                ["a", "b", "close", "path", "marks"])

    return compare


def _step(columns: list[str], choices: int, seed: int):
    """Send each text to the buckets of its next sampled coordinates."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                paths = _paths(_matrix(batch.column("marks")), batch.column("path").to_numpy(),
                               choices, seed)
                for path in paths:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(path), *[batch.column(c) for c in columns]], ["path", *columns])

    return step


def _near_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many coordinates each text agrees with its bucket's leader."""
    for batch in batches:
        if batch.num_rows:
            same = (_matrix(batch.column("marks")) == _matrix(batch.column("leader_marks"))
                    ).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("path", "node", "marks", "leader")],
                 pa.array(same)], ["path", "node", "marks", "leader", "same"])


def _gathered(links: DataFrame) -> DataFrame:
    """Connect the same texts by fewer links: each text ``a`` keeps one of those it is
    linked to, and the others are linked to that one, mostly over and over the same."""
    found = links.groupBy("a").agg(F.collect_set("b").alias("found")).withColumn(
        "first", F.array_min("found"))
    return found.select("first", F.explode(F.transform(
        "found", lambda b: F.when(b == F.col("first"), F.col("a")).otherwise(b))).alias("a")).select(
        "a", F.col("first").alias("b")).distinct()


def family_links(nodes: DataFrame, least: float, runs: int) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``nodes`` (``node``, ``marks``) that connect
    all whose signatures agree in ``least`` coordinates or more."""
    spark = nodes.sparkSession
    start = spark.range(runs).select(F.xxhash64("id").alias("path"))
    seeds = [r["path"] for r in start.collect()]
    entered = nodes.withColumn("path", F.explode(F.array(*[F.lit(s) for s in seeds])))
    # First without signatures: most texts are alone in their buckets.
    rows = materialize(entered.mapInArrow(_step(["node"], 1, 0), "path long, node long"), "paths")
    found, level = [], 0
    while True:
        sizes = rows.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        placed = rows.join(sizes, "path")
        if "marks" not in rows.columns:
            placed = placed.join(nodes, "node")
        blocks = F.ceil(F.col("size") / BLOCK)
        placed = materialize(placed.select(
            "path", "node", "marks", (F.col("size") > BLOCK).alias("large"),
            F.pmod(F.xxhash64("node", F.lit(level), "path"), blocks).alias("block")), "buckets")
        compared = materialize(
            placed.repartition("path", "block").sortWithinPartitions("path", "block")
            .mapInArrow(_compare(least), "a long, b long, close long, path long, marks binary"),
            "compared")
        found.append(compared.where("path IS NULL").select("a", "b"))
        leaders = compared.where("path IS NOT NULL").groupBy("path").agg(
            F.max_by(F.struct(F.col("a").alias("leader"), F.col("marks").alias("leader_marks")),
                     F.struct("close", "a")).alias("best")).select("path", "best.*")
        if not compared.where("path IS NOT NULL").limit(1).count():
            break
        leaders = materialize(leaders, "leaders")
        judged = materialize(placed.where("large").join(leaders, "path").mapInArrow(
            _near_leader, "path long, node long, marks binary, leader long, same long"),
            "led")
        # Texts like the leader are not split further.  What resembles them differs
        # from the leader in twice as many coordinates at most.
        found.append(judged.where(
            (F.col("same") >= 2 * least - COORDINATES) & (F.col("node") != F.col("leader")))
            .select(F.col("node").alias("a"), F.col("leader").alias("b")))
        level += 1
        rows = materialize(
            judged.where(F.col("same") < least)
            .select("path", "node", "marks")
            .mapInArrow(_step(["node", "marks"], SPLITS, level),
                        "path long, node long, marks binary"), "paths")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return _gathered(links)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds, _, _ = shingle_hashes(part.column("text"))
            hashes = hashes.astype(np.uint32)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])


def _common(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``one`` shares with each of ``two``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(one), len(two)), np.int64)
    for first in range(0, int(shared.sum()), COLUMNS):
        start, end = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), int(column[end - 1]) - first + 1), np.float32)
        held[owner[start:end], column[start:end] - first] = 1
        common += (held[one] @ held[two].T).astype(np.int64)
    return common


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of two parts of a family, or of one part, by their shingles.

    Returns each text that is similar to others, how many they are, and one text that all
    connected to it are linked with."""
    for rows, groups in _whole_groups(batches, ["component", "one", "two"]):
        node, part, one, two = (rows.column(c).to_numpy() for c in ("node", "part", "one", "two"))
        shingles, out = rows.column("shingles"), []
        for start, end in groups:
            sets = [np.frombuffer(s, np.uint32) for s in shingles.slice(start, end - start).to_pylist()]
            a, b = (np.flatnonzero(part[start:end] == side[start]) for side in (one, two))
            if not len(a) or not len(b):
                continue
            common, sizes = _common(sets, a, b), np.array([len(s) for s in sets])
            x, y = np.nonzero(common / (sizes[a][:, None] + sizes[b] - common) >= SIMILAR)
            x, y = a[x], b[y]
            if one[start] == two[start]:
                x, y = x[x < y], y[x < y]
            found = np.bincount(np.concatenate([x, y]), minlength=len(sets))
            root, some = _roots(len(sets), x, y), found > 0
            nodes = node[start:end]
            out.append((nodes[some], nodes[root[some]], found[some]))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "n_links"])


def similar_classes(docs: DataFrame, recall: float = 0.99999, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group texts whose five-word shingles are ``SIMILAR`` or more.

    Returns per row of ``docs``: ``key``, ``class_id`` (the smallest key of
    its class) and ``n_links``, how many other texts are similar to its own.
    Copies of one text, word for word, count as one and share a class and their
    links.  Keys are integers.  Rows that share a key count as one document;
    a row without key gets the class of its text, null if no copy has a key.
    Texts of fewer than five words only match their copies; null and empty
    texts, and ones of white space, match nothing: ``class_id`` is the key.
    """
    spread = math.sqrt(SIMILAR * (1 - SIMILAR) / COORDINATES)
    least = COORDINATES * (SIMILAR - 4 * spread)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - SIMILAR))

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    sketched = materialize(rows.mapInArrow(
        _sketch, "key long, d1 long, d2 long, n_words long, marks binary"), "sketches")
    owners = materialize(sketched.where("n_words > 0").groupBy("d1", "d2").agg(
        F.min("key").alias("node")), "owners")
    nodes = sketched.where(F.col("n_words") >= WORDS).join(
        owners, ["d1", "d2"]).where("key = node").dropDuplicates(["node"]).select("node", "marks")
    families = materialize(connected_components(
        materialize(family_links(materialize(nodes, "nodes"), least, runs), "links")), "families")
    sets = materialize(
        rows.where("key IS NOT NULL").withColumnRenamed("key", "node").join(
            broadcast_if_small(families.select("node")), "node")
        .dropDuplicates(["node"]).mapInArrow(_sets, "node long, shingles binary"), "shingles")
    # A large family is dealt into parts; each part meets itself and every other.
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / PART).alias("parts"))
    dealt = families.join(sizes, "component").select(
        "node", "component", F.pmod(F.xxhash64("node"), "parts").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    meetings = ["component", "one", "two"]
    links = materialize(
        dealt.select("node", "component", "part", F.least("part", "other").alias("one"),
                     F.greatest("part", "other").alias("two")).join(sets, "node")
        .repartition(*meetings).sortWithinPartitions(*meetings)
        .mapInArrow(_match, "a long, b long, n_links long"), "links")

    classes = connected_components(_gathered(links))
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    of_text = materialize(owners.join(classes, "node", "left").join(degrees, "node", "left").select(
        "d1", "d2", F.coalesce("component", "node").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    return sketched.select("key", "d1", "d2", "n_words").join(
        of_text, ["d1", "d2"], "left").select(
        F.col("key").alias(key),
        F.when(F.col("n_words") > 0, F.col("class_id")).otherwise(F.col("key")).alias("class_id"),
        F.when(F.col("n_words") > 0, F.col("n_links")).otherwise(0).alias("n_links"))
