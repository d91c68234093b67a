"""Linking quotations to the messages they come from.

Replies by mail or in forums carry quotes: lines behind ``>``, deeper ones
behind ``> >``.  Each quoted passage is normalised and hashed, and looked up
among what earlier messages of the conversation wrote themselves.  The links say which
message answers which; the quotes can then go from the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.session import materialize

#: A quoted line of at least this many characters can identify its message
#: alone, when only a part of a passage was quoted.
LEAST_LINE = 20

#: ``transform(array(x), name -> ...)[0]`` binds x to a name.  A passage is a run of
#: lines with the same number of marks; level 0 is the author's own text.
_PASSAGES = r"""
transform(array(split(coalesce({text}, ''), '\r?\n')), lines ->
  transform(array(transform(lines, l ->
      length(replace(regexp_extract(l, '^(?:[ \\t]{{0,3}}>)*+', 0), ' ', '')))), levels ->
    transform(array(filter(sequence(0, size(lines)), i ->
        i = 0 or i = size(lines) or levels[i] <> levels[i - 1])), cuts ->
      transform(slice(cuts, 1, size(cuts) - 1), (start, p) -> struct(
        levels[start] as level,
        transform(slice(lines, start + 1, cuts[p + 1] - start), l ->
          regexp_replace(l, '^(?:[ \\t]{{0,3}}>)++[ \\t]?', '')) as lines)))[0])[0])[0]
"""


def passages(text: str) -> Column:
    """The text's passages in order: ``level`` (marks before each line) and
    ``lines`` without the marks."""
    return F.expr(_PASSAGES.format(text=f"`{text}`").replace("levels[i]", "get(levels, i)"))


def _digest(text: Column) -> Column:
    """Equal for texts that differ in case, white space or line breaks only."""
    return F.md5(F.lower(F.trim(F.regexp_replace(text, r"[\s ]+", " "))))


def _own(passages_: Column) -> Column:
    return F.filter(passages_, lambda p: p["level"] == 0)


def _joined(lines: Column) -> Column:
    return F.array_join(lines, "\n")


def _long(lines: Column) -> Column:
    return F.filter(lines, lambda l: F.length(F.trim(l)) >= LEAST_LINE)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Find the message that each quoted passage comes from.

    ``messages`` has ``conv``, ``turn`` and ``passages``.  Returns ``conv``, ``turn``,
    ``passage`` (its place in the message), ``level``, ``source`` (a turn before
    this one) and ``whole``: whether the passage is all or a whole part of what the
    source wrote, or only has a line in common.  Of messages that wrote the
    same, the first is the source.
    """
    own, quoted = _own(F.col("passages")), F.filter("passages", lambda p: p["level"] > 0)
    whole = F.concat(F.array(_joined(F.flatten(own["lines"]))),
                     F.transform(own, lambda p: _joined(p["lines"])))
    written = messages.select("conv", "turn", F.explode(F.array_distinct(F.transform(
        F.concat(whole, _long(F.flatten(own["lines"]))), _digest))).alias("digest"))
    sources = materialize(written.where(F.col("digest") != F.md5(F.lit(""))).groupBy(
        "conv", "digest").agg(F.min("turn").alias("source")), "sources")
    quotes = messages.where(F.size(quoted) > 0).select(
        "conv", "turn", F.posexplode("passages").alias("passage", "p")).where("p.level > 0")
    keys = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _joined(F.col("p.lines")).alias("text"))),
        F.transform(_long(F.col("p.lines")), lambda l: F.struct(F.lit(False).alias("whole"),
                                                               l.alias("text"))))
    asked = materialize(quotes.select("conv", "turn", "passage", F.col("p.level").alias("level"),
                                      F.explode(keys).alias("key")).select(
        "conv", "turn", "passage", "level", F.col("key.whole").alias("whole"),
        F.length("key.text").alias("chars"), _digest(F.col("key.text")).alias("digest")), "quotes")
    best = F.max(F.struct("whole", "chars", (-F.col("source")).alias("back"))).alias("best")
    return asked.join(sources, ["conv", "digest"]).where("source < turn").groupBy(
        "conv", "turn", "passage", "level").agg(best).select(
        "conv", "turn", "passage", "level", (-F.col("best.back")).alias("source"),
        F.col("best.whole").alias("whole"))


def _threads(replies: DataFrame) -> DataFrame:
    """For messages that answer another: the ``thread`` (the turn that began
    it) and the ``depth`` below it.

    Each round doubles how far up the messages have looked, so long threads take
    few rounds.  Only those that have not seen the beginning look again.
    """
    answers = replies.select("conv", F.col("turn").alias("thread"), F.lit(False).alias("began"))
    first = materialize(replies.withColumnRenamed("parent", "thread").join(
        answers, ["conv", "thread"], "left").select(
        "conv", "turn", "thread", F.lit(1).alias("depth"),
        F.coalesce("began", F.lit(True)).alias("done")), "threads")
    done, waiting = first.where("done"), first.where("NOT done")
    while waiting.limit(1).count():
        above = done.union(waiting).select(
            "conv", F.col("turn").alias("thread"), F.col("thread").alias("top"),
            F.col("depth").alias("more"), F.col("done").alias("seen"))
        looked = materialize(waiting.join(above, ["conv", "thread"]).select(
            "conv", "turn", F.col("top").alias("thread"),
            (F.col("depth") + F.col("more")).alias("depth"), F.col("seen").alias("done")), "threads")
        done, waiting = done.union(looked.where("done")), looked.where("NOT done")
    return done.drop("done")


def reply_order(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                text: str = "text") -> DataFrame:
    """Rebuild conversations in reply order and without quotes.

    Returns all columns of ``messages`` with the quotes gone from ``text``, and

    * ``reply_to``: the turn that the message answers, the latest among its least
      nested quotes; null if it quotes nothing that was found
    * ``thread``, ``depth``: the turn that began the thread, and how many
      answers lie between
    * ``quotes``: how many of its quoted passages were found

    Rows are sorted by conversation, thread, depth and turn, so every message
    comes after the one it answers.  A null text stays null.  Rows without
    conversation or turn stay as they are, unlinked.  Of rows that share a turn, all get
    the links of any.  Existing columns with the new names are replaced.
    """
    added = ["reply_to", "thread", "depth", "quotes"]
    named = messages.drop(*added).withColumn("quoted passages", passages(text))
    rows = named.select(named[conversation].alias("conv"), named[turn].cast("long").alias("turn"),
                        F.col("quoted passages").alias("passages")).where(
        "conv IS NOT NULL AND turn IS NOT NULL")
    links = materialize(link_quotations(rows), "links")
    replies = materialize(links.groupBy("conv", "turn").agg(
        F.max_by("source", F.struct(-F.col("level"), "source")).alias("parent"),
        F.count("*").alias("quotes")), "replies")
    found = replies.join(_threads(replies.select("conv", "turn", "parent")), ["conv", "turn"]).select(
        F.col("conv").alias("linked conv"), F.col("turn").alias("linked turn"),
        F.col("parent").alias("reply_to"), "thread", "depth", "quotes")
    left = F.btrim(_joined(F.flatten(_own(F.col("quoted passages"))["lines"])), F.lit(" \t\r\n"))
    quoting = F.exists("quoted passages", lambda p: p["level"] > 0)
    clean = named.withColumn(text, F.when(F.col(text).isNull() | ~quoting, F.col(text)).otherwise(left))
    joined = clean.join(found, (F.col(conversation) == F.col("linked conv"))
                        & (F.col(turn) == F.col("linked turn")), "left")
    return joined.select(
        *[F.col(c) for c in messages.columns if c not in added], "reply_to",
        F.coalesce("thread", F.col(turn).cast("long")).alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("quotes", F.lit(0)).alias("quotes")
    ).orderBy(conversation, "thread", "depth", turn)
