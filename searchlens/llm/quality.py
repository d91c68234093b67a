"""Document quality from many weak rules.

Rules look at counts of words, symbols, repeats and the like, and vote that a
text is good (+1), bad (-1) or abstain (0).  No rule decides alone:
expectation-maximisation estimates from all votes how often each rule is
right, and a text is kept when its posterior probability of being good is at
least one half.

Everything per document is built-in column expressions.  The estimation sees
only how many texts share each combination of votes, at most ``3 ** rules``
rows, however large the corpus is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.session import materialize

#: Counts of one text.  Words are runs of anything but ASCII white space.
#: ``transform(array(x), name -> ...)[0]`` binds x to a name, so that it is
#: computed once.  Three-word windows are hashed; only texts that repeat one
#: sort them (hash and position packed into one number) to find which words
#: repeated windows cover.
_MEASURES = r"""
transform(array(array_remove(split({text}, '[\\x20\\x09-\\x0D]+'), '')), w -> struct(
  cast(size(w) as bigint) as n_words,
  cast(length(array_join(w, '')) as bigint) as word_chars,
  cast(regexp_count({text}, '[#*$%&|<>]') as bigint) as n_symbols,
  transform(array(filter(split({text}, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')), l ->
    struct(cast(size(l) as bigint) as n_lines,
           cast(size(l) - size(array_distinct(l)) as bigint) as n_dup_lines))[0] as lines,
  transform(array(slice(transform(w, (x, i) -> xxhash64(x, get(w, i + 1), get(w, i + 2))),
                        1, greatest(size(w) - 2, 0))), h ->
    if(size(array_distinct(h)) = size(h), 0L,
      transform(array(cast(ceil(log2(size(h) + 1)) as int)), b ->
        transform(array(array_sort(transform(h, (x, i) -> shiftleft(x, b) | i))), s ->
          aggregate(
            array_sort(transform(
              filter(s, (x, i) -> shiftright(x, b) = coalesce(shiftright(get(s, i - 1), b), x)
                                  and i > 0
                               or shiftright(x, b) = shiftright(get(s, i + 1), b)),
              x -> x & (shiftleft(1L, b) - 1))),
            struct(-3L as last, 0L as n),
            (a, p) -> struct(p as last, a.n + least(3L, p - a.last) as n),
            a -> a.n))[0])[0]))[0] as n_repeat_words,
  cast(regexp_count({text}, '[A-Z]') as bigint) as n_capitals,
  cast(regexp_count({text}, '[^\\p{{L}}\\p{{M}}\\p{{N}}\\s.,;:!?"\'()-]+') as bigint) as n_odd_runs,
  cast(regexp_count({text}, '[.!?]') as bigint) as n_stops))[0]
"""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct column ``into`` with the counts that the rules look at:

    * ``n_words``, ``word_chars``: words and the characters in them
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an
      earlier line
    * ``n_repeat_words``: words inside three-word windows that the text has twice
      or more, the first time included
    * ``n_capitals``, ``n_stops``: ASCII capitals, sentence ends
    * ``n_odd_runs``: runs of anything but letters, digits, spaces and common
      punctuation

    A null text counts as an empty one.  Other columns pass through; one named
    ``into`` is replaced.
    """
    body = f"coalesce(`{text}`, '')"
    docs = docs.withColumn(into, F.expr(_MEASURES.format(text=body)))
    m = F.col(into)
    return docs.withColumn(into, F.transform(F.array(m), lambda m: F.struct(
        m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["lines"]["n_lines"].alias("n_lines"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), m["n_capitals"].alias("n_capitals"),
        m["n_stops"].alias("n_stops"), m["n_odd_runs"].alias("n_odd_runs")))[0])


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rules(m: Column) -> dict[str, Column]:
    """Each rule's vote on a text with the counts ``m``: 1 good, -1 bad, 0 abstains."""
    words = F.when(m["n_words"] > 0, m["n_words"])
    per_word = lambda name: m[name] / words
    symbols, repeats, capitals = (per_word(x) for x in ("n_symbols", "n_repeat_words", "n_capitals"))
    length, stops = per_word("word_chars"), per_word("n_stops")
    odd = per_word("n_odd_runs")
    copies = m["n_dup_lines"] / F.when(m["n_lines"] > 0, m["n_lines"])
    return {
        "few_symbols": _vote(symbols, symbols < 0.05, symbols > 0.2),
        "few_odd_characters": _vote(odd, odd < 0.05, odd > 0.2),
        "few_repeats": _vote(repeats, repeats < 0.2, repeats > 0.5),
        "few_capitals": _vote(capitals, capitals < 0.6, capitals > 1.5),
        "usual_word_length": _vote(length, length.between(3, 10), (length < 2) | (length > 14)),
        "has_sentences": _vote(stops, stops.between(0.02, 0.5), (stops < 0.005) | (stops > 0.9)),
        "few_copied_lines": _vote(copies, copies < 0.1, copies > 0.3),
    }


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 50
             ) -> dict[tuple[int, ...], float]:
    """The probability of being good for each combination of votes.

    ``patterns`` counts the texts per combination.  Expectation-maximisation
    for rules that err independently of each other.  A rule has two
    accuracies: on good texts, and on bad ones, where it may often be wrong, as it
    knows one kind of fault.  Either way it votes "bad" more often on bad
    texts, so the two classes cannot swap.  A combination in which every rule
    abstains gets the share of good texts overall.
    """
    if not patterns:
        return {}
    n_rules = len(next(iter(patterns)))
    total = sum(patterns.values())
    prior = 0.9
    right = {(j, side): start for j in range(n_rules) for side, start in ((1, 0.97), (-1, 0.4))}

    def posterior(votes: tuple[int, ...]) -> float:
        odds = math.log(prior / (1 - prior))
        for j, vote in enumerate(votes):
            if vote == 1:
                odds += math.log(right[j, 1] / (1 - right[j, -1]))
            elif vote == -1:
                odds += math.log((1 - right[j, 1]) / right[j, -1])
        return 1 / (1 + math.exp(-odds))

    for _ in range(rounds):
        good = {votes: posterior(votes) for votes in patterns}
        prior = min(0.99, max(0.5, sum(good[v] * n for v, n in patterns.items()) / total))
        for j in range(n_rules):
            for side in (1, -1):
                weigh = lambda v: good[v] if side == 1 else 1 - good[v]
                cast = sum(weigh(v) * n for v, n in patterns.items() if v[j])
                hits = sum(weigh(v) * n for v, n in patterns.items() if v[j] == side)
                least = 0.6 if side == 1 else 1.05 - right[j, 1]
                right[j, side] = min(0.999, max(least, (hits + 0.8) / (cast + 1)))
    return {votes: posterior(votes) for votes in patterns}


def judge(measured: DataFrame, measures: str = "measures", into: str = "quality") -> DataFrame:
    """Add a column ``into`` with each text's probability of being good.

    ``measured`` comes from :func:`measure`.  It is written once, as the votes
    of all texts must be counted before the first can be judged; leave out columns that
    are not needed later.  A text without words gets the verdict of its votes,
    all abstentions.
    """
    ballots = {f"vote {name}": vote for name, vote in rules(F.col(measures)).items()}
    packed = F.struct(*[vote.cast("int").alias(name) for name, vote in ballots.items()])
    voted = materialize(measured.withColumn(into, packed), "votes")
    counts = voted.groupBy(into).count().collect()
    chance = estimate({tuple(r[into]): r["count"] for r in counts})
    if not chance:
        return voted.withColumn(into, F.lit(None).cast("double"))
    # One literal map from the combination of votes to its probability.
    key = F.concat_ws(",", *[F.col(into)[name].cast("string") for name in ballots])
    table = F.create_map(*[F.lit(x) for votes, p in chance.items()
                           for x in (",".join(map(str, votes)), float(p))])
    return voted.withColumn(into, F.element_at(table, key))


def fails_base(m: Column) -> Column:
    """Too short to judge (under 50 words), or more than half of it repeats."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
