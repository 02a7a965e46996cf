"""Document quality by weak supervision: rules vote, and their votes are weighed.

Each rule looks at one measure of a text and votes for good, for bad, or
abstains. No labels are used: expectation-maximisation over the whole table
estimates how often each rule gives each vote on good and on bad documents, and
a document is kept when the resulting probability of good quality is high
enough. One doubtful measure therefore does not reject a document that the
other rules trust.

A table has at most three votes to the power of the number of rules different
vote patterns, so the estimation needs only their counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.expressions import blank_separated, let
from mobiflow.llm.tables import stored

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` and bad from ``bad``, on a measure per ``per``."""

    measure: str
    per: str
    good: float
    bad: float

    def vote(self, measures: Column) -> Column:
        share = measures[self.measure] / F.greatest(measures[self.per], F.lit(1))
        return F.when(share <= self.good, 2).when(share >= self.bad, 0).otherwise(1)


RULES = (
    Rule("n_symbols", "n_words", 0.02, 0.2),
    Rule("n_marks", "word_chars", 0.08, 0.15),
    Rule("n_mark_runs", "n_words", 0.02, 0.2),
    Rule("n_lone_marks", "n_words", 0.02, 0.2),
    Rule("n_capitals", "word_chars", 0.1, 0.4),
    Rule("n_repeat_words", "n_words", 0.05, 0.15),
    Rule("n_same_words", "n_words", 0.6, 0.85),
    Rule("n_dup_lines", "n_lines", 0.1, 0.4),
    Rule("word_chars", "n_words", 9.0, 14.0),
)
# With runs of letters and digits shortened to one "a", the marks between them are quickly counted:
# all characters, runs of two or more, and words made of nothing else.
LETTERS = r"[\p{L}\p{N}]+"
MARKS = r"[^a\s]+"
MARK_RUNS = r"[^a\s]{2,}"
LONE_MARKS = r"(?<!\S)[^a\s]+(?!\S)"


def _window_hashes(words: Column) -> Column:
    """A hash for each run of ``WINDOW`` (five) consecutive words, from hashes of two and of four."""

    def paired(left: Column, right: Column, gap: int) -> Column:
        return F.zip_with(left, F.slice(right, 1 + gap, F.greatest(F.size(right) - gap, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    return let(
        F.transform(words, lambda x: F.xxhash64(x)),
        lambda h: let(
            let(paired(h, h, 1), lambda two: paired(two, two, 2)),
            lambda four: F.slice(paired(four, h, 4), 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Number of words inside a ``WINDOW``-word window that the text holds more than once.

    Most texts repeat no window, which a count of distinct hashes shows. For the
    others each hash gives up its low bits to the window's position, so that one
    sort of plain numbers brings equal windows together.
    """

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(h: Column) -> Column:
        room = F.pow(F.lit(2), F.ceil(F.log2(F.size(h).cast("double")))).cast("long")

        def places(n: Column) -> Column:
            ordered = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(-n).bitwiseOR(i.cast("long"))))
            twice = let(
                ordered,
                lambda s: F.filter(s, lambda x, i: (F.get(s, i + 1).bitwiseXOR(x) < n) & (F.get(s, i + 1).bitwiseXOR(x) >= 0)
                                   | (F.get(s, i - 1).bitwiseXOR(x) < n) & (F.get(s, i - 1).bitwiseXOR(x) >= 0)),
            )
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(n - 1)))

        return let(let(room, places), covered)

    return let(
        _window_hashes(words),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(F.lit(0).cast("long")),
    )


def _without(text: Column, pattern: str) -> Column:
    """Number of characters that match ``pattern``."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def measures(text: Column) -> Column:
    """Counts over one whole text, as a struct; null counts as an empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def marks(x: Column) -> Column:
        return F.struct(
            _without(x, SYMBOLS).alias("n_symbols"),
            _without(x, MARKS).alias("n_marks"),
            F.regexp_count(x, F.lit(MARK_RUNS)).cast("long").alias("n_mark_runs"),
            F.regexp_count(x, F.lit(LONE_MARKS)).cast("long").alias("n_lone_marks"),
        )

    def line_counts(x: Column) -> Column:
        return F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"), F.size(x).cast("long").alias("n_lines"))

    def word_counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
            (F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_same_words"),
        )

    parts = F.struct(
        let(blank_separated(text), word_counts).alias("words"),
        let(F.regexp_replace(text, LETTERS, "a"), marks).alias("marks"),
        let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), line_counts).alias("lines"),
        _without(text, "[A-Z]+").alias("n_capitals"),
    )

    def flat(m: Column) -> Column:
        return F.struct(
            *[m["words"][c].alias(c) for c in ("n_words", "word_chars")],
            m["marks"]["n_symbols"].alias("n_symbols"),
            m["lines"]["n_dup_lines"].alias("n_dup_lines"),
            m["words"]["n_repeat_words"].alias("n_repeat_words"),
            *[m["marks"][c].alias(c) for c in ("n_marks", "n_mark_runs", "n_lone_marks")],
            m["n_capitals"].alias("n_capitals"),
            m["words"]["n_same_words"].alias("n_same_words"),
            m["lines"]["n_lines"].alias("n_lines"),
        )

    return let(parts, flat)


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


@dataclass(frozen=True)
class VoteModel:
    """Log odds of good quality: a prior, and a weight for each rule and vote."""

    prior: float
    weights: tuple[tuple[float, ...], ...]

    def probability(self, measured: Column, rules: Sequence[Rule] = RULES) -> Column:
        odds = F.lit(self.prior)
        for rule, weights in zip(rules, self.weights, strict=True):
            odds = odds + F.element_at(F.array(*[F.lit(w) for w in weights]), rule.vote(measured) + 1)
        return 1 / (1 + F.exp(-odds))


def estimate_votes(patterns: dict[tuple[int, ...], int], n_rules: int, rounds: int = 50) -> VoteModel:
    """Fit rule accuracies to vote pattern counts by expectation-maximisation.

    Starts from the strict reading, in which one bad vote rejects a document;
    this also settles which of the two groups is the good one. An empty table
    gives even odds.
    """
    good = {p: 0.1 if 0 in p else 0.9 for p in patterns}
    prior, weights = 0.0, tuple((0.0,) * 3 for _ in range(n_rules))
    for _ in range(rounds if patterns else 0):
        total = [2.0, 2.0]
        seen = [[[1.0] * 3 for _ in range(n_rules)] for _ in range(2)]
        for pattern, n in patterns.items():
            for group, share in enumerate((1 - good[pattern], good[pattern])):
                total[group] += n * share
                for rule, vote in enumerate(pattern):
                    seen[group][rule][vote] += n * share
        prior = math.log(total[1] / total[0])
        weights = tuple(
            tuple(math.log(seen[1][r][v] / (total[1] + 1) * (total[0] + 1) / seen[0][r][v]) for v in range(3)) for r in range(n_rules)
        )
        good = {p: 1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(weights[r][v] for r, v in enumerate(p)))))) for p in patterns}
    return VoteModel(prior, weights)


def fit_votes(measured: DataFrame, rules: Sequence[Rule] = RULES) -> VoteModel:
    """Estimate the rules' weights from a table with a ``measures`` column.

    Only vote pattern counts, at most 3 ** len(rules) rows, reach the driver.
    """
    m = F.col("measures")
    counts = measured.where(~base_failed(m)).groupBy(F.array(*[r.vote(m) for r in rules]).alias("votes")).count().collect()
    return estimate_votes({tuple(r["votes"]): r["count"] for r in counts}, len(rules))


def judged_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures, probability of good quality and verdict for each document row.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns
    ``doc_id``, the measures, ``base_failed``, ``quality`` and ``kept``. Null,
    empty and very short texts fail the base rules; repeated rows are judged
    alike.
    """
    measured = stored(docs.select("doc_id", measures(F.col("text")).alias("measures")), "measures")
    model = fit_votes(measured)
    m = F.col("measures")
    quality = model.probability(m)
    return measured.select(
        "doc_id", "measures.*", base_failed(m).alias("base_failed"), quality.alias("quality"),
        (~base_failed(m) & (quality >= least)).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judged_documents`` keeps, with all their columns."""
    model = fit_votes(stored(docs.select(measures(F.col("text")).alias("measures")), "measures"))
    return docs.where(let(measures(F.col("text")), lambda m: ~base_failed(m) & (model.probability(m) >= least)))
