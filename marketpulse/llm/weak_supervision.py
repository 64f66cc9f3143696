"""Quality rules combined by weak supervision instead of "every rule must pass".

Each rule votes good, bad or abstains.  Expectation-maximisation estimates
how often each rule votes which way on good and on bad documents, without
any labels, from how the rules agree.  A document's posterior probability
of being good then decides whether it is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import saved, text_slices, utf8_texts

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_MARKS = CAPITALS + CAPITALS.lower() + bytes(range(128, 256))
BLANKS = b" \t\n\r\x0b\x0c"

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
)

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """Votes good at or below ``good`` of count per unit, bad above ``bad``, and abstains between."""

    count: str
    unit: str
    good: float
    bad: float

    def vote(self) -> Column:
        share = F.col(self.count) / F.greatest(F.col(self.unit), F.lit(1))
        return F.when(share <= self.good, GOOD).when(share > self.bad, BAD).otherwise(ABSTAIN)


RULES = (
    Rule("n_symbols", "n_words", good=0.02, bad=0.1),
    Rule("n_marks", "n_words", good=0.25, bad=0.4),
    Rule("n_repeat_words", "n_words", good=0.15, bad=0.3),
    Rule("n_dup_lines", "n_lines", good=0.2, bad=0.5),
    Rule("n_capitals", "word_chars", good=0.1, bad=0.2),
    Rule("word_chars", "n_words", good=9.0, bad=14.0),
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that occurs twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64)
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, triples, counts = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[triples] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values of :data:`STATISTICS` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    solid = text.translate(None, BLANKS)
    return (
        len(words),
        len(str(solid, "utf-8")),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(solid) - len(solid.translate(None, CAPITALS)),
        len(solid.translate(None, NOT_MARKS)),
    )


def with_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and the counts named in :data:`STATISTICS` (long)."""
    docs = docs.select(id_column, text_column)
    schema = docs.select(id_column, *(F.lit(0).cast("long").alias(c) for c in STATISTICS)).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            values = np.array([text_statistics(t) for t in utf8_texts(batch, text_column)], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values.T)], names=schema.names)

    return docs.mapInArrow(count, schema)


@dataclass(frozen=True)
class LabelModel:
    """How rules vote on good and bad documents, as log-odds in favour of good."""

    prior: float
    weights: tuple[dict[int, float], ...]

    def probability(self, votes: Sequence[Column]) -> Column:
        odds = F.lit(self.prior)
        for vote, weight in zip(votes, self.weights):
            odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
        return 1 / (1 + F.exp(-odds))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 50, smoothing: float = 1.0) -> LabelModel:
    """Expectation-maximisation over vote patterns (rows of ``votes``) that occur ``counts`` times.

    It starts from the share of good votes among the votes cast, which also
    settles which of the two classes is the good one.
    """
    outcomes = np.stack([votes == v for v in (BAD, ABSTAIN, GOOD)], axis=2).astype(float)
    good = ((votes == GOOD).sum(1) + 1) / ((votes != ABSTAIN).sum(1) + 2)
    odds, weights = 0.0, np.zeros((votes.shape[1], 3))
    for _ in range(rounds):
        is_good, is_bad = counts * good, counts * (1 - good)
        rates = [np.tensordot(w, outcomes, axes=(0, 0)) + smoothing for w in (is_good, is_bad)]
        weights = np.log(rates[0] / rates[0].sum(1, keepdims=True)) - np.log(rates[1] / rates[1].sum(1, keepdims=True))
        odds = float(np.log((is_good.sum() + smoothing) / (is_bad.sum() + smoothing)))
        good = 1 / (1 + np.exp(-(odds + np.tensordot(outcomes, weights, axes=((1, 2), (0, 1))))))
    return LabelModel(odds, tuple({BAD: float(w[0]), ABSTAIN: float(w[1]), GOOD: float(w[2])} for w in weights))


def judge_documents(
    docs: DataFrame, *, rules: Sequence[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text",
    min_words: int = 50, max_repeated_percent: int = 50, threshold: float = 0.5,
) -> DataFrame:
    """Count, vote, learn the rules' accuracies and judge every document.

    The accuracies are learned from all documents that pass the base rule.

    Returns one row per input row: the id, :data:`STATISTICS`, ``base_failed``
    (fewer than ``min_words`` words, or more than ``max_repeated_percent``
    percent of them in repeated 3-word windows), ``good_probability`` and
    ``kept`` (not ``base_failed`` and at least ``threshold`` probable).

    A null text counts as empty, which fails the base rule.  Repeated ids
    give repeated rows; an empty table gives an empty result.  Only counts
    of vote patterns, at most 3 to the number of rules, reach the driver.
    """
    counted = saved(with_statistics(docs, id_column, text_column), "quality-statistics")
    votes = [rule.vote() for rule in rules]
    names = [f"vote_{i}" for i in range(len(rules))]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    patterns = counted.where(~failed).groupBy(*(v.alias(n) for v, n in zip(votes, names))).count().collect()
    model = fit_label_model(
        np.array([[r[n] for n in names] for r in patterns], dtype=int).reshape(-1, len(rules)),
        np.array([r["count"] for r in patterns], dtype=float),
    )
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("good_probability", model.probability(votes))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold))
    )
