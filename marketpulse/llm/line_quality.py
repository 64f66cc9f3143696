"""Document quality from a conditional random field over lines.

Each line is good or bad.  The field weighs what a line and its neighbours
look like, and how good and bad lines follow each other; forward-backward
sums give each line's probability of being good.  Their mean, weighted by
line length, tells how good the document is, and a last logistic step turns
that into the probability of the good label.

Only documents are labelled, so training starts from each document's label
on all its lines and then lets lines of bad documents turn good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.batches import text_slices, utf8_texts
from marketpulse.llm.weak_supervision import BLANKS, CAPITALS, NOT_MARKS, SYMBOLS

LINE_FEATURES = 16


def line_features(line: bytes, seen: set[int]) -> list[float]:
    """What one line looks like: signs, capitals, repetition and length."""
    words = line.split()
    count = len(words) or 1
    solid = b"".join(words)
    size = len(solid) or 1
    symbols = (len(solid) - len(solid.translate(None, SYMBOLS))) / count
    marks = len(solid.translate(None, NOT_MARKS)) / count
    capitals = (len(solid) - len(solid.translate(None, CAPITALS))) / size
    pairs = 1 - len(set(zip(words, words[1:]))) / (count - 1) if count > 1 else 0.0
    echoes = sum(map(eq, words, words[1:])) / count
    key = hash(line)
    again = key in seen
    seen.add(key)
    return [
        min(symbols, 1.0), min(marks, 1.0), capitals, pairs, float(again), np.log1p(len(words)) / 6, min(size / count / 12, 2.0),
        float(symbols > 0.1), float(marks > 0.4), float(capitals > 0.3), float(pairs > 0.25), float(solid[-1:] in b".?!"), float(not words),
        echoes, float(echoes > 0.2), float(pairs > 0.5),
    ]


@dataclass
class Chains:
    """Lines of many documents, one after the other, with features of their neighbours."""

    features: np.ndarray
    lengths: np.ndarray  # bytes of each line, at least 1
    counts: np.ndarray  # lines of each document

    @classmethod
    def of(cls, texts: list[bytes]) -> Chains:
        rows, lengths, counts = [], [], []
        for text in texts:
            lines, seen = [line for line in text.split(b"\n") if line.strip(BLANKS)] or [b""], set()
            rows += [line_features(line, seen) for line in lines]
            lengths += [len(line) or 1 for line in lines]
            counts.append(len(lines))
        return cls.joined(np.array(rows, dtype=np.float64).reshape(-1, LINE_FEATURES), np.array(lengths, dtype=np.float64), np.array(counts, dtype=int))

    @classmethod
    def joined(cls, own: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> Chains:
        ends = np.cumsum(counts)
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        before[ends - counts], after[ends - 1] = 0, 0
        return cls(np.hstack((own, before, after, np.ones((len(own), 1)))), lengths, counts)

    def steps(self) -> list[np.ndarray]:
        """Places of all first lines, all second lines and so on; longer documents come first in each."""
        order = np.argsort(-self.counts, kind="stable")
        starts, counts = (np.cumsum(self.counts) - self.counts)[order], self.counts[order]
        return [starts[: np.searchsorted(-counts, -step)] + step for step in range(counts[0] if len(counts) else 0)]


@dataclass
class LineModel:
    """Weights of the field (score of good over bad per feature; log scores of steps) and of the last step."""

    weights: np.ndarray
    moves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good for each line, and the expected number of each move between states."""
        good = 1 / (1 + np.exp(-np.clip(chains.features @ self.weights, -30, 30)))
        local, moves, steps = np.stack((1 - good, good), 1), np.exp(self.moves), chains.steps()
        ahead, back = local.copy(), np.ones_like(local)
        for before, at in zip(steps, steps[1:]):
            ahead[at] *= ahead[before[: len(at)]] @ moves
            ahead[at] /= ahead[at].sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for before, at in zip(steps[-2::-1], steps[:0:-1]):
            before, coming = before[: len(at)], local[at] * back[at]
            back[before] = coming @ moves.T
            back[before] /= back[before].sum(1, keepdims=True)
            both = ahead[before][:, :, None] * moves * coming[:, None, :]
            expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        both = ahead * back
        return both[:, 1] / both.sum(1), expected

    def document_quality(self, chains: Chains) -> np.ndarray:
        """Share of each document's length that lies in good lines."""
        good = self.marginals(chains)[0]
        starts = np.cumsum(chains.counts) - chains.counts
        return np.add.reduceat(good * chains.lengths, starts) / np.add.reduceat(chains.lengths, starts) if len(starts) else np.zeros(0)

    def scores(self, chains: Chains) -> np.ndarray:
        """Probability of the good label for each document."""
        return 1 / (1 + np.exp(-(self.scale * self.document_quality(chains) + self.shift)))


def _climb(values: np.ndarray, gradient, rounds: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step size of its own for each value (Adam)."""
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, rounds + 1):
        slope = gradient(values)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return values


def fit_line_model(chains: Chains, labels: np.ndarray, *, turns: int = 3, rounds: int = 100, penalty: float = 1e-3) -> LineModel:
    """Train on documents with labels 0 and 1.  Without any documents, every score is one half."""
    width = chains.features.shape[1]
    model = LineModel(np.zeros(width), np.zeros((2, 2)), 0.0, 0.0)
    if not len(labels):
        return model
    document = np.repeat(np.arange(len(labels)), chains.counts)
    state = labels[document].astype(float)
    inner = np.flatnonzero(document[1:] == document[:-1])
    for _ in range(turns):
        seen = np.zeros((2, 2))
        np.add.at(seen, (state[inner].astype(int), state[inner + 1].astype(int)), 1)

        def gradient(values: np.ndarray) -> np.ndarray:
            good, moved = LineModel(values[:width], values[width:].reshape(2, 2)).marginals(chains)
            slope = np.concatenate((chains.features.T @ (state - good), (seen - moved).ravel()))
            return slope / len(state) - penalty * values

        values = _climb(np.concatenate((model.weights, model.moves.ravel())), gradient, rounds, 0.1)
        model = LineModel(values[:width], values[width:].reshape(2, 2))
        # Lines of bad documents may turn good, but for the worst one of each.
        good = model.marginals(chains)[0]
        worst = np.minimum.reduceat(good, np.cumsum(chains.counts) - chains.counts)[document]
        state = np.where(labels[document] == 1, 1.0, ((good > 0.5) & (good > worst)).astype(float))
    quality = model.document_quality(chains)

    def last(values: np.ndarray) -> np.ndarray:
        left = labels - 1 / (1 + np.exp(-np.clip(values[0] * quality + values[1], -30, 30)))
        return np.array([(left * quality).mean(), left.mean()]) - 1e-4 * values

    model.scale, model.shift = map(float, _climb(np.array([4.0, -2.0]), last, 600, 0.1))
    return model


def train_on_sample(
    docs: DataFrame, labels: DataFrame, *, sample: int = 4000, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality",
) -> LineModel:
    """Fit the field on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has one row per labelled document; null labels are left out.
    Executors turn the sampled texts into features; only those reach the driver.
    """
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_column), id_column).limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            for label, text in zip(batch.column("label").to_pylist(), utf8_texts(batch, text_column)):
                chains = Chains.of([text])
                own = np.ascontiguousarray(chains.features[:, :LINE_FEATURES]).astype(np.float32)
                yield pa.RecordBatch.from_pylist([{"label": label, "lengths": chains.lengths.tolist(), "features": own.tobytes()}])

    rows = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column).select("label", text_column).mapInArrow(
        describe, "label long, lengths array<double>, features binary"
    ).collect()
    rows.sort(key=lambda r: (r["label"], r["lengths"], r["features"]))
    own = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(-1, LINE_FEATURES).astype(np.float64)
    lengths = np.array([n for r in rows for n in r["lengths"]])
    chains = Chains.joined(own, lengths, np.array([len(r["lengths"]) for r in rows], dtype=int))
    return fit_line_model(chains, np.array([r["label"] for r in rows], dtype=int))


def with_quality(docs: DataFrame, model: LineModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (double), the probability that a document is good, to the input's columns.

    An input column ``score`` is replaced.  Null and empty texts are scored
    as one line without words.
    """
    docs = docs.drop("score")
    schema = docs.withColumn("score", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            scores = model.scores(Chains.of(utf8_texts(batch, text_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(score, schema)
