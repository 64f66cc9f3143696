"""Runs of repeated words against a search of all places and periods."""

import random

import numpy as np

from marketpulse.llm.periodic_runs import SharedLengths, runs_of_texts, with_periodic_runs


def plain_runs(words, repeats=4, min_words=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, repeats * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looping_words(rng):
    """Made-up words with stretches that loop, some of them inside others."""
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("abcdefg"[: rng.randint(1, 7)], k=rng.randint(1, 9))
        words += (unit * 9)[: rng.randint(1, 9 * len(unit))]
    return words * rng.choice([1, 1, 1, 5]) + rng.choices("ab", k=rng.randint(0, 20))


def test_shared_lengths():
    rng = random.Random(1)
    for _ in range(60):
        texts = [looping_words(rng) or ["a"] for _ in range(rng.randint(1, 4))]
        words = np.array([ord(w) - 97 for t in texts for w in t], np.int32)
        shared, first, pairs, expected = SharedLengths(words, np.array([len(t) for t in texts])), 0, [], []
        for text in texts:
            for _ in range(30 if len(text) > 1 else 0):
                a, b = sorted(rng.sample(range(len(text)), 2))
                pairs.append((first + a, first + b))
                expected.append(next((n for n in range(len(text) - b) if text[a + n] != text[b + n]), len(text) - b))
            first += len(text)
        if pairs:
            assert shared(*np.array(pairs).T).tolist() == expected


def test_all_runs_are_found(monkeypatch):
    rng = random.Random(2)
    for at_once in (1 << 20, 5):
        monkeypatch.setattr("marketpulse.llm.periodic_runs.CANDIDATES_AT_ONCE", at_once)
        for _ in range(150):
            texts = [[w.encode() for w in looping_words(rng)] for _ in range(rng.randint(1, 5))]
            found = runs_of_texts(texts, 4, 6)
            assert [[(a, b - a, p) for a, b, p in own.tolist()] for own in found] == [plain_runs(t) for t in texts]


def test_rows_of_documents(spark, corpus):
    rng = random.Random(3)
    rows = [(d, t, "x") for d, t, *_ in corpus] + [(10_000 + i, "\t".join(looping_words(rng)), "x") for i in range(80)]
    rows += [(None, "so " * 8, "x"), (3, "so " * 8, "x"), (3, "so " * 8, "x"), (20_000, "la di " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(repr, with_periodic_runs(docs.repartition(6)).select("doc_id", "runs", "collapsed").collect()))
    expected = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if doc_id != 20_000 else [(0, 120_000, 2)]
        expected.append((doc_id, runs, plain_collapsed(words, runs)))
    schema = with_periodic_runs(docs).schema
    assert found == sorted(map(repr, spark.createDataFrame(expected, schema).collect()))
    assert with_periodic_runs(docs.limit(0)).count() == 0
