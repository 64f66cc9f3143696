"""Counts against plain versions, and the learned verdicts on planted junk."""

import random
import re

import numpy as np

from marketpulse.llm import queries
from marketpulse.llm.weak_supervision import BAD, GOOD, fit_label_model, judge_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)} if len(words) < 3000 else None
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
        None if again is None else len(again),
    )


def test_account_matches_plain_counts(spark, warehouse, corpus):
    rows = {r.doc_id: r for r in queries.supervised_quality_rules(spark, warehouse).collect()}
    assert len(rows) == len(corpus)
    for doc_id, text, *_ in corpus:
        row, expected = rows[doc_id], plain_counts(text)
        if expected[4] is None:
            expected = (*expected[:4], row.n_repeat_words)
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_accuracies_are_learned_without_labels():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.7
    accuracy = [0.95, 0.9, 0.85, 0.55]
    votes = np.stack([np.where(rng.random(len(good)) < a, good, ~good) for a in accuracy], 1) * 2 - 1
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts.astype(float))
    weights = [w[GOOD] - w[BAD] for w in model.weights]
    assert weights == sorted(weights, reverse=True)
    assert abs(1 / (1 + np.exp(-model.prior)) - 0.7) < 0.03


def test_planted_junk_is_dropped_and_prose_kept(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = judge_documents(docs).where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    right = {q: [r.kept == bool(q) for r in rows if r.quality == q] for q in (0, 1)}
    assert np.mean(right[1]) > 0.97 and np.mean(right[0]) > 0.8


def test_odd_tables(spark):
    text = " ".join(random.Random(1).choices([f"w{i}" for i in range(500)], k=80))
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, text)], "doc_id long, text string")
    rows = judge_documents(docs).select("doc_id", "kept").collect()
    assert sorted(rows, key=repr) == sorted([(1, False), (1, False), (None, False), (2, True)], key=repr)
    assert judge_documents(docs.limit(0)).count() == 0
