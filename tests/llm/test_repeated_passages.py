"""Passage removal against a search of every string."""

import hashlib
import random

from marketpulse.llm import queries
from marketpulse.llm.repeated_passages import without_repeated_passages


def plain_removal(texts, length):
    """For each (id, text) in id order: the bytes covered by strings seen before."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            if string in seen:
                gone[start : start + length] = b"\x01" * length
            seen.add(string)
        out[doc_id] = data, gone
    return out


def test_account_matches_plain_removal(spark, warehouse, corpus):
    rows = {r.doc_id: r for r in queries.passages_without_repeats(spark, warehouse).collect()}
    expected = plain_removal([(d, t) for d, t, *_ in corpus], 100)
    assert rows.keys() == expected.keys()
    for doc_id, (data, gone) in expected.items():
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        kept = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
        assert tuple(rows[doc_id]) == (doc_id, len(data), sum(gone), spans, kept), doc_id
    assert sum(r.n_removed > 0 for r in rows.values()) > 30


def test_generated_overlaps(spark):
    rng = random.Random(8)
    for letters, length, trigger in (("ab", 12, 4), ("abcdefgh", 20, 8), ("é日x \0", 30, 10)):
        parts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(40)]
        texts = [(i * 7 % 101, "".join(rng.choices(parts, k=rng.randint(0, 8)))) for i in range(101)]
        docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
        rows = without_repeated_passages(docs, length=length, trigger=trigger).collect()
        expected = plain_removal(texts, length)
        assert len(rows) == len(texts)
        for r in rows:
            data, gone = expected[r.doc_id]
            assert r.kept == bytes(b for b, g in zip(data, gone) if not g)


def test_blocks_of_a_frequent_trigger(spark):
    rng = random.Random(9)
    line, sides = "this line stands in every text", ["".join(rng.choices("abcdef ", k=40)) for _ in range(12)]
    texts = [(i, rng.choice(sides)[rng.randrange(9) :] + line + rng.choice(sides)[: rng.randrange(20, 40)]) for i in range(150)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    expected = plain_removal(texts, 50)
    for r in without_repeated_passages(docs, length=50, trigger=16, block_entries=4).collect():
        data, gone = expected[r.doc_id]
        assert r.kept == bytes(b for b, g in zip(data, gone) if not g)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(3, None), (2, ""), (1, "short")], "doc_id long, text string")
    rows = sorted(tuple(r) for r in without_repeated_passages(docs).collect())
    assert rows == [(1, 5, [], b"short"), (2, 0, [], b""), (3, 0, [], b"")]
    assert without_repeated_passages(docs.limit(0)).count() == 0
