"""Benchmark search against a direct comparison of all windows."""

import hashlib
import re

from marketpulse.llm import queries
from marketpulse.llm.decontamination import with_benchmark_passages

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        want = words(item_text)
        n = min(size, len(want))
        windows = {tuple(want[i : i + n]) for i in range(len(want) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(own), hit, found


def test_account_matches_plain_search(spark, warehouse, corpus):
    items = [tuple(r) for r in spark.read.parquet(f"{warehouse}/benchmark.parquet").collect()]
    rows = {r.doc_id: r for r in queries.benchmark_contamination(spark, warehouse).collect()}
    assert len(rows) == len(corpus)
    for doc_id, text, *_ in corpus:
        n, hit, found = plain_search(text, items)
        names = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(rows[doc_id]) == (doc_id, n, len(hit), len(found), names, bool(hit))
    assert sum(r.contaminated for r in rows.values()) > 5


def test_passes_over_blocks_add_up(spark, docs, warehouse):
    items = spark.read.parquet(f"{warehouse}/benchmark.parquet")
    one = with_benchmark_passages(docs, items)
    many = with_benchmark_passages(docs, items, block_bytes=60)
    assert sorted(one.collect()) == sorted(many.collect())


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (None, None, 8)], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(None, "A")], "item_id long, text string")
    rows = with_benchmark_passages(docs, items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, [tuple(p) for p in r.passages], r.item_ids) for r in rows] == [
        (None, 0, [], []), (1, 2, [(0, 1)], []), (1, 2, [(0, 1)], [])
    ]
    assert with_benchmark_passages(docs, items.limit(0)).where("size(passages) > 0").count() == 0
    assert with_benchmark_passages(docs.limit(0), items).count() == 0
