"""Shards hold every row once, in equal numbers and in random order."""

import zlib
from collections import defaultdict

from marketpulse.llm import queries
from marketpulse.llm.sharding import shuffled_shards


def test_account_of_shards(spark, warehouse, corpus):
    rows = queries.random_shards(spark, warehouse).collect()
    texts = {d: (t or "").encode() for d, t, *_ in corpus}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_result_depends_on_seed_not_layout(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "repeat('x', 500) text", "'clash' slot", "'clash' bucket")

    def order(df, seed):
        rows = shuffled_shards(df, 3, seed=seed, bucket_bytes=100_000).collect()
        return [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]

    first = order(docs.repartition(3), 1)
    assert first == order(docs.repartition(7), 1) != order(docs, 2)
    assert sorted(first) == list(range(2000))
    near = sum(abs(a - b) < 20 for a, b in zip(first, first[1:]))
    assert near < 100  # neighbours are parted


def test_odd_tables(spark):
    rows = [(1, None), (1, None), (None, "a"), (None, "a"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(((r.doc_id, r.text) for r in shuffled_shards(docs, 2).collect()), key=repr) == sorted(rows, key=repr)
    assert shuffled_shards(docs.limit(0), 2).count() == 0
