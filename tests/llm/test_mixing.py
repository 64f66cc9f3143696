"""Shares of a mix against a plain dealing of blocks, and the pieces taken of every document."""

import random
from collections import defaultdict
from fractions import Fraction

from marketpulse.llm.mixing import capped_targets, mixed_sources, shard_quotas

SCHEMA = "doc_id long, text string, source string, size string, target string"


def plain_quotas(targets, room, blocks):
    dealt = [0] * len(targets)
    for _ in range(blocks):
        i = max((i for i in range(len(targets)) if dealt[i] < room[i]), key=lambda i: (Fraction(targets[i]) / (2 * dealt[i] + 1), -i))
        dealt[i] += 1
    return dealt


def test_blocks_go_to_the_highest_quotients():
    rng = random.Random(8)
    for _ in range(40):
        targets = [rng.choice([0, 1, 7, 7, 50, 900]) + rng.randint(0, 9) for _ in range(rng.randint(1, 9))]
        room = [rng.randint(t // 2, t + 5) for t in targets]
        blocks = min(sum(room), rng.randint(0, 300))
        if sum(targets):
            found = shard_quotas(targets, room, blocks, 5)
            assert found == [plain_quotas(targets, room, blocks * s // 5) for s in range(1, 6)]


def test_what_exceeds_a_source_is_shared_again():
    assert capped_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200, 2 * 250 / 3, 250 / 3]
    assert capped_targets([1, 10, 1000], [5, 2, 1], 1500, 2) == [2, 20, 1478]
    assert capped_targets([0, 8], [5, 2], 12, 2) == [0, 12]
    assert capped_targets([], [], 0, 2) == []


def made_up_rows():
    rng = random.Random(4)
    rows = [(i, " word\t" * rng.randint(0, 90), f"s{i % 3}", "x", None) for i in range(900)]
    rows += [(i, "hot words here " * 20, "s1", "x", None) for i in range(900, 1800)]
    return rows + [(5000, None, "s1", "x", None), (5001, "", None, "x", None), *[(None, "a b", None, "x", None)] * 300, (7, "a b", "tiny", "", "")]


def test_sources_come_near_their_targets(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixed_sources(docs.repartition(7), bucket_rows=100, shards=4).collect()
    assert len(found) == len(rows)
    sizes, taken, shards = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    for r in found:
        own = sum(p.until - p.start for p in r.pieces)
        assert all(0 <= p.start < p.until <= r.size for p in r.pieces) and own <= 2 * r.size
        assert r.source_size == sizes[r.source]
        taken[r.source] += own
        for p in r.pieces:
            shards[r.source, p.shard] += p.until - p.start
    targets = {r.source: r.target for r in found}
    names = ["s0", "s1", "s2", "tiny", None]
    assert [targets[n] for n in names] == capped_targets([sizes[n] for n in names], [5, 2, 1, 5, 2], 1.5 * sum(sizes.values()), 2)
    for n in names:
        assert abs(taken[n] - targets[n]) <= 32  # two blocks
        assert n == "tiny" or all(abs(shards[n, s] - targets[n] / 4) <= 48 for s in range(4))
    again = mixed_sources(docs.repartition(3), bucket_rows=100, shards=4).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_empty_tables(spark):
    assert mixed_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    wordless = mixed_sources(spark.createDataFrame([(1, None, "a", "", "")], SCHEMA)).collect()
    assert [(r.size, r.target, r.pieces) for r in wordless] == [(0, 0.0, [])]
