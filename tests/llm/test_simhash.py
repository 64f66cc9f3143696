"""Fingerprints, links and groups against plain versions."""

import random

import numpy as np
import pytest
import xxhash

from marketpulse.llm import queries
from marketpulse.llm.components import connected_components
from marketpulse.llm.simhash import Ring, fingerprint_links, near_duplicate_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id that links reach, by comparing all pairs."""
    group = {d: d for d in prints}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {d: top(d) for d in prints}


def test_account_matches_all_pairs(spark, warehouse, corpus):
    prints = {d: plain_fingerprint(t) for d, t, *_ in corpus}
    groups = plain_groups(prints, 4)
    rows = queries.simhash_components(spark, warehouse).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {d: (f"{prints[d]:016x}", groups[d]) for d in prints}
    assert len(rows) == len(corpus)


@pytest.mark.parametrize("max_bits, block_size", [(0, 50_000), (1, 50_000), (3, 2), (4, 50_000), (4, 3), (7, 10)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, block_size):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = set(centres)
    for c in centres:  # rings of neighbours, some just within and some just beyond the distance
        for _ in range(25):
            c ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, max_bits + 2)))
            prints.add(c)
    prints = dict(enumerate(sorted(prints, key=lambda p: (p * 7919) % 10007)))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    links = fingerprint_links(spark.createDataFrame(rows, "fingerprint long, representative long"), max_bits, block_size)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = {i: g for i, g in plain_groups(prints, max_bits).items() if i != g}
    assert found == expected


def test_every_close_pair_has_a_chain_within_budget():
    rng = np.random.default_rng(4)
    for max_bits in (1, 2, 4, 6, 9):
        ring = Ring(max_bits)
        chains = [ring.chain_masks(start) for start, _ in ring.pairs]
        for _ in range(300):
            diff = sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False))
            assert any(
                not diff & (ring.masks[i] | ring.masks[j]) and all((diff & int(m)).bit_count() <= b for m, b in chain)
                for (i, j), chain in zip(ring.pairs, chains)
            )


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 180)] + [(7, n) for n in range(8, 60)] + [(300, 300), (59, 61)]
    rng = random.Random(2)
    edges = [rng.choice([e, e[::-1]]) for e in edges]
    rng.shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(101, 181)} | {n: 7 for n in [*range(8, 60), 61]}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(5, None), (5, None), (4, " \n"), (None, "a"), (9, "a b c d e f g")], "doc_id long, text string")
    rows = sorted(tuple(r) for r in near_duplicate_components(docs).collect())
    assert [(a, c) for a, _, c in rows] == [(4, 4), (5, 4), (5, 4), (9, 9)]
    assert near_duplicate_components(docs.limit(0)).count() == 0
