"""Intimacy lists and co-buyer groups against plain-Python versions."""

import collections
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd

from marketpulse.operators import relationships as rl


def r4(x):
    return float(Decimal(x).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN))


def _edges(orders):
    o = orders[orders.user_id.notna() & orders.topic_user_id.notna() & (orders.user_id != orders.topic_user_id)]
    o = o.drop_duplicates("order_id")
    between = collections.Counter()
    for b, s in zip(o.user_id.astype(int), o.topic_user_id.astype(int)):
        between[(b, s)] += 1
        between[(s, b)] += 1
    total = collections.Counter()
    for (u, _), n in between.items():
        total[u] += n
    return {(u, v): r4(n / total[u]) for (u, v), n in between.items()}


def test_intimacy_lists_and_groups(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    orders = pd.read_parquet(f"{folder}/user_orders.parquet")
    edges = _edges(orders)
    lists = collections.defaultdict(list)
    for (u, v), i in edges.items():
        lists[u].append((v, i))
    want = {str(u): sorted(l, key=lambda x: (-x[1], x[0])) for u, l in lists.items()}
    df = spark.read.parquet(f"{folder}/user_orders.parquet")
    got = {r.user_id: [(x.user_id, x.intimacy) for x in r.intimacies] for r in rl.user_intimacy(rl.relationship_graph(df)).collect()}
    assert got == want
    thr = {r.user_id: [(x.user_id, x.intimacy) for x in r.intimacies]
           for r in rl.user_intimacy(rl.relationship_graph(df), 0.1).collect()}
    assert thr == {u: [x for x in l if x[1] >= 0.1] for u, l in want.items() if any(x[1] >= 0.1 for x in l)}

    pairs = orders[orders.user_id.notna()][["topic_user_id", "user_id"]].drop_duplicates()
    buyers = pairs.groupby("topic_user_id").user_id.apply(lambda s: sorted(int(x) for x in s))
    for max_degree, k in ((1000, 20), (30, 5)):
        co = collections.Counter()
        for bs in buyers:
            if len(bs) > max_degree:
                continue
            for a in bs:
                for b in bs:
                    if a != b:
                        co[(a, b)] += 1
        per = collections.defaultdict(list)
        for (a, b), n in co.items():
            per[a].append((b, n))
        want_groups = {str(a): sorted(l, key=lambda x: (-x[1], x[0]))[:k] for a, l in per.items()}
        got_groups = {r.user_id: [(g.group_user_id, g.group_num) for g in r.groups]
                      for r in rl.user_groups(df, max_degree, k).collect()}
        assert got_groups == want_groups
