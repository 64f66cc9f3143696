"""Click-rate counts: the worked example, and a brute-force match on the test tables."""

import collections
import datetime as dt
import re

import pandas as pd
import pytest

from marketpulse.operators import exposures as ex
from marketpulse.plans import clicks as jobs
from tests.line_parser import parse_line

D20, D21, D22 = dt.date(2018, 6, 20), dt.date(2018, 6, 21), dt.date(2018, 6, 22)


def midnight(d):
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(scope="module")
def example(spark):
    users = spark.createDataFrame(
        [(1, midnight(dt.date(2018, 6, 18))), (1, midnight(dt.date(2018, 6, 18))), (2, midnight(dt.date(2018, 6, 15))),
         (3, midnight(dt.date(2018, 1, 1))), (4, midnight(dt.date(2018, 7, 1)))],
        "user_id bigint, user_ctime bigint",
    )
    e20 = [(1, 10), (1, 10), (1, 11), (2, 10), (3, 10), (3, 12), (4, 13), (0, 10), (123456789, 10)]
    e22 = [(1, 10), (1, 10), (3, 10)]
    exposures = spark.createDataFrame(
        [(D20, u, t, midnight(D20) + 60) for u, t in e20] + [(D22, u, t, midnight(D22) + 60) for u, t in e22],
        "log_day date, user_id bigint, topic_id bigint, request_time bigint",
    )
    # Views as they come out of view_events (short ids only); 'abc' is a made-up non-numeric id.
    v20 = [("1", 10), ("1", 99), ("2", 10), ("3", 12), ("abc", 10)]
    v22 = [("1", 10), ("1", 10)]
    views = spark.createDataFrame([(D20, u, t) for u, t in v20] + [(D22, u, t) for u, t in v22],
                                  "day date, user_id string, topic_id bigint")
    return exposures, views, users


_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _brute(folder):
    lines = pd.read_parquet(f"{folder}/rank_log.parquet")
    events = pd.read_parquet(f"{folder}/app_events.parquet")
    users = pd.read_parquet(f"{folder}/users.parquet")
    exposures = []
    for value, day in zip(lines.value, lines.log_day):
        parsed = parse_line(value, day)
        if parsed and parsed[0] is None:
            exposures.extend(parsed[1])
    views = []
    for did, event, day, props in zip(events.distinct_id, events.event, events.day, events.properties):
        if event not in ("ViewTopic", "commodityDetail") or did is None or len(did) > 8:
            continue
        topic = props["topic_id"] if event == "ViewTopic" else props["commodityid"]
        views.append((dt.datetime.strptime(str(day), "%Y%m%d").date(), did, None if pd.isna(topic) else int(topic)))
    ctime = {}
    for u, c in zip(users.user_id, users.user_ctime):
        if pd.isna(u) or pd.isna(c):
            continue
        ctime[int(u)] = max(ctime.get(int(u), c), c)
    return exposures, views, ctime


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exposures, views, ctime = _brute(folder)
    days = sorted({e[0] for e in exposures})
    start, end = days[0], days[-1]
    matched = collections.Counter((d, int(u), t) for d, u, t in views if _INT.match(u) and t is not None)
    view_total = collections.Counter(d for d, _, _ in views)
    want = {}
    for d in [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]:
        day_exp = [e for e in exposures if e[0] == d]
        short = sum(1 for e in day_exp if len(str(e[1])) <= 8)
        for n in (5, 7):
            cut = midnight(d) - n * 86400
            cohort = [e for e in day_exp if ctime.get(e[1], -1) > cut]
            exp_in = len(cohort)
            view_in = sum(matched[(d, e[1], e[2])] for e in cohort)
            joined = sum(max(1, matched[(d, e[1], e[2])]) for e in cohort)
            size = sum(1 for c in ctime.values() if c > cut)
            want[(d, n)] = (exp_in, view_in, short - exp_in, view_total[d] - view_in, joined, size)
    comps = jobs.click_rate_components(spark, folder, start, end).collect()
    got = {(r.day, r.horizon): (r.exp_in, r.view_in, r.exp_out, r.view_out) for r in comps}
    assert got == {k: v[:4] for k, v in want.items()}
    audit = jobs.click_stage_audit(spark, folder, start, end).collect()
    got_audit = {(r.day, r.horizon, r.stage): r.n for r in audit}
    for (d, n), v in want.items():
        assert got_audit[(d, n, "cohort_exposures")] == v[0]
        assert got_audit[(d, n, "joined")] == v[4]
        assert got_audit[(d, n, "cohort_users")] == v[5]
        assert got_audit[(d, n, "views")] == view_total[d]
    cohort_rows = jobs.cohort_exposures(spark, folder, start, end).groupBy("day", "horizon").count().collect()
    assert {(r.day, r.horizon): r["count"] for r in cohort_rows} == {k: v[0] for k, v in want.items() if v[0]}


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_topic_click_rates_match_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exposures, views, _ = _brute(folder)
    viewed = {(d, int(u), t) for d, u, t in views if _INT.match(u) and t is not None}
    per = collections.defaultdict(lambda: [0, 0])
    for d, u, t, _ in exposures:
        per[(d, t)][0] += 1
        per[(d, t)][1] += (d, u, t) in viewed
    got = {(r.day, r.topic_id): (r.exposures, r.clicked) for r in jobs.topic_click_rates(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in per.items()}


def test_top_exposed_topics(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exposures, _, _ = _brute(folder)
    counts = collections.Counter(e[2] for e in exposures)
    users = collections.defaultdict(set)
    for e in exposures:
        users[e[2]].add(e[1])
    order = sorted(counts, key=lambda t: (-counts[t], t))[:100]
    got = [(r.position, r.topic_id, r.exposures, r.users) for r in jobs.top_exposed_topics(spark, folder).orderBy("position").collect()]
    assert got == [(i + 1, t, counts[t], len(users[t])) for i, t in enumerate(order)]


def test_report_from_day_folders_equals_table(spark, data_dir, tmp_path):
    from marketpulse.sources import logs

    folder = f"{data_dir}/sf0.001"
    log_root = str(tmp_path / "logs")
    logs.write_daily_logs(spark.read.parquet(f"{folder}/rank_log.parquet"), log_root, "gzip")
    kwargs = dict(start="2026-10-01", end="2026-10-10", as_of="2026-10-11")
    from_table = jobs.click_rate_report(spark, folder, report_table=str(tmp_path / "a"), **kwargs).collect()
    from_folders = jobs.click_rate_report(spark, folder, report_table=str(tmp_path / "b"), log_folder=log_root,
                                          **kwargs).collect()
    assert sorted(map(tuple, from_table)) == sorted(map(tuple, from_folders)) and len(from_table) == 40
