"""Ranking-log parsing: golden cases, and a row-by-row match with a plain-Python parser."""

import collections
import datetime as dt

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpulse.operators import exposures as ex
from tests.line_parser import parse_line

DAY = dt.date(2018, 6, 20)
MARK = "query index recommend topic time detail"


def line(time, payload):
    return f"INFO {time} [svc] {MARK} {payload}"


# Made-up log lines for the test: (time, payload, expected (user, topic) pairs).
GOLDEN = [
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":1},"respTopics":[{"tid":10},{"tid":"11"}]}', [(1, 10), (1, 11)]),
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":1},"respTopics":[{"tid":10},{"tid":10}]}', [(1, 10), (1, 10)]),
    ("2018-06-20 10:00:00", '{"reqForm":{},"respTopics":[{}]}', [(0, 0)]),
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":null},"respTopics":[{"tid":1}]}', []),
    ("2018-06-20 10:00:00", '{"respTopics":[{"tid":1}]}', []),
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":2}}', []),
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":2},"respTopics":[{"tid":10},{"tid":"x"},{"tid":12}]}', [(2, 10)]),
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":2},"respTopics":[{"tid":null},{"tid":12}]}', []),
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":2},"respTopics":[{"tid":10},7,{"tid":12}]}', [(2, 10)]),
    ("2018-06-20 10:00:00", "{bad}", []),
    ("2018-06-20 00:00:00", '{"reqForm":{"userId":3},"respTopics":[{"tid":10}]}', []),
    ("2018-06-20 23:59:59", '{"reqForm":{"userId":3},"respTopics":[{"tid":10}]}', [(3, 10)]),
    ("2018-06-19 23:59:59", '{"reqForm":{"userId":3},"respTopics":[{"tid":10}]}', []),
    ("-", '{"reqForm":{"userId":3},"respTopics":[{"tid":10}]}', []),
    ("2018-02-30 10:00:00", '{"reqForm":{"userId":3},"respTopics":[{"tid":10}]}', []),
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":"abc"},"respTopics":[{"tid":10}]}', []),
    ("2018-06-20 10:00:00", '{"reqForm":{"userId":"77"},"respTopics":[]}', []),
]


def test_golden_lines(spark):
    for time, payload, expected in GOLDEN:
        df = spark.createDataFrame([(line(time, payload), DAY)], "value string, log_day date")
        got = sorted((r.user_id, r.topic_id) for r in ex.extract_exposures(df).collect())
        assert got == sorted(expected), (time, payload)
        if expected:
            assert {r.request_time for r in ex.extract_exposures(df).collect()} == {
                int(dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())
            }


def test_unmarked_lines_yield_nothing(spark):
    # Made-up lines whose marker phrase is missing, recased or respaced.
    payload = '{"reqForm":{"userId":1},"respTopics":[{"tid":1}]}'
    rows = [(f"INFO 2018-06-20 10:00:00 [svc] query index recommend topic {payload}", DAY),
            (f"INFO 2018-06-20 10:00:00 [svc] Query Index Recommend Topic Time Detail {payload}", DAY),
            (f"INFO 2018-06-20 10:00:00 [svc] query  index recommend topic time detail {payload}", DAY)]
    df = spark.createDataFrame(rows, "value string, log_day date")
    assert ex.extract_exposures(df).count() == 0
    assert ex.marker_lines(df).count() == 0


def test_quarantine_reasons(spark):
    # Deliberately broken lines, made up for the test.
    cases = {
        "no_time": line("-", '{"reqForm":{"userId":3},"respTopics":[{"tid":10}]}'),
        "no_payload": line("2018-06-20 10:00:00", "no json here"),
        "bad_json": line("2018-06-20 10:00:00", '{"reqForm":{"userId":1},"respTopics":[{"tid":1}'),
        "no_form": line("2018-06-20 10:00:00", '{"respTopics":[{"tid":1}]}'),
        "no_topics": line("2018-06-20 10:00:00", '{"reqForm":{"userId":2}}'),
        "bad_user": line("2018-06-20 10:00:00", '{"reqForm":{"userId":null},"respTopics":[{"tid":1}]}'),
        "out_of_day": line("2018-06-19 23:59:59", '{"reqForm":{"userId":3},"respTopics":[{"tid":10}]}'),
        "empty": line("2018-06-20 10:00:00", '{"reqForm":{"userId":2},"respTopics":[{"tid":null}]}'),
    }
    df = spark.createDataFrame([(v, DAY) for v in cases.values()], "value string, log_day date")
    got = {r.value: r.reason for r in ex.quarantine(df).collect()}
    assert got == {v: k for k, v in cases.items()}


def _brute(lines: pd.DataFrame):
    exposures, quarantined, marked = collections.Counter(), collections.Counter(), collections.Counter()
    for value, day in zip(lines.value, lines.log_day):
        parsed = parse_line(value, day)
        if parsed is None:
            continue
        marked[day] += 1
        reason, rows = parsed
        if reason:
            quarantined[(value, day, reason)] += 1
        for row in rows:
            exposures[row] += 1
    return exposures, quarantined, marked


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_plain_python(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/rank_log.parquet"
    lines = pd.read_parquet(path)
    want_exp, want_q, want_marked = _brute(lines)
    df = spark.read.parquet(path)
    got_exp = collections.Counter(
        tuple(r) for r in ex.extract_exposures(df).select("log_day", "user_id", "topic_id", "request_time").collect()
    )
    got_q = collections.Counter(tuple(r) for r in ex.quarantine(df).select("value", "log_day", "reason").collect())
    assert got_exp == want_exp
    assert got_q == want_q
    summary = {r.log_day: r for r in ex.daily_exposure_summary(df).collect()}
    assert set(summary) == set(lines.log_day)
    for day, r in summary.items():
        assert r.marked_lines == want_marked.get(day, 0)
        day_rows = [k for k in want_exp.elements() if k[0] == day]
        assert r.exposures == len(day_rows)
        assert r.users == len({k[1] for k in day_rows})
        assert r.topics == len({k[2] for k in day_rows})


def test_log_line_fields(spark):
    rows = [(line("2018-06-20 10:00:00", '{"a":1} tail {"b":2}'), DAY), (line("-", "nothing"), DAY)]
    df = spark.createDataFrame(rows, "value string, log_day date")
    got = {r.value: (r.log_time, r.payload) for r in ex.log_line_fields(df).collect()}
    assert got[rows[0][0]] == (1529488800, '{"a":1} tail {"b":2}')
    assert got[rows[1][0]] == (None, None)


def test_line_without_folder_day_is_out_of_day(spark):
    df = spark.createDataFrame([(line("2018-06-20 10:00:00", '{"reqForm":{"userId":1},"respTopics":[{"tid":1}]}'), None)],
                               "value string, log_day date")
    assert ex.extract_exposures(df).count() == 0
    assert [r.reason for r in ex.quarantine(df).collect()] == ["out_of_day"]


def test_reason_and_element_helpers(spark):
    from marketpulse.functions import logparse as lp

    rows = [(line(t, p), DAY) for t, p, _ in GOLDEN]
    df = spark.createDataFrame(rows, "value string, log_day date")
    reasons = {r.reason for r in ex.quarantine(df).collect()}
    assert reasons <= set(ex.QUARANTINE_REASONS)
    texts = spark.createDataFrame([(['{"tid":1}', '{"tid":"2"}', "3", '{"tid":4}'],)], "e array<string>")
    assert texts.select(lp.topic_ids("e")).first()[0] == [1, 2]


# Generated log lines (all made up for the test): ids of every JSON type, missing
# keys, non-object topics, off-day and impossible times.
_scalar = st.one_of(
    st.integers(-5, 10**6), st.integers(10**18, 10**19), st.none(), st.booleans(),
    st.sampled_from(["12", "x", "007", "-3", " 4", "1e3", "1.5", ""]), st.floats(allow_nan=False, allow_infinity=False, width=32),
)
_topic = st.one_of(
    st.fixed_dictionaries({"tid": _scalar}, optional={"score": st.floats(0, 1), "pos": st.integers(0, 9)}),
    st.fixed_dictionaries({}, optional={"score": st.floats(0, 1)}),
    _scalar,
    st.lists(st.integers(), max_size=2),
)
_payload = st.fixed_dictionaries(
    {},
    optional={
        "reqForm": st.one_of(st.fixed_dictionaries({}, optional={"userId": _scalar, "page": st.integers(1, 5)}), _scalar),
        "respTopics": st.one_of(st.lists(_topic, max_size=6), _scalar),
        "costMs": st.integers(0, 500),
    },
)
_time = st.sampled_from(["2018-06-20 10:00:00", "2018-06-20 00:00:00", "2018-06-21 00:00:01", "2018-02-30 10:00:00", "-"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(_time, _payload), min_size=1, max_size=40))
def test_generated_lines_match_plain_python(spark, cases):
    import json

    rows = [(line(t, json.dumps(p, allow_nan=False)), DAY) for t, p in cases]
    df = spark.createDataFrame(rows, "value string, log_day date")
    want_exp, want_q = collections.Counter(), collections.Counter()
    for value, day in rows:
        reason, exps = parse_line(value, day)
        if reason:
            want_q[(value, reason)] += 1
        for e in exps:
            want_exp[e] += 1
    got_exp = collections.Counter(
        tuple(r) for r in ex.extract_exposures(df).select("log_day", "user_id", "topic_id", "request_time").collect())
    got_q = collections.Counter((r.value, r.reason) for r in ex.quarantine(df).collect())
    assert got_exp == want_exp
    assert got_q == want_q
