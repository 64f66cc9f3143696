"""Log lines, numbers and lags at the edges of what counts as valid.  All lines are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from marketpulse.functions import calendar as cal
from marketpulse.operators import exposures as ex
from tests.line_parser import parse_line

DAY = dt.date(2026, 10, 5)
HEAD = "INFO 2026-10-05 10:00:00 [h] query index recommend topic time detail "
GOOD = '{"reqForm": {"userId": 7}, "respTopics": [{"tid": 1}, {"tid": "2"}]}'


def test_lines_are_read_strictly(spark):
    values = [
        HEAD + GOOD,
        HEAD + GOOD.replace('"userId": 7', '"userId": 7, "title": "a\u2028b\u0085c"'),
        HEAD + GOOD.replace('"', "'"),
        HEAD + GOOD + " trailing } text",
        HEAD + GOOD + GOOD,
        HEAD + GOOD + ", " + GOOD,
        HEAD + GOOD.replace('"2"', '"2\\n"'),
        HEAD + GOOD.replace("7", '"7\\n"'),
        HEAD + "no payload } {",
        HEAD.replace("10-05", "02-30") + "2026-10-05 11:00:00 " + GOOD,
    ]
    lines = spark.createDataFrame([(v, DAY) for v in values], "value string, log_day date")
    reasons = {r.value: r.reason for r in ex.parse_lines(lines).collect()}
    assert reasons == {v: parse_line(v, DAY)[0] for v in values}
    assert [reasons[v] for v in values[:6]] == [None, None, "bad_json", "bad_json", "bad_json", "bad_json"]
    found = sorted(tuple(r) for r in ex.extract_exposures(lines).collect())
    assert found == sorted(row for v in values for row in parse_line(v, DAY)[1])


def test_first_valid_time_of_a_line(spark):
    value = HEAD.replace("10-05", "02-30") + "2026-10-05 11:00:00 " + GOOD
    row = ex.log_line_fields(spark.createDataFrame([(value, DAY)], "value string, log_day date")).first()
    assert row.log_time == int(dt.datetime(2026, 10, 5, 11, tzinfo=dt.timezone.utc).timestamp()) and row.payload == GOOD


def test_numbers_end_where_the_text_ends(spark):
    row = spark.range(1).select(*(f(F.lit(t)) for f in (cal.is_digits, cal.is_plain_decimal) for t in ("0.7", "0.7\n"))).first()
    assert tuple(row) == (True, False, True, False)
