"""Calendar column expressions.

Every function here builds a Spark column expression, so it runs inside
whole-stage codegen over whole tables.  Day arithmetic goes through
``unix_date`` / ``date_from_unix_date`` and is therefore independent of
the session time zone; text layouts of timestamps use ``date_format`` and
assume the session zone is UTC (see :func:`marketpulse.session.use_utc`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86_400_000_000

# English month abbreviations used in access-log stamps, exactly as capitalised.
MONTH_NUMBERS = {
    "Jan": "01", "Feb": "02", "Mar": "03", "Apr": "04", "May": "05", "Jun": "06",
    "Jul": "07", "Aug": "08", "Sep": "09", "Oct": "10", "Nov": "11", "Dec": "12",
}

# The six standard time labels attached to events.
TIME_LABEL_LAYOUTS = {
    "day_dash": "yyyy-MM-dd",
    "day_compact": "yyyyMMdd",
    "second": "yyyy-MM-dd HH:mm:ss",
    "minute": "yyyy-MM-dd HH:mm",
    "day_hour": "yyyy-MM-dd(HH)",
    "hour": "HH",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing

def strip_separators(s) -> Column:
    """Remove every '-' and '/' from a text day or month."""
    return F.translate(_col(s), "-/", "")


def parse_day(s) -> Column:
    """Text day given as yyyyMMdd, yyyy-MM-dd or yyyy/MM/dd to a date.

    After removing separators exactly eight digits must remain and form a
    real calendar date; anything else (null, empty, short, 30 February)
    gives null.  White space is not trimmed.
    """
    digits = strip_separators(s)
    parsed = F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")))
    return F.when(digits.rlike("^[0-9]{8}$"), parsed)


def parse_month_start(s) -> Column:
    """First day of the month named by a text month (yyyyMM, yyyy-MM, yyyy/MM or a full day).

    The month is the first six characters after removing separators; they
    must be digits with a month from 01 to 12, otherwise null.
    """
    digits = strip_separators(s)
    head = F.substring(digits, 1, 6)
    ok = head.rlike("^[0-9]{4}(0[1-9]|1[0-2])$")
    return F.when(ok, F.to_date(F.try_to_timestamp(F.concat(head, F.lit("01")), F.lit("yyyyMMdd"))))


def day_int_to_date(c) -> Column:
    """yyyyMMdd integer partition value to a date; null when it is not a real date."""
    text = _col(c).cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd"))))


def date_to_day_int(d) -> Column:
    """Date to its yyyyMMdd integer."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def compact(d) -> Column:
    """Date as 'yyyyMMdd' text."""
    return F.date_format(_col(d), "yyyyMMdd")


def dashed(d) -> Column:
    """Date as 'yyyy-MM-dd' text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def is_digits(s) -> Column:
    """Lenient number check: non-empty and only ASCII digits once every '.' is removed.

    So '0.7' and '1.2.3' pass while '-1', '' and ' 1' fail.
    """
    return F.regexp_replace(_col(s), r"\.", "").rlike(r"^[0-9]+\z")


def is_plain_decimal(s) -> Column:
    """Strict number check: optional leading minus, digits, at most one dot."""
    return _col(s).rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z")


# ------------------------------------------------------------- epoch time

def midnight_seconds(d) -> Column:
    """Epoch seconds of 00:00:00 UTC of a date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(SECONDS_PER_DAY)


def seconds_to_date(s) -> Column:
    """UTC date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(s) / F.lit(SECONDS_PER_DAY)).cast("int"))


def timestamp_to_date(ts) -> Column:
    """UTC date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))




def lit_midnight_seconds(d: _dt.date) -> int:
    """Python-side epoch seconds of UTC midnight, for folding into literals."""
    return int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp())


# ------------------------------------------------------------ day lists

def day_spine(start, end) -> Column:
    """Explode every day from start to end inclusive; nothing when start > end.

    ``sequence`` counts down for a reversed range, hence the guard.
    """
    start, end = _col(start), _col(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def week_ending_sunday(d) -> Column:
    """The first Sunday on or after a date (``dayofweek`` is 1 on Sunday)."""
    d = _col(d)
    return F.date_add(d, ((F.lit(8) - F.dayofweek(d)) % 7).cast("int"))


def week_label(sunday) -> Column:
    """'<Sunday minus 6 days>~<Sunday>' as dashed days; the day is not checked to be a Sunday."""
    sunday = _col(sunday)
    return F.concat(dashed(F.date_sub(sunday, 6)), F.lit("~"), dashed(sunday))


def shift_day(day, n: int, layout: str = "yyyy-MM-dd") -> Column:
    """A text day (compact, dashed or slashed) moved by n days, in ``layout``; null if it does not parse."""
    return F.date_format(F.date_add(parse_day(day), int(n)), layout)


def relative_day(as_of, n: int, layout: str = "yyyy-MM-dd") -> Column:
    """The UTC date of a timestamp (``current_timestamp()`` by default) moved by n days, in ``layout``."""
    ts = F.current_timestamp() if as_of is None else _col(as_of)
    return F.date_format(F.date_add(timestamp_to_date(ts), int(n)), layout)


def merge_date_time(date, time) -> Column:
    """A date text and a time text joined by one space."""
    return F.concat(_col(date), F.lit(" "), _col(time))


def is_sunday(d) -> Column:
    return F.dayofweek(_col(d)) == 1


def is_monday(d) -> Column:
    return F.dayofweek(_col(d)) == 2


def time_labels(ts) -> dict[str, Column]:
    """The six standard labels of a timestamp (session zone, fractions dropped)."""
    ts = _col(ts)
    return {name: F.date_format(ts, layout) for name, layout in TIME_LABEL_LAYOUTS.items()}


def month_int(day_int) -> Column:
    """yyyyMM of a yyyyMMdd integer."""
    return (_col(day_int) / 100).cast("int")


def previous_month_int(month) -> Column:
    """yyyyMM of the month before a yyyyMM integer."""
    m = _col(month)
    return F.when(m % 100 == 1, m - 89).otherwise(m - 1).cast("int")


def next_month_int(month) -> Column:
    m = _col(month)
    return F.when(m % 100 == 12, m + 89).otherwise(m + 1).cast("int")


# ------------------------------------------------------- access-log stamps

def _month_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in MONTH_NUMBERS.items() for x in kv])


def bracket_stamp(line) -> Column:
    """Text after the first '[' up to the next ']'; null if either is missing."""
    line = _col(line)
    return F.when(line.rlike(r"^[^\[]*\[[^\]]*\]"), F.regexp_extract(line, r"^[^\[]*\[([^\]]*)\]", 1))


def _stamp_parts(stamp):
    stamp = _col(stamp)
    day = F.substring(stamp, 1, 2)
    month = F.try_element_at(_month_map(), F.substring(stamp, 4, 3))
    year = F.substring(stamp, 8, 4)
    ok = (F.length(stamp) >= 12) & month.isNotNull()
    return stamp, ok, day, month, year


def access_datetime(stamp) -> Column:
    """'dd/Mon/yyyy:rest' to 'yyyy-MM-dd rest' with rest verbatim; null for a short stamp or unknown month."""
    stamp, ok, day, month, year = _stamp_parts(stamp)
    return F.when(ok, F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), F.substring(stamp, 13, 1 << 30)))


def access_date(stamp) -> Column:
    """'dd/Mon/yyyy:rest' to 'yyyy-MM-dd'; null under the same rules as :func:`access_datetime`."""
    stamp, ok, day, month, year = _stamp_parts(stamp)
    return F.when(ok, F.concat(year, F.lit("-"), month, F.lit("-"), day))


def datetime_offset_millis(text) -> Column:
    """'yyyy-MM-dd HH:mm:ss +hhmm' to epoch milliseconds; null if it does not parse."""
    return F.unix_millis(F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def epoch_millis(text, layout: str) -> Column:
    """Text read with a datetime layout (session zone unless it carries an offset) to epoch milliseconds."""
    return F.unix_millis(F.try_to_timestamp(_col(text), F.lit(layout)))
