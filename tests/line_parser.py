"""A plain-Python parser of ranking-log lines, written apart from the Spark parser that it checks."""

import calendar
import datetime as dt
import json

MARK = "query index recommend topic time detail"


def first_stamp(value):
    """Seconds of the first text shaped like a date and time; "bad" if it names no real moment."""
    for i in range(len(value) - 18):
        text = value[i : i + 19]
        signs = text[4] + text[7] + text[10] + text[13] + text[16]
        digits = text[:4] + text[5:7] + text[8:10] + text[11:13] + text[14:16] + text[17:]
        if signs != "-- ::" or not (digits.isascii() and digits.isdigit()):
            continue
        year, month, day, hour, minute, second = int(text[:4]), *(int(text[j : j + 2]) for j in (5, 8, 11, 14, 17))
        if not (2000 <= year < 2040 and 1 <= month <= 12 and 1 <= day <= 31 and hour < 24 and minute < 60 and second < 60):
            continue
        if day > calendar.monthrange(year, month)[1]:
            return "bad"
        return calendar.timegm((year, month, day, hour, minute, second))
    return None


def integer(v):
    """The long that a JSON value stands for, quoted or not."""
    if isinstance(v, str):
        digits = v[1:] if v[:1] in ("+", "-") else v
        v = int(v) if digits.isascii() and digits.isdigit() else None
    return v if type(v) is int and -(2**63) <= v < 2**63 else None


def parse_line(value, log_day):
    """None for an unmarked line, else (reason or None, exposure rows)."""
    if MARK not in value:
        return None
    seconds = first_stamp(value)
    if seconds in (None, "bad"):
        return "no_time", []
    start, end = value.find("{"), value.rfind("}")
    if start < 0 or end < start:
        return "no_payload", []
    try:
        payload = json.loads(value[start : end + 1])
    except ValueError:
        return "bad_json", []
    form, topics = payload.get("reqForm"), payload.get("respTopics")
    if not isinstance(form, dict):
        return "no_form", []
    if not isinstance(topics, list):
        return "no_topics", []
    user = integer(form.get("userId", 0))
    if user is None:
        return "bad_user", []
    midnight = calendar.timegm(dt.datetime(log_day.year, log_day.month, log_day.day).timetuple())
    if not midnight < seconds < midnight + 86400:
        return "out_of_day", []
    rows = []
    for topic in topics:
        topic = integer(topic.get("tid", 0)) if isinstance(topic, dict) else None
        if topic is None:
            break
        rows.append((log_day, user, topic, seconds))
    return (None, rows) if rows else ("empty", [])
