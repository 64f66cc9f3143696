"""Column expressions that read ranking-service log lines.

A ranking line looks like::

    INFO 2026-11-27 12:38:55 [rank-svc-07] query index recommend topic time detail {json}

and its JSON carries ``reqForm.userId`` and ``respTopics[].tid``.  All the
parsing below is built from native Spark expressions (regular expressions,
``from_json`` and higher-order array functions), so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpulse.functions.calendar import SECONDS_PER_DAY

# Phrase that marks a recommendation-detail line (case-sensitive, single spaces).
MARKER = "query index recommend topic time detail"

# First 'yyyy-MM-dd HH:mm:ss' with a year from 2000 to 2039, month 01-12, day 01-31, hour 00-23.
TIME_PATTERN = (
    r"(20[0-3][0-9]-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])"
)

# Integer ids as the log writes them, quoted or not.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Payload shapes.  The common shape reads every topic element as a struct
# holding only ``tid``, so the parser skips the other keys and the ids come
# out as one native array.  A struct cannot tell an absent ``tid`` from a
# null one, so a line whose ids are not all present integers is re-read
# with the text schema, whose elements are parsed one by one into maps
# (maps keep "absent" apart from "null").
TID_SCHEMA = "reqForm map<string,string>, respTopics array<struct<tid:string>>, _malformed string"
OBJECT_SCHEMA = "reqForm map<string,string>, respTopics array<map<string,string>>, _malformed string"
# A comma-joined id list in which every id is an integer (nulls joined as N).
INTEGER_LIST_PATTERN = r"^[+-]?[0-9]+(,[+-]?[0-9]+)*\z"
PAYLOAD_SCHEMA = "reqForm map<string,string>, respTopics array<string>, _malformed string"
PAYLOAD_OPTIONS = {"columnNameOfCorruptRecord": "_malformed", "allowSingleQuotes": "false"}
ELEMENT_SCHEMA = "map<string,string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_marker(value) -> Column:
    return _col(value).contains(MARKER)


def log_payload(value) -> Column:
    """The text from the first '{' to the last '}' of a line, or null when there is no such pair."""
    value = _col(value)
    start, end = F.instr(value, "{"), F.length(value) - F.instr(F.reverse(value), "}") + 1
    return F.when((start > 0) & value.contains("}") & (end > start), F.substring(value, start, end - start + 1))


def is_one_json_value(payload) -> Column:
    """Whether a text is a single JSON value with nothing after it."""
    inside = F.concat(F.lit("["), _col(payload), F.lit("]"))
    return F.coalesce(F.json_array_length(inside) == 1, F.lit(False))


def log_time(value) -> Column:
    """UTC epoch seconds of the first timestamp of a line; null if none or not a real date."""
    return _stamp_seconds(F.regexp_extract(_col(value), TIME_PATTERN, 1))


def first_valid_log_time(value) -> Column:
    """UTC epoch seconds of the first timestamp of a line that is a real date; null if none."""
    stamps = F.regexp_extract_all(_col(value), F.lit(TIME_PATTERN), F.lit(1))
    return F.get(F.filter(F.transform(stamps, _stamp_seconds), lambda t: t.isNotNull()), 0)


def _stamp_seconds(text: Column) -> Column:
    """Date and clock combined arithmetically, so the session time zone has no say."""
    day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    clock = (
        F.substring(text, 12, 2).cast("long") * 3600
        + F.substring(text, 15, 2).cast("long") * 60
        + F.substring(text, 18, 2).cast("long")
    )
    return F.when(text != "", F.unix_date(day).cast("long") * SECONDS_PER_DAY + clock)


def parse_payload(payload) -> Column:
    """Struct of ``reqForm`` (map), ``respTopics`` (raw element texts) and ``_malformed``."""
    return F.from_json(_col(payload), PAYLOAD_SCHEMA, PAYLOAD_OPTIONS)


def parse_payload_tids(payload) -> Column:
    """Struct of ``reqForm`` (map) and ``respTopics`` as structs of the raw ``tid`` text."""
    return F.from_json(_col(payload), TID_SCHEMA, PAYLOAD_OPTIONS)


def clean_ids(tids) -> tuple[Column, Column]:
    """(ids, all_clean) for an array of tid texts, without per-element functions.

    ``all_clean`` holds when the list is non-empty and every id is present,
    an integer, and fits a long; then ``ids`` is the whole list as longs.
    """
    tids = _col(tids)
    ids = tids.try_cast("array<bigint>")
    clean = (
        (F.size(tids) > 0)
        & F.array_join(tids, ",", "N").rlike(INTEGER_LIST_PATTERN)
        & (F.size(F.array_compact(ids)) == F.size(tids))
    )
    return ids, F.coalesce(clean, F.lit(False))


def parse_payload_objects(payload) -> Column:
    """Struct of ``reqForm`` and ``respTopics`` as maps; ``_malformed`` is set when any element is not an object."""
    return F.from_json(_col(payload), OBJECT_SCHEMA, PAYLOAD_OPTIONS)


def element_objects(elements) -> Column:
    """Raw element texts to maps; an element that is not an object becomes null."""
    return F.transform(_col(elements), lambda e: F.from_json(e, ELEMENT_SCHEMA))


def _integer_or_null(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def map_id(m: Column, key: str) -> Column:
    """Id under ``key`` of a parsed JSON object: 0 when absent, null when null or not an integer."""
    return F.when(~F.map_contains_key(m, key), F.lit(0).cast("long")).otherwise(_integer_or_null(m[key]))


def element_ids(objects) -> Column:
    """Per element map: its ``tid`` (0 when absent), or null when the element is bad."""
    return F.transform(_col(objects), lambda m: F.when(m.isNotNull(), map_id(m, "tid")))


def first_bad_position(ids) -> Column:
    """1-based position of the first null id, 0 when there is none."""
    return F.array_position(F.transform(_col(ids), lambda t: t.isNull()), True)


def prefix_before(ids, position) -> Column:
    """Ids before a 1-based position (all of them when the position is 0)."""
    ids, position = _col(ids), _col(position)
    return F.when(position == 0, ids).otherwise(F.slice(ids, F.lit(1), (position - 1).cast("int")))


def kept_prefix(ids) -> Column:
    """Ids up to, not including, the first null (the first bad element)."""
    return prefix_before(ids, first_bad_position(ids))


def topic_ids(elements) -> Column:
    """Topic ids of raw ``respTopics`` texts up to, not including, the first bad element.

    An element is bad when it is not a JSON object or its ``tid`` is present
    but null or not an integer; an absent ``tid`` gives 0.
    """
    return kept_prefix(element_ids(element_objects(elements)))
