"""Record keys and values exchanged with the event log and its topics.

* Event records are keyed ``{"hash": "H"}`` (one space after the colon), H the
  MD5 of the value's UTF-8 bytes in lower-case hex with leading zeros dropped
  (an all-zero digest gives ``0``).
* Hotspot records: key ``A,B``, value ``(A,B,N)``; tuple text, not JSON.
* Ranking records: key ``yyyy-MM-dd``, value ``(day,rank,city,N)`` with the
  city unescaped, so it may itself contain commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def content_hash(value: Column | str) -> Column:
    """MD5 of the value bytes, lower-case hex, leading zeros dropped."""
    return F.regexp_replace(F.md5(_c(value)), "^0+(?!$)", "")


def record_key(value: Column | str) -> Column:
    """Key text ``{"hash": "H"}`` of a record value."""
    return F.format_string('{"hash": "%s"}', content_hash(value))


def utf8(text: Column | str) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(_c(text), "UTF-8")


def hotspot_value(cell: Column | str, count: Column | str) -> Column:
    """``(A,B,N)`` text of a cell count."""
    return F.format_string("(%s,%d)", _c(cell), _c(count).cast("long"))


def ranking_value(day: Column | str, rank: Column | str, city: Column | str, count: Column | str) -> Column:
    """``(day,rank,city,N)`` text of a ranking row."""
    return F.format_string("(%s,%d,%s,%d)", _c(day), _c(rank).cast("int"), _c(city), _c(count).cast("long"))


# (A,B,N) with A, B, N optionally negative integers.
HOTSPOT_VALUE_PATTERN = r"(?s)^\((-?\d+),(-?\d+),(-?\d+)\)\z"
# (D,R,C,N): D before the first comma, R after it, N after the last comma,
# C everything between the second and the last comma.
RANKING_VALUE_PATTERN = r"(?s)^\(([^,]*),(-?\d+),(.*),(-?\d+)\)\z"


def parse_hotspot_value(value_text: Column | str) -> Column:
    """Struct ``(lat_bucket, lon_bucket, event_count)`` or NULL when malformed."""
    v = _c(value_text)
    ok = v.rlike(HOTSPOT_VALUE_PATTERN)
    return F.when(
        ok,
        F.struct(
            F.regexp_extract(v, HOTSPOT_VALUE_PATTERN, 1).try_cast("int").alias("lat_bucket"),
            F.regexp_extract(v, HOTSPOT_VALUE_PATTERN, 2).try_cast("int").alias("lon_bucket"),
            F.regexp_extract(v, HOTSPOT_VALUE_PATTERN, 3).try_cast("long").alias("event_count"),
        ),
    )


def parse_ranking_value(value_text: Column | str) -> Column:
    """Struct ``(day, rank, city, event_count)`` or NULL when malformed."""
    v = _c(value_text)
    ok = v.rlike(RANKING_VALUE_PATTERN)
    return F.when(
        ok,
        F.struct(
            F.regexp_extract(v, RANKING_VALUE_PATTERN, 1).alias("day"),
            F.regexp_extract(v, RANKING_VALUE_PATTERN, 2).try_cast("int").alias("rank"),
            F.regexp_extract(v, RANKING_VALUE_PATTERN, 3).alias("city"),
            F.regexp_extract(v, RANKING_VALUE_PATTERN, 4).try_cast("long").alias("event_count"),
        ),
    )
