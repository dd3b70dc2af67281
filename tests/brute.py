"""Plain-Python statement of the event validation rules, row by row.

Used only by tests as an independent check of the Spark jobs on small tables:
it shares no code with the library.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

MIN_MS = -62_135_596_800_000
MAX_MS_EXCL = 253_402_300_800_000


def _no_constants(name):
    raise ValueError(name)


def parse(value):
    """(reason_if_not_object, doc) for a record value (bytes or str)."""
    if value is None:
        return "not_json", None
    if isinstance(value, (bytes, bytearray)):
        try:
            text = bytes(value).decode("utf-8")
        except UnicodeDecodeError:
            return "not_json", None
    else:
        text = value
    if text.startswith("﻿"):
        text = text[1:]
    try:
        doc = json.loads(text, parse_float=Decimal, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    return None, doc


def text_of(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return ""
    return str(v)


def number_of(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, Decimal)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return 0.0
    return 0.0


def assess(value):
    """(reason, (country, city, lat, lon, millis) or None)."""
    bad, doc = parse(value)
    if bad:
        return bad, None
    if "venue" not in doc:
        return "no_venue", None
    venue = doc["venue"]
    if "time" not in doc or not isinstance(venue, dict) or any(k not in venue for k in ("country", "city", "lat", "lon")):
        return "missing_field", None
    t = number_of(doc["time"])
    if math.isnan(t):
        t = 0.0
    if math.isinf(t):
        return "bad_time", None
    ms = int(t)
    if not (MIN_MS <= ms < MAX_MS_EXCL):
        return "bad_time", None
    return "valid", (
        text_of(venue["country"]).upper(),
        text_of(venue["city"]).lower(),
        number_of(venue["lat"]),
        number_of(venue["lon"]),
        ms,
    )


def kind_of(doc, path):
    cur = doc
    for i, part in enumerate(path):
        if not isinstance(cur, dict) or part not in cur:
            return "absent"
        cur = cur[part]
    if cur is None:
        return "null"
    if isinstance(cur, bool):
        return "boolean"
    if isinstance(cur, (int, Decimal, float)):
        return "number"
    if isinstance(cur, str):
        return "string"
    if isinstance(cur, dict):
        return "object"
    return "array"


def cell(lat, lon, lat_step=0.009, lon_step=0.0134):
    def b(x, s):
        q = x / s
        if math.isnan(q):
            return 0
        q = max(min(q, 2147483647.0), -2147483648.0)
        return int(q)

    return f"{b(lat, lat_step)},{b(lon, lon_step)}"
