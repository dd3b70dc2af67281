"""Decoding, validation and normalisation of raw event documents."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
import pytest

import brute
from geopulse.operators import validate
from geopulse.plans import events as E

# Hand-written documents covering each coercion rule (made up for the test).
CASES = [
    ('{"time":1704103200000,"venue":{"country":"de","city":"München","lat":48.137,"lon":11.575}}',
     ("DE", "münchen", 48.137, 11.575, 1704103200000)),
    ('{"time":1704103200000}', "no_venue"),
    ("[1,2]", "not_json"),
    ('{"time":1704103200000,"venue":null}', "missing_field"),
    ('{"time":1,"venue":"online"}', "missing_field"),
    ('{"time":1704103200000,"venue":{"country":"de","city":"Munich","lat":48.137}}', "missing_field"),
    ('{"venue":{"country":"de","city":"Munich","lat":48.137,"lon":11.575}}', "missing_field"),
    ('{"time":null,"venue":{"country":null,"city":null,"lat":null,"lon":null}}', ("NULL", "null", 0.0, 0.0, 0)),
    ('{"time":"1704103200000","venue":{"country":"de","city":"Munich","lat":"48.137","lon":"abc"}}',
     ("DE", "munich", 48.137, 0.0, 1704103200000)),
    ('{"time":1704103200000.9,"venue":{"country":49,"city":{"a":1},"lat":true,"lon":11}}',
     ("49", "", 1.0, 11.0, 1704103200000)),
    ('{"time":1,"time":2,"venue":{"country":"de","city":"Munich ","lat":48.137,"lon":11.5642}}',
     ("DE", "munich ", 48.137, 11.5642, 2)),
    ('{"time":', "not_json"),
    ("", "not_json"),
    ("null", "not_json"),
    ("42", "not_json"),
    ("{}", "no_venue"),
    ('{"a":1} trailing', "not_json"),
    ('﻿{"time":5,"venue":{"country":"at","city":["x"],"lat":false,"lon":" 12.5 "}}', ("AT", "", 0.0, 12.5, 5)),
    ('{"time":1e20,"venue":{"country":"de","city":"x","lat":1,"lon":1}}', "bad_time"),
    ('{"time":-62135596800001,"venue":{"country":"de","city":"x","lat":1,"lon":1}}', "bad_time"),
    ('{"time":"NaN","venue":{"country":"de","city":"x","lat":1,"lon":1}}', ("DE", "x", 1.0, 1.0, 0)),
    ('{"time":NaN,"venue":{"country":"de","city":"x","lat":1,"lon":1}}', "not_json"),
    ("{'time':1,'venue':{'country':'de','city':'x','lat':1,'lon':1}}", "not_json"),
    ('{"time":5,"venue":{"country":"de","country":"fr","city":"x","lat":1,"lon":1}}', ("FR", "x", 1.0, 1.0, 5)),
    ('  {"time":5,"venue":{"country":"de","city":"x","lat":1,"lon":[]}}  ', ("DE", "x", 1.0, 0.0, 5)),
]


@pytest.fixture(scope="module")
def assessed(spark):
    E.prepare(spark)
    rows = [(i, doc.encode("utf-8")) for i, (doc, _) in enumerate(CASES)] + [(len(CASES), None), (len(CASES) + 1, b"\xff\xfe{")]
    df = spark.createDataFrame(rows, "id int, value binary")
    out = validate.assess_events(df).collect()
    return {r.id: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_hand_cases(assessed, i):
    doc, expected = CASES[i]
    row = assessed[i]
    if isinstance(expected, str):
        assert row.reason == expected
        assert row.country is None
    else:
        assert row.reason == "valid"
        millis = round(row.event_time.timestamp() * 1000)
        assert (row.country, row.city, row.lat, row.lon, millis) == expected


def test_null_and_invalid_utf8_are_not_json(assessed):
    assert assessed[len(CASES)].reason == "not_json"
    assert assessed[len(CASES) + 1].reason == "not_json"


def test_hand_cases_agree_with_plain_python():
    for doc, expected in CASES:
        reason, event = brute.assess(doc.encode("utf-8"))
        if isinstance(expected, str):
            assert reason == expected, doc
        else:
            assert event == expected, doc


def _compare_clean(spark, folder):
    records = pq.read_table(f"{folder}/event_records.parquet").to_pylist()
    expected = {}
    reasons = collections.Counter()
    for r in records:
        reason, ev = brute.assess(r["value"])
        reasons[reason] += 1
        if ev:
            expected[(r["partition"], r["offset"])] = ev
    got = {}
    for r in E.clean_events(spark, folder).collect():
        got[(r.partition, r.offset)] = (r.country, r.city, r.lat, r.lon, round(r.event_time.timestamp() * 1000))
    assert set(got) == set(expected)
    for key, ev in expected.items():
        g = got[key]
        assert g[:2] == ev[:2] and g[4] == ev[4], key
        for a, b in zip(g[2:4], ev[2:4]):
            assert a == b or (math.isnan(a) and math.isnan(b)), key
    report = {r.reason: r.records for r in E.invalid_event_report(spark, folder).collect()}
    assert report == dict(reasons)


def test_clean_events_match_plain_python(spark, sf001):
    _compare_clean(spark, sf001)


def test_clean_events_match_plain_python_on_odd_rows(spark, odd):
    _compare_clean(spark, odd)


def test_field_profile_matches_plain_python(spark, sf001):
    import json
    from decimal import Decimal

    records = pq.read_table(f"{sf001}/event_records.parquet").to_pylist()
    expected = collections.Counter()
    fields = {"time": ("time",), "venue": ("venue",), "venue.country": ("venue", "country"),
              "venue.city": ("venue", "city"), "venue.lat": ("venue", "lat"), "venue.lon": ("venue", "lon")}
    for r in records:
        bad, doc = brute.parse(r["value"])
        if bad:
            continue
        for name, path in fields.items():
            expected[(name, brute.kind_of(doc, path))] += 1
    got = {(r.field, r.kind): r.records for r in E.field_presence_profile(spark, sf001).collect()}
    assert got == dict(expected)
    assert json and Decimal


def test_document_parsed_in_one_projection(spark, sf001):
    import re

    plan = E.clean_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    nodes = re.split(r"\n\s*(?:[:|]\s*)*\+- ", plan)
    parsing = [n for n in nodes if "from_json" in n or "parseJson" in n]
    assert len(parsing) == 1
    assert parsing[0].lstrip("* ").startswith("Project") or "Project [" in parsing[0][:40]


def test_odd_documents_follow_the_rules(spark):
    """Made-up documents with content after the object, numbers as names and number-like strings."""
    event = '{"time":1740000000000,"venue":{"country":"de","city":%s,"lat":%s,"lon":"11.5"}}'
    good = event % ('"x"', "48")
    broken = [good + good, good + ",{}", good + " junk}", good + "],[" + good, "[" + good + "]", good[:-1]]
    cases = {event % (city, lat): (name, number) for city, name, lat, number in [
        ("49.0", "49.0", "1", 1.0), ("1.50", "1.50", '"48.1d"', 0.0), ("1e400", "1e400", '"5f"', 0.0), ("7", "7", '"0x1p3"', 0.0),
        ("null", "null", '" 48.1"', 48.1), ("[1]", "", "true", 1.0),
    ]}
    rows = validate.assess_events(spark.createDataFrame([(v, v) for v in [*broken, *cases]], "id string, value string")).collect()
    got = {r.id: r for r in rows}
    assert {got[v].reason for v in broken} == {"not_json"}
    assert {v: (got[v].city, got[v].lat) for v in cases} == cases


def test_digits_come_from_the_venue_itself(spark):
    # Made-up documents with other numbers under the same keys, repeated keys and escaped quotes.
    place = '"lat":1,"lon":2}'
    texts = {
        '{"time":1,"venue":{"city":49.0,"country":1e400,' + place + ',"group":{"city":49,"country":3}}': ("1E400", "49.0"),
        '{"time":1,"venue":{"city":5},"venue":{"city":-0.10,"country":12345678901234567890123,' + place + ',"d":"\\"city\\": 3"}': ("12345678901234567890123", "-0.10"),
        '{"city":7.50,"time":1,"venue":{"city": 1 ,"city" : 2.50,"country":true,' + place + '}': ("TRUE", "2.50"),
        '{"time":1,"venue":{"city":"49.50","country":null,' + place + ',"city":6}': ("NULL", "49.50"),
    }
    rows = [(i, text.encode()) for i, text in enumerate(texts)]
    got = validate.clean_events(spark.createDataFrame(rows, "i int, value binary")).orderBy("i").collect()
    assert [(r.country, r.city) for r in got] == list(texts.values())
