"""Properties over generated events (Hypothesis), checked through Spark."""

from __future__ import annotations

import collections
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from geopulse.operators import validate
from geopulse.plans import events as E

COUNTRIES = ["de", "DE", "De", "fr", "us", "pl", "po", " at", None]
CITIES = ["munich", "München", "MUENCHEN", "berlin", "paris", "Bergen", "", None, "İstanbul", "ß"]
DAY_MS = 86_400_000

event = st.fixed_dictionaries({
    "country": st.sampled_from(COUNTRIES),
    "city": st.sampled_from(CITIES),
    "lat": st.one_of(st.floats(47.9, 48.3), st.floats(-90, 90), st.just("48.1"), st.booleans(), st.none()),
    "lon": st.one_of(st.floats(11.3, 11.8), st.floats(-180, 180), st.just("abc"), st.none()),
    "time": st.one_of(st.integers(1704067200000, 1704067200000 + 5 * DAY_MS), st.just("1704067200000"), st.none()),
})

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _docs(events):
    # Made-up event documents for the test.
    return [json.dumps({"time": e["time"], "venue": {k: e[k] for k in ("country", "city", "lat", "lon")}})
            for e in events]


def _frame(spark, docs):
    E.prepare(spark)
    return spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "offset long, value string")


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40), st.randoms())
def test_counts_ranks_and_order(spark, events, rnd: random.Random):
    docs = _docs(events)
    df = _frame(spark, docs)
    clean = validate.clean_events(df)
    cells = {r.cell: r.event_count for r in E.hotspot_counts(clean).collect()}
    want = collections.Counter()
    for d in docs:
        reason, ev = brute.assess(d)
        if ev and ev[0] == "DE" and ev[1] in ("munich", "münchen", "muenchen"):
            want[brute.cell(ev[2], ev[3])] += 1
    assert cells == dict(want)
    assert sum(cells.values()) == sum(want.values())

    top = E.daily_top_cities(E.european(clean)).collect()
    per_day = collections.defaultdict(list)
    for r in top:
        per_day[r.day].append((r.rank, r.event_count, r.city))
    cities = collections.defaultdict(set)
    for d in docs:
        reason, ev = brute.assess(d)
        if ev and ev[0] in {"DE", "FR", "PO", "AT"}:
            cities[ev[4] // DAY_MS].add(ev[1])
    for day, rows in per_day.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert all((a[1], b[2]) >= (b[1], a[2]) for a, b in zip(rows, rows[1:]))
    assert sorted(len(v) for v in per_day.values()) == sorted(min(10, len(v)) for v in cities.values())

    shuffled = list(docs)
    rnd.shuffle(shuffled)
    again = E.daily_top_cities(E.european(validate.clean_events(_frame(spark, shuffled)))).collect()
    assert sorted(again) == sorted(top)


@SETTINGS
@given(st.lists(st.one_of(
    st.text(max_size=30),
    st.builds(json.dumps, st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | st.text(max_size=5),
                                       lambda c: st.lists(c, max_size=3) | st.dictionaries(st.sampled_from(["time", "venue", "country", "city", "lat", "lon", "x"]), c, max_size=4),
                                       max_leaves=8)),
), min_size=1, max_size=30))
def test_parser_matches_plain_rules_on_arbitrary_documents(spark, docs):
    # Made-up documents, mostly malformed, for the test.
    rows = validate.assess_events(_frame(spark, docs)).orderBy("offset").collect()
    for r, d in zip(rows, docs):
        reason, ev = brute.assess(d)
        assert r.reason == reason, d
        if ev:
            assert (r.country, r.city) == ev[:2], d
