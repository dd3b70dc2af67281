"""Completed places, crowded cells and adaptive areas against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics
from collections import Counter, defaultdict

import brute
import expected as X
import pytest
from geopulse.operators import density, places
from geopulse.plans import events


def possible(lat, lon):
    return -90 <= lat <= 90 and -180 <= lon <= 180 and (lat, lon) != (0, 0)


def distance(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def medians(located):
    groups = defaultdict(list)
    for country, city, lat, lon in located:
        groups[country, city].append((lat, lon))
    return {k: (len(v), statistics.median(p[0] for p in v), statistics.median(p[1] for p in v)) for k, v in groups.items()}


def test_median_positions_of_a_hot_position(spark):
    rng = random.Random(2)
    rows = [("DE", "berlin", 52.5, 13.4)] * 900 + [("DE", "berlin", rng.uniform(50, 54), rng.uniform(10, 15)) for _ in range(101)]
    rows += [("FR", "paris", 48.0, 2.0), ("FR", "paris", 49.0, 4.0), ("FR", "nice", 43.7, 7.3)]
    got = places.median_positions(spark.createDataFrame(rows, "country string, city string, lat double, lon double")).collect()
    assert {(r.country, r.city): (r.events, r.lat, r.lon) for r in got} == medians(rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_missing_places_are_filled_from_around(spark, request, tables):
    folder = request.getfixturevalue(tables)
    complete, lacking = [], []
    missing = lambda text: text is None or text.lower() in ("", "null")
    for r in X.records(folder):
        bad, doc = brute.parse(r["value"])
        venue = {} if bad else doc.get("venue")
        if bad or not isinstance(venue, dict) or "lat" not in venue or "lon" not in venue:
            continue
        # Keys that are not there get a text that can be told from a real one.
        reason, event = brute.assess(json.dumps({**doc, "venue": {"country": "", "city": "", **venue}}, default=float))
        if event and possible(*event[2:4]):
            country, city, lat, lon, ms = event
            (lacking if missing(country) or missing(city) else complete).append((country, city, lat, lon, ms, r["partition"], r["offset"]))
    known = medians([e[:4] for e in complete])
    want = {}
    for country, city, lat, lon, ms, partition, offset in lacking:
        near = [(-n, *name) for name, (n, *at) in known.items() if (missing(country) or name[0] == country)
                and (missing(city) or name[1] == city) and distance((lat, lon), at) <= 25]
        if near:
            want[partition, offset] = (*min(near)[1:], lat, lon, ms)
    got = events.fill_missing_places(spark, folder).collect()
    epoch = dt.datetime(1970, 1, 1)
    assert {(r.partition, r.offset): (r.country, r.city, r.lat, r.lon, round((r.event_time - epoch).total_seconds() * 1000)) for r in got} == want
    assert want and len(got) == len(want)


def crowded(found):
    """Scores of a ``{(lat bucket, lon bucket, day): events}`` count by the definition."""
    cells, days = {k[:2] for k in found}, {k[2] for k in found}
    pairs = [(a, b, d) for a, b in cells for d in days]
    n, mean = len(pairs), sum(found.values()) / len(pairs)
    s = math.sqrt(sum(x * x for x in found.values()) / n - mean**2) if len(set(found.get(p, 0) for p in pairs)) > 1 else 0
    out = {}
    for key, x in found.items():
        near = [(key[0] + i, key[1] + j, key[2] + k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
        inside = [p for p in near if p[:2] in cells and p[2] in days]
        total, w = sum(found.get(p, 0) for p in inside), len(inside)
        divisor = s * math.sqrt((n * w - w * w) / (n - 1)) if n > 1 else 0
        out[key] = (x, total, (total - w * mean) / divisor if divisor else None)
    return out


def test_crowded_cells(spark, sf001):
    found = Counter()
    for e in X.clean(sf001):
        if e["country"] == "DE" and e["city"] in X.MUNICH:
            a, b = map(int, brute.cell(e["lat"], e["lon"]).split(","))
            found[a, b, e["ms"] // X.DAY_MS] += 1
    want = {(X.day_of(d * X.DAY_MS), f"{a},{b}"): v for (a, b, d), v in crowded(found).items()}
    got = {(r.day, r.cell): (r.event_count, r.neighbourhood_count, r.z_score) for r in events.significant_hotspots(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (x, total, score) in want.items():
        assert got[key][:2] == (x, total) and got[key][2] == pytest.approx(score, rel=1e-9, abs=1e-12)


def test_nothing_is_crowded_where_all_counts_are_equal(spark):
    rows = [(48.1, 11.5, dt.datetime(2025, 3, d)) for d in (1, 2, 9)]
    df = spark.createDataFrame(rows, "lat double, lon double, event_time timestamp")
    assert [r.z_score for r in density.crowded_cells(df).collect()] == [None] * 3
    assert density.crowded_cells(df.limit(0)).count() == 0


def areas(points, most, level=0, south=0, west=0):
    """``{(level, strip, strip): events}`` by dividing areas one at a time."""
    if not points:
        return {}
    if len(points) <= most or level == 20:
        return {(level, south, west): len(points)}
    size_lat, size_lon = 180 / 2 ** (level + 1), 360 / 2 ** (level + 1)
    parts = defaultdict(list)
    for lat, lon in points:
        parts[2 * south + (lat >= (2 * south + 1) * size_lat - 90), 2 * west + (lon >= (2 * west + 1) * size_lon - 180)].append((lat, lon))
    out = {}
    for (a, b), some in parts.items():
        out |= areas(some, most, level + 1, a, b)
    return out


def test_adaptive_areas(spark, sf001):
    points = [(e["lat"], e["lon"]) for e in X.clean(sf001) if possible(e["lat"], e["lon"])]
    got = {(r.level, r.lat_index, r.lon_index): r.event_count for r in events.adaptive_hotspot_map(spark, sf001).collect()}
    assert got == areas(points, 100) and max(level for level, _, _ in got) > 10


def test_adaptive_areas_on_dividing_lines(spark):
    points = [(0.0, 0.0), (-1e-20, -1e-20), (90.0, 180.0), (-90.0, -180.0), (45.0, 90.0), (math.nextafter(45, 0), math.nextafter(90, 0))]
    points += [(12.34, 56.78)] * 5  # more than an area's most on one position
    df = spark.createDataFrame(points, "lat double, lon double")
    got = {(r.level, r.lat_index, r.lon_index): r.event_count for r in density.adaptive_areas(df, 1).collect()}
    assert got == areas(points, 1) and got[20, *(max(k[1:] for k in got if got[k] == 5))] == 5
    assert density.adaptive_areas(df.limit(0)).count() == 0
    assert [tuple(r) for r in density.adaptive_areas(df).collect()] == [(0, 0, 0, len(points))]
