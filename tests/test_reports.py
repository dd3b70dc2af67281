"""Report jobs against plain-Python answers on the sf0.01 and odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

import brute
import expected as X
from geopulse.plans import events as E
from geopulse.plans import files as FL
from geopulse.plans import published as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def clean_rows(folder):
    return X.clean(folder)


@pytest.fixture(scope="module")
def continents(folder):
    rows = pq.read_table(f"{folder}/country_regions.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["country"] is None or r["continent"] is None:
            continue
        best[r["country"]] = min(best.get(r["country"], r["continent"]), r["continent"])
    return best


def test_weekly_top_cities(spark, folder, clean_rows):
    counts = collections.defaultdict(collections.Counter)
    for e in clean_rows:
        if e["country"] in X.EUROPE:
            week = (e["ms"] // X.DAY_MS) // 7 * 7 * X.DAY_MS
            counts[X.day_of(week)][e["city"]] += 1
    got = {(r.week_start, r.rank): (r.city, r.event_count) for r in E.weekly_top_cities(spark, folder).collect()}
    assert got == X.top_k(counts)
    assert all(dt.date.fromisoformat(w).weekday() == 3 for w, _ in got)


def test_top_places_daily(spark, folder, clean_rows):
    counts = collections.defaultdict(collections.Counter)
    for e in clean_rows:
        if e["country"] in X.EUROPE:
            counts[X.day_of(e["ms"])][(e["city"], e["country"])] += 1
    want = {k: (item[1], item[0], n) for k, (item, n) in X.top_k(counts).items()}
    got = {(r.day, r.rank): (r.country, r.city, r.event_count) for r in E.top_places_daily(spark, folder).collect()}
    assert got == want


def test_continent_lookup_jobs(spark, folder, clean_rows, continents):
    got = {(r.partition, r.offset): r.continent for r in E.events_with_continent(spark, folder).collect()}
    assert got == {(e["partition"], e["offset"]): continents.get(e["country"], "n/a") for e in clean_rows}
    daily = collections.Counter((continents.get(e["country"], "n/a"), X.day_of(e["ms"])) for e in clean_rows)
    got_daily = {(r.continent, r.day): r.event_count for r in E.continent_daily_counts(spark, folder).collect()}
    assert got_daily == dict(daily)
    counts = collections.defaultdict(collections.Counter)
    for e in clean_rows:
        c = continents.get(e["country"], "n/a")
        if c != "n/a":
            counts[(c, X.day_of(e["ms"]))][e["city"]] += 1
    want = {(g[0], g[1], rank): v for (g, rank), v in X.top_k(counts).items()}
    got_top = {(r.continent, r.day, r.rank): (r.city, r.event_count)
               for r in E.top_cities_all_continents(spark, folder).collect()}
    assert got_top == want


def test_simple_counts(spark, folder, clean_rows):
    assert {r.day: r.event_count for r in E.daily_event_counts(spark, folder).collect()} == dict(
        collections.Counter(X.day_of(e["ms"]) for e in clean_rows))
    assert {(r.country, r.city): r.event_count for r in E.city_spelling_counts(spark, folder).collect()} == dict(
        collections.Counter((e["country"], e["city"]) for e in clean_rows))
    assert {r.country: r.event_count for r in E.unknown_country_codes(spark, folder).collect()} == dict(
        collections.Counter(e["country"] for e in clean_rows if e["country"] not in X.EUROPE))
    assert {r.cell: r.event_count for r in E.global_cell_counts(spark, folder).collect()} == dict(
        collections.Counter(brute.cell(e["lat"], e["lon"]) for e in clean_rows))


def test_invalid_coordinates(spark, folder, clean_rows):
    def bad(e):
        lat, lon = e["lat"], e["lon"]
        return (math.isnan(lat) or math.isnan(lon) or lat < -90 or lat > 90 or lon < -180 or lon > 180
                or (lat == 0 and lon == 0))

    want = {(e["partition"], e["offset"]) for e in clean_rows if bad(e)}
    assert {(r.partition, r.offset) for r in E.invalid_coordinates(spark, folder).collect()} == want


def test_cells_by_day_and_top_cells(spark, folder, clean_rows):
    munich = [e for e in clean_rows if e["country"] == "DE" and e["city"] in X.MUNICH]
    daily = collections.Counter((X.day_of(e["ms"]), brute.cell(e["lat"], e["lon"])) for e in munich)
    assert {(r.day, r.cell): r.event_count for r in E.daily_cell_counts(spark, folder).collect()} == dict(daily)
    totals = collections.Counter(brute.cell(e["lat"], e["lon"]) for e in munich)
    ordered = sorted(totals.items(), key=lambda kv: (-kv[1], *map(int, kv[0].split(","))))[:10]
    got = sorted((r.rank, r.cell, r.event_count) for r in E.top_hotspot_cells(spark, folder).collect())
    assert got == [(i, c, n) for i, (c, n) in enumerate(ordered, 1)]


def test_watched_city_hotspots(spark, folder, clean_rows):
    watch = pq.read_table(f"{folder}/watch_cities.parquet").to_pylist()
    keys = {(w["watch_id"], w["country"], w["alias"]) for w in watch}
    steps = {}
    for w in watch:
        a, b = steps.get(w["watch_id"], (None, None))
        la = w["lat_step"] if a is None else (a if w["lat_step"] is None else min(a, w["lat_step"]))
        lo = w["lon_step"] if b is None else (b if w["lon_step"] is None else min(b, w["lon_step"]))
        steps[w["watch_id"]] = (la, lo)
    want = collections.Counter()
    for e in clean_rows:
        for wid in {k[0] for k in keys if k[1] == e["country"] and k[2] == e["city"]}:
            la, lo = steps[wid]
            if la is None or lo is None:
                continue
            want[(wid, brute.cell(e["lat"], e["lon"], la, lo))] += 1
    got = {(r.watch_id, r.cell): r.event_count for r in E.watched_city_hotspots(spark, folder).collect()}
    assert got == dict(want)


def test_arrival_delays(spark, folder, clean_rows):
    def bucket(d):
        if d < 0:
            return "negative"
        for name, hi in (("0-1m", 60_000), ("1-10m", 600_000), ("10-60m", 3_600_000), ("1-24h", 86_400_000),
                         ("1-7d", 604_800_000)):
            if d < hi:
                return name
        return "7d+"

    delays = collections.defaultdict(list)
    hist = collections.Counter()
    for e in clean_rows:
        ts = e["timestamp"]
        rec_ms = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if ts.tzinfo is None else int(ts.timestamp() * 1000)
        d = rec_ms - e["ms"]
        hist[bucket(d)] += 1
        delays[X.day_of(rec_ms)].append(d)
    assert {r.bucket: r.records for r in E.arrival_delay_histogram(spark, folder).collect()} == dict(hist)
    rows = E.approx_delay_quantiles(spark, folder).collect()
    assert {r.day for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.day])
        n = len(values)
        for q, est in ((0.5, r.p50_ms), (0.99, r.p99_ms), (0.999, r.p999_ms)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_from_files_and_quarantine(spark, folder):
    lines = pq.read_table(f"{folder}/event_lines.parquet").to_pylist()
    rows = []
    for r in lines:
        v = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        reason, ev = brute.assess(v)
        if ev:
            rows.append(dict(country=ev[0], city=ev[1], lat=ev[2], lon=ev[3], ms=ev[4]))
    got = {(r.day, r.rank): (r.city, r.event_count) for r in FL.top_cities_from_files(spark, folder).collect()}
    assert got == X.top_cities(rows)
    assert FL.clean_events_from_files(spark, folder).count() == len(rows)


def test_quarantine_records_and_totals(spark, folder):
    recs = X.records(folder)
    want = {}
    for r in recs:
        reason, _ = brute.assess(r["value"])
        if reason != "valid":
            want[(r["partition"], r["offset"])] = reason
    got = {(r.partition, r.offset): r.reason for r in E.quarantine_invalid_records(spark, folder).collect()}
    assert got == want
    prior = {r.cell: r.event_count for r in P.current_hotspot_totals(spark, folder).collect()}
    new = {r.cell: r.event_count for r in E.city_hotspots(spark, folder).collect()}
    merged = {(r.cell): (r.event_count, r.changed) for r in P.apply_events_to_hotspot_totals(spark, folder).collect()}
    assert merged == {c: (prior.get(c, 0) + new.get(c, 0), new.get(c, 0) > 0) for c in set(prior) | set(new)}
