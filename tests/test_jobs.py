"""Batch jobs against plain-Python answers on the sf0.01 and odd tables."""

from __future__ import annotations

import collections

import pytest

import brute
import expected as X
from geopulse.plans import events as E, files as FL, published as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def clean_rows(folder):
    return X.clean(folder)


def test_top_cities(spark, folder, clean_rows):
    got = {(r.day, r.rank): (r.city, r.event_count) for r in E.top_cities(spark, folder).collect()}
    assert got == X.top_cities(clean_rows)


def test_city_hotspots(spark, folder, clean_rows):
    got = {r.cell: r.event_count for r in E.city_hotspots(spark, folder).collect()}
    assert got == X.city_hotspots(clean_rows)


def test_daily_city_ranks_extend_top_cities(spark, folder):
    ranks = E.daily_city_ranks(spark, folder)
    top = {(r.day, r.rank): (r.city, r.event_count) for r in ranks.where("rank <= 10").collect()}
    assert top == {(r.day, r.rank): (r.city, r.event_count) for r in E.top_cities(spark, folder).collect()}
    per_day = collections.defaultdict(list)
    for r in ranks.collect():
        per_day[r.day].append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_day.values())


def test_running_counts_are_one_to_n(spark, folder):
    hot = {r.cell: r.event_count for r in E.city_hotspots(spark, folder).collect()}
    rows = E.running_cell_counts(spark, folder).collect()
    per_cell = collections.defaultdict(list)
    for r in rows:
        per_cell[r.cell].append(r.running_count)
    assert {c: sorted(v) for c, v in per_cell.items()} == {c: list(range(1, n + 1)) for c, n in hot.items()}


def test_running_counts_follow_event_time(spark, folder, clean_rows):
    got = {(r.partition, r.offset): r.running_count for r in E.running_cell_counts(spark, folder).collect()}
    by_cell = collections.defaultdict(list)
    for e in clean_rows:
        if e["country"] == "DE" and e["city"] in X.MUNICH:
            by_cell[brute.cell(e["lat"], e["lon"])].append((e["ms"], e["partition"], e["offset"]))
    want = {}
    for items in by_cell.values():
        for i, (_, p, o) in enumerate(sorted(items), 1):
            want[(p, o)] = i
    assert got == want


def test_dedupe_keeps_first_delivery(spark, folder):
    got = {(r.partition, r.offset) for r in E.dedupe_replayed_records(spark, folder).collect()}
    assert got == X.first_deliveries(X.records(folder))


def test_top_cities_deduped(spark, folder, clean_rows):
    kept = X.first_deliveries(X.records(folder))
    rows = [e for e in clean_rows if (e["partition"], e["offset"]) in kept]
    got = {(r.day, r.rank): (r.city, r.event_count) for r in E.top_cities_deduped(spark, folder).collect()}
    assert got == X.top_cities(rows)


def test_late_events(spark, folder, clean_rows):
    got = {(r.partition, r.offset): (r.day, r.behind_ms) for r in E.late_events(spark, folder).collect()}
    assert got == X.late_events(clean_rows)


def test_late_loss_by_day(spark, folder, clean_rows):
    late = X.late_events(clean_rows)
    want = collections.defaultdict(lambda: [0, 0])
    for e in clean_rows:
        if e["country"] in X.EUROPE:
            d = want[X.day_of(e["ms"])]
            d[0] += 1
            d[1] += (e["partition"], e["offset"]) in late
    got = {r.day: [r.events, r.late] for r in E.late_loss_by_day(spark, folder).collect()}
    assert got == dict(want)


def test_verify_record_keys(spark, folder):
    import hashlib

    want = {}
    for r in X.records(folder):
        if r["key"] is None:
            want[(r["partition"], r["offset"])] = "null_key"
            continue
        digest = hashlib.md5(r["value"] or b"").hexdigest().lstrip("0") or "0"
        if r["value"] is None or bytes(r["key"]) != ('{"hash": "%s"}' % digest).encode():
            want[(r["partition"], r["offset"])] = "mismatch"
    got = {(r.partition, r.offset): r.problem for r in E.verify_record_keys(spark, folder).collect()}
    assert got == want


def test_watched_city_includes_munich(spark, folder):
    munich = {r.cell: r.event_count for r in E.city_hotspots(spark, folder).collect()}
    watched = {r.cell: r.event_count for r in E.watched_city_hotspots(spark, folder).where("watch_id = 1").collect()}
    assert watched == munich


def test_continent_counts_sum_to_clean_events(spark, folder, clean_rows):
    total = sum(r.event_count for r in E.continent_daily_counts(spark, folder).collect())
    assert total == len(clean_rows)
    assert E.events_with_continent(spark, folder).count() == len(clean_rows)


def test_files_match_plain_python(spark, folder):
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{folder}/event_lines.parquet").to_pylist()
    want = collections.Counter()
    quarantined = {}
    for r in lines:
        v = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        reason, ev = brute.assess(v)
        if ev and ev[0] == "DE" and ev[1] in X.MUNICH:
            want[brute.cell(ev[2], ev[3])] += 1
        if reason != "valid":
            stripped = v[1:] if v.startswith("﻿") else v
            quarantined[(r["file"], r["line_no"])] = "blank" if reason == "not_json" and not stripped.strip() else reason
    got = {r.cell: r.event_count for r in FL.city_hotspots_from_files(spark, folder).collect()}
    assert got == dict(want)
    got_q = {(r.file, r.line_no): r.reason for r in FL.quarantine_invalid_lines(spark, folder).collect()}
    assert got_q == quarantined


def test_load_keyed_events(spark, folder):
    import hashlib

    import pyarrow.parquet as pq

    lines = pq.read_table(f"{folder}/event_lines.parquet").to_pylist()
    got = {(r.file, r.line_no): (r.key, r.value) for r in FL.load_keyed_events(spark, folder).collect()}
    for r in lines:
        v = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        h = hashlib.md5(v.encode("utf-8")).hexdigest().lstrip("0") or "0"
        assert got[(r["file"], r["line_no"])] == ('{"hash": "%s"}' % h, v)
    assert len(got) == len(lines)


def test_hotspot_anomalies(spark, folder):
    import re

    series = collections.defaultdict(list)
    for r in X.records(folder, "hotspot_updates"):
        key = r["key"].decode() if r["key"] is not None else None
        m = re.fullmatch(r"\((-?\d+),(-?\d+),(-?\d+)\)", r["value"].decode()) if r["value"] is not None else None
        if m and key == f"{m.group(1)},{m.group(2)}":
            series[(r["partition"], key)].append((r["offset"], int(m.group(3))))
    want = {}
    for (p, cell), items in series.items():
        prev = 0
        for off, n in sorted(items):
            if n != prev + 1:
                kind = "repeat" if n == prev else "regress" if n < prev else "gap"
                want[(p, off)] = (cell, kind, n, prev)
            prev = n
    got = {(r.partition, r.offset): (r.cell, r.kind, r.event_count, r.previous_count)
           for r in P.hotspot_update_anomalies(spark, folder).collect()}
    assert got == want


def test_restate_rankings_replaces_whole_days(spark, folder):
    old = {(r.day, r.rank): (r.city, r.event_count) for r in P.merge_ranking_updates(spark, folder).collect()}
    new = {(r.day, r.rank): (r.city, r.event_count) for r in E.top_cities(spark, folder).collect()}
    new_days = {d for d, _ in new}
    want = {k: v + ("published",) for k, v in old.items() if k[0] not in new_days}
    want.update({k: v + ("recomputed",) for k, v in new.items()})
    got = {(r.day, r.rank): (r.city, r.event_count, r.source) for r in P.restate_rankings(spark, folder).collect()}
    assert got == want


def test_distinct_city_sketches_merge_over_days(spark, folder, clean_rows):
    from pyspark.sql import functions as F

    from geopulse.functions.timefmt import utc_day_number
    from geopulse.operators import sketches

    eu = E.european(E.clean_event_table(spark, folder)).withColumn("_d", utc_day_number("event_time"))
    per_day = sketches.distinct_sketches(eu, ["_d"], "city")
    merged = sketches.estimate_distinct(per_day).first()["estimate"]
    exact = len({e["city"] for e in clean_rows if e["country"] in X.EUROPE})
    assert abs(merged - exact) <= 0.05 * exact
    weeks = sketches.estimate_distinct(per_day.withColumn("_w", F.floor(F.col("_d") / 7)), ["_w"]).collect()
    assert len(weeks) > 1
