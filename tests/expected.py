"""Plain-Python answers of the jobs on small tables, for comparison in tests."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq

import brute

EUROPE = set(
    "AD AL AM AT BA BE BG BY CH CY CZ DE DK EE ES FI FO FR GB GE GI GR HR "
    "HU IE IS IT LT LU LV MC MK MT NL NO PO PT RO RU SE SI SK SM TR UA VA".split()
)
MUNICH = {"munich", "münchen", "muenchen"}
DAY_MS = 86_400_000


def day_of(ms: int) -> str:
    return (dt.date(1970, 1, 1) + dt.timedelta(days=ms // DAY_MS)).isoformat()


def records(folder: str, name: str = "event_records"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def clean(folder: str):
    """Clean events as dicts with log position and record time."""
    out = []
    for r in records(folder):
        reason, ev = brute.assess(r["value"])
        if ev:
            country, city, lat, lon, ms = ev
            out.append(dict(partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"], value=r["value"],
                            country=country, city=city, lat=lat, lon=lon, ms=ms))
    return out


def top_k(counts: dict, k: int = 10):
    """{group: {item: n}} -> {(group, rank): (item, n)} by n desc, item asc (code points)."""
    out = {}
    for g, items in counts.items():
        ordered = sorted(items.items(), key=lambda kv: (-kv[1], kv[0]))
        for i, (item, n) in enumerate(ordered[:k], 1):
            out[(g, i)] = (item, n)
    return out


def top_cities(events):
    counts = collections.defaultdict(collections.Counter)
    for e in events:
        if e["country"] in EUROPE:
            counts[day_of(e["ms"])][e["city"]] += 1
    return top_k(counts)


def city_hotspots(events):
    c = collections.Counter()
    for e in events:
        if e["country"] == "DE" and e["city"] in MUNICH:
            c[brute.cell(e["lat"], e["lon"])] += 1
    return dict(c)


def first_deliveries(recs):
    first = {}
    for r in recs:
        if r["value"] is None:
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        v = bytes(r["value"])
        if v not in first or key < first[v]:
            first[v] = key
    kept = {(p, o) for (_, p, o) in first.values()}
    kept |= {(r["partition"], r["offset"]) for r in recs if r["value"] is None}
    return kept


def late_events(events, delay_ms: int = 3_600_000):
    ordered = sorted(events, key=lambda e: (e["timestamp"], e["partition"], e["offset"]))
    out = {}
    w = None
    for e in ordered:
        if w is not None and (e["ms"] // DAY_MS + 1) * DAY_MS <= w - delay_ms:
            out[(e["partition"], e["offset"])] = (day_of(e["ms"]), w - e["ms"])
        w = e["ms"] if w is None else max(w, e["ms"])
    return out
