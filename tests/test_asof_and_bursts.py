"""As-of joins, bursts and checkpointed counts against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from geopulse.operators.asof import join_latest
from geopulse.operators.bursts import event_bursts
from geopulse.plans import events, published, streams

START = dt.datetime(2025, 1, 1)


def _latest(row, history):
    """Values of the last history row with the key of ``row``, or None."""
    key, time = row[0], row[1]
    if key is None or time is None:
        return None
    before = [h for h in history if h[0] == key and h[1] is not None and h[1] <= time]
    return max(before, key=lambda h: h[1:3])[3] if before else None


@pytest.mark.parametrize("blocks", [1, 7])
def test_join_latest_follows_a_busy_key_over_many_blocks(spark, blocks):
    rng = random.Random(blocks)
    keys = ["busy"] * 8 + ["quiet", None]
    rows = [(rng.choice(keys), rng.choice([None, *range(40)]), i) for i in range(400)]
    history = [(rng.choice([*keys, "only here"]), rng.choice([None, *range(5, 40, 3)]), i, rng.choice([None, i])) for i in range(60)]
    left = spark.createDataFrame(rows, "k string, t int, n int")
    right = spark.createDataFrame(history, "k string, t int, n int, said int")
    got = {r.n: (r.k, r.t, r.said) for r in join_latest(left, right, ["k"], ["t", "n"], ["said"], blocks).collect()}
    assert got == {n: (k, t, _latest((k, t), history)) for k, t, n in rows}
    nothing = join_latest(left, right.limit(0), ["k"], ["t", "n"], ["said"], blocks)
    assert nothing.count() == 400 and nothing.where("said IS NOT NULL").isEmpty()


def test_join_latest_without_keys(spark):
    left = spark.createDataFrame([(i, i) for i in range(20)], "t int, n int")
    right = spark.createDataFrame([(5, 1, "a"), (5, 2, "b"), (11, 0, "c")], "t int, n int, said string")
    got = {r.t: r.said for r in join_latest(left, right, [], ["t", "n"], ["said"], 4).collect()}
    assert got == {i: None if i < 5 else "b" if i < 11 else "c" for i in range(20)}


def _runs(rows, pause, least):
    """Runs of each key's times by walking over them in order."""
    out, times = [], {}
    for key, time in rows:
        if time is not None:
            times.setdefault(key, []).append(time)
    for key, found in times.items():
        found.sort()
        first = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] > pause:
                if i - first >= least:
                    out.append((key, found[first], found[i - 1], i - first))
                first = i
    return sorted(out, key=str)


def test_event_bursts(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["busy", "busy", "busy", None]), START + dt.timedelta(seconds=rng.randrange(-90_000, 90_000, 30))) for _ in range(900)]
    rows += [("edge", START + dt.timedelta(minutes=10 * i)) for i in range(5)] + [("edge", START + dt.timedelta(minutes=50, microseconds=1))]
    rows += [("busy", None), ("busy", rows[0][1])]
    df = spark.createDataFrame(rows, "city string, event_time timestamp")
    for pause, least in ((10, 1), (10, 4), (3, 2)):
        got = sorted((tuple(r) for r in event_bursts(df, "city", pause_minutes=pause, least=least).collect()), key=str)
        assert got == _runs(rows, dt.timedelta(minutes=pause), least)


def test_bursts_of_the_log_from_table_and_stream(spark, sf001):
    from_table = sorted(map(tuple, events.city_bursts(spark, sf001).collect()))
    assert from_table and from_table == sorted(map(tuple, streams.city_bursts_stream(spark, sf001).collect()))


def test_ranks_on_arrival(spark, sf001):
    ranked = {}
    for r in published.decode_ranking_records(spark.read.parquet(f"{sf001}/ranking_updates.parquet"), keep=["timestamp"]).collect():
        ranked.setdefault(r.city, []).append((r.city, r.timestamp, (r.partition, r.offset), (r.day, r.rank, r.event_count)))
    want = {}
    for e in events.european(events.clean_event_table(spark, sf001)).collect():
        want[e.partition, e.offset] = (e.city, *(_latest((e.city, e.timestamp), ranked.get(e.city, [])) or (None,) * 3))
    got = published.ranks_on_arrival(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r.partition, r.offset): (r.city, r.ranked_day, r.rank, r.ranked_count) for r in got} == want
    assert any(r.rank for r in got) and not all(r.rank for r in got)


def test_checkpoint_remembers_what_the_table_holds(spark, sf001):
    rows = streams.audit_stream_state(spark, sf001).collect()
    assert {r.cell: r.remembered for r in rows} == {r.cell: r.event_count for r in events.city_hotspots(spark, sf001).collect()}
    assert all(r.agrees for r in rows)
