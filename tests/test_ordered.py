"""Block-ordered operators: exact results whatever the blocking, hot keys included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from geopulse.operators import ordered


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    # One key holds about a third of the rows; times repeat to exercise ties.
    return [("hot" if rnd.random() < 0.34 else f"k{rnd.randrange(40)}", rnd.randrange(500), i, rnd.randrange(10_000))
            for i in range(n)]


def test_running_count_and_previous_value_exact_for_any_blocking(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, t long, id long, v long")
    want_rank, want_prev, want_max = {}, {}, {}
    by_key = {}
    for key, t, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        by_key.setdefault(key, []).append((i, v))
    for items in by_key.values():
        prev = None
        for pos, (i, v) in enumerate(items, 1):
            want_rank[i] = pos
            want_prev[i] = prev
            prev = v
    best = None
    for key, t, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want_max[i] = best
        best = v if best is None else max(best, v)
    for blocks in (1, 7, 64):
        ranked = ordered.running_count(df, "key", ["t", "id"], blocks=blocks)
        assert {r.id: r.running_count for r in ranked.collect()} == want_rank
        prev = ordered.previous_value(df, "key", ["t", "id"], "v", blocks=blocks)
        assert {r.id: r.previous for r in prev.collect()} == want_prev
        gb = ordered.greatest_before(df, "v", ["t", "id"], blocks=blocks)
        assert {r.id: r.greatest_before for r in gb.collect()} == want_max


def test_one_key_at_one_time_spreads_over_blocks(spark):
    df = spark.range(4000).select(F.lit("hot").alias("key"), F.lit(7).alias("t"), "id")
    sizes = [r["count"] for r in ordered.sorted_blocks(df, ["key", "t", "id"], 8).groupBy("_block").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
    ranked = ordered.running_count(df, "key", ["t", "id"], blocks=8)
    assert ranked.where("running_count != id + 1").count() == 0


def test_null_keys_form_one_series(spark):
    df = spark.createDataFrame([(None, 1, 10), (None, 2, 20), ("a", 1, 30)], "key string, t long, v long")
    got = {(r.key, r.t): (r.running_count, r.previous) for r in ordered.previous_value(
        ordered.running_count(df, "key", ["t"]), "key", ["t"], "v").collect()}
    assert got == {(None, 1): (1, None), (None, 2): (2, 10), ("a", 1): (1, None)}


def test_empty_input(spark):
    empty = spark.createDataFrame([], "key string, t long, id long, v long")
    assert ordered.running_count(empty, "key", ["t", "id"]).count() == 0
    assert ordered.greatest_before(empty, "v", ["t", "id"]).count() == 0
