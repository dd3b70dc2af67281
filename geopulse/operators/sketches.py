"""Bounded-memory summaries: distinct counts, heavy hitters and per-key counts.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
  across days, partitions or runs with ``hll_union_agg``.
* Frequent items per group use Spark's frequent-items sketch
  (``approx_top_k``): a fixed number of counters per group, merged across
  tasks, whose estimates never undercount.
* Per-key counts use a count-min sketch of ``depth`` rows by ``width``
  buckets, aggregated with a plain ``groupBy``; its size is fixed by the
  error parameters, not by the data, so it is safe to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14


def distinct_sketches(df: DataFrame, group: Sequence[str], value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of ``value`` per group: ``*group, sketch``."""
    return df.groupBy(*group).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def estimate_distinct(sketches: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Estimated distinct count of unions of sketches per ``group`` (all rows when empty)."""
    merged = sketches.groupBy(*group).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*group, F.hll_sketch_estimate("sketch").cast("double").alias("estimate"))


def top_items(df: DataFrame, group: Sequence[str], item: str, candidates: int, tracked: int) -> DataFrame:
    """Per group, the ``candidates`` items with the largest estimated counts.

    Spark's ``approx_top_k`` keeps a frequent-items sketch of at most
    ``tracked`` counters per group and merges partial sketches across tasks.
    Returns ``*group, item, estimate``; estimates are upper bounds of the
    exact counts.
    """
    top = df.groupBy(*group).agg(F.expr(f"approx_top_k(`{item}`, {candidates}, {tracked})").alias("_top"))
    return top.select(*group, F.inline("_top")).select(
        *group, F.col("item").alias(item), F.col("count").alias("estimate")
    )


# --------------------------------------------------------------------------
# Count-min sketch


def count_min_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """(depth, width) for error at most ``epsilon * n`` with probability ``1 - delta``."""
    return max(1, math.ceil(math.log(1.0 / delta))), math.ceil(math.e / epsilon)


def _hashed(key: str, depth: int, width: int):
    return F.explode(
        F.array(*[
            F.struct(F.lit(i).alias("_row"), F.pmod(F.xxhash64(F.col(key), F.lit(i)), F.lit(width)).alias("_bucket"))
            for i in range(depth)
        ])
    )


def count_min_sketch(df: DataFrame, key: str, epsilon: float = 0.001, delta: float = 0.01) -> DataFrame:
    """Count-min sketch of ``key``: at most ``depth * width`` rows ``_row, _bucket, _count``."""
    depth, width = count_min_shape(epsilon, delta)
    cells = df.select(_hashed(key, depth, width).alias("_h")).select("_h.*")
    return cells.groupBy("_row", "_bucket").agg(F.count(F.lit(1)).alias("_count"))


def count_min_estimate(keys: DataFrame, sketch: DataFrame, key: str, epsilon: float = 0.001,
                       delta: float = 0.01) -> DataFrame:
    """Estimated count of each distinct ``key`` in ``keys``: never below the exact count.

    The sketch has a fixed size (``depth * width`` rows from the error
    parameters), so it is broadcast to the keys.
    """
    depth, width = count_min_shape(epsilon, delta)
    probes = keys.select(key).distinct().select(key, _hashed(key, depth, width).alias("_h")).select(key, "_h.*")
    hit = probes.join(F.broadcast(sketch), ["_row", "_bucket"])
    return hit.groupBy(key).agg(F.min("_count").cast("double").alias("estimated_count"))
