"""Event counts: per cell and per day and key.

Running counts, which need an order, live in ``geopulse.operators.ordered``.

All counts sum a constant one per event, so Spark aggregates them partially on
the map side before the shuffle: a hot key (one city can hold a tenth of all
events) crosses the exchange as one partial count per task, not once per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.timefmt import day_label, utc_day_number


def with_day(df: DataFrame, ts: str = "event_time", out: str = "day_number") -> DataFrame:
    """Add the UTC day number (days since 1970-01-01) of ``ts``."""
    return df.withColumn(out, utc_day_number(ts))


def count_by(df: DataFrame, keys: Sequence[str], out: str = "event_count") -> DataFrame:
    """Rows per key combination, as BIGINT ``out``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def cell_counts(df: DataFrame, cell: str = "cell") -> DataFrame:
    """Total events per cell over all history: ``cell, event_count``."""
    return count_by(df, [cell])


def daily_counts(df: DataFrame, keys: Sequence[str] = ("city",), ts: str = "event_time") -> DataFrame:
    """Events per UTC day and ``keys``: ``day, *keys, event_count``.

    Grouping uses the integer day number; the ``yyyy-MM-dd`` label is made once
    per output row.
    """
    counted = count_by(with_day(df, ts), ["day_number", *keys])
    return counted.select(day_label("day_number").alias("day"), *keys, "event_count")
