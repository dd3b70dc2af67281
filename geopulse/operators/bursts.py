"""Bursts: runs of events that follow each other closely.

Events in one time slot as long as the allowed pause always belong together, so each
slot is summed up before anything is ordered.  What is then sorted per key is at most one
row a slot, however many events a busy city has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30
LEAST_EVENTS = 5


def event_bursts(events: DataFrame, key: str, time: str = "event_time", pause_minutes: int = PAUSE_MINUTES,
                 least: int = LEAST_EVENTS) -> DataFrame:
    """``key, started, last_event, event_count`` of every run of at least ``least`` events.

    A run goes on while the next event of the key comes at most ``pause_minutes`` after the
    one before.  Events without a time belong to no run.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros(time)
    slots = events.where(F.col(time).isNotNull()).groupBy(key, F.floor(at / F.lit(pause)).alias("_slot")).agg(
        F.min(at).alias("_from"), F.max(at).alias("_to"), F.count(F.lit(1)).alias("_n")
    )
    in_order = Window.partitionBy(key).orderBy("_slot")
    begins = F.coalesce(F.col("_from") - F.lag("_to").over(in_order) > pause, F.lit(True)).cast("int")
    runs = slots.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order))
    return runs.groupBy(key, "_run").agg(
        F.timestamp_micros(F.min("_from")).alias("started"), F.timestamp_micros(F.max("_to")).alias("last_event"),
        F.sum("_n").alias("event_count"),
    ).where(F.col("event_count") >= least).drop("_run")
