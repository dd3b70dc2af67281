"""What a streaming job remembers, read from its checkpoint.

Published records say what a job once sent; its state says what it will count on from.
Reading it needs no running query and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def remembered_cell_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``cell, event_count`` in the last committed state of the hotspot job at ``checkpoint``."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.cell", F.col("value").getField("count").alias("event_count"))


def compare_counts(remembered: DataFrame, recounted: DataFrame) -> DataFrame:
    """``cell, remembered, recounted, agrees`` for every cell of either table."""
    left = remembered.select("cell", F.col("event_count").alias("remembered"))
    both = left.join(recounted.select("cell", F.col("event_count").alias("recounted")), "cell", "full_outer")
    return both.withColumn("agrees", F.col("remembered").eqNullSafe(F.col("recounted")))
