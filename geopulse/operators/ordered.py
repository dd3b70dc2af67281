"""Order-dependent calculations without a single-task window.

Running counts per key and "greatest value earlier in log order" need a total
order.  A plain window would send a whole key (or, for a global order, the
whole table) through one task.  Instead the rows are sorted across the cluster:

1. range partitioning by the full order cuts them into blocks of about equal
   size; no two rows share every order column, so no key, time or other tie is
   too large to be cut;
2. a small summary per block carries what later blocks need to know;
3. each row adds its own position or neighbours within its block.

The rows are checkpointed before they are sorted, so documents are parsed once,
and again with their block numbers, so a recomputed task cannot number them anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.tables import shared_root


def sorted_blocks(df: DataFrame, order: Sequence[str], blocks: int | None = None) -> DataFrame:
    """``df`` with its ``_block`` and ``_position``, both growing along ``order``.

    ``blocks`` defaults to the session's shuffle partitions.  Positions of one
    block are consecutive; they jump from block to block.
    """
    shared_root(df.sparkSession)
    rows = df.checkpoint()
    ranged = rows.repartitionByRange(blocks, *order) if blocks else rows.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_block"), F.monotonically_increasing_id().alias("_position")
    ).checkpoint()


def running_count(df: DataFrame, key: str, order: Sequence[str], blocks: int | None = None,
                  out: str = "running_count") -> DataFrame:
    """Each row's 1-based position within its ``key`` in ``order``."""
    rows = sorted_blocks(df, [key, *order], blocks)
    # A key fills consecutive blocks, so there are at most keys + blocks summaries.
    per_block = rows.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_of")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_position").alias("_first")
    )
    earlier = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = rows.join(starts, (F.col("_block") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_key")))
    return joined.withColumn(out, F.col("_before") + F.col("_position") - F.col("_first") + 1).select(*df.columns, out)


def running_total(df: DataFrame, key: str, order: Sequence[str], amount: str, blocks: int | None = None,
                  out: str = "running_total") -> DataFrame:
    """The sum of ``amount`` over each row and those before it within its ``key`` in ``order``."""
    rows = sorted_blocks(df, [key, *order], blocks)
    per_block = rows.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_of")).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    joined = rows.join(starts, (F.col("_block") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_key")))
    local = Window.partitionBy("_block", key).orderBy("_position").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn(out, F.col("_before") + F.sum(amount).over(local)).select(*df.columns, out)


def greatest_before(df: DataFrame, value: str, order: Sequence[str], blocks: int | None = None,
                    out: str = "greatest_before") -> DataFrame:
    """Add the greatest ``value`` among rows strictly earlier in ``order`` (NULL for the first row)."""
    rows = sorted_blocks(df, order, blocks)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block, whatever the input: a short window, broadcast back.
    prior = rows.groupBy("_block").agg(F.max(value).alias("_greatest")).select(
        "_block", F.max("_greatest").over(earlier).alias("_prior")
    )
    local = Window.partitionBy("_block").orderBy("_position").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(prior), "_block").withColumn(
        out, F.greatest(F.max(value).over(local), F.col("_prior"))
    ).select(*df.columns, out)


def previous_value(df: DataFrame, key: str | Sequence[str], order: Sequence[str], value: str,
                   blocks: int | None = None, out: str = "previous") -> DataFrame:
    """Add ``value`` of the row just before each row within its key, in ``order``.

    NULL for a key's first row.  Rows are sorted by key and ``order``, so the row
    before is the neighbour, or the last row of the block before.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = sorted_blocks(df, [*keys, *order], blocks)
    row = F.struct(*keys, F.col(value).alias("_value"))
    last = rows.groupBy("_block").agg(F.max_by(row, "_position").alias("_last"))
    carried = last.select("_block", F.lag("_last").over(Window.orderBy("_block")).alias("_carried"))
    local = Window.partitionBy("_block").orderBy("_position")
    neighbour = F.when(F.row_number().over(local) == 1, F.col("_carried")).otherwise(F.lag(row).over(local))
    joined = rows.join(F.broadcast(carried), "_block").withColumn("_neighbour", neighbour)
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_neighbour")[k]) for k in keys])
    return joined.withColumn(out, F.when(same_key, F.col("_neighbour._value"))).select(*df.columns, out)
