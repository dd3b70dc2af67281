"""As-of join: what another table last said when each row arrived.

A plain window over both tables would send a whole key through one task.  Here both are
sorted together across the cluster, and every block hands its last found row to the blocks
after it, so a key may fill any number of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.operators.ordered import sorted_blocks


def join_latest(rows: DataFrame, history: DataFrame, keys: Sequence[str], order: Sequence[str],
                columns: Sequence[str], blocks: int | None = None) -> DataFrame:
    """``rows`` with the ``columns`` of the last row of ``history`` that has the same keys.

    ``order`` names columns of both tables.  The first is the time: a row of ``history``
    counts from its time on.  The others settle which of several at one time is last, and
    keep equal times apart when the tables are cut.  The columns are NULL where nothing
    came before, and where a key or the time is NULL.
    """
    time, *ties = order
    found = [f"_found{i}" for i in range(len(columns))]
    places = [*[f"_key{i}" for i in range(len(keys))], "_time", "_is_row", *[f"_tie{i}" for i in range(len(ties))]]

    def placed(df: DataFrame, is_row: bool) -> DataFrame:
        values = [*[df[k] for k in keys], df[time], F.lit(is_row), *[df[t] for t in ties]]
        if is_row:
            payload = F.struct(*[df[c] for c in df.columns]).alias("_row")
        else:
            payload = F.struct(*[df[k].alias(f"_key{i}") for i, k in enumerate(keys)],
                               *[df[c].alias(name) for c, name in zip(columns, found, strict=True)]).alias("_last")
        return df.select(*[v.alias(name) for v, name in zip(values, places, strict=True)], payload)

    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, time]])
    both = placed(rows, True).unionByName(placed(history.where(usable), False), allowMissingColumns=True)
    ordered = sorted_blocks(both, places, blocks)
    # One row per block, whatever the input: a short window, broadcast back.
    per_block = ordered.groupBy("_block").agg(
        F.max_by("_last", F.when(F.col("_last").isNotNull(), F.col("_position"))).alias("_last")
    )
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_block", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    local = Window.partitionBy("_block").orderBy("_position").rowsBetween(Window.unboundedPreceding, 0)
    joined = ordered.join(F.broadcast(carried), "_block").withColumn(
        "_latest", F.coalesce(F.last("_last", ignorenulls=True).over(local), "_carried")
    )
    same = reduce(lambda a, b: a & b, [F.col(f"_key{i}") == F.col(f"_latest._key{i}") for i in range(len(keys))],
                  F.col("_time").isNotNull())
    return joined.where("_is_row").select(
        "_row.*", *[F.when(same, F.col(f"_latest.{name}")).alias(c) for c, name in zip(columns, found, strict=True)]
    )
