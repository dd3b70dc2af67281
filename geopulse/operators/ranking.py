"""Top-k rankings within groups.

Tables use ``row_number`` over the group and keep ranks up to ``k``; Spark
plans this as a partial ``WindowGroupLimit`` before the shuffle and a final
one after it, so only each task's local top ``k`` per group crosses the
exchange.  Ties are broken by the ``tie_break`` columns ascending, which for
text is code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def rank_within(df: DataFrame, group: Sequence[str], score: str = "event_count",
                tie_break: Sequence[str | Column] = ("city",), out: str = "rank") -> DataFrame:
    """Number each group's rows 1, 2, 3 by ``score`` descending, gaps-free."""
    order = [F.col(score).desc(), *[F.col(c).asc() if isinstance(c, str) else c for c in tie_break]]
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def top_k(df: DataFrame, group: Sequence[str], k: int = TOP_K, score: str = "event_count",
          tie_break: Sequence[str | Column] = ("city",), out: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (fewer when the group is smaller)."""
    return rank_within(df, group, score, tie_break, out).where(F.col(out) <= k)
