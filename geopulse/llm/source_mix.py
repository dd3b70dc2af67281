"""Mixing sources to target weights by Poisson replication.

A source that should weigh more than it does is repeated, one that should weigh less is
thinned.  Every document gets its own number of copies, drawn from a Poisson
distribution whose mean is its source's repetition rate: a hash of the document is the
random number, and the inverse of the distribution turns it into a count.  So a source
meets its weight on average without any count being coordinated, a rerun repeats the
same choice, and documents can be added without changing the copies of others.  The
copies are then put in one global random order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.tables import stage_table

# Rates above this are drawn as a sum of several draws, as exp(-rate) would vanish.
MOST_RATE = 100.0
# With a rate up to MOST_RATE, a higher count is less likely than one in 2^53.
MOST_COUNT = 220


def uniform(*columns: Column) -> Column:
    """A number from 0 (inclusive) to 1 that depends only on ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None, evenness: float, epochs: float,
                     source: str, text: str) -> DataFrame:
    """``source, draws, chances``: how many draws a document gets, and the distribution of each.

    ``chances`` holds the probability of at most 0, 1, 2, ... copies.
    """
    sizes = stage_table(
        docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).alias("size")), "source-sizes"
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(1 - evenness)))
    else:
        table = docs.sparkSession.createDataFrame(list(weights.items()) or [("", 0.0)], "source string, weight double")
        weighted = sizes.join(table, "source", "left").fillna(0.0, ["weight"])
    totals = weighted.agg(F.sum("weight").alias("weight"), F.sum("size").alias("size")).first()
    rate = F.col("weight") / (totals["weight"] or 1.0) * F.lit(epochs * (totals["size"] or 0)) / F.col("size")
    rates = weighted.withColumn("draws", F.greatest(F.ceil(rate / MOST_RATE), F.lit(1)).cast("int")).withColumn("rate", rate / F.col("draws"))
    start = F.struct(F.exp(-F.col("rate")).alias("p"), F.array(F.exp(-F.col("rate"))).alias("sums"))

    def add_count(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * F.col("rate") / k
        return F.struct(p.alias("p"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + p)).alias("sums"))

    chances = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_COUNT)), start, add_count, lambda last: last["sums"])
    return rates.select("source", "draws", chances.alias("chances"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, evenness: float = 0.3, epochs: float = 1.0,
                seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Copies of ``docs`` in random order, as ``row`` (all columns) and ``copy`` (from 1).

    ``weights`` gives each source's share of the mix in characters; a source without a
    weight goes.  Without ``weights``, shares follow the sizes, made more even by
    ``evenness`` (0: as they are, 1: equal).  The mix has ``epochs`` times the size of
    ``docs`` on average.  A null source counts as a source of its own (and has no weight
    in ``weights``).  Rows that repeat both id and text get equal counts.
    """
    rates = repetition_rates(docs, weights, evenness, epochs, source, text)
    rows = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"))
    joined = rows.join(rates, F.col(f"row.{source}").eqNullSafe(F.col("source")))
    own = [F.lit(seed), F.col(f"row.{doc_id}")]

    def copies_of(text_name: Column) -> Column:
        drawn = F.transform(F.sequence(F.lit(1), F.col("draws")), lambda draw: uniform(*own, text_name, draw))
        return F.aggregate(drawn, F.lit(0), lambda total, number: total + F.size(F.filter("chances", lambda chance: chance <= number)))

    # Variables of a higher-order function are computed once: the text is hashed here, not for each chance.
    count = F.transform(F.array(F.xxhash64(f"row.{text}")), copies_of)[0]
    copies = joined.select("row", F.xxhash64(f"row.{text}").alias("text_name"), F.explode(F.array(count)).alias("count")).where("count > 0").select(
        "row", "text_name", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy")
    )
    order = F.xxhash64(*own, F.col("text_name"), F.lit("order"), F.col("copy"))
    return copies.withColumn("order", order).orderBy("order").select("row", "copy")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``mix_sources`` with the columns of ``docs``."""
    return mix_sources(docs, **options).select("row.*")
