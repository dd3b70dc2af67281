"""Jobs over the records the hotspot and ranking jobs publish.

Both topics are written at least once, so they hold repeats, and a restart
re-sends recent records.  These jobs decode the records, merge them into one
current answer, report the anomalies, and encode or upsert new results.

Hotspot records: key ``A,B``, value ``(A,B,N)``; each topic partition carries
its own running series per cell.  Ranking records: key ``yyyy-MM-dd``, value
``(day,rank,city,N)``; a re-run replaces a whole day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions import codecs, grid
from geopulse.operators import counts, geo, ordered, ranking
from geopulse.operators.asof import join_latest
from geopulse.plans import events as E
from geopulse.sources.topics import read_topic
from geopulse.sources.upserts import cell_bucket, upsert_table
from geopulse.tables import shared_root, table_path

HOTSPOTS = "hotspot_updates"
RANKINGS = "ranking_updates"

# Cells of the current hotspot table are spread over this many hash buckets;
# an upsert rewrites only the buckets that hold a changed cell.
CELL_BUCKETS = 64


def _text(col: str):
    return F.col(col).cast("string")


def decode_hotspot_records(records: DataFrame) -> DataFrame:
    """Well-formed hotspot records: ``partition, offset, cell, event_count``.

    A record counts when its value is ``(A,B,N)`` with integers and ``A,B``
    equals its key text; others are ignored.
    """
    parsed = records.select(
        "partition", "offset", _text("key").alias("_key"),
        F.regexp_extract(_text("value"), codecs.HOTSPOT_VALUE_PATTERN, 1).alias("_a"),
        F.regexp_extract(_text("value"), codecs.HOTSPOT_VALUE_PATTERN, 2).alias("_b"),
        codecs.parse_hotspot_value(_text("value")).alias("_v"),
    )
    ok = (
        F.col("_v").isNotNull() & F.col("_v.event_count").isNotNull()
        & (F.col("_key") == F.concat_ws(",", "_a", "_b"))
    )
    return parsed.where(ok).select("partition", "offset", F.col("_key").alias("cell"), F.col("_v.event_count").alias("event_count"))


def decode_ranking_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Well-formed ranking records: ``partition, offset, day, rank, city, event_count`` and the columns ``keep``.

    The value is ``(D,R,C,N)``: D before the first comma, R after it, N after
    the last comma and the city between (it may hold commas).  Records whose D
    differs from the key text are ignored.
    """
    parsed = records.select(
        "partition", "offset", *keep, _text("key").alias("_key"), codecs.parse_ranking_value(_text("value")).alias("_v")
    )
    ok = (
        F.col("_v").isNotNull() & F.col("_v.rank").isNotNull() & F.col("_v.event_count").isNotNull()
        & (F.col("_v.day") == F.col("_key"))
    )
    return parsed.where(ok).select("partition", "offset", "_v.day", "_v.rank", "_v.city", "_v.event_count", *keep)


def hotspot_records(spark: SparkSession, folder: str) -> DataFrame:
    return decode_hotspot_records(read_topic(spark, table_path(folder, HOTSPOTS)))


def ranking_records(spark: SparkSession, folder: str) -> DataFrame:
    return decode_ranking_records(read_topic(spark, table_path(folder, RANKINGS)))


def merge_hotspot_series(decoded: DataFrame) -> DataFrame:
    """One current count per cell: the latest N of each partition's series, summed.

    Both steps aggregate partially before their shuffle (``max_by`` keeps one
    candidate per task and key).
    """
    latest = decoded.groupBy("partition", "cell").agg(F.max_by("event_count", "offset").alias("event_count"))
    return latest.groupBy("cell").agg(
        F.sum("event_count").cast("long").alias("event_count"), F.count(F.lit(1)).cast("int").alias("partitions")
    )


def merge_rankings(decoded: DataFrame) -> DataFrame:
    """One row per (day, rank): the record latest in (partition, offset)."""
    latest = decoded.groupBy("day", "rank").agg(
        F.max(F.struct("partition", "offset", "city", "event_count")).alias("_r")
    )
    return latest.select("day", "rank", "_r.city", "_r.event_count")


# --------------------------------------------------------------------------
# Jobs


def current_hotspot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current event count per cell merged over all partitions' series."""
    return merge_hotspot_series(hotspot_records(spark, folder))


def hotspot_update_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot records that repeat, regress or skip their series' previous count.

    Series are per partition and cell in offset order; the first record of a
    series is compared with 0.  The previous record comes from block-wise
    ordering, so one very long series is spread over many tasks.
    """
    decoded = hotspot_records(spark, folder)
    with_prev = ordered.previous_value(decoded, ["partition", "cell"], ["offset"], "event_count", out="_prev")
    staged = with_prev.withColumn("previous_count", F.coalesce(F.col("_prev"), F.lit(0).cast("long"))).drop("_prev")
    n, p = F.col("event_count"), F.col("previous_count")
    kind = F.when(n == p, F.lit("repeat")).when(n < p, F.lit("regress")).when(n > p + 1, F.lit("gap"))
    return staged.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "partition", "offset", "cell", "kind", "event_count", "previous_count"
    )


def merge_ranking_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Final ranking row per day and rank from at-least-once ranking records."""
    return merge_rankings(ranking_records(spark, folder))


def ranking_update_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(day, rank) pairs published with more than one distinct (city, count)."""
    decoded = ranking_records(spark, folder)
    versions = decoded.groupBy("day", "rank").agg(F.count_distinct("city", "event_count").alias("versions"))
    return versions.where(F.col("versions") > 1)


def ranks_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Each European event with the ranking its city had last been published in when it arrived."""
    events = E.european(E.clean_event_table(spark, folder)).select("partition", "offset", "city", "timestamp")
    published = decode_ranking_records(read_topic(spark, table_path(folder, RANKINGS)), keep=["timestamp"])
    ranks = published.withColumnsRenamed({"day": "ranked_day", "event_count": "ranked_count"})
    order = ["timestamp", "partition", "offset"]
    return join_latest(events, ranks, ["city"], order, ["ranked_day", "rank", "ranked_count"])


def restate(old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace whole days of ``old`` rankings by ``new`` ones; other days stay."""
    new_days = new.select("day").distinct()
    kept = old.join(new_days, "day", "left_anti").withColumn("source", F.lit("published"))
    return kept.unionByName(new.withColumn("source", F.lit("recomputed")))


def restate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rankings recomputed from events, replacing the published days they cover."""
    old = merge_ranking_updates(spark, folder)
    new = E.top_cities(spark, folder)
    return restate(old, new).select("day", "rank", "city", "event_count", "source")


def apply_counts(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Prior cell totals plus new counts: ``cell, event_count, changed``."""
    p = prior.select("cell", F.col("event_count").alias("_prior"))
    n = new.select("cell", F.col("event_count").alias("_new"))
    merged = p.join(n, "cell", "full_outer")
    new_count = F.coalesce(F.col("_new"), F.lit(0).cast("long"))
    return merged.select(
        "cell",
        (F.coalesce(F.col("_prior"), F.lit(0).cast("long")) + new_count).alias("event_count"),
        (new_count > 0).alias("changed"),
    )


def apply_events_to_hotspot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals from the hotspot topic plus Munich counts of the event log."""
    prior = current_hotspot_totals(spark, folder)
    new = E.city_hotspots(spark, folder)
    return apply_counts(prior, new)


def audit_published_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Published cell counts and rankings that a recount of the event log does not confirm.

    ``published`` and ``recounted`` hold the two figures as record values; one of
    them is null where only the other side has the cell, or the day and rank.
    """
    # One parse serves both recounts: events per day, city and Munich cell.
    shared_root(spark)
    eu = E.european(E.clean_event_table(spark, folder))
    cell = F.when((F.col("country") == geo.MUNICH_COUNTRY) & F.col("city").isin(*geo.MUNICH_ALIASES), grid.cell_of("lat", "lon"))
    recount = counts.daily_counts(eu.withColumn("cell", cell), ["city", "cell"]).checkpoint()
    total = F.sum("event_count").alias("event_count")
    cells = recount.where("cell IS NOT NULL").groupBy("cell").agg(total)
    ranks = ranking.top_k(recount.groupBy("day", "city").agg(total), ["day"])
    return differing_figures(
        "hotspots", F.col("cell"), codecs.hotspot_value("cell", "event_count"), current_hotspot_totals(spark, folder), cells
    ).unionByName(differing_figures(
        "rankings", F.concat_ws(",", "day", "rank"), codecs.ranking_value("day", "rank", "city", "event_count"),
        merge_ranking_updates(spark, folder), ranks,
    ))


def differing_figures(output: str, item: Column, figure: Column, published: DataFrame, recounted: DataFrame) -> DataFrame:
    """Items whose ``figure`` is not the same text in both tables: ``output, item, published, recounted``."""
    left = published.select(item.alias("item"), figure.alias("published"))
    right = recounted.select(item.alias("item"), figure.alias("recounted"))
    return left.join(right, "item", "full_outer").where(~F.col("published").eqNullSafe(F.col("recounted"))).select(
        F.lit(output).alias("output"), "item", "published", "recounted"
    )


def publish_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Munich cell counts encoded as hotspot-topic records (key, value bytes)."""
    return encode_hotspots(E.city_hotspots(spark, folder))


def publish_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top-ten rows encoded as ranking-topic records (key, value bytes)."""
    return encode_rankings(E.top_cities(spark, folder))


def encode_hotspots(cells: DataFrame) -> DataFrame:
    return cells.select(
        codecs.utf8("cell").alias("key"), codecs.utf8(codecs.hotspot_value("cell", "event_count")).alias("value")
    )


def encode_rankings(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ranking rows as ``key, value`` records, with the columns ``keep`` beside them."""
    return rows.select(
        *keep,
        codecs.utf8("day").alias("key"),
        codecs.utf8(codecs.ranking_value("day", "rank", "city", "event_count")).alias("value"),
    )


# --------------------------------------------------------------------------
# Upserts into tables


def upsert_rankings_by_rank(rows: DataFrame, path: str) -> DataFrame:
    """Upsert ranking rows by (day, rank) into a table partitioned by date."""
    return upsert_table(rows.select(*E.RANKING_COLUMNS), path, ["day", "rank"], "date", F.col("day"))


def upsert_rankings_by_day(rows: DataFrame, path: str) -> DataFrame:
    """Replace whole days of a ranking table partitioned by date: old ranks of
    a day missing from ``rows`` disappear; other days stay.

    ``day`` is stored as text in the files; ``date``, its copy in the folder
    names, is what a plain read turns into a DATE.
    """
    return upsert_table(rows.select(*E.RANKING_COLUMNS), path, ["day"], "date", F.col("day"), whole_groups=True)


def upsert_cell_totals(rows: DataFrame, path: str, buckets: int = CELL_BUCKETS) -> DataFrame:
    """Upsert cell rows by cell into a table partitioned by cell hash bucket."""
    return upsert_table(rows, path, ["cell"], "bucket", cell_bucket("cell", buckets))


def upsert_changed_cells(merged: DataFrame, path: str, buckets: int = CELL_BUCKETS) -> DataFrame:
    """Upsert only the cells flagged ``changed`` (as apply_counts returns)."""
    changed = merged.where("changed").drop("changed")
    return upsert_cell_totals(changed, path, buckets)
