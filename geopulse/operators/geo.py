"""Place filters, grid cells and continent lookups on clean events.

All operators are row-wise ``DataFrame -> DataFrame`` functions that pass other
columns through, so they compose with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import grid
from geopulse.functions.regions import EUROPE, EUROPE_CODES, UNKNOWN_CONTINENT

# Munich as the hotspot job watches it: its country code and the three
# spellings of the city name, matched exactly after normalisation.
MUNICH_COUNTRY = "DE"
MUNICH_ALIASES = ("munich", "münchen", "muenchen")

# A lookup is broadcast only while the planner's size estimate for it (from
# the files it reads) stays within this many bytes; beyond it the join is a
# shuffle join.
LOOKUP_BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def filter_country(df: DataFrame, code: str = MUNICH_COUNTRY, col: str = "country") -> DataFrame:
    """Events of one normalised country code (exact match, no trimming)."""
    return df.where(F.col(col) == code)


def filter_city_aliases(df: DataFrame, aliases: Iterable[str] = MUNICH_ALIASES, col: str = "city") -> DataFrame:
    """Events whose normalised city is one of ``aliases`` (exact match)."""
    return df.where(F.col(col).isin(list(aliases)))


def filter_city(df: DataFrame, code: str = MUNICH_COUNTRY, aliases: Iterable[str] = MUNICH_ALIASES) -> DataFrame:
    """One city under any of its spellings within one country."""
    return df.where((F.col("country") == code) & F.col("city").isin(list(aliases)))


def implausible_position(lat: str = "lat", lon: str = "lon"):
    """True where a position cannot be a place (out of range, not a number) or is 0, 0."""
    la, lo = F.col(lat), F.col(lon)
    return (
        (la < -90) | (la > 90) | (lo < -180) | (lo > 180)
        | F.isnan(la) | F.isnan(lo) | ((la == 0) & (lo == 0))
    )


def assign_grid_cells(df: DataFrame, lat_step: float = grid.MUNICH_LAT_STEP, lon_step: float = grid.MUNICH_LON_STEP,
                      out: str = "cell") -> DataFrame:
    """Add the ``"A,B"`` grid cell of each event's ``lat``/``lon``."""
    return df.withColumn(out, grid.cell_of("lat", "lon", lat_step, lon_step))


def filter_european(df: DataFrame, codes: Iterable[str] = EUROPE_CODES, col: str = "country") -> DataFrame:
    """Events whose country is in the fixed European code list."""
    return df.where(F.col(col).isin(list(codes)))


def filter_continent(df: DataFrame, name: str = EUROPE, col: str = "continent") -> DataFrame:
    """Events whose looked-up continent is ``name``.

    On a stream with a watermark use
    ``geopulse.streaming.pipelines.keep_where`` instead, so the filter stays
    above the watermark.
    """
    return df.where(F.col(col) == name)


def lookup_continent_codes(df: DataFrame, mapping: Mapping[str, str] | None = None,
                           default: str = UNKNOWN_CONTINENT, out: str = "continent") -> DataFrame:
    """Add a continent from an in-code ``country -> continent`` mapping.

    Without a mapping, the fixed 46-code European list is used.  The mapping is
    a literal in the plan, so the lookup costs no join.
    """
    if mapping is None:
        mapping = {code: EUROPE for code in EUROPE_CODES}
    pairs = []
    for code, continent in sorted(mapping.items()):
        pairs += [F.lit(code), F.lit(continent)]
    lookup = F.create_map(*pairs)
    return df.withColumn(out, F.coalesce(F.try_element_at(lookup, F.col("country")), F.lit(default)))


def continent_table(regions: DataFrame) -> DataFrame:
    """One continent per country code from a hand-kept lookup table.

    Rows with a null continent are ignored; when a code still maps to several
    continents the smallest name wins, so repeated or conflicting rows never
    multiply events in the join.
    """
    return (
        regions.where(F.col("country").isNotNull() & F.col("continent").isNotNull())
        .groupBy("country")
        .agg(F.min("continent").alias("continent"))
    )


def lookup_continent(df: DataFrame, regions: DataFrame, default: str = UNKNOWN_CONTINENT,
                     out: str = "continent", broadcast: bool | None = None) -> DataFrame:
    """Add the continent of each event's country from a lookup table.

    A left join on the exact code, ``default`` when unmatched.  The lookup is
    reduced to one row per code first.  With ``broadcast=None`` it is
    broadcast only when the optimizer's size estimate of the reduced lookup
    is within ``LOOKUP_BROADCAST_MAX_BYTES``; otherwise the planner chooses,
    normally a shuffle join.
    """
    table = continent_table(regions).withColumnRenamed("continent", "_continent")
    if broadcast is None:
        broadcast = sized_lookup(table)
    side = F.broadcast(table) if broadcast else table
    joined = df.join(side, on="country", how="left")
    return joined.withColumn(out, F.coalesce(F.col("_continent"), F.lit(default))).drop("_continent")


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes; no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def sized_lookup(table: DataFrame, max_bytes: int = LOOKUP_BROADCAST_MAX_BYTES) -> bool:
    """True when a lookup table's estimated size is at most ``max_bytes``."""
    return estimated_bytes(table) <= max_bytes


def watched_cities(watch: DataFrame) -> DataFrame:
    """One row per watched ``(watch_id, country, alias)`` with the watch's steps.

    Repeated rows count once.  A watch holds one cell size; should its rows
    disagree, the smallest step of each axis is used, so a city is never
    counted twice.
    """
    keys = watch.select("watch_id", "country", "alias").where(
        F.col("watch_id").isNotNull() & F.col("country").isNotNull() & F.col("alias").isNotNull()
    ).distinct()
    steps = watch.groupBy("watch_id").agg(F.min("lat_step").alias("lat_step"), F.min("lon_step").alias("lon_step"))
    return keys.join(steps, "watch_id")


def match_watched_cities(df: DataFrame, watch: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Events of every watched city, with ``watch_id`` and that city's cell.

    An event matches a watch when some row of it has the event's exact country
    and city (no trimming or case folding).  The watch list is broadcast when
    its estimated size is within ``LOOKUP_BROADCAST_MAX_BYTES``.
    """
    wl = watched_cities(watch).withColumnRenamed("country", "_w_country").withColumnRenamed("alias", "_w_alias")
    if broadcast is None:
        broadcast = sized_lookup(wl)
    side = F.broadcast(wl) if broadcast else wl
    cond = (F.col("country") == F.col("_w_country")) & (F.col("city") == F.col("_w_alias"))
    matched = df.join(side, cond, "inner")
    # A watch without a usable step has no cells; its events are left out.
    with_cell = matched.withColumn("cell", grid.cell_of("lat", "lon", F.col("lat_step"), F.col("lon_step")))
    return with_cell.where(F.col("cell").isNotNull()).drop("_w_country", "_w_alias")
