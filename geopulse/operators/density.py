"""Where events crowd together: significance on a fixed grid, and a grid that adapts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import grid
from geopulse.functions.timefmt import day_label, utc_day_number
from geopulse.operators import counts
from geopulse.tables import stage_table

NEAR = (-1, 0, 1)
# Events from which an area is divided, and how often sides can halve.
AREA_EVENTS, LEVELS = 100, 20
# Levels counted in one pass; only areas still crowded after it are looked at more closely.
PASS_LEVELS = 10


def shifted(*columns: str) -> Column:
    """All combinations of ``columns`` each less by one, the same, or more by one."""
    steps = [[]]
    for _ in columns:
        steps = [[*so_far, step] for so_far in steps for step in NEAR]
    return F.explode(F.array(*[F.struct(*[(F.col(c) + s).alias(c) for c, s in zip(columns, step)]) for step in steps]))


def neighbour_sums(rows: DataFrame, columns: list[str], amount: str, out: str) -> DataFrame:
    """Each combination of ``columns`` with the sum of ``amount`` over it and its neighbours."""
    return rows.select(shifted(*columns).alias("_at"), amount).groupBy("_at").agg(F.sum(amount).alias(out)).select("_at.*", out)


def crowded_cells(events: DataFrame, lat_step: float = grid.MUNICH_LAT_STEP, lon_step: float = grid.MUNICH_LON_STEP) -> DataFrame:
    """``day, cell, event_count, neighbourhood_count, z_score`` of every cell and day with events.

    The score (Getis and Ord's G*) says by how many standard deviations the events in a
    cell's neighbourhood, one cell and one day in every direction, exceed those of as many
    cells and days picked at random, among all cells and all days that have events.  It is null
    where all counts are equal or the neighbourhood is everything.  Events are counted once
    and only counts are spread to neighbours.
    """
    places = [grid.bucket("lat", lat_step).cast("long").alias("a"), grid.bucket("lon", lon_step).cast("long").alias("b")]
    cells = stage_table(
        counts.count_by(events.select(*places, utc_day_number("event_time").cast("long").alias("d")), ["a", "b", "d"], "x"), "daily-cells"
    )
    one = F.lit(1).alias("one")
    places, days = cells.select("a", "b", one).distinct(), cells.select("d", one).distinct()
    total, squares = cells.agg(F.coalesce(F.sum("x"), F.lit(0)), F.coalesce(F.sum(F.col("x") * F.col("x")), F.lit(0))).first()
    n = places.count() * days.count()
    # n times the standard deviation; whole numbers show exactly whether it is 0.
    spread = math.sqrt(n * squares - total * total)
    near = cells.join(neighbour_sums(cells, ["a", "b", "d"], "x", "s"), ["a", "b", "d"]).join(
        neighbour_sums(places, ["a", "b"], "one", "near_cells"), ["a", "b"]
    ).join(neighbour_sums(days, ["d"], "one", "near_days"), "d").withColumn("w", F.col("near_cells") * F.col("near_days"))
    divisor = F.lit(spread / max(n, 1)) * F.sqrt((F.lit(n) * F.col("w") - F.col("w") * F.col("w")) / F.lit(max(n - 1, 1)))
    score = F.when(divisor > 0, (F.col("s") - F.col("w") * F.lit(total / max(n, 1))) / divisor)
    return near.select(day_label(F.col("d").cast("int")).alias("day"), grid.cell_key("a", "b").alias("cell"), F.col("x").alias("event_count"),
                       F.col("s").alias("neighbourhood_count"), score.alias("z_score"))


def strip_of(degrees: str, lowest: float) -> Column:
    """In which of the ``2^LEVELS`` equal strips from ``lowest`` to ``-lowest`` a position lies.

    Dividing lines are exact doubles, so a position is compared with them instead of trusting a rounded quotient.
    """
    size = -2 * lowest / 2**LEVELS
    x, guess = F.col(degrees), F.floor((F.col(degrees) - lowest) / size)
    strip = guess - (x < guess * size + lowest).cast("int") + (x >= (guess + 1) * size + lowest).cast("int")
    return F.least(strip, F.lit(2**LEVELS - 1)).cast("long")


def adaptive_areas(events: DataFrame, most_events: int = AREA_EVENTS) -> DataFrame:
    """``level, lat_index, lon_index, event_count`` of areas with at most ``most_events`` events.

    One area spans the world at level 0; an area with more events is cut in four, down to
    level ``LEVELS``.  Indexes count equal strips from the south and from the west; what lies on
    a dividing line belongs to the north or east.  Positions must be possible.

    Events are counted once, on the finest level.  A pass sums these counts over all areas of
    several levels at a time, and the next pass looks only into areas that are still crowded.
    """
    place = ["lat_index", "lon_index"]
    finest = stage_table(counts.count_by(
        events.select(strip_of("lat", -90.0).alias("lat_index"), strip_of("lon", -180.0).alias("lon_index")), place
    ), "finest-areas")

    def above(levels: str) -> list[Column]:
        return [F.expr(f"shiftright({name}, {levels})").alias(name) for name in place]

    inside, found = finest, None
    for top in range(0, LEVELS, PASS_LEVELS):
        bottom, first = top + PASS_LEVELS, top + (top > 0)
        lowest = inside.groupBy(*above(f"{LEVELS - bottom}")).agg(F.sum("event_count").alias("event_count"))
        each = lowest.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(bottom))))
        areas = stage_table(each.groupBy("level", *above(f"{bottom} - level")).agg(F.sum("event_count").alias("event_count")), "areas")
        crowded = areas.where(F.col("event_count") > most_events)
        # An area is there if the one around it was divided, as all around this pass's first level were.
        divided = crowded.select((F.col("level") + 1).alias("level"), F.col("lat_index").alias("_lat"), F.col("lon_index").alias("_lon"))
        undivided = areas.where((F.col("event_count") <= most_events) | (F.col("level") == LEVELS))
        inner = undivided.where(F.col("level") > first).alias("u").join(
            divided.alias("d"), F.expr("u.level = d.level AND shiftright(lat_index, 1) = _lat AND shiftright(lon_index, 1) = _lon"), "left_semi"
        )
        both = undivided.where(F.col("level") == first).unionByName(inner)
        found = both if found is None else found.unionByName(both)
        still = crowded.where(F.col("level") == bottom).select(F.col("lat_index").alias("_lat"), F.col("lon_index").alias("_lon"))
        inside = finest.join(still, F.expr(f"shiftright(lat_index, {LEVELS - bottom}) = _lat AND shiftright(lon_index, {LEVELS - bottom}) = _lon"), "left_semi")
    return found.select("level", *place, "event_count")
