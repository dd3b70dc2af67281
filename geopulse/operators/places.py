"""Where named places lie, and which place an unnamed position belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import grid
from geopulse.operators import counts, ordered
from geopulse.tables import stage_table

# A position belongs to a known place at most this far away.
PLACE_RADIUS_KM = 25.0


def median_positions(events: DataFrame) -> DataFrame:
    """``country, city, events, lat, lon``: every place's median latitude and median longitude.

    The medians are exact (even number: mean of the middle two).  Equal values are counted
    first and the distinct ones sorted across the cluster, so neither a large city nor a
    position that many events share needs a task of its own.
    """
    place = ["country", "city"]
    values = F.explode(F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("degrees")) for axis in ("lat", "lon")]))
    axes = events.select(*place, values.alias("_v")).groupBy(*place, "_v").agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered.running_total(
        axes.select(F.struct(*place, "_v.axis").alias("of"), "_v.degrees", "n"), "of", ["degrees"], "n", out="upto"
    ).select("of.*", "degrees", "n", "upto")
    sizes = counts.count_by(events, place, "events")

    def holds(middle: str) -> Column:
        return F.expr(f"int({middle} > upto - n AND {middle} <= upto)")

    # How many of the two middle events have this value; they are one event if the number is odd.
    middle = holds("(events + 1) div 2") + holds("events div 2 + 1")
    return ranked.join(sizes, place).withColumn("middle", middle).where("middle > 0").groupBy(*place, "events").agg(*[
        (F.sum(F.when(F.col("axis") == axis, F.col("degrees") * F.col("middle"))) / 2).alias(axis) for axis in ("lat", "lon")
    ])


def cubes_around(edge_km: float, steps: int) -> Column:
    """The cube of space around ``lat, lon`` and those up to ``steps`` cubes away, as an array.

    Positions lie on a sphere, so cubes keep their size up to the poles and across the date line.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    x, y, z = [F.floor(axis * grid.EARTH_RADIUS_KM / edge_km) for axis in axes]
    near = range(-steps, steps + 1)
    return F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i in near for j in near for k in near])


def is_missing(name: Column | str) -> Column:
    """Whether a country or city says nothing: absent, empty or the text ``null`` in any case."""
    text = F.col(name) if isinstance(name, str) else name
    return text.isNull() | F.lower(text).isin("", "null")


def complete_places(located: DataFrame, radius_km: float = PLACE_RADIUS_KM) -> DataFrame:
    """Events that lack a country, a city or both, with the missing part filled in.

    ``located`` holds complete and incomplete events with possible positions.  The complete
    ones make the known places.  An incomplete event gets the place with the most events
    among those within ``radius_km`` that agree with the part it has; ties go by country,
    then city.  Events without such a place are left out.  Every distinct position is
    matched once, however many events share it.
    """
    events = stage_table(located, "located-events")
    lacking = is_missing("country") | is_missing("city")
    known = median_positions(events.where(~lacking))
    spot = [*[F.when(~is_missing(part), F.col(part)).alias(f"own_{part}") for part in ("country", "city")], "lat", "lon"]
    incomplete = events.where(lacking).select("*", F.struct(*spot).alias("spot"))
    spots = incomplete.select("spot").distinct().select("spot", "spot.*")
    around = known.select(
        F.struct((-F.col("events")).alias("order"), "country", "city").alias("place"), F.explode(cubes_around(radius_km, 1)).alias("cube"),
        F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"),
    )
    fits = [F.col(f"own_{part}").isNull() | (F.col(f"own_{part}") == F.col(f"place.{part}")) for part in ("country", "city")]
    close = grid.great_circle_km("lat", "lon", "place_lat", "place_lon") <= radius_km
    best = spots.withColumn("cube", cubes_around(radius_km, 0)[0]).join(around, "cube").where(close & fits[0] & fits[1]).groupBy("spot").agg(
        F.min("place").alias("place")
    )
    # Staged, so that Spark knows its size when it picks the join.
    matched = stage_table(best, "matched-positions")
    return incomplete.join(matched, "spot").withColumns({"country": F.col("place.country"), "city": F.col("place.city")}).select(located.columns)
