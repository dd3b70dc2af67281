"""Batch jobs over the event log.

Every function takes a session and the folder holding the named tables
(``event_records``, ``country_regions``, ``watch_cities`` ...) and returns a
DataFrame; nothing is collected.  Jobs that need an order sort and checkpoint
their rows when called, the others are lazy.  They share one pipeline:

    topic records -> decode + validate + normalise (one JSON parse per record)
                  -> place filters / cells / continent -> counts -> rankings

so each is a short composition of the operators in ``geopulse.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions import codecs, grid
from geopulse.functions.regions import UNKNOWN_CONTINENT, is_european
from geopulse.functions.timefmt import MILLIS_PER_DAY, day_label, millis_between, utc_day, utc_day_number
from geopulse.operators import counts, density, geo, ordered, places, ranking, validate
from geopulse.operators.bursts import event_bursts
from geopulse.sources.topics import read_topic
from geopulse.tables import read_table, shared_root, spread_input, table_path

EVENTS = "event_records"
REGIONS = "country_regions"
WATCH = "watch_cities"

CLEAN_COLUMNS = ["partition", "offset", "country", "city", "lat", "lon", "event_time"]
RANKING_COLUMNS = ["day", "rank", "city", "event_count"]

# One-hour event-time watermark of the streaming ranking.
WATERMARK_DELAY_MS = 3_600_000


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the parsers need (repeated JSON keys keep the last value)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def event_records(spark: SparkSession, folder: str) -> DataFrame:
    """The event log as topic records (key and value bytes)."""
    prepare(spark)
    return spread_input(read_topic(spark, table_path(folder, EVENTS)), ["partition", "offset"])


def clean_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with their log position and record time."""
    return validate.clean_events(event_records(spark, folder).drop("key", "topic", "timestampType"))


# --------------------------------------------------------------------------
# Reusable DataFrame -> DataFrame steps


def munich_cells(clean: DataFrame) -> DataFrame:
    """Munich events (country DE, three spellings) with their grid cell."""
    return clean.transform(geo.filter_city).transform(geo.assign_grid_cells)


def european(clean: DataFrame) -> DataFrame:
    """Events whose country is in the fixed European list."""
    return clean.transform(geo.filter_european)


def daily_top_cities(events: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """Per UTC day, the ``k`` cities with most events: day, rank, city, event_count."""
    daily = counts.daily_counts(events, ["city"])
    return ranking.top_k(daily, ["day"], k).select(*RANKING_COLUMNS)


def hotspot_counts(events: DataFrame) -> DataFrame:
    """Munich cell counts of clean events: cell, event_count."""
    return counts.cell_counts(munich_cells(events))


# --------------------------------------------------------------------------
# Jobs


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clean events, one per valid record, replays kept."""
    return clean_event_table(spark, folder).select(*CLEAN_COLUMNS)


def city_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Munich events per ~1 km grid cell over all history."""
    return hotspot_counts(clean_event_table(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten European cities with most events on each UTC day."""
    return daily_top_cities(european(clean_event_table(spark, folder)))


def daily_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """European events per UTC day and city (every city)."""
    return counts.daily_counts(european(clean_event_table(spark, folder)), ["city"])


def daily_city_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every European city ranked per UTC day."""
    daily = daily_city_counts(spark, folder)
    return ranking.rank_within(daily, ["day"]).select("day", "city", "rank", "event_count")


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All clean events per UTC day."""
    return counts.daily_counts(clean_event_table(spark, folder), [])


def city_spelling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events per (country, city) exactly as normalised."""
    return counts.count_by(clean_event_table(spark, folder), ["country", "city"])


def unknown_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events per country code outside the European list."""
    clean = clean_event_table(spark, folder).where(~is_european("country"))
    return counts.count_by(clean, ["country"])


def invalid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events whose coordinates cannot be a place, or are both zero."""
    bad = geo.implausible_position()
    return clean_event_table(spark, folder).where(bad).select("partition", "offset", "lat", "lon")


def far_from_their_city(clean: DataFrame, distance_km: float = 100.0, min_events: int = 3) -> DataFrame:
    """Events more than ``distance_km`` from the median position of their country and city.

    Cities of fewer than ``min_events`` are left out.
    """
    shared_root(clean.sparkSession)
    events = clean.checkpoint()
    centres = places.median_positions(events).where(F.col("events") >= min_events).select(
        "country", "city", F.col("lat").alias("_lat"), F.col("lon").alias("_lon")
    )
    return events.join(centres, ["country", "city"]).withColumn(
        "distance_km", grid.great_circle_km("lat", "lon", "_lat", "_lon")
    ).where(F.col("distance_km") > distance_km).drop("_lat", "_lon")


def mislocated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with possible coordinates that lie far from their city's other events."""
    clean = clean_events(spark, folder).drop("event_time")
    usable = clean.where(~geo.implausible_position() & ~F.col("city").isin("", "null"))
    return far_from_their_city(usable).select("partition", "offset", "country", "city", "lat", "lon", "distance_km")


def fill_missing_places(spark: SparkSession, folder: str) -> DataFrame:
    """Events that lack a country or city, completed from the known places around them."""
    records = event_records(spark, folder).select("partition", "offset", "value")
    located = validate.located_events(records).where(~geo.implausible_position())
    return places.complete_places(located).select(*CLEAN_COLUMNS)


def significant_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Munich cells and days with how far their neighbourhood's events exceed what chance explains."""
    munich = geo.filter_city(clean_event_table(spark, folder))
    return density.crowded_cells(munich).select("day", "cell", "event_count", "neighbourhood_count", "z_score")


def adaptive_hotspot_map(spark: SparkSession, folder: str) -> DataFrame:
    """Areas worldwide that halve their sides until each has few events."""
    return density.adaptive_areas(clean_event_table(spark, folder).where(~geo.implausible_position()))


def events_with_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with the continent of their country from the lookup table."""
    clean = clean_event_table(spark, folder)
    regions = read_table(spark, folder, REGIONS)
    return geo.lookup_continent(clean, regions).select(
        "partition", "offset", "country", "city", "event_time", "continent"
    )


def continent_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events per continent (``n/a`` included) and UTC day."""
    clean = clean_event_table(spark, folder)
    regions = read_table(spark, folder, REGIONS)
    with_cont = geo.lookup_continent(clean, regions)
    return counts.daily_counts(with_cont, ["continent"]).select("continent", "day", "event_count")


def top_cities_all_continents(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten cities per continent and UTC day (unknown continents left out)."""
    clean = clean_event_table(spark, folder)
    regions = read_table(spark, folder, REGIONS)
    with_cont = geo.lookup_continent(clean, regions).where(F.col("continent") != UNKNOWN_CONTINENT)
    daily = counts.daily_counts(with_cont, ["continent", "city"])
    return ranking.top_k(daily, ["continent", "day"]).select("continent", "day", "rank", "city", "event_count")


def top_places_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily European top ten of (country, city) places."""
    daily = counts.daily_counts(european(clean_event_table(spark, folder)), ["country", "city"])
    return ranking.top_k(daily, ["day"], tie_break=("city", "country")).select(
        "day", "rank", "country", "city", "event_count"
    )


def weekly_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten European cities per seven-day window aligned to the epoch (Thursdays)."""
    events = european(clean_event_table(spark, folder))
    week_number = F.floor(utc_day_number("event_time") / 7).cast("int")
    weekly = counts.count_by(events.withColumn("_week", week_number), ["_week", "city"])
    top = ranking.top_k(weekly, ["_week"])
    return top.select(day_label(F.col("_week") * 7).alias("week_start"), "rank", "city", "event_count")


def rising_cities(spark: SparkSession, folder: str, k: int = ranking.TOP_K) -> DataFrame:
    """Per UTC day, the ``k`` European cities that gained most events over the week before.

    Each daily count is added to the 14 days whose two weeks hold it, so only counts
    are multiplied, never events.
    """
    events = european(clean_event_table(spark, folder))
    daily = counts.count_by(counts.with_day(events), ["day_number", "city"])
    spread = daily.select("day_number", "city", "event_count", F.explode(F.sequence(F.lit(0), F.lit(13))).alias("_ago"))
    weeks = spread.groupBy((F.col("day_number") + F.col("_ago")).alias("_day"), "city").agg(
        F.sum(F.when(F.col("_ago") < 7, F.col("event_count")).otherwise(0)).alias("events_7_days"),
        F.sum(F.when(F.col("_ago") >= 7, F.col("event_count")).otherwise(0)).alias("previous_7_days"),
    )
    growing = weeks.withColumn("_growth", F.col("events_7_days") - F.col("previous_7_days")).where("_growth > 0")
    days = daily.select(F.col("day_number").alias("_day")).distinct()
    top = ranking.top_k(growing.join(days, "_day", "left_semi"), ["_day"], k, score="_growth")
    return top.select(day_label("_day").alias("day"), "rank", "city", "events_7_days", "previous_7_days")


def city_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """European cities' runs of events that follow each other closely."""
    return event_bursts(european(clean_event_table(spark, folder)), "city")


def daily_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Munich events per grid cell and UTC day."""
    return counts.daily_counts(munich_cells(clean_event_table(spark, folder)), ["cell"])


def top_hotspot_cells(spark: SparkSession, folder: str, k: int = ranking.TOP_K) -> DataFrame:
    """Munich's ``k`` busiest cells over all history.

    A global top-k: Spark keeps a ``k``-row heap per task and merges them, so
    the per-cell counts are never sorted as a whole.
    """
    cells = city_hotspots(spark, folder)
    order = [F.col("event_count").desc(), grid.cell_lat_bucket("cell").asc(), grid.cell_lon_bucket("cell").asc()]
    top = cells.orderBy(*order).limit(k)
    return ranking.rank_within(top, [], tie_break=[grid.cell_lat_bucket("cell"), grid.cell_lon_bucket("cell")]).select(
        "rank", "cell", "event_count"
    )


def global_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All clean events per grid cell worldwide, with Munich's cell size."""
    cells = clean_event_table(spark, folder).transform(geo.assign_grid_cells)
    return counts.cell_counts(cells)


def running_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each Munich event with its cell's running count in event-time order."""
    events = munich_cells(clean_event_table(spark, folder)).select("partition", "offset", "cell", "event_time")
    ranked = ordered.running_count(events, "cell", ["event_time", "partition", "offset"])
    return ranked.select("partition", "offset", "cell", "running_count")


def watched_city_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cell counts of every watched city, each with its own aliases and cell size."""
    clean = clean_event_table(spark, folder)
    watch = read_table(spark, folder, WATCH)
    matched = geo.match_watched_cities(clean, watch)
    return counts.count_by(matched, ["watch_id", "cell"])


# --------------------------------------------------------------------------
# Validation reports


def invalid_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records per validation outcome (first failing rule, or ``valid``)."""
    assessed = validate.assess_events(event_records(spark, folder).select("value"))
    return assessed.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected record with its reason and its value as text."""
    records = event_records(spark, folder).select("partition", "offset", "value")
    rejected = validate.invalid_events(records)
    return rejected.select("partition", "offset", "reason", F.col("value").cast("string").alias("value"))


def field_presence_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How the needed fields appear in parsed documents: absent, null or JSON kind."""
    kinds = validate.field_profile(event_records(spark, folder).select("value"))
    return kinds.groupBy("field", "kind").agg(F.count(F.lit(1)).alias("records"))


# --------------------------------------------------------------------------
# Arrival and volume


DELAY_BUCKETS = (
    ("0-1m", 0, 60_000),
    ("1-10m", 60_000, 600_000),
    ("10-60m", 600_000, 3_600_000),
    ("1-24h", 3_600_000, 86_400_000),
    ("1-7d", 86_400_000, 604_800_000),
)


def _delay_bucket(delay):
    expr = F.when(delay < 0, F.lit("negative"))
    for name, lo, hi in DELAY_BUCKETS:
        expr = expr.when((delay >= lo) & (delay < hi), F.lit(name))
    return expr.otherwise(F.lit("7d+"))


def with_delay(clean: DataFrame) -> DataFrame:
    """Add ``delay_ms``: record time minus event time."""
    return clean.withColumn("delay_ms", millis_between("timestamp", "event_time"))


def arrival_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events per arrival-delay bucket."""
    delayed = with_delay(clean_event_table(spark, folder))
    return delayed.groupBy(_delay_bucket(F.col("delay_ms")).alias("bucket")).agg(F.count(F.lit(1)).alias("records"))


def approx_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per record day, approximate 50/99/99.9th percentiles of arrival delay.

    ``percentile_approx`` keeps a mergeable quantile summary per day whose rank
    error is at most 1/accuracy of the day's count.
    """
    delayed = with_delay(clean_event_table(spark, folder)).withColumn("_d", utc_day_number("timestamp"))
    q = F.percentile_approx(F.col("delay_ms").cast("double"), [0.5, 0.99, 0.999], accuracy)
    per_day = delayed.groupBy("_d").agg(q.alias("_q"))
    return per_day.select(
        day_label("_d").alias("day"),
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"), F.col("_q")[2].alias("p999_ms"),
    )


def partition_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and offset range per topic partition and UTC hour of record time."""
    records = event_records(spark, folder).select("partition", "offset", "timestamp", "value")
    hour = F.timestamp_millis(F.floor(F.unix_millis("timestamp") / 3_600_000) * 3_600_000)
    return records.groupBy("partition", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def verify_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose key is null or not the content hash of their value."""
    records = event_records(spark, folder).select("partition", "offset", "key", "value")
    expected = codecs.utf8(codecs.record_key(F.col("value")))
    problem = F.when(F.col("key").isNull(), F.lit("null_key")).when(
        F.col("value").isNull() | (F.col("key") != expected), F.lit("mismatch")
    )
    return records.select("partition", "offset", problem.alias("problem")).where(F.col("problem").isNotNull())


# --------------------------------------------------------------------------
# Replays


def value_digest(value: str = "value"):
    """SHA-256 of the value bytes: the replay identity, 32 bytes instead of the document."""
    return F.sha2(F.col(value), 256)


def first_deliveries(records: DataFrame, payload: list[str]) -> DataFrame:
    """Keep the first delivery (timestamp, partition, offset) of each distinct value.

    Groups on the value's SHA-256.  ``min`` of a struct led by the log
    position is partially aggregated per task, so a value replayed millions of
    times crosses the shuffle once per task.  ``payload`` columns ride along
    in the struct.  Rows with a null value are all kept.
    """
    cols = ["timestamp", "partition", "offset", *payload]
    keyed = records.where(F.col("value").isNotNull()).withColumn("_digest", value_digest())
    firsts = keyed.groupBy("_digest").agg(F.min(F.struct(*cols)).alias("_first")).select("_first.*")
    nulls = records.where(F.col("value").isNull()).select(*cols)
    return firsts.unionByName(nulls)


def dedupe_replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Log positions of the records kept after dropping replays."""
    records = event_records(spark, folder).select("timestamp", "partition", "offset", "value")
    return first_deliveries(records, []).select("partition", "offset")


def deduped_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of first deliveries only.

    Validity depends on the value alone, so all copies of a value are valid or
    none is: cleaning first and then keeping each value's first delivery
    equals deduplicating the records first.
    """
    records = event_records(spark, folder).select("timestamp", "partition", "offset", "value")
    clean = validate.clean_events(records, keep_value=True)
    return first_deliveries(clean, ["country", "city", "lat", "lon", "event_time"])


def top_cities_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Daily European top ten over first deliveries only."""
    return daily_top_cities(european(deduped_clean_events(spark, folder)))


def city_hotspots_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Munich cell counts over first deliveries only."""
    return hotspot_counts(deduped_clean_events(spark, folder))


# --------------------------------------------------------------------------
# Lateness against a one-hour watermark


def judge_lateness(clean: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, prior_ms: int | None = None) -> DataFrame:
    """Add ``late`` and ``behind_ms`` judged in log order.

    W is the greatest event time among clean events strictly earlier in log
    order (timestamp, partition, offset).  An event is late when its UTC day
    ends at or before W minus the delay; the window closed before it arrived.
    Every column of ``clean`` is sorted with it, so pass only the ones needed.  ``prior_ms`` is the greatest event time of events logged before ``clean`` (earlier
    micro-batches of a stream).
    """
    staged = clean.withColumn("_et_ms", F.unix_millis("event_time"))
    with_w = ordered.greatest_before(staged, "_et_ms", ["timestamp", "partition", "offset"], out="_w")
    if prior_ms is not None:
        with_w = with_w.withColumn("_w", F.greatest(F.col("_w"), F.lit(prior_ms)))
    day_end = (F.floor(F.col("_et_ms") / MILLIS_PER_DAY) + 1) * MILLIS_PER_DAY
    late = F.coalesce(day_end <= F.col("_w") - delay_ms, F.lit(False))
    return with_w.withColumn("late", late).withColumn("behind_ms", F.col("_w") - F.col("_et_ms")).drop("_w", "_et_ms")


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events a one-hour watermark would drop from their daily window."""
    clean = clean_event_table(spark, folder).select("partition", "offset", "timestamp", "event_time")
    judged = judge_lateness(clean)
    return judged.where("late").select("partition", "offset", utc_day("event_time").alias("day"), "behind_ms")


def late_loss_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, European events and how many of them a one-hour watermark drops."""
    clean = clean_event_table(spark, folder).select("partition", "offset", "timestamp", "event_time", "country")
    judged = judge_lateness(clean)
    eu = european(judged).withColumn("_d", utc_day_number("event_time"))
    per_day = eu.groupBy("_d").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.col("late").cast("long")).alias("late")
    )
    return per_day.select(
        day_label("_d").alias("day"), "events", "late", (F.col("late") / F.col("events")).alias("late_share")
    )


# --------------------------------------------------------------------------
# Jobs over any DataFrame of raw documents (a ``value`` column of JSON text or bytes)


def top_cities_of_documents(documents: DataFrame) -> DataFrame:
    """Daily European top ten of raw event documents."""
    prepare(documents.sparkSession)
    return daily_top_cities(european(validate.clean_events(documents)))


def city_hotspots_of_documents(documents: DataFrame) -> DataFrame:
    """Munich cell counts of raw event documents."""
    prepare(documents.sparkSession)
    return hotspot_counts(validate.clean_events(documents))
