"""Each pipeline step run on its own over the event log.

The hotspot and ranking jobs are compositions of small steps (decode,
require fields, normalise, filter places, assign cells, count, rank, watermark,
windows).  These jobs run one step over the whole log, with the steps before it,
so each step's output can be inspected, tested and timed by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.regions import EUROPE, is_european
from geopulse.functions.timefmt import window_start_label
from geopulse.operators import counts, geo, ranking, validate
from geopulse.plans import events as E
from geopulse.plans import files as FL
from geopulse.plans import streams as S
from geopulse.sources.topics import TOPIC_SCHEMA
from geopulse.streaming import pipelines as P
from geopulse.tables import read_existing

# Deliveries in which the log arrives where a step shows what a stream drops as late.
STREAM_PARTS = 12


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return validate.decode_events(E.event_records(spark, folder).select("partition", "offset", "value"))


def _kinds(df: DataFrame) -> DataFrame:
    """Readable form of decoded documents: the JSON kind of each field."""
    from geopulse.functions import jsonfields as J

    names = {"_f_time": "time", "_f_venue": "venue", "_f_country": "country", "_f_city": "city",
             "_f_lat": "lat", "_f_lon": "lon"}
    return df.select(
        "partition", "offset",
        *[J.field_kind(F.col(c)).alias(f"{n}_kind") for c, n in names.items()],
    )


def scan_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines as ``file, line_no, value``, without parsing them.

    Reads the staged lines table; ``geopulse.sources.lines.read_lines`` reads
    raw files the same way.
    """
    return FL.event_lines(spark, folder).select("file", "line_no", "value")


def read_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The event log read as a stream from its earliest record, run to its end."""
    run = S.new_run(spark, "read_event_stream")
    stream = S.record_stream(spark, folder)
    query = stream.writeStream.format("parquet").option("path", run.table("records")).option(
        "checkpointLocation", run.checkpoint("records")
    ).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(TOPIC_SCHEMA).parquet(run.table("records")).select("partition", "offset", "key", "value")


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose value is one JSON object, with the kind of each needed field."""
    return _kinds(_decoded(spark, folder))


def require_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded documents that have a venue key."""
    return _kinds(validate.require_venue(_decoded(spark, folder)))


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded documents with time and all four venue fields present."""
    return _kinds(validate.require_fields(validate.require_venue(_decoded(spark, folder))))


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of the documents that pass both presence checks."""
    decoded = validate.require_fields(validate.require_venue(_decoded(spark, folder)))
    return validate.normalize_events(decoded).select(*E.CLEAN_COLUMNS)


def filter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of country DE."""
    return geo.filter_country(E.clean_events(spark, folder))


def filter_city_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of DE named by one of Munich's three spellings."""
    return geo.filter_city_aliases(geo.filter_country(E.clean_events(spark, folder)))


def assign_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Munich events with their grid cell."""
    return E.munich_cells(E.clean_events(spark, folder)).select("partition", "offset", "lat", "lon", "cell")


def lookup_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events with the continent of the fixed European code list (``n/a`` otherwise)."""
    return geo.lookup_continent_codes(E.clean_events(spark, folder)).select(
        "partition", "offset", "country", "continent"
    )


def filter_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events whose continent, by the fixed list, is Europe."""
    with_continent = geo.lookup_continent_codes(E.clean_events(spark, folder))
    return geo.filter_continent(with_continent, EUROPE).select("partition", "offset", "country", "city", "continent")


def cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Munich events per grid cell (the table form of the running sum's last value)."""
    return counts.cell_counts(E.munich_cells(E.clean_event_table(spark, folder)))


def rank_cities(spark: SparkSession, folder: str) -> DataFrame:
    """European cities of each UTC day numbered by count (continent kept as a column)."""
    eu = geo.lookup_continent_codes(E.european(E.clean_event_table(spark, folder)))
    daily = counts.daily_counts(eu, ["continent", "city"])
    return ranking.rank_within(daily, ["continent", "day"]).select("continent", "day", "rank", "city", "event_count")


def daily_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten ranked cities of each UTC day."""
    return E.daily_top_cities(E.european(E.clean_event_table(spark, folder)))


# --------------------------------------------------------------------------
# Streaming steps, each run to the end of the log in one catch-up run


def stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The event-time watermark each micro-batch ended with.

    The log arrives in parts by record time, so several micro-batches show the
    watermark advancing.
    """
    run = S.new_run(spark, "stream_watermark")
    rows = []
    for log in _growing_log(spark, folder, run.table("log"), parts=4):
        clean = P.with_event_time_watermark(P.clean_stream(log))
        counted = clean.groupBy(F.window("event_time", P.DAY)).count()
        query = counted.writeStream.outputMode("append").format("noop").option(
            "checkpointLocation", run.checkpoint("wm")
        ).trigger(availableNow=True).start()
        query.awaitTermination()
        rows += [
            (p["batchId"], p.get("eventTime", {}).get("watermark"), p.get("eventTime", {}).get("max"),
             p.get("numInputRows", 0))
            for p in query.recentProgress
        ]
    # Progress reports the watermark a batch began with; its latest event moves it.
    reached = F.to_timestamp("latest") - F.expr(f"INTERVAL {P.WATERMARK_DELAY}")
    return spark.createDataFrame(rows, "batch_id long, began string, latest string, input_rows long").select(
        "batch_id", F.greatest(F.to_timestamp("began"), reached).alias("watermark"), "input_rows"
    )


def stream_daily_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Closed one-day windows per continent and city, as the stream emits them."""
    run = S.new_run(spark, "stream_daily_windows")
    sink = run.sink("windows")
    wm = P.with_event_time_watermark(S.clean_record_stream(spark, folder))
    staged = wm.withColumn("continent", F.when(is_european("country"), F.lit(EUROPE)).otherwise(F.lit("n/a")))
    closed = P.closed_day_counts(staged, keys=("continent", "city"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.select(window_start_label("window").alias("day"), "continent", "city", "event_count"),
                         batch_id)

    closed.writeStream.outputMode("append").option("checkpointLocation", run.checkpoint("windows")).foreachBatch(
        publish
    ).trigger(availableNow=True).start().awaitTermination()
    return sink.read(spark).select("day", "continent", "city", "event_count")


def stream_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running Munich cell counts published per change; the last value per cell."""
    return S.city_hotspots_stream(spark, folder)


def stream_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Each closed day's top ten as the stream publishes it."""
    return S.top_cities_stream(spark, folder)


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """European events the streaming ranking dropped as too late, per day and city.

    The log arrives in parts by record time; the stream's closed-day counts
    are compared with the complete table counts of the same days.
    """
    run = S.new_run(spark, "stream_late_events")
    sink = run.sink("counts")
    for log in _growing_log(spark, folder, run.table("log"), parts=STREAM_PARTS):
        wm = P.with_event_time_watermark(P.clean_stream(log))
        P.start_daily_city_counts(wm, sink, run.checkpoint("counts"), available_now=True).awaitTermination()
    streamed = sink.read(spark).select("day", "city", F.col("event_count").alias("streamed"))
    # Compare only the days the stream closed; a city whose every event was
    # dropped has no streamed row and counts as zero.
    closed_days = streamed.select("day").distinct()
    table = E.daily_city_counts(spark, folder).join(closed_days, "day", "left_semi")
    joined = table.join(streamed, ["day", "city"], "left").withColumn("streamed", F.coalesce("streamed", F.lit(0)))
    return joined.select("day", "city", "event_count", "streamed",
                         (F.col("event_count") - F.col("streamed")).alias("dropped")).where("dropped > 0")


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Both outputs from one cleaned stream."""
    return S.hotspots_and_rankings_stream(spark, folder)


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Rankings published across a stop: the first half of the log (by record
    time), a stop, then the rest.

    The second run resumes from the first run's checkpoint; ``run`` tells
    which run published each row.  No closed day is published twice.
    """
    run = S.new_run(spark, "stream_resume")
    sink = run.sink("rankings")
    first_run_last_batch = -1
    for number, log in enumerate(_growing_log(spark, folder, run.table("log"), parts=2), 1):
        wm = P.with_event_time_watermark(P.clean_stream(log))
        P.start_rankings(wm, sink, run.checkpoint("rankings"), available_now=True).awaitTermination()
        published = read_existing(spark, sink.path) if number == 1 else None
        if published is not None:
            first_run_last_batch = published.agg(F.max("batch_id")).first()[0]
    return sink.read(spark).select(
        F.when(F.col("batch_id") <= F.lit(first_run_last_batch), F.lit(1)).otherwise(F.lit(2)).alias("run"),
        F.col("key").cast("string").alias("day"),
        F.col("value").cast("string").alias("value"),
    )


# --------------------------------------------------------------------------


def _growing_log(spark: SparkSession, folder: str, target: str, parts: int) -> Iterator[DataFrame]:
    """A stream over the folder ``target`` after each of ``parts`` deliveries of the log.

    The deliveries follow record time and each has as many files as its rows need.
    The caller catches up before the next one arrives, in one micro-batch: taking a
    delivery's files one by one would close days before their events arrive.
    """
    E.prepare(spark)
    records = E.event_records(spark, folder)
    time = F.coalesce(F.unix_micros("timestamp"), F.lit(0))
    cuts = records.select(time.alias("_t")).approxQuantile("_t", [i / parts for i in range(1, parts)], 0.001)
    # An empty log arrives in empty deliveries.
    bounds = [None, *(cuts or [0.0] * (parts - 1)), None]
    for low, high in zip(bounds, bounds[1:]):
        after = F.lit(True) if low is None else time > low
        until = F.lit(True) if high is None else time <= high
        records.where(after & until).write.mode("append").parquet(target)
        yield spark.readStream.schema(TOPIC_SCHEMA).parquet(target)
