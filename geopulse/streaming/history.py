"""Publishing years of stored events first and carrying on from there as a stream.

History is counted as tables, where no event is too late.  What the stream must know of it
is small: every cell's total, and the city counts of days that history leaves open.  These
totals enter each streaming query as its first rows, so they live in its state and its
checkpoint like counts of its own, and nothing is counted twice after a stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.functions.regions import is_european
from geopulse.functions.timefmt import MILLIS_PER_DAY, day_label, utc_day_number, window_start_label
from geopulse.operators import ranking
from geopulse.plans import events as E
from geopulse.plans.published import encode_hotspots, encode_rankings
from geopulse.streaming import pipelines as P
from geopulse.streaming.sinks import RecordSink
from geopulse.tables import stage_table

CELLS = "cell string, n long"
CITIES = "event_time timestamp, country string, city string, n long"
# Where a sink keeps what was published before the stream's first micro-batch.
HISTORY_BATCH = -1


@dataclass
class History:
    """Totals that a stream continues: folders of cells and of open days' cities, and the day from which days are open."""

    cells: str
    cities: str
    first_open_day: int | None


def publish_history(clean: DataFrame, folder: str, hotspots: RecordSink, rankings: RecordSink, *,
                    k: int = ranking.TOP_K, delay_ms: int = E.WATERMARK_DELAY_MS) -> History:
    """Publish both outputs for stored events and write to ``folder`` what a stream needs to go on.

    A day is closed once its end lies ``delay_ms`` or more before the greatest event time.
    """
    events = stage_table(clean.select("country", "city", "lat", "lon", "event_time"), "history-events")
    cells = E.hotspot_counts(events)
    hotspots.write_batch(encode_hotspots(cells), HISTORY_BATCH)
    cells.select("cell", F.col("event_count").alias("n")).write.parquet(f"{folder}/cells")

    newest = events.agg(F.max(F.unix_millis("event_time"))).first()[0]
    first_open = None if newest is None else (newest - delay_ms) // MILLIS_PER_DAY
    day = utc_day_number("event_time")
    daily = E.european(events).groupBy(day.alias("day_number"), "country", "city").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_time").alias("event_time")
    )
    closed = daily.where(F.col("day_number") < F.lit(first_open)).groupBy(day_label("day_number").alias("day"), "city").agg(
        F.sum("n").alias("event_count")
    )
    rankings.write_batch(encode_rankings(ranking.top_k(closed, ["day"], k)), HISTORY_BATCH)
    # The newest event of any country, counted as none, moves the stream's watermark to where history's stood.
    mark = events.agg(F.max("event_time").alias("event_time")).where("event_time IS NOT NULL").select(
        "event_time", F.lit("").alias("country"), F.lit("").alias("city"), F.lit(0).cast("long").alias("n")
    )
    still_open = daily.where(F.col("day_number") >= F.lit(first_open)).select("event_time", "country", "city", "n")
    still_open.unionByName(mark).write.parquet(f"{folder}/cities")
    return History(f"{folder}/cells", f"{folder}/cities", first_open)


def start_after_history(clean: DataFrame, past: History, hotspots: RecordSink, rankings: RecordSink, checkpoint_root: str, *,
                        k: int = ranking.TOP_K, watermark_delay: str = P.WATERMARK_DELAY, available_now: bool = False,
                        processing_time: str | None = None) -> list[StreamingQuery]:
    """Continue both outputs from ``past`` over a stream of later clean events.

    Each output publishes only what later events change: cells with new events, and days as
    they close, with history's events in them.  Events of days that history closed are
    dropped.  Restart with the same arguments; ``past`` is read once.
    """
    spark = clean.sparkSession
    P.use_rocksdb_state(spark)
    known = spark.readStream.schema(CELLS).parquet(past.cells).withColumn("new", F.lit(0))
    arriving = E.munich_cells(clean).select("cell", F.lit(1).cast("long").alias("n"), F.lit(1).alias("new"))
    cells = known.unionByName(arriving).groupBy("cell").agg(F.sum("n").alias("event_count"), F.sum("new").alias("new"))

    def publish_cells(batch: DataFrame, batch_id: int) -> None:
        hotspots.write_batch(encode_hotspots(batch.where("new > 0")), batch_id)

    events = spark.readStream.schema(CITIES).parquet(past.cities).unionByName(
        clean.select("event_time", "country", "city", F.lit(1).cast("long").alias("n"))
    ).withWatermark("event_time", watermark_delay)
    is_open = F.lit(True) if past.first_open_day is None else utc_day_number("event_time") >= past.first_open_day
    days = P.keep_where(events, is_european("country") & is_open).groupBy(F.window("event_time", P.DAY).alias("window"), "city").agg(
        F.sum("n").alias("event_count")
    )

    def publish_days(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(window_start_label("window").alias("day"), "city", "event_count")
        rankings.write_batch(encode_rankings(ranking.top_k(rows, ["day"], k)), batch_id)

    started = []
    for name, rows, mode, publish in (("hotspots", cells, "update", publish_cells), ("rankings", days, "append", publish_days)):
        writer = rows.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint_root}/{name}").foreachBatch(publish)
        started.append(P._trigger(writer, available_now, processing_time).start())
    return started
