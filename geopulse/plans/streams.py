"""Streaming jobs run over a folder of topic tables, as one catch-up run.

Each job reads its table as a stream from the earliest record, runs to the
end of what is there (``availableNow``), and returns what it published, read
back as a batch DataFrame.  Checkpoints and outputs go to a new folder under
the session's shared checkpoint root, so every call is a fresh start; pass the
same folders to ``geopulse.streaming.pipelines`` directly to resume a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions import codecs
from geopulse.plans import events as E
from geopulse.plans import files as FL
from geopulse.plans.published import decode_ranking_records
from geopulse.sources.topics import exact_glob, read_topic_stream
from geopulse.streaming import bursts, checkpoints, history, live
from geopulse.streaming import pipelines as P
from geopulse.streaming.sinks import RecordSink, latest_per_key
from geopulse.tables import scratch_folder, spread_input, table_path

# Record time (UTC) from which the log counts as new where history is loaded first.
HISTORY_END = "2025-04-01 00:00:00+00:00"

LINES_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)


@dataclass
class RunFolders:
    """Checkpoint and output folders of one run."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def sink(self, name: str) -> RecordSink:
        return RecordSink(path=f"{self.root}/out/{name}")

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def new_run(spark: SparkSession, job: str) -> RunFolders:
    return RunFolders(scratch_folder(spark, job))


def record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The event-log table read as a stream."""
    E.prepare(spark)
    return spread_input(read_topic_stream(spark, table_path(folder, E.EVENTS)))


def clean_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_stream(record_stream(spark, folder))


def clean_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of the staged landing lines read as a stream."""
    E.prepare(spark)
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(exact_glob(table_path(folder, FL.LINES)))
    return FL.clean_lines(spread_input(lines))


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _published_hotspots(spark: SparkSession, sink: RecordSink) -> DataFrame:
    """Last published count per cell: ``cell, event_count``."""
    published = sink.read(spark).select(
        "batch_id", F.col("key").cast("string").alias("cell"),
        codecs.parse_hotspot_value(F.col("value").cast("string")).alias("_v"),
    )
    counts = published.select("cell", "batch_id", F.col("_v.event_count").alias("event_count"))
    return latest_per_key(counts, "cell", ["event_count"])


def _published_rankings(spark: SparkSession, sink: RecordSink) -> DataFrame:
    published = sink.read(spark).select(
        "key", "value", F.lit(0).alias("partition"), F.col("batch_id").cast("long").alias("offset")
    )
    return decode_ranking_records(published).select("day", "rank", "city", "event_count")


# --------------------------------------------------------------------------
# Jobs


def clean_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The clean events table after reading the whole event log as a stream."""
    run = new_run(spark, "clean_events_stream")
    q = P.start_clean_events(clean_record_stream(spark, folder), run.table("clean_events"),
                             run.checkpoint("clean_events"), available_now=True)
    _wait(q)
    return spark.read.parquet(run.table("clean_events")).select(*E.CLEAN_COLUMNS)


def city_hotspots_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Last published running count per Munich cell after the whole log."""
    run = new_run(spark, "city_hotspots_stream")
    sink = run.sink("hotspots")
    _wait(P.start_hotspots(clean_record_stream(spark, folder), sink, run.checkpoint("hotspots"), available_now=True))
    return _published_hotspots(spark, sink)


def top_cities_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten of every day the watermark closed, as published."""
    run = new_run(spark, "top_cities_stream")
    sink = run.sink("rankings")
    wm = P.with_event_time_watermark(clean_record_stream(spark, folder))
    _wait(P.start_rankings(wm, sink, run.checkpoint("rankings"), available_now=True))
    return _published_rankings(spark, sink)


def live_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking last published for each day, open days included."""
    run = new_run(spark, "live_top_cities")
    sink = run.sink("rankings")
    wm = P.with_event_time_watermark(clean_record_stream(spark, folder))
    _wait(live.start_live_rankings(wm, sink, run.sink("open_days"), run.checkpoint("rankings"), available_now=True))
    return live.latest_rankings(sink.read(spark))


def city_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """European cities' runs of close events, each published once it has ended."""
    run = new_run(spark, "city_bursts_stream")
    sink = run.sink("bursts")
    wm = P.with_event_time_watermark(clean_record_stream(spark, folder))
    _wait(bursts.start_city_bursts(wm, sink, run.checkpoint("bursts"), available_now=True))
    return sink.read(spark).select("city", "started", "last_event", "event_count")


def audit_stream_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each Munich cell's count in the stream's checkpoint beside a recount of the table."""
    run = new_run(spark, "audit_stream_state")
    checkpoint = run.checkpoint("hotspots")
    _wait(P.start_hotspots(clean_record_stream(spark, folder), run.sink("hotspots"), checkpoint, available_now=True))
    return checkpoints.compare_counts(checkpoints.remembered_cell_counts(spark, checkpoint), E.city_hotspots(spark, folder))


def continue_from_history(spark: SparkSession, folder: str, start: str = HISTORY_END) -> DataFrame:
    """Both outputs published over the records before ``start`` and continued as a stream from there."""
    run = new_run(spark, "continue_from_history")
    hot_sink, rank_sink = run.sink("hotspots"), run.sink("rankings")
    before = F.col("timestamp") < F.lit(start).cast("timestamp")
    past = history.publish_history(E.clean_event_table(spark, folder).where(before), run.table("history"), hot_sink, rank_sink)
    clean = P.clean_stream(record_stream(spark, folder).where(~before))
    _wait(*history.start_after_history(clean, past, hot_sink, rank_sink, run.checkpoint("outputs"), available_now=True))
    return _published_records(spark, hot_sink, rank_sink)


def stream_daily_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every European city's count of each day the watermark closed."""
    run = new_run(spark, "stream_daily_city_counts")
    sink = run.sink("daily_city_counts")
    wm = P.with_event_time_watermark(clean_record_stream(spark, folder))
    _wait(P.start_daily_city_counts(wm, sink, run.checkpoint("daily_city_counts"), available_now=True))
    return sink.read(spark).select("day", "city", "event_count")


def stream_running_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Munich event with its cell's running count, as the stream numbered them."""
    run = new_run(spark, "stream_running_cell_counts")
    sink = run.sink("running_counts")
    _wait(P.start_running_cell_counts(clean_record_stream(spark, folder), sink, run.checkpoint("running"),
                                      available_now=True))
    return sink.read(spark).select("cell", "running_count")


def late_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Events diverted to the late side table because their day had closed."""
    run = new_run(spark, "late_events_stream")
    late = run.sink("late")
    q = P.start_late_event_split(
        clean_record_stream(spark, folder), run.sink("on_time"), late, run.sink("progress"),
        run.checkpoint("split"), available_now=True,
    )
    _wait(q)
    columns = ["partition", "offset", "day", "behind_ms", "country", "city", "event_time"]
    return late.read(spark).select(*columns)


def _both_outputs(spark: SparkSession, clean: DataFrame, run: RunFolders) -> DataFrame:
    """Stage clean events once, then run hotspots and rankings from the staged table."""
    hot_sink, rank_sink = run.sink("hotspots"), run.sink("rankings")
    queries = P.start_hotspots_and_rankings(
        clean, run.table("clean_events"), hot_sink, rank_sink, run.checkpoint("outputs"),
        available_now=True, already_clean=True,
    )
    _wait(*queries)
    return _published_records(spark, hot_sink, rank_sink)


def _published_records(spark: SparkSession, hot_sink: RecordSink, rank_sink: RecordSink) -> DataFrame:
    """The last record of each cell and all ranking records: ``output, key, value``."""
    hot_rows = _published_hotspots(spark, hot_sink).select(
        F.lit("hotspots").alias("output"), F.col("cell").alias("key"),
        codecs.hotspot_value("cell", "event_count").alias("value"),
    )
    rank_rows = rank_sink.read(spark).select(
        F.lit("rankings").alias("output"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
    return hot_rows.unionByName(rank_rows)


def hotspots_and_rankings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Both published outputs fed from one cleaned stream of the event log."""
    run = new_run(spark, "hotspots_and_rankings_stream")
    return _both_outputs(spark, P.clean_stream(record_stream(spark, folder)), run)


def files_stream_hotspots_and_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Both published outputs fed from landing lines read as a stream."""
    run = new_run(spark, "files_stream_hotspots_and_rankings")
    clean = clean_line_stream(spark, folder).withColumnRenamed("file", "_file")
    # The staged table shares the event-log columns; landing lines have no
    # topic partition, offset or record time.
    clean = clean.select(
        F.lit(None).cast("int").alias("partition"), F.col("line_no").alias("offset"),
        "country", "city", "lat", "lon", "event_time", F.lit(None).cast("timestamp").alias("timestamp"),
    )
    return _both_outputs(spark, clean, run)
