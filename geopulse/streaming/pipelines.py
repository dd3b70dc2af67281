"""Structured Streaming forms of the jobs.

One cleaned event stream feeds several outputs, each its own streaming query
with its own checkpoint, so every output resumes from where it stopped:

* clean events      append to a Parquet table (file sink, exactly once);
* hotspots          running count per Munich cell that never expires; every
                    changed count is published (update mode);
* rankings          daily windows closed by a one-hour event-time watermark;
                    each closed day's top ten is published once (append);
* daily counts      every city's count of each closed day (append);
* running counts    one row per Munich event carrying its cell's count so far
                    (per-cell state in ``applyInPandasWithState``);
* late events       events whose day closed before they arrived, diverted to
                    a side table instead of being dropped.

The watermark is set on the clean stream before any place filter, so every
valid event advances event time.  Filters after it mention the event-time
column (``keep_where``); a plain predicate would be pushed below the
watermark and events of other continents would no longer close a day.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from geopulse.functions.regions import is_european
from geopulse.functions.timefmt import utc_day, window_start_label
from geopulse.operators import ranking, validate
from geopulse.plans import events as E
from geopulse.plans.published import encode_hotspots, encode_rankings
from geopulse.streaming.sinks import RecordSink

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
WATERMARK_DELAY = "1 hour"
DAY = "1 day"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB unless the session chose another provider.

    RocksDB state lives on executor disk and is snapshotted into the
    checkpoint, so state can outgrow executor memory.  A restarted query keeps
    the provider recorded in its checkpoint.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE)
        # Commit only the changes of each micro-batch, not whole snapshots,
        # and skip the read-before-write that only feeds a row-count metric.
        spark.conf.set(CHANGELOG_KEY, "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def clean_stream(records: DataFrame) -> DataFrame:
    """Clean events of a stream of topic records (log position and record time kept)."""
    cols = [c for c in ("key", "topic", "timestampType") if c in records.columns]
    return validate.clean_events(records.drop(*cols))


def lines_as_records(lines: DataFrame) -> DataFrame:
    """Landing lines (``value`` text, any other columns) shaped as topic records.

    One trailing carriage return is removed; lines have no topic partition,
    offset or record time, so those columns are NULL.
    """
    v = F.col("value")
    value = F.when(v.endswith("\r"), F.substring(v, F.lit(1), F.length(v) - 1)).otherwise(v)
    return lines.select(
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), value.alias("value"),
    )


def with_event_time_watermark(clean: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The event-time watermark: greatest event time seen, less ``delay``."""
    return clean.withWatermark("event_time", delay)


def keep_where(df: DataFrame, condition: Column, time_col: str = "event_time") -> DataFrame:
    """Filter that stays above the watermark.

    The predicate is phrased through the event-time column, which the
    optimizer never pushes below the watermark node.
    """
    return df.where(F.when(condition, F.col(time_col)).isNotNull())


# --------------------------------------------------------------------------
# Outputs


def start_clean_events(clean: DataFrame, path: str, checkpoint: str, *, available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append clean events to a Parquet table (exactly once through the file sink log)."""
    out = clean.select(*E.CLEAN_COLUMNS, "timestamp")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, processing_time).start()


def start_hotspots(clean: DataFrame, sink: RecordSink, checkpoint: str, *, available_now: bool = False,
                   processing_time: str | None = None) -> StreamingQuery:
    """Running Munich cell counts; each micro-batch publishes the cells it changed.

    Counts never expire and count events however late, so no watermark is
    involved.  State is one row per cell.
    """
    use_rocksdb_state(clean.sparkSession)
    counts = E.munich_cells(clean).groupBy("cell").agg(F.count(F.lit(1)).alias("event_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(encode_hotspots(batch), batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, processing_time).start()


def closed_day_counts(watermarked: DataFrame, condition: Column | None = None, keys=("city",)) -> DataFrame:
    """Per closed UTC day and keys, the event count (append mode emits each day once)."""
    kept = watermarked if condition is None else keep_where(watermarked, condition)
    return kept.groupBy(F.window("event_time", DAY).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def start_rankings(watermarked: DataFrame, sink: RecordSink, checkpoint: str, *, k: int = ranking.TOP_K,
                   available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Each closed day's European top ``k`` cities, published once.

    The stateful aggregate keeps one row per open day and city.  A day's rows
    are all emitted in the micro-batch whose watermark passes the day's end,
    so ranking inside that micro-batch sees the complete day.
    """
    use_rocksdb_state(watermarked.sparkSession)
    counts = closed_day_counts(watermarked, is_european("country"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(window_start_label("window").alias("day"), "city", "event_count")
        sink.write_batch(encode_rankings(ranking.top_k(rows, ["day"], k)), batch_id)

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, processing_time).start()


def start_daily_city_counts(watermarked: DataFrame, sink: RecordSink, checkpoint: str, *,
                            available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Every European city's count of each closed day, emitted once per day."""
    use_rocksdb_state(watermarked.sparkSession)
    counts = closed_day_counts(watermarked, is_european("country"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.select(window_start_label("window").alias("day"), "city", "event_count"), batch_id)

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, processing_time).start()


def _running_counts(key, batches: Iterator, state):
    import numpy as np
    import pandas as pd

    seen = state.get[0] if state.exists else 0
    for pdf in batches:
        n = len(pdf)
        if n:
            yield pd.DataFrame({"cell": [key[0]] * n, "running_count": np.arange(seen + 1, seen + n + 1, dtype="int64")})
            seen += n
    state.update((seen,))


def start_running_cell_counts(clean: DataFrame, sink: RecordSink, checkpoint: str, *,
                              available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """One row per Munich event with its cell's count including it.

    State is one number per cell.  Python sees only the cell column, in Arrow
    batches per cell, and numbers the rows with a vectorised range.
    """
    use_rocksdb_state(clean.sparkSession)
    cells = E.munich_cells(clean).select("cell")
    numbered = cells.groupBy("cell").applyInPandasWithState(
        _running_counts, "cell string, running_count long", "seen long", "append", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch, batch_id)

    writer = numbered.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, processing_time).start()


def _progress_before(spark, progress: RecordSink, batch_id: int):
    """Greatest event time (ms) of all micro-batches before ``batch_id``.

    Each batch stores the running maximum, so the previous batch's row is
    enough; only when it is missing are all earlier rows read.
    """
    if batch_id == 0:
        return None
    missing = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
    try:
        row = spark.read.parquet(f"{progress.path}/batch_id={batch_id - 1}").agg(F.max("max_event_ms")).first()
        return row[0]
    except Exception as exc:
        if not any(m in str(exc) for m in missing):
            raise
    try:
        seen = progress.read(spark).where(F.col("batch_id") < batch_id)
        return seen.agg(F.max("max_event_ms")).first()[0]
    except Exception as exc:
        if not any(m in str(exc) for m in missing):
            raise
        return None


def start_late_event_split(clean: DataFrame, on_time: RecordSink, late: RecordSink, progress: RecordSink,
                           checkpoint: str, *, delay_ms: int = E.WATERMARK_DELAY_MS,
                           available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Divert events whose UTC day had closed when they arrived into ``late``.

    Lateness is judged in log order (record timestamp, partition, offset), as
    the batch job ``late_events`` does: W is the greatest event time of every
    clean event earlier in the log, in earlier micro-batches (kept per batch
    in ``progress``) or earlier in the same one; an event is late when its
    day ends at or before W less the delay.  The split therefore does not
    depend on how the stream is cut into micro-batches, and a replayed batch
    rewrites the same split.  Late rows carry ``day`` and ``behind_ms``.
    """
    spark = clean.sparkSession

    def split(batch: DataFrame, batch_id: int) -> None:
        prior = _progress_before(spark, progress, batch_id)
        judged = E.judge_lateness(batch, delay_ms, prior_ms=prior).persist()
        try:
            late.write_batch(judged.where("late").drop("late").withColumn("day", utc_day("event_time")), batch_id)
            on_time.write_batch(judged.where(~F.col("late")).drop("late", "behind_ms"), batch_id)
            batch_max = judged.agg(F.max(F.unix_millis("event_time"))).first()[0]
            known = [v for v in (prior, batch_max) if v is not None]
            newest = max(known) if known else None
            progress.write_batch(spark.createDataFrame([(newest,)], "max_event_ms long"), batch_id)
        finally:
            judged.unpersist()

    writer = clean.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    return _trigger(writer, available_now, processing_time).start()


def start_hotspots_and_rankings(records: DataFrame, staging_path: str, hotspot_sink: RecordSink,
                                ranking_sink: RecordSink, checkpoint_root: str, *, k: int = ranking.TOP_K,
                                watermark_delay: str = WATERMARK_DELAY, available_now: bool = False,
                                processing_time: str | None = None,
                                already_clean: bool = False) -> list[StreamingQuery]:
    """Start both published outputs from one validation of the event stream.

    ``records`` is a stream of topic records (key/value bytes), or of clean
    events with their log columns when ``already_clean`` holds.  Clean events
    are appended once to ``staging_path``; the hotspot and ranking outputs
    read that table as a stream, each with its own checkpoint under
    ``checkpoint_root``, so either can restart alone.  With ``available_now``
    the staging query finishes before the outputs start, so one call catches
    everything up; otherwise all three run continuously.

    Returns the started queries: staging, hotspots, rankings.
    """
    spark = records.sparkSession
    clean = records if already_clean else clean_stream(records)
    staging = start_clean_events(clean, staging_path, f"{checkpoint_root}/clean_events",
                                 available_now=available_now, processing_time=processing_time)
    if available_now:
        staging.awaitTermination()
    schema = _CLEAN_TABLE_SCHEMA
    hot = start_hotspots(spark.readStream.schema(schema).parquet(staging_path), hotspot_sink,
                         f"{checkpoint_root}/hotspots", available_now=available_now, processing_time=processing_time)
    wm = with_event_time_watermark(spark.readStream.schema(schema).parquet(staging_path), watermark_delay)
    ranks = start_rankings(wm, ranking_sink, f"{checkpoint_root}/rankings", k=k, available_now=available_now,
                           processing_time=processing_time)
    return [staging, hot, ranks]


_CLEAN_TABLE_SCHEMA = (
    "partition INT, offset BIGINT, country STRING, city STRING, lat DOUBLE, lon DOUBLE, "
    "event_time TIMESTAMP, timestamp TIMESTAMP"
)
