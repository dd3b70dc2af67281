"""Bursts of events per city, published once each has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.functions.regions import is_european
from geopulse.operators.bursts import LEAST_EVENTS, PAUSE_MINUTES
from geopulse.streaming import pipelines as P
from geopulse.streaming.sinks import RecordSink


def start_city_bursts(watermarked: DataFrame, sink: RecordSink, checkpoint: str, *, pause_minutes: int = PAUSE_MINUTES,
                      least: int = LEAST_EVENTS, available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """European cities' runs of at least ``least`` events, as ``event_bursts`` finds them in a table.

    A run ends when the watermark passes its last event by more than the pause.  State is
    one row per open run.
    """
    P.use_rocksdb_state(watermarked.sparkSession)
    european = P.keep_where(watermarked, is_european("country"))
    runs = european.groupBy(F.session_window("event_time", f"{pause_minutes} minutes"), "city").agg(
        F.min("event_time").alias("started"), F.max("event_time").alias("last_event"), F.count(F.lit(1)).alias("event_count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.where(F.col("event_count") >= least).select("city", "started", "last_event", "event_count"), batch_id)

    writer = runs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return P._trigger(writer, available_now, processing_time).start()
