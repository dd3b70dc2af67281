"""Daily rankings kept up to date from new records only.

Stored beside the ranking are the European events of every day and city that
each run brought.  A run adds its own counts, ranks the days it touched anew over
the counts of all runs, replaces those days in the stored ranking and publishes
them.  Every write is addressed by run number or day, so a run repeated after a
failure replaces what it left behind instead of counting events twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import counts, ranking, validate
from geopulse.plans import events as E
from geopulse.plans.published import encode_rankings, upsert_rankings_by_day
from geopulse.streaming.sinks import RecordSink
from geopulse.tables import scratch_folder, shared_root

RUN_COUNTS = "city STRING, event_count BIGINT, run BIGINT, day STRING"
# Where the stand-alone job splits the log into an earlier and a later run.
SECOND_RUN_START = datetime(2025, 4, 1, tzinfo=timezone.utc)


def touched_rankings(run_counts: DataFrame, run: int, k: int = ranking.TOP_K) -> DataFrame:
    """Top ``k`` of the days that ``run`` brought events for, over all runs up to it.

    ``previous_rank`` is the city's rank of that day before the run, null if it had none.
    """
    touched = run_counts.where(F.col("run") == run).select("day").distinct()
    earlier = F.sum(F.when(F.col("run") < run, F.col("event_count")))
    totals = run_counts.where(F.col("run") <= run).join(touched, "day", "left_semi").groupBy("day", "city").agg(
        F.sum("event_count").alias("event_count"), earlier.alias("_earlier")
    )
    before = ranking.top_k(totals.where("_earlier > 0"), ["day"], k, score="_earlier", out="previous_rank")
    return ranking.top_k(totals, ["day"], k).join(
        before.select("day", "city", "previous_rank"), ["day", "city"], "left"
    ).select(*E.RANKING_COLUMNS, "previous_rank")


def refresh(records: DataFrame, run: int, state: str, sink: RecordSink, k: int = ranking.TOP_K) -> DataFrame:
    """Bring the ranking stored under ``state`` up to date with new topic ``records``.

    ``run`` numbers the runs upwards.  The ranking is the table ``state``/rankings.
    Returns the touched days as ranked now.
    """
    spark = E.prepare(records.sparkSession)
    shared_root(spark)
    brought = counts.daily_counts(E.european(validate.clean_events(records)), ["city"]).withColumn("run", F.lit(run))
    brought.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run", "day"
    ).parquet(f"{state}/run_counts")
    ranked = touched_rankings(spark.read.schema(RUN_COUNTS).parquet(f"{state}/run_counts"), run, k).checkpoint()
    upsert_rankings_by_day(ranked, f"{state}/rankings")
    sink.write_batch(encode_rankings(ranked), run)
    return ranked


def refresh_from_stream(records: DataFrame, state: str, sink: RecordSink, k: int = ranking.TOP_K) -> None:
    """Take the records that arrived since the last call, refresh the ranking and stop.

    The stream's checkpoint under ``state`` remembers which records were taken and
    gives an interrupted run its number again.
    """
    records.writeStream.option("checkpointLocation", f"{state}/checkpoint").foreachBatch(
        lambda batch, run: refresh(batch, run, state, sink, k) and None
    ).trigger(availableNow=True).start().awaitTermination()


def refresh_rankings(spark: SparkSession, folder: str, second_run_start: datetime = SECOND_RUN_START) -> DataFrame:
    """Days that the later records of the event log changed, ranked over the whole log.

    The log is taken in two runs, split by record time.
    """
    records = E.event_records(spark, folder)
    late = F.col("timestamp") >= F.lit(second_run_start)
    state = scratch_folder(spark, "refreshed-rankings")
    sink = RecordSink(path=f"{state}/published")
    refresh(records.where(~late), 0, state, sink)
    return refresh(records.where(late | F.col("timestamp").isNull()), 1, state, sink)
