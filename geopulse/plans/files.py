"""Batch jobs over landing files of JSON lines.

Landing lines stand for record values once their line noise is removed (one
trailing carriage return, one leading byte-order mark).  After that the same
validation and jobs as for the event log apply, so backfills from files and
the topic-fed jobs give the same answers for the same documents.

Tables passed here have ``file, line_no, value`` columns: either the staged
``event_lines`` table or ``geopulse.sources.lines.read_lines`` over raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions import codecs
from geopulse.operators import validate
from geopulse.plans import events as E
from geopulse.sources.digests import digest, held_digests
from geopulse.sources.lines import is_blank, read_lines, strip_line_noise
from geopulse.sources.topics import TOPIC_SCHEMA, read_topic, write_topic
from geopulse.tables import read_existing, read_table, spread_input

LINES = "event_lines"


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The staged landing lines table ``file, line_no, value``."""
    E.prepare(spark)
    return spread_input(read_table(spark, folder, LINES), ["file", "line_no"])


def _drop_trailing_cr(v):
    return F.when(v.endswith("\r"), F.substring(v, F.lit(1), F.length(v) - 1)).otherwise(v)


def lines_as_values(lines: DataFrame) -> DataFrame:
    """Lines with ``value`` replaced by the record value it stands for.

    Only the carriage return is removed here; the document decoder ignores
    one leading byte-order mark for lines and records alike.
    """
    return lines.withColumn("value", _drop_trailing_cr(F.col("value")))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Clean events of landing lines: ``file, line_no`` and the event columns."""
    return validate.clean_events(lines_as_values(lines))


def clean_events_from_lines(lines: DataFrame) -> DataFrame:
    return clean_lines(lines).select("file", "line_no", "country", "city", "lat", "lon", "event_time")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason and the line exactly as stored.

    Lines that are empty or white space once their noise is removed get
    ``blank`` rather than ``not_json``.
    """
    staged = lines.withColumn("_stored", F.col("value")).transform(lines_as_values)
    rejected = validate.invalid_events(staged)
    reason = F.when(
        (F.col("reason") == validate.NOT_JSON) & is_blank(strip_line_noise(F.col("_stored"))), F.lit(validate.BLANK)
    ).otherwise(F.col("reason"))
    return rejected.select("file", "line_no", reason.alias("reason"), F.col("_stored").alias("value"))


def keyed_records(lines: DataFrame) -> DataFrame:
    """Event-log records of landing lines, one per line, never deduplicated.

    ``value`` is the line with one trailing carriage return removed (a
    byte-order mark and spaces are kept); ``key`` is ``{"hash": "H"}`` with H
    the MD5 of the value's UTF-8 bytes.  Text columns; encode with
    ``geopulse.functions.codecs.utf8`` when writing bytes.
    """
    staged = lines_as_values(lines)
    return staged.select("file", "line_no", codecs.record_key("value").alias("key"), "value")


# --------------------------------------------------------------------------
# Jobs on the staged lines table


def clean_events_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of the landing lines, keyed by file and line number."""
    return clean_events_from_lines(event_lines(spark, folder))


def top_cities_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Daily European top ten backfilled from landing lines."""
    return E.daily_top_cities(E.european(clean_lines(event_lines(spark, folder))))


def city_hotspots_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Munich cell counts backfilled from landing lines."""
    return E.hotspot_counts(clean_lines(event_lines(spark, folder)))


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines that validation rejects, with the reason."""
    return quarantine_lines(event_lines(spark, folder))


def load_keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines as keyed event-log records (text key and value)."""
    return keyed_records(event_lines(spark, folder))


def missing_from_log(keyed: DataFrame, log: DataFrame) -> DataFrame:
    """Keyed records whose value, byte for byte, no record of ``log`` has.

    Values are compared by SHA-256, so 32 bytes a record are exchanged for the log
    instead of its documents.
    """
    return without_held(keyed, log.where(F.col("value").isNotNull()).select(digest("value").alias("digest")).distinct())


def without_held(keyed: DataFrame, held: DataFrame) -> DataFrame:
    """Keyed records whose value has none of the digests ``held``."""
    return keyed.join(held, digest(codecs.utf8(keyed["value"])) == held["digest"], "left_anti")


def load_missing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines that the event log does not hold yet, as keyed records."""
    return missing_from_log(load_keyed_events(spark, folder), E.event_records(spark, folder))


# --------------------------------------------------------------------------
# Entry points over raw files


def load_files_to_log(spark: SparkSession, input_path: str, target: str, *, format: str = "parquet",
                      topic: str | None = None, options: dict | None = None, only_missing: bool = False,
                      digests: str | None = None) -> None:
    """Read landing files under ``input_path`` and write them to the event log.

    One record per line, keyed by content hash, key and value as UTF-8 bytes.
    ``target`` is a folder of Parquet topic records or, with
    ``format="kafka"``, ignored in favour of ``topic`` and ``options`` (the
    broker then assigns partitions and offsets).  A folder log gets the
    columns a topic source delivers: partition 0, offsets numbering the lines
    file by file in path order after those that the log holds, the load time as
    record time, and the file and line number besides.  With ``only_missing``
    lines whose value the log holds are left out, which completes an interrupted
    load and makes a repeated one add nothing.  ``digests`` names a folder that keeps
    the digests of a folder log's values between loads, so that each load reads only
    log files that are new since the last one.
    """
    E.prepare(spark)
    if digests and (format == "kafka" or not only_missing):
        raise ValueError("digests are kept for loads of only missing lines into a folder log")
    keyed = keyed_records(read_lines(spark, input_path))
    if format == "kafka":
        log = read_topic(spark, format=format, options={**(options or {}), "subscribe": topic}) if only_missing else None
    else:
        log = read_existing(spark, target, TOPIC_SCHEMA)
    if only_missing and log is not None:
        keyed = without_held(keyed, held_digests(spark, target, digests)) if digests else missing_from_log(keyed, log)
    records = keyed.select(codecs.utf8("key").alias("key"), codecs.utf8("value").alias("value"), "file", "line_no")
    if format != "kafka":
        last = log.where("partition = 0").agg(F.max("offset")).first()[0] if log is not None else None
        records = with_log_positions(records, topic or "events", 0 if last is None else last + 1)
    write_topic(records, target, topic=topic, format=format, options=options)


def with_log_positions(records: DataFrame, topic: str, first_offset: int = 0) -> DataFrame:
    """Add topic columns to records of landing lines: one partition, offsets in file order.

    A small table with one row per file (its line count and the lines of the
    files before it) is joined back; the lines themselves are not reordered.
    """
    per_file = records.groupBy("file").agg(F.max("line_no").alias("_lines"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_file.withColumn("_base", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    return records.join(bases, "file").select(
        "key", "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        (F.col("_base") + F.col("line_no") + F.lit(first_offset - 1)).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        "file", "line_no",
    )
