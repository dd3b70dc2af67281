"""Digests of the values that an event log holds, kept beside the log.

A load that must not repeat values has to know all of them.  Reading the whole log each
time costs more with every load, so this keeps 32 bytes for each distinct value and reads
only log files that were not read before.

The folder has two Parquet tables: ``values`` with the digests and ``files`` with the log
files they come from.  Digests are written first.  A load that stops in between leaves
files that the next one reads again, which adds digests twice and changes no answer.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.sources.topics import TOPIC_SCHEMA, exact_glob
from geopulse.tables import read_existing


def digest(value: Column | str) -> Column:
    """SHA-256 of a binary value (null for null)."""
    return F.unhex(F.sha2(value, 256))


def held_digests(spark: SparkSession, log: str, folder: str) -> DataFrame:
    """``digest`` of every value in the Parquet log at ``log``, after bringing ``folder`` up to date.

    Log files may be added, also while this runs, but not changed.  Values of files that
    were deleted still count as held.  The driver handles file names only.
    """
    values, files = f"{folder.rstrip('/')}/values", f"{folder.rstrip('/')}/files"
    records, read = read_existing(spark, log, TOPIC_SCHEMA), read_existing(spark, files, "file string")
    present = set(records.inputFiles()) if records is not None else set()
    fresh = sorted(present - {row.file for row in read.collect()} if read is not None else present)
    if fresh:
        added = spark.read.schema(TOPIC_SCHEMA).parquet(*[exact_glob(unquote(name)) for name in fresh])
        added.where("value IS NOT NULL").select(digest("value").alias("digest")).distinct().write.mode("append").parquet(values)
        spark.createDataFrame([(name,) for name in fresh], "file string").coalesce(1).write.mode("append").parquet(files)
    held = read_existing(spark, values, "digest binary")
    return spark.createDataFrame([], "digest binary") if held is None else held
