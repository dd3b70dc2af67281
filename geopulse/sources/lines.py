"""Landing files of JSON lines.

Each line is one raw event document.  Landing files carry noise the event log
does not: a byte-order mark at the start of a file, carriage returns from
Windows line ends, blank and comment lines, and repeated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.sources.topics import exact_glob
from geopulse.tables import input_splits

BOM = "﻿"

# Above this many file splits the per-split line table is joined without a
# broadcast.
MAX_BROADCAST_SPLITS = 100_000

# monotonically_increasing_id() keeps the partition index above bit 33 and a
# row counter below it.
_ROW_BITS = 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files under ``path`` as ``file, line_no, value``.

    ``line_no`` is the 1-based line number within the file, exact even when a
    large file is split across tasks: each split counts its own lines, a small
    per-split table (one row per file block, bounded by the number of splits)
    gives every split the number of lines before it, and that table is
    broadcast back while the split count is within MAX_BROADCAST_SPLITS.

    The text reader drops a UTF-8 byte-order mark at the very start of a
    file; the document decoder ignores one anyway, so parsed events are the
    same either way.
    """
    raw = (
        spark.read.option("lineSep", "\n").text(path)
        .select(
            F.input_file_name().alias("file"),
            F.input_file_block_start().alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            "value",
        )
        .withColumn("local_row", F.col("row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    blocks = raw.groupBy("file", "block_start").agg(
        F.min("local_row").alias("first_local_row"), F.count("*").alias("block_lines")
    )
    earlier = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("block_lines").over(earlier), F.lit(0)))
    # One row per file split: broadcast while the split count stays small.
    side = F.broadcast(blocks) if input_splits(raw) <= MAX_BROADCAST_SPLITS else blocks
    return (
        raw.join(side, ["file", "block_start"])
        .select(
            "file",
            (F.col("local_row") - F.col("first_local_row") + F.col("lines_before") + 1).alias("line_no"),
            "value",
        )
    )


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing files under ``path`` as a stream of ``file, value`` lines."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(exact_glob(path)).select(F.input_file_name().alias("file"), F.col("value"))


def strip_line_noise(value: Column | str) -> Column:
    """The record value a line stands for: one trailing CR and one leading BOM removed."""
    v = F.col(value) if isinstance(value, str) else value
    no_cr = F.when(v.endswith("\r"), F.substring(v, F.lit(1), F.length(v) - 1)).otherwise(v)
    return F.when(no_cr.startswith(BOM), F.substring(no_cr, F.lit(2), F.length(no_cr))).otherwise(no_cr)


def is_blank(text: Column | str) -> Column:
    """True for empty or whitespace-only text."""
    v = F.col(text) if isinstance(text, str) else text
    return v.rlike(r"^\s*$")
