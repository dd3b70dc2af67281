"""The event log and its topics, as batch tables or streams.

A topic record has the columns a Kafka source delivers: ``key`` and ``value``
(BINARY), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  The same columns are read from either

* a Kafka cluster (``format="kafka"``; needs the Kafka connector on the
  classpath), or
* a folder or file of Parquet topic records, the form backfills and tests use.

Readers return plain DataFrames; every operator downstream is the same for
both.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

_GLOB_CHARS = re.compile(r"[*?\[\]{}]")


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    File stream sources need a directory or a glob; a glob also accepts a
    single file.  Bracketing the last character keeps the match exact.
    """
    if _GLOB_CHARS.search(path) or not path:
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


KAFKA_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def require_kafka(spark: SparkSession) -> None:
    """Fail early, with the fix, when the Kafka connector is not on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(KAFKA_PROVIDER)
    except Exception as exc:
        raise RuntimeError(
            "The Kafka connector is not on the classpath; add the spark-sql-kafka package "
            "matching this Spark version (for example with --packages), or use a folder of "
            "Parquet topic records instead."
        ) from exc


def read_topic(spark: SparkSession, path: str | None = None, *, format: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Batch read of topic records from Parquet ``path`` or from Kafka.

    For Kafka pass ``format="kafka"`` and the connector options, for example
    ``{"kafka.bootstrap.servers": ..., "subscribe": topic,
    "startingOffsets": "earliest"}``.
    """
    reader = spark.read.options(**(options or {}))
    if format == "kafka":
        require_kafka(spark)
        return reader.format("kafka").load()
    return reader.schema(TOPIC_SCHEMA).format(format).load(path)


def read_topic_stream(spark: SparkSession, path: str | None = None, *, format: str = "parquet",
                      options: Mapping[str, str] | None = None,
                      max_files_per_trigger: int | None = None,
                      min_partitions: int | None = None,
                      group_id_prefix: str | None = None) -> DataFrame:
    """Streaming read of a topic from its earliest record.

    Kafka: ``format="kafka"`` with ``subscribe`` and servers in ``options``;
    ``startingOffsets`` defaults to ``earliest``.  Files: new Parquet files of
    topic records landing under ``path`` are read in arrival order.

    ``min_partitions`` has Kafka split its offset ranges into at least that many
    tasks; files are read in their own splits.
    ``group_id_prefix`` names the Kafka consumer groups; Spark still gives
    every query its own group, so two outputs never share offsets.
    """
    opts = dict(options or {})
    if format == "kafka":
        require_kafka(spark)
        opts.setdefault("startingOffsets", "earliest")
        if min_partitions is not None:
            opts.setdefault("minPartitions", str(min_partitions))
        if group_id_prefix is not None:
            opts.setdefault("groupIdPrefix", group_id_prefix)
        return spark.readStream.format("kafka").options(**opts).load()
    if max_files_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(TOPIC_SCHEMA).options(**opts).format(format).load(exact_glob(path))


def write_topic(df: DataFrame, target: str, *, topic: str | None = None, format: str = "parquet",
                mode: str = "append", options: Mapping[str, str] | None = None) -> None:
    """Write ``key``/``value`` records to a topic or a folder (at least once).

    ``df`` must hold ``key`` and ``value`` (BINARY or STRING) and may hold
    other columns, which a folder keeps and Kafka ignores.
    """
    opts = dict(options or {})
    if format == "kafka":
        require_kafka(df.sparkSession)
        if topic is not None:
            opts["topic"] = topic
        df.select("key", "value").write.format("kafka").options(**opts).save()
        return
    df.write.mode(mode).options(**opts).format(format).save(target)
