"""Where streaming jobs publish: a Kafka topic or a folder of topic records.

Micro-batches are written through ``foreachBatch``.  Folder writes go to
``<path>/batch_id=<n>`` with overwrite, so a micro-batch that is replayed after
a failure replaces its own earlier output: the folder holds each batch exactly
once.  Kafka writes are at least once, which the topics' readers expect.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class RecordSink:
    """A publishing target for ``key``/``value`` records (or any table rows)."""

    path: str | None = None
    format: str = "parquet"
    topic: str | None = None
    options: dict = field(default_factory=dict)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        if self.format == "kafka":
            from geopulse.sources.topics import require_kafka

            require_kafka(df.sparkSession)
            writer = df.select("key", "value").write.format("kafka").options(**self.options)
            if self.topic is not None:
                writer = writer.option("topic", self.topic)
            writer.save()
            return
        df.write.mode("overwrite").format(self.format).options(**self.options).save(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything published to a folder sink, with its ``batch_id``."""
        if self.format == "kafka":
            raise ValueError("read back a Kafka sink with geopulse.sources.topics.read_topic")
        return spark.read.format(self.format).load(self.path)


def latest_per_key(published: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For each ``key`` the ``columns`` of its latest batch (greatest ``batch_id``)."""
    latest = published.groupBy(key).agg(F.max(F.struct("batch_id", *columns)).alias("_l"))
    return latest.select(key, *[F.col(f"_l.{c}").alias(c) for c in columns])
