"""Upserts into Parquet tables by key, rewriting only touched partitions.

A table is partitioned by a column derived from its key (the date of a ranking,
a hash bucket of a cell).  An upsert writes, for every partition that new rows
touch, the new rows plus the old rows of that partition whose key is not
replaced, with dynamic partition overwrite; other partitions are never
rewritten.  The merged rows are checkpointed into the session's checkpoint
folder first, so the write never reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from geopulse.tables import read_existing, shared_root


def _stored_rows(spark: SparkSession, path: str, partition: StructField) -> DataFrame | None:
    """The table at ``path`` with its own columns, or None when there is none.

    The partition column gets the type it was written with, not one guessed
    from the folder names.
    """
    found = read_existing(spark, path)
    if found is None:
        return None
    fields = [f for f in found.schema.fields if f.name != partition.name]
    return spark.read.schema(StructType([*fields, partition])).parquet(path)


def upsert_table(new_rows: DataFrame, path: str, key: Sequence[str], partition_by: str,
                 partition_value: Column | None = None, whole_groups: bool = False) -> DataFrame:
    """Upsert ``new_rows`` into the Parquet table at ``path``.

    Rows of ``new_rows`` replace stored rows with the same ``key``; stored
    rows of untouched partitions stay as they are.  ``partition_value``
    derives the partition column when ``new_rows`` lacks it.  A stored table
    keeps its columns: those that ``new_rows`` lacks keep their stored values,
    and columns it never had are added, null for older rows.  With
    ``whole_groups`` the key names a group of rows (all ranks of a day) that is
    replaced as a whole, so no stored value carries over.  Returns the rows
    written (the new state of the touched partitions).
    """
    spark = new_rows.sparkSession
    shared_root(spark)
    staged = new_rows if partition_value is None else new_rows.withColumn(partition_by, partition_value)
    old = _stored_rows(spark, path, staged.schema[partition_by])
    if old is None:
        merged = staged.checkpoint()
    else:
        touched = staged.select(partition_by).distinct()
        old_in_touched = old.join(touched, partition_by, "left_semi")
        kept = old_in_touched.join(staged.select(*key).distinct(), list(key), "left_anti")
        lacking = [c for c in old.columns if c not in staged.columns]
        if lacking and not whole_groups:
            staged = staged.join(old_in_touched.select(*key, *lacking), list(key), "left")
        merged = staged.unionByName(kept, allowMissingColumns=True).checkpoint()
    merged.repartition(partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).parquet(path)
    return merged


def cell_bucket(cell: Column | str, buckets: int) -> Column:
    """Hash bucket of a cell key, the partition of the hotspot table."""
    col = F.col(cell) if isinstance(cell, str) else cell
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")
