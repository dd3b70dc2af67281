"""Where named tables live and how a session for the jobs is configured."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC rendering for event times, documents with
# a repeated key keep their last value, and adaptive execution re-plans
# shuffles from runtime sizes (coalescing small partitions, splitting skew).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


# Session setting for small inputs, see ``spread_input``.
INPUT_PARTITIONS = "spark.geopulse.inputPartitions"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a named Parquet table under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_existing(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


# Settings fixed when the context starts: checkpoint files of jobs that cut
# lineage are removed once their DataFrames are gone.
CONTEXT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "geopulse", extra: dict | None = None) -> SparkSession:
    """A session with CONTEXT_SETTINGS and JOB_SETTINGS applied; the Spark UI stays off."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in CONTEXT_SETTINGS.items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or one set
    with ``setCheckpointDir``), which on a cluster is shared storage that every
    executor reaches.  Without one, a local session gets a fresh local folder;
    on a cluster that folder would exist on one machine only, so the job stops
    with an error instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not is_single_machine(sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder on shared storage: this job keeps intermediate "
                f"tables there, and executors of {sc.master} cannot read a local folder of the driver"
            )
        configured = tempfile.mkdtemp(prefix="geopulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def is_single_machine(master: str) -> bool:
    """Whether a Spark master URL runs everything inside the driver's own process."""
    return master == "local" or master.startswith("local[")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one job run.

    All folders of one Spark application lie in one folder named after it, which can go
    as a whole once the application has ended.
    """
    return f"{shared_root(spark)}/geopulse/{spark.sparkContext.applicationId}/{purpose}/{uuid.uuid4().hex}"


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    Cuts the lineage: later steps read the files, which survive the loss of
    any executor, instead of computing ``df`` again.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_input(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``df`` as its scan splits it, or in the number of partitions that INPUT_PARTITIONS asks for.

    Parsing runs in the scan's own splits by default, without a shuffle.  A small
    table stored as one file parses faster when a session sets the number of its
    cores.  With ``keys`` (a unique key) rows are dealt by hash, which a retried task
    repeats without sorting.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions), *(keys or [])) if partitions else df


def input_splits(df: DataFrame) -> int:
    """Number of partitions the planned scan of ``df`` yields (plans, does not run).

    Sessions without access to the planned RDD (Spark Connect) report no limit,
    so nothing is reshuffled there.
    """
    try:
        return df._jdf.rdd().getNumPartitions()
    except AttributeError:
        return 2**31 - 1
