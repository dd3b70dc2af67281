"""Token counts with a cache keyed by content.

A count depends only on the text and the tokenizer file, so it is stored under
the digests of both.  A run looks every text up by its digest, encodes only
distinct texts that the cache lacks, and appends their counts.  Texts are counted
once however often they come back, in one run or over months of crawls; a new
tokenizer file starts its own entries.

The cache is a Parquet folder partitioned by tokenizer digest.  Writers only
append; two runs that store the same text at once store equal counts, of which
readers take one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.arrow_batches import map_texts
from geopulse.llm.tokenization import Vocabulary
from geopulse.tables import stage_table

CACHE_COLUMNS = "digest binary, n_tokens long, tokenizer string"


def read_counts(spark: SparkSession, cache: str, vocabulary: Vocabulary) -> DataFrame:
    """Stored counts for one tokenizer: ``digest, n_tokens``, one row per digest."""
    stored = spark.read.schema(CACHE_COLUMNS).parquet(cache).where(F.col("tokenizer") == vocabulary.digest)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def store_missing_counts(texts: DataFrame, cache: str, vocabulary: Vocabulary) -> None:
    """Count the distinct texts (``digest, text``) that the cache lacks and append them."""
    spark = texts.sparkSession
    # An empty append makes the folder readable before the first run stores anything.
    spark.createDataFrame([], CACHE_COLUMNS).write.mode("append").partitionBy("tokenizer").parquet(cache)
    missing = texts.join(read_counts(spark, cache, vocabulary), "digest", "left_anti").dropDuplicates(["digest"])
    counted = map_texts(missing, "text", lambda chunk: [count_texts(vocabulary, chunk)], "n_tokens long")
    counted.withColumn("tokenizer", F.lit(vocabulary.digest)).write.mode("append").partitionBy("tokenizer").parquet(cache)


def count_texts(vocabulary: Vocabulary, texts: list[str | None]) -> list[int]:
    encoder = vocabulary.encoder()
    return [len(encoder.ids(text)) for text in texts]


def count_tokens(docs: DataFrame, cache: str, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """``row, n_bytes, n_tokens`` of every row of ``docs``: UTF-8 bytes and tokens of the whole text.

    ``row`` has all columns but the text.  Null counts as empty: no bytes, no tokens.
    Repeated rows each get a result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    store_missing_counts(docs.select(digest, content.alias("text")), cache, vocabulary)
    row = F.struct(*[docs[name] for name in docs.columns if name != text]).alias("row")
    keyed = docs.select(row, digest, F.octet_length(content).cast("long").alias("n_bytes"))
    # Staged, so that Spark can split the rows of a very common text over many tasks.
    counts = stage_table(read_counts(docs.sparkSession, cache, vocabulary), "token-counts")
    return keyed.join(counts, "digest").select("row", "n_bytes", "n_tokens")
