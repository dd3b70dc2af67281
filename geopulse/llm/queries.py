"""The operators of this package applied to a folder of tables.

Each function takes ``(spark, folder)``, reads whole tables and returns a
DataFrame with one row per document, page or result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import (
    host_rules, language_mixture, near_duplicates, ngram_scores, packing, quality_model, repeated_passages, source_divergence,
    source_mix, token_cache, top_scores, vector_codes, warc_archives,
)
from geopulse.llm.tokenization import Vocabulary
from geopulse.tables import read_table, scratch_folder, stage_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
END_ID = 1


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether the rules and its source's record keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.col("source").alias("host"), "text")
    # The measures are needed for the sources' records and again for the result; texts are not.
    measured = stage_table(host_rules.measure_texts(docs), "rule-measures")
    return host_rules.judge_texts(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("host").alias("source"),
    )


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, through a cache of counts kept by content.

    The cache is new for each run; a standing job passes a lasting folder to
    ``token_cache.count_tokens`` and encodes only what it has not seen before.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = Vocabulary(spark, tokenizer_path(TOKENIZER_FILE))
    counts = token_cache.count_tokens(docs, scratch_folder(spark, "token-counts"), vocabulary)
    return counts.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def fold(column: str, folds: int) -> Column:
    """A fixed fold number for each id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document; one id in five is held out of the learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    stats = stage_table(quality_model.with_statistics(docs), "text-statistics")
    labels = read_table(spark, folder, "labels").where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
    learning = labels.where(fold("doc_id", 5) != 0).join(stats, "doc_id")
    model = quality_model.fit_quality_model(learning.withColumn("calibrate", fold("doc_id", 5) == 4))
    scored = stats.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_model.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language proportions of every document; one id in four is held out of the learning."""
    docs = read_table(spark, folder, "documents")
    model = language_mixture.learn_languages(docs.where(fold("doc_id", 4) != 2))
    return language_mixture.predict_languages(
        docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text"), model
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products for every hundredth vector, against all others."""
    vectors = top_scores.integer_vectors(read_table(spark, folder, "embeddings"), scale=1024)
    return top_scores.top_scores(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates; one document of each group is kept."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses as repeated passages, and a digest of the words it keeps."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeats(docs, only_words=True)
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every stretch of every document's tokens lies in the packed training sequences."""
    vocabulary = Vocabulary(spark, tokenizer_path(TOKENIZER_FILE))
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), vocabulary, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or thinned so that small sources weigh more, in random order."""
    docs = read_table(spark, folder, "documents")
    # The number of the copy takes no name that the documents have.
    name = "copy"
    while name in docs.columns:
        name += "_number"
    return source_mix.mix_sources(docs).select("row.*", F.col("copy").alias(name))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back from them."""
    archives = scratch_folder(spark, "archives")
    warc_archives.write_archives(read_table(spark, folder, "pages"), archives)
    return warc_archives.read_archives(spark, archives).drop("url")


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under an n-gram model; one id in ten is held out of the learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 10) != 0).alias("learn"))
    return ngram_scores.score_texts(docs, learn="learn").select(
        "row.doc_id", (~F.col("row.learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of four bytes, with the error it makes and that of all vectors of its label."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = stage_table(coded.select("row.vec_id", "row.label", F.lower(F.hex("codes")).alias("code"), "error"), "vector-codes")
    # Staged, so that Spark knows its size when it picks the join.
    labels = stage_table(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How each source of each language differs from the others, and in which terms."""
    return source_divergence.source_differences(read_table(spark, folder, "documents"))
