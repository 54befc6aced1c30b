"""The corpus operators applied to a folder of tables: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlane.llm.batches import held_out
from sendlane.llm.collocations import collocations
from sendlane.llm.decontamination import find_benchmark
from sendlane.llm.language_id import language_predictions
from sendlane.llm.license_wording import find_licenses, summarise_licenses
from sendlane.llm.near_duplicates import near_duplicates
from sendlane.llm.packing import pack
from sendlane.llm.repeated_text import kept_digest, remove_repeats
from sendlane.llm.source_divergence import source_divergence
from sendlane.llm.token_counts import count_tokens
from sendlane.llm.token_files import digest_token_files, write_token_files
from sendlane.llm.top_k import nearest
from sendlane.llm.toxicity import fit_on_labels, score
from sendlane.session import new_run_dir, stored
from sendlane.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read(spark, data_dir, "documents"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in padded training batches."""
    lengths = count_tokens(read(spark, data_dir, "documents")).select("doc_id", "n_tokens")
    return pack(stored(lengths, "lengths"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language."""
    return language_predictions(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    files = write_token_files(read(spark, data_dir, "documents"), new_run_dir(spark, "tokens"))
    return digest_token_files(files)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    found = find_benchmark(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from a model of the labelled documents that are not held out."""
    documents = read(spark, data_dir, "documents")
    scored = score(documents, fit_on_labels(documents, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a digest of the others."""
    cut = remove_repeats(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", kept_digest().alias("kept_sha256"))


def license_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license names, notices and texts in every document."""
    return summarise_licenses(find_licenses(read(spark, data_dir, "documents")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations(read(spark, data_dir, "documents"))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How differently the sources of each language use words, and the words typical of each source."""
    return source_divergence(read(spark, data_dir, "documents"))
