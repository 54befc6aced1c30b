"""From raw documents to packed training batches, in stages.

Each stage takes ``(spark, docs, data_dir)``: the documents that the stage
before it kept, and the folder with the labels and the benchmark. All but the
last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlane.llm import toxicity
from sendlane.llm.decontamination import find_benchmark
from sendlane.llm.near_duplicates import near_duplicates
from sendlane.llm.packing import pack
from sendlane.llm.repeated_text import remove_repeats
from sendlane.llm.token_counts import count_tokens
from sendlane.session import stored
from sendlane.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_on_labels(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate class, once if it was delivered repeatedly.

    Documents without an id stay.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    docs = docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again)
    copies = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents have, and drop documents of which nothing is left."""
    others = tuple(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))
    cut = remove_repeats(docs, carry=others).where("n_removed = 0 or n_removed < n_words")
    return cut.select(
        "doc_id", F.col("kept").alias("text"), "carried.*", F.char_length("kept").cast("long").alias("n_chars")
    ).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Documents without an id stay."""
    found = find_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(stored(found.where("contaminated").select("doc_id"), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every remaining document its place in a training batch."""
    return pack(stored(count_tokens(docs).select("doc_id", "n_tokens"), "lengths"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
