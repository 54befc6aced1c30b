"""Streaming intake of topic records: validate, store, quarantine, count.

``message_intake`` writes each micro-batch in one pass to
``records/batch_id=<id>``, split into ``valid=true`` and the quarantine
``valid=false`` (with reasons); replays overwrite their own folders, and a
batch with only bad records still completes, so the stream advances.
``intake_counts`` keeps per-topic running counts in the checkpointed state
store, one row per topic, and rewrites the current totals after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlane.functions.messages import decode_record, decoded_fields, parse_value
from sendlane.operators.messages import record_message_id
from sendlane.sources.tables import read_current, write_version

INTAKE_TABLE = """
    message_id string, topic string, partition int, offset bigint, to string, subject string, body string, created_ms bigint,
    reject_reason string
"""


COUNTS_TABLE = "topic string, records bigint, valid bigint, rejected bigint"


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts as of the last finished batch, also while the stream runs."""
    return read_current(spark, f"{out_dir}/counts", COUNTS_TABLE)


def decode_records(records: DataFrame, now_ms: int) -> DataFrame:
    """Typed records decoded into the intake layout (works on streams)."""
    staged = records.withColumn("__parsed", parse_value(F.col("value"))).withColumn(
        "__decoded", decode_record(F.col("value"), F.lit(now_ms).cast("bigint"), F.col("__parsed")))
    d = decoded_fields(F.col("__decoded"))
    return staged.select(
        record_message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("message_id"),
        "topic", "partition", "offset",
        d.to.alias("to"), d.subject.alias("subject"), d.body.alias("body"), d.created_ms.alias("created_ms"),
        d.reject_reason.alias("reject_reason"),
    )


def message_intake(records: DataFrame, out_dir: str, checkpoint_dir: str, now_ms: int, available_now: bool = True):
    """Start the intake query; returns its handle."""
    decoded = decode_records(records, now_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("valid", F.col("reject_reason").isNull()).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy("valid").parquet(f"{out_dir}/records/batch_id={batch_id}")

    writer = decoded.writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def intake_counts(records: DataFrame, out_dir: str, checkpoint_dir: str, now_ms: int, available_now: bool = True):
    """Start the running per-topic count query; returns its handle."""
    decoded = decode_records(records, now_ms)
    counts = decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
    )

    def handle(state: DataFrame, batch_id: int) -> None:
        totals = state.select("topic", "records", "valid", (F.col("records") - F.col("valid")).alias("rejected"))
        write_version(totals, f"{out_dir}/counts", batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
