"""Resending undelivered queue messages in rounds.

Each round takes the messages that still have no successful attempt and
fewer than ``max_attempts`` attempts (never-attempted messages included),
sends them once more,
and writes that round's attempts to its own folder before the next round
reads them back, so every round is one distributed job and lineage never
grows beyond one round.  The loop runs at most ``max_attempts`` rounds.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlane.operators.messages import decode_messages
from sendlane.operators.ordering import number_rows

HISTORY_COLUMNS = ["message_id", "flavour", "topic", "attempt", "status", "sent_ms"]


def retry_rounds(
    content: DataFrame,
    history: DataFrame,
    send: callable,
    max_attempts: int,
    work_dir: str,
    start_round: int = 0,
    turn: AbstractContextManager = nullcontext(),
) -> DataFrame:
    """Resend until every message succeeded or reached ``max_attempts``.

    ``content`` has one row per message with what to send (``message_id``,
    ``topic``, ``sender``, ``recipient``, ``subject``, ``body``,
    ``created_ms``); ``history`` holds the attempts so far.  ``send`` maps a
    DataFrame of requests (content plus ``attempt``) to attempt rows in the
    history layout plus the content columns.  Rounds are written to
    ``work_dir/round=<n>`` from ``start_round`` on.  ``turn`` is held while a
    round is sent.  Returns the new attempts.
    """
    spark = content.sparkSession
    hist = history.select(*HISTORY_COLUMNS)
    written: list[str] = []
    for round_no in range(start_round, start_round + max_attempts):
        # The round's due messages are checked and then sent: compute them once.
        due = due_messages(content, hist, max_attempts).persist()
        try:
            if due.isEmpty():
                break
            path = f"{work_dir}/round={round_no}"
            with turn:
                send(due.join(content.hint("merge"), "message_id")).write.mode("overwrite").parquet(path)
        finally:
            due.unpersist()
        written.append(path)
        hist = hist.unionByName(spark.read.parquet(path).select(*HISTORY_COLUMNS))
    if not written:
        return spark.createDataFrame([], send(content.limit(0).withColumn("attempt", F.lit(1))).schema)
    return spark.read.parquet(*written)


def due_messages(content: DataFrame, history: DataFrame, max_attempts: int) -> DataFrame:
    """Messages of ``content`` without a successful attempt and with fewer
    than ``max_attempts`` attempts (never-attempted ones included), with the
    number of their next attempt."""
    summary = history.groupBy("message_id").agg(
        F.max("attempt").alias("__made"), F.count_if(F.col("status") == 200).alias("__ok")
    )
    made = F.coalesce(F.col("__made"), F.lit(0))
    # Merged, since a broadcast would pass the messages of every batch and round through the driver.
    return (
        content.select("message_id").join(summary.hint("merge"), "message_id", "left")
        .where((F.coalesce(F.col("__ok"), F.lit(0)) == 0) & (made < max_attempts))
        .select("message_id", (made + 1).cast("int").alias("attempt"))
    )


def delivery_status(history: DataFrame, max_attempts: int) -> DataFrame:
    """Per message: attempts made, delivered, and exhausted (never delivered
    within ``max_attempts``)."""
    per = history.groupBy("message_id", "topic").agg(
        F.max("attempt").cast("int").alias("attempts_made"),
        (F.count_if(F.col("status") == 200) > 0).alias("delivered"),
    )
    return per.withColumn("exhausted", ~F.col("delivered") & (F.col("attempts_made") >= max_attempts))


def undelivered_messages(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Valid topic messages that no attempt has delivered.

    Records with equal topic, key and value are copies of one message, which
    is delivered if one of them is. Returns ``topic, key, value`` with the
    number of its ``records`` and of the ``attempts`` to send them.
    """
    valid = decode_messages(records, now_ms=0, keep=("key", "value")).where("valid").select("message_id", "topic", "key", "value")
    tried = attempts.where("flavour = 'topic'").groupBy("message_id").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == 200).alias("sent"))
    copies = valid.join(tried, "message_id", "left").groupBy("topic", "key", "value").agg(
        F.count("*").alias("records"), F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"),
        F.coalesce(F.sum("sent"), F.lit(0)).alias("sent"))
    return copies.where("sent = 0").drop("sent")


def as_new_records(messages: DataFrame, records: DataFrame, now_ms: int) -> DataFrame:
    """Topic records for messages that are published again.

    A message with a key goes to the partition of that key, others to any.
    Their offsets follow the largest one of the topic's ``records``.
    """
    topics = records.groupBy("topic").agg(F.max("offset").alias("last"), (F.max("partition") + 1).alias("partitions"))
    numbered = number_rows(messages, [F.col("topic"), F.col("key"), F.col("value")], name="number")
    route = F.xxhash64(F.coalesce("key", "value"))
    return numbered.join(topics, "topic").select(
        "topic", F.pmod(route, F.col("partitions")).cast("int").alias("partition"),
        (F.col("last") + F.col("number")).cast("bigint").alias("offset"), "key", "value",
        F.timestamp_millis(F.lit(now_ms)).alias("timestamp"))
