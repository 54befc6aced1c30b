"""Retrying queue messages after a delay, beside the messages that keep arriving.

Each micro-batch sends its new messages and those waiting ones that are due.
What it leaves is written to ``messages/batch_id=<n>/round=0``, split by state:
``delivered``, ``exhausted`` (the dead letters, with their value unchanged) and
``waiting``. The next batch takes up the waiting ones from there, so they
survive restarts, and a batch that is run again overwrites only its own folder.

Time is that of the queue: a message is due once later messages have arrived.
Its attempts therefore happen at the same times however records are batched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlane.operators.delivery import deliver
from sendlane.operators.messages import apply_defaults
from sendlane.sources.tables import exists, read_written
from sendlane.streaming.delivery import with_form

MESSAGES = "message_id string, queue string, value string, attempts int, last_attempt_ms bigint, state string"
VERSIONED = f"{MESSAGES}, batch_id bigint, round int"
COLUMNS = ["message_id", "queue", "value", "attempts", "last_attempt_ms"]


@dataclass(frozen=True)
class RetryRule:
    """When to try again, and how many requests may be open (``tasks`` times ``max_in_flight``)."""

    retry_ms: int = 240_000
    max_attempts: int = 3
    tasks: int = 8
    max_in_flight: int = 50


def send_due(due: DataFrame, transport, rule: RetryRule) -> DataFrame:
    """Send messages (``at_ms``: when) and add the state that the answer puts them in."""
    filled = apply_defaults(due, keep=("queue", "value", "attempts", "at_ms")).withColumnRenamed("to", "recipient")
    answered = deliver(with_form(filled).repartition(rule.tasks, "message_id"), transport, rule.max_in_flight)
    attempts = F.col("attempts") + 1
    state = F.when(F.col("status") == 200, "delivered").when(attempts >= rule.max_attempts, "exhausted").otherwise("waiting")
    return answered.select("message_id", "queue", "value", attempts.alias("attempts"), F.col("at_ms").alias("last_attempt_ms"), state.alias("state"))


def waiting_after(spark: SparkSession, out_dir: str, batch_id: int, rule: RetryRule) -> DataFrame:
    """Messages that still waited after a batch and the final rounds that may have followed it."""
    rounds = (f"{out_dir}/messages/batch_id={batch_id}/round={number}" for number in range(rule.max_attempts, -1, -1))
    last = next((path for path in rounds if exists(spark, path)), None)
    left = read_written(spark, last, MESSAGES) if last else spark.createDataFrame([], MESSAGES)
    return left.where("state = 'waiting'").withColumn("at_ms", F.col("last_attempt_ms") + rule.retry_ms)


def write_round(messages: DataFrame, out_dir: str, batch_id: int, number: int) -> None:
    messages.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("state").parquet(
        f"{out_dir}/messages/batch_id={batch_id}/round={number}")


def delayed_retry_stream(records: DataFrame, transport, out_dir: str, rule: RetryRule = RetryRule(), available_now: bool = True):
    """Start sending a stream of queue records; returns the query handle."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = F.unix_millis("enqueued_at")
        now_ms = batch.agg(F.max(arrived)).first()[0]
        new = batch.select("message_id", "queue", "value", F.lit(0).alias("attempts"), arrived.alias("at_ms"))
        waiting = waiting_after(batch.sparkSession, out_dir, batch_id - 1, rule)
        is_due = F.col("at_ms") <= F.lit(now_ms)
        sent = send_due(new.unionByName(waiting.where(is_due).select(new.columns)), transport, rule)
        write_round(sent.unionByName(waiting.where(~is_due).drop("at_ms")), out_dir, batch_id, 0)

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def finish_waiting(spark: SparkSession, transport, out_dir: str, rule: RetryRule = RetryRule()) -> None:
    """After the last record, send the waiting messages until none is left. A later stream can go on from there."""
    last = read_written(spark, f"{out_dir}/messages", VERSIONED).agg(F.max(F.struct("batch_id", "round"))).first()[0]
    if last is None:
        return
    for number in range(last["round"] + 1, last["round"] + rule.max_attempts):
        waiting = waiting_after(spark, out_dir, last["batch_id"], rule)
        if waiting.isEmpty():
            return
        write_round(send_due(waiting, transport, rule), out_dir, last["batch_id"], number)


def dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages that used up their attempts, with their original value."""
    return read_written(spark, f"{out_dir}/messages", VERSIONED).where("state = 'exhausted'").select(COLUMNS)


def settled(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each delivered or exhausted message."""
    return read_written(spark, f"{out_dir}/messages", VERSIONED).where("state != 'waiting'").select(
        "message_id", "queue", "attempts", "last_attempt_ms", (F.col("state") == "delivered").alias("delivered"))
