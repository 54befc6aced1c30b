"""Publishing, streaming intake and delivery jobs over a folder of tables.

The record tables are first published to file-backed topics and queues in
a fresh folder under the shared work folder (files of at most ``max_rows``
records, like broker segments), then consumed as bounded streams with
``availableNow`` triggers.  Jobs that send mail need a transport, such as
:class:`~sendlane.operators.delivery.HttpTransport`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlane.operators import delivery as dlv
from sendlane.operators import messages as msg
from sendlane.operators.retries import as_new_records, delivery_status, due_messages, undelivered_messages
from sendlane.operators.retries import retry_rounds as resend_rounds
from sendlane.plans.messages import REPORT_CLOCK_MS
from sendlane.session import new_run_dir, stored
from sendlane.sources import delivery_log
from sendlane.sources import messages as src
from sendlane.sources.tables import load, read_written
from sendlane.sources.tables import stream as stream_table
from sendlane.streaming import delivery as stream_delivery
from sendlane.streaming import intake
from sendlane.streaming import reports as stream_reports
from sendlane.streaming import retries as stream_retries

HIGH_TOPIC = "high-priority-mails"
LOW_TOPIC = "low-priority-mails"

# Default lanes: the high lane has more consumers and smaller batches.
DEFAULT_LANES = [
    stream_delivery.Lane("high", HIGH_TOPIC, partitions=6, max_rows=10000, max_in_flight=300),
    stream_delivery.Lane("low", LOW_TOPIC, partitions=2, max_rows=50000, max_in_flight=400),
]
ALL_TOPICS = stream_delivery.Lane("all", None, partitions=8, max_rows=50000, max_in_flight=400)
# Queue lanes: worker counts as the upper bounds of the concurrency ranges.
QUEUE_LANES = [
    stream_delivery.Lane("high", HIGH_TOPIC, partitions=10, max_rows=10000, max_in_flight=200),
    stream_delivery.Lane("low", LOW_TOPIC, partitions=5, max_rows=50000, max_in_flight=50),
]

OUTCOMES = """
    attempt_id bigint, flavour string, message_id string, topic string, consumer string, batch_id bigint, attempt int, sender string,
    recipient string, subject string, created_ms bigint, sent_ms bigint, status int, error string, lane string
"""
RECEIVED = "message_id string, topic string, key string, value string, partition int, offset bigint, timestamp timestamp"
NO_LIMIT = 2**31 - 1

TOPIC_RECORDS_SQL = f"""
SELECT topic || '-' || partition || '-' || "offset" AS message_id, topic, key, value, partition, "offset",
       timestamp
FROM topic_records WHERE topic = '{HIGH_TOPIC}'
"""

PUBLISHED_RECORDS_SQL = "SELECT topic, key, value FROM topic_records WHERE value IS NOT NULL"

RENDERED_LOG_SQL = """
WITH a AS (SELECT *, strftime(make_timestamp(coalesce(sent_ms, created_ms) * 1000), '%Y-%m-%d %H:%M:%S') AS t0
           FROM attempts),
b AS (SELECT *, coalesce(t0, 'null') AS t FROM a)
SELECT attempt_id, flavour,
  CASE WHEN flavour = 'topic' THEN
    CASE WHEN status = 200 THEN t || ' INFO  org.consumer.EmailSender - Topic: ' || coalesce(topic, 'null')
           || ' | Consumer: ' || coalesce(consumer, 'null') || ' | Sent to: ' || coalesce(recipient, 'null')
           || ' | Created: ' || coalesce(CAST(created_ms AS VARCHAR), 'null')
           || ' | Sent: ' || coalesce(CAST(sent_ms AS VARCHAR), 'null')
         WHEN status IS NULL THEN t || ' ERROR org.consumer.EmailSender - Error sending to '
           || coalesce(recipient, 'null') || ': ' || coalesce(error, 'null')
         ELSE t || ' ERROR org.consumer.EmailSender - Failed: ' || coalesce(recipient, 'null')
           || ' | Status: ' || CAST(status AS VARCHAR) END
  ELSE
    CASE WHEN status = 200 THEN t || ' INFO  - | From: ' || coalesce(sender, 'null') || ' | To: '
           || coalesce(recipient, 'null') || ' | Subject: ' || coalesce(subject, 'null')
           || ' | HTTP: 200 OK | Lag: ' || coalesce(CAST(sent_ms - created_ms AS VARCHAR), 'null') || 'ms'
         WHEN status IS NULL THEN t || ' ERROR - Error, Network error sending email: ' || coalesce(error, 'null')
         ELSE t || ' ERROR - Error, Mail Provider failed. Status: ' || CAST(status AS VARCHAR)
           || ' | Body: ' || coalesce(error, 'null') END
  END AS line
FROM b
"""


def stage_topics(spark: SparkSession, data_dir: str, out_dir: str, max_rows: int) -> str:
    """Publish the topic records to a file-backed topic folder."""
    target = f"{out_dir}/topics"
    src.publish_messages(load(spark, data_dir, "topic_records"), target, "topic", max_rows)
    return target


def lane_streams(
    spark: SparkSession, data_dir: str, source: str, lanes: list[stream_delivery.Lane], out_dir: str,
) -> Callable[[stream_delivery.Lane], list[DataFrame]]:
    """Publish the topic or queue records for ``lanes`` and return a function
    that gives the streams of a lane.  They share its records, by key."""
    records, location = load(spark, data_dir, f"{source}_records"), f"{out_dir}/{source}s"
    file_rows, readers = stream_delivery.rows_per_file(lanes), stream_delivery.streams_needed(records, source, lanes)
    src.publish_messages(records, location, source, file_rows, readers=readers, keep_keys=True)
    return lambda lane: [
        src.read_messages(spark, source, f"{location}/reader={reader}", lane.topic, lane.max_rows, rows_per_file=file_rows)
        for reader in range(readers)
    ]


def publish_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every record with a value to a topic folder and read it back."""
    out_dir = out_dir or new_run_dir(spark, "publish")
    records = load(spark, data_dir, "topic_records").where(F.col("value").isNotNull())
    src.publish_messages(records, f"{out_dir}/topics", "topic")
    return src.read_published(spark, f"{out_dir}/topics").select("topic", "key", "value")


def read_messages(
    spark: SparkSession,
    data_dir: str,
    source: str = "topic",
    name: str = HIGH_TOPIC,
    max_rows: int = 500,
    out_dir: str | None = None,
    readers: int = 8,
) -> DataFrame:
    """Stream one topic or queue in batches of at most ``max_rows`` and return
    every record received, in typed form.

    Like the consumers of a group, up to ``readers`` streams share the records;
    each reads and commits batches of its own."""
    out_dir = out_dir or new_run_dir(spark, "read-messages")
    table, location = {"topic": "topic_records", "queue": "queue_records"}[source], f"{out_dir}/{source}s"
    records = load(spark, data_dir, table).where(F.col(source) == name)
    readers = max(1, min(readers, -(-records.count() // max_rows)))
    src.publish_messages(records, location, source, max_rows, readers=readers)

    def store(reader: int):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{out_dir}/received/batch_id={batch_id * readers + reader}")

        return write

    stream_delivery.await_all([
        src.read_messages(spark, source, f"{location}/reader={reader}", name, max_rows).writeStream.foreachBatch(
            store(reader)).option("checkpointLocation", f"{out_dir}/checkpoints/{reader}").trigger(availableNow=True).start()
        for reader in range(readers)
    ])
    received = read_written(spark, f"{out_dir}/received", f"{RECEIVED}, batch_id bigint")
    largest = received.groupBy("batch_id").count().agg(F.max("count")).first()[0]
    if largest and largest > max_rows:
        raise RuntimeError(f"a batch exceeded {max_rows} records: {largest}")
    return received.select(*src.TYPED_COLUMNS)


def deliver(
    spark: SparkSession, data_dir: str, transport, tasks: int = 8, max_in_flight: int = 400, out_dir: str | None = None,
) -> DataFrame:
    """Send every recorded attempt's request again, with at most
    ``max_in_flight`` open at a time over all ``tasks``, and return the
    outcomes beside the recorded status."""
    out_dir = out_dir or new_run_dir(spark, "deliver")
    lane = stream_delivery.Lane("again", None, tasks, max_rows=0, max_in_flight=max_in_flight)
    requests = msg.build_requests(load(spark, data_dir, "attempts"), keep=(
        "message_id", F.col("status").alias("recorded_status"), F.col("error").alias("recorded_error")))
    sent = dlv.send_attempts(requests.repartition(tasks), transport, lane.share)
    sent.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    return spark.read.parquet(f"{out_dir}/outcomes").select(
        "attempt_id", "message_id", "status", "error", "sent_ms", "outcome", "recorded_status")


def _outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, f"{out_dir}/outcomes", OUTCOMES)


def delivery_stream(
    spark: SparkSession,
    data_dir: str,
    transport,
    lane: stream_delivery.Lane | None = None,
    now_ms: int = REPORT_CLOCK_MS,
    out_dir: str | None = None,
    stage: bool = True,
) -> DataFrame:
    """Deliver every topic, or that of ``lane``, as a stream, committing after
    each batch.  Called again with the same ``out_dir`` and ``stage=False`` it
    resumes from its checkpoint and only delivers records added since."""
    out_dir = out_dir or new_run_dir(spark, "delivery-stream")
    lane = lane or ALL_TOPICS
    location = f"{out_dir}/topics"
    file_rows = stream_delivery.rows_per_file([lane])
    if stage:
        stage_topics(spark, data_dir, out_dir, file_rows)
    # Files that were there before may hold up to max_rows each.
    stream = src.read_messages(
        spark, "topic", location, lane.topic, lane.max_rows, rows_per_file=file_rows if stage else None)
    query = stream_delivery.delivery_stream(
        stream, lane, transport, out_dir, f"{out_dir}/checkpoints/{lane.name}", now_ms)
    query.awaitTermination()
    return _outcomes(spark, out_dir)


def run_lanes(
    spark: SparkSession,
    data_dir: str,
    transport,
    lanes: list[stream_delivery.Lane] | None = None,
    queue_lanes: list[stream_delivery.Lane] | None = None,
    now_ms: int = REPORT_CLOCK_MS,
    out_dir: str | None = None,
) -> DataFrame:
    """Deliver the high and low priority topics and queues as independent
    streaming lanes (four, each with its own parallelism, batch size and
    checkpoints) and return every outcome with its flavour, lane and
    consumer.  Keyed topic records keep their key on one consumer; keyless
    queue records are spread evenly."""
    out_dir = out_dir or new_run_dir(spark, "lanes")
    lanes = lanes or DEFAULT_LANES
    queue_lanes = queue_lanes or QUEUE_LANES
    topic_dir, queue_dir = f"{out_dir}/topic", f"{out_dir}/queue"
    topics = lane_streams(spark, data_dir, "topic", lanes, topic_dir)
    queues = lane_streams(spark, data_dir, "queue", queue_lanes, queue_dir)
    queries = stream_delivery.run_lanes(topics, lanes, transport, topic_dir, now_ms)
    queries += stream_delivery.run_queue_lanes(queues, queue_lanes, transport, queue_dir, max_attempts=1)
    stream_delivery.await_all(queries)
    columns = [*stream_delivery.ATTEMPT_COLUMNS, "lane"]
    return _outcomes(spark, topic_dir).select(*columns).unionByName(
        _outcomes(spark, queue_dir).select(*columns))


def topic_delivery_job(
    spark: SparkSession,
    data_dir: str,
    transport,
    lanes: list[stream_delivery.Lane] | None = None,
    now_ms: int = REPORT_CLOCK_MS,
    out_dir: str | None = None,
) -> DataFrame:
    """Both priority topics in separate lanes: decode, validate, send once,
    log each outcome as a consumer log line and record it; commit per batch."""
    out_dir = out_dir or new_run_dir(spark, "topic-delivery")
    lanes = lanes or DEFAULT_LANES
    streams = lane_streams(spark, data_dir, "topic", lanes, out_dir)

    def log_batch(outcomes: DataFrame, lane: str, batch_id: int) -> None:
        # One folder per lane and batch, overwritten if the batch is replayed.
        lines = delivery_log.render_delivery_log(outcomes)
        lines.select("line").write.mode("overwrite").text(f"{out_dir}/logs/lane={lane}/batch_id={batch_id}")

    stream_delivery.await_all(stream_delivery.run_lanes(streams, lanes, transport, out_dir, now_ms, on_outcomes=log_batch))
    return _outcomes(spark, out_dir).select(*stream_delivery.ATTEMPT_COLUMNS, "lane")


def queue_delivery_job(
    spark: SparkSession,
    data_dir: str,
    transport,
    lanes: list[stream_delivery.Lane] | None = None,
    max_attempts: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Both priority queues: apply sender defaults, send, retry failures up to
    ``max_attempts`` and flag exhausted messages; returns every attempt with
    its message's final status."""
    out_dir = out_dir or new_run_dir(spark, "queue-delivery")
    lanes = lanes or QUEUE_LANES
    streams = lane_streams(spark, data_dir, "queue", lanes, out_dir)
    stream_delivery.await_all(stream_delivery.run_queue_lanes(streams, lanes, transport, out_dir, max_attempts))
    attempts = _outcomes(spark, out_dir)
    status = delivery_status(attempts, max_attempts).select("message_id", "delivered", "exhausted")
    return attempts.select(*[c for c in stream_delivery.ATTEMPT_COLUMNS if c != "batch_id"], "batch_id", "lane").join(
        status.hint("merge"), "message_id")


def retry_rounds(
    spark: SparkSession,
    data_dir: str,
    transport,
    max_attempts: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Resend the undelivered queue messages of the attempts table until each
    succeeds or reaches ``max_attempts``; per message, the final status.
    Messages that had used up their attempts before are flagged too."""
    out_dir = out_dir or new_run_dir(spark, "retry-rounds")
    records = load(spark, data_dir, "queue_records").withColumnRenamed("queue", "topic").withColumnRenamed(
        "enqueued_at", "timestamp").withColumn("key", F.lit(None).cast("string"))
    content = stream_delivery.queue_requests(records).drop("attempt")
    history = load(spark, data_dir, "attempts").where(F.col("flavour") == "queue")
    lane = stream_delivery.Lane("retry", "queue", partitions=8, max_rows=0, max_in_flight=160)

    def send(requests: DataFrame) -> DataFrame:
        routed = stream_delivery.spread(stream_delivery.with_form(requests), lane.partitions)
        sent = dlv.send_attempts(routed, transport, lane.share)
        return stream_delivery.as_attempts(sent, "queue", None, lane.name)

    open_messages = stored(due_messages(content, history, NO_LIMIT).select("message_id"), "undelivered")
    new = resend_rounds(content, history, send, max_attempts, f"{out_dir}/rounds")
    combined = history.select(*stream_delivery.ATTEMPT_COLUMNS).unionByName(
        new.select(*stream_delivery.ATTEMPT_COLUMNS))
    return delivery_status(combined.join(open_messages, "message_id"), max_attempts)


def delayed_retry_job(
    spark: SparkSession, data_dir: str, transport, rule: stream_retries.RetryRule = stream_retries.RetryRule(),
    out_dir: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Send the queue records as they stream in and retry failures after a
    delay, so that a short outage uses up no message's attempts; per message,
    its attempts and whether it was delivered.

    The table's files are read in place. Called again with the same
    ``out_dir``, the job goes on where it stopped.
    """
    out_dir = out_dir or new_run_dir(spark, "delayed-retry")
    stream = stream_table(spark, data_dir, "queue_records", src.QUEUE_RECORD_SCHEMA, files_per_batch)
    stream_retries.delayed_retry_stream(stream, transport, out_dir, rule).awaitTermination()
    stream_retries.finish_waiting(spark, transport, out_dir, rule)
    return stream_retries.settled(spark, out_dir)


def message_intake_job(
    spark: SparkSession, data_dir: str, now_ms: int = REPORT_CLOCK_MS,
    out_dir: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the topic records, write valid messages and quarantine the rest
    with a reason; returns all written records.

    The table's files are read in place; each micro-batch reads up to
    ``files_per_batch`` files (default: one per core), in parallel."""
    out_dir = out_dir or new_run_dir(spark, "intake")
    stream = stream_table(spark, data_dir, "topic_records", src.TOPIC_RECORD_SCHEMA, files_per_batch)
    intake.message_intake(stream, out_dir, f"{out_dir}/checkpoint", now_ms).awaitTermination()
    return read_written(spark, f"{out_dir}/records", intake.INTAKE_TABLE).drop("valid")


def intake_stream_counts(
    spark: SparkSession, data_dir: str, now_ms: int = REPORT_CLOCK_MS,
    out_dir: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Running valid/rejected counts per topic while the records stream in."""
    out_dir = out_dir or new_run_dir(spark, "intake-counts")
    stream = stream_table(spark, data_dir, "topic_records", src.TOPIC_RECORD_SCHEMA, files_per_batch)
    intake.intake_counts(stream, out_dir, f"{out_dir}/checkpoint", now_ms).awaitTermination()
    return intake.current_counts(spark, out_dir)


def report_stream_job(
    spark: SparkSession, data_dir: str, report_id: int = 0, out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the consumer report current while the topic log streams in; the
    final report equals the batch report of the same lines."""
    out_dir = out_dir or new_run_dir(spark, "report-stream")
    stream = stream_table(spark, data_dir, "topic_log", "log_file string, line_no bigint, line string", files_per_batch)
    stream_reports.report_stream(stream, report_id, out_dir, f"{out_dir}/checkpoint").awaitTermination()
    return stream_reports.current_report(spark, out_dir, "consumer")


def subject_report_stream_job(
    spark: SparkSession, data_dir: str, report_id: int = 0, out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the subject report current while the queue log streams in; the
    final report equals the batch report of the same lines."""
    out_dir = out_dir or new_run_dir(spark, "subject-report-stream")
    stream = stream_table(spark, data_dir, "queue_log", "log_file string, line_no bigint, line string", files_per_batch)
    stream_reports.subject_report_stream(stream, report_id, out_dir, f"{out_dir}/checkpoint").awaitTermination()
    return stream_reports.current_report(spark, out_dir, "subject")


def topic_redelivery_job(
    spark: SparkSession, data_dir: str, topics: str | None = None, kind: str = "topic", now_ms: int = REPORT_CLOCK_MS,
) -> DataFrame:
    """Publish every valid topic message that was never delivered to its topic
    again, once and unchanged, and return these messages.

    ``topics`` is the topic folder, or with ``kind="kafka"`` the bootstrap
    servers. Once the new copies are delivered, a further run leaves their
    messages out.
    """
    records = load(spark, data_dir, "topic_records")
    missing = stored(undelivered_messages(records, load(spark, data_dir, "attempts")), "undelivered")
    src.publish_messages(as_new_records(missing, records, now_ms), topics or f"{new_run_dir(spark, 'redelivery')}/topics", kind)
    return missing


def render_delivery_log(spark: SparkSession, data_dir: str, zone: str = "UTC", out_dir: str | None = None) -> DataFrame:
    """Every attempt as a consumer log line, written as text per flavour."""
    out_dir = out_dir or new_run_dir(spark, "delivery-log")
    lines = delivery_log.render_delivery_log(load(spark, data_dir, "attempts"), zone)
    delivery_log.write_delivery_log(lines, f"{out_dir}/lines")
    return lines
