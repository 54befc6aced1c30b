"""Message and attempt jobs over a folder of tables.

Records without a creation time are stamped with ``now_ms``; it defaults to
``REPORT_CLOCK_MS`` (the end of the reporting window) so that repeated runs
over the same tables give the same answer.  Pass the live clock when
decoding a feed as it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlane.operators import attempts as att
from sendlane.operators import logs as log_ops
from sendlane.operators import messages as msg
from sendlane.plans.logs import TOPIC_DELIVERIES_SQL
from sendlane.session import new_run_dir
from sendlane.sources.tables import load

REPORT_CLOCK_MS = 1711929600000  # 2024-04-01T00:00:00Z

_ENC = "replace(replace(replace(url_encode(coalesce({0}, '')), '%20', '+'), '%2A', '*'), '~', '%7E')"

FORM_REQUESTS_SQL = f"""
SELECT attempt_id,
       'from=' || {_ENC.format('sender')} || '&to=' || {_ENC.format('recipient')}
       || '&subject=' || {_ENC.format('subject')} || '&text=' AS form
FROM attempts
"""

OUTCOMES_SQL = """
SELECT attempt_id, CASE WHEN status = 200 THEN 'sent' WHEN status IS NULL THEN 'network_failure'
                        ELSE 'http_failure' END AS outcome
FROM attempts
"""

LATENCIES_SQL = "SELECT attempt_id, sent_ms - created_ms AS latency_ms FROM attempts"

PRIORITY_RULES_SQL = """
SELECT attempt_id,
       CASE WHEN contains(topic, 'high') THEN 'VIP' ELSE 'Standard' END AS build_tier,
       CASE WHEN starts_with(lower(topic), 'high') THEN 'high' WHEN starts_with(lower(topic), 'low') THEN 'low'
       END AS report_priority,
       CASE WHEN contains(upper(subject), 'VIP') THEN 'High' WHEN contains(upper(subject), 'STANDARD') THEN 'Low'
       END AS subject_class
FROM attempts
"""

QUEUE_DEFAULTS_SQL = f"""
WITH j AS (SELECT message_id, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM queue_records)
SELECT message_id,
       CASE WHEN coalesce(json_extract_string(v, '$.from'), '') = '' THEN '{msg.DEFAULT_FROM}'
            ELSE json_extract_string(v, '$.from') END AS sender,
       coalesce(json_extract_string(v, '$.to'), '') AS "to",
       coalesce(json_extract_string(v, '$.subject'), '') AS subject,
       coalesce(json_extract_string(v, '$.body'), '') AS body
FROM j
"""

THROUGHPUT_SQL = """
WITH g AS (
  SELECT flavour, topic, count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS deliveries,
         (max(sent_ms) FILTER (WHERE status = 200) - min(created_ms) FILTER (WHERE status = 200)) / 1000.0 AS span_s
  FROM attempts GROUP BY flavour, topic)
SELECT flavour, topic, attempts, deliveries, attempts - deliveries AS failed,
       (attempts - deliveries) / attempts AS error_rate, span_s::DOUBLE AS span_s,
       CASE WHEN deliveries > 0 AND span_s > 0 THEN deliveries / span_s::DOUBLE END AS throughput
FROM g
"""

BATCH_LATENCY_SQL = """
SELECT topic, batch_id, count(*) AS size, count(*) FILTER (WHERE status = 200) AS delivered,
       avg(sent_ms - created_ms) FILTER (WHERE status = 200) AS mean_ms,
       min(sent_ms - created_ms) FILTER (WHERE status = 200) AS min_ms,
       max(sent_ms - created_ms) FILTER (WHERE status = 200) AS max_ms
FROM attempts WHERE flavour = 'topic' AND batch_id IS NOT NULL GROUP BY topic, batch_id
"""

ERROR_BREAKDOWN_SQL = """
SELECT flavour, topic, CASE WHEN status IS NULL THEN 'network_failure' ELSE 'http_failure' END AS outcome,
       status, error, count(*) AS attempts, count(DISTINCT message_id) AS messages
FROM attempts WHERE status IS NULL OR status <> 200
GROUP BY ALL
"""

RETRY_CANDIDATES_SQL = """
WITH g AS (SELECT message_id, min(topic) AS topic, CAST(max(attempt) AS INTEGER) AS attempts_made,
                  max(sent_ms) AS last_sent_ms, count(*) FILTER (WHERE status = 200) AS ok
           FROM attempts WHERE flavour = 'queue' GROUP BY message_id)
SELECT message_id, topic, attempts_made, last_sent_ms, attempts_made >= 3 AS exhausted, attempts_made < 3 AS retry
FROM g WHERE ok = 0
"""


LOG_ATTEMPT_RECONCILE_SQL = f"""
WITH l AS (SELECT topic, consumer, count(*) AS log_deliveries FROM ({TOPIC_DELIVERIES_SQL}) GROUP BY ALL),
r AS (SELECT topic, consumer, count(*) AS recorded FROM attempts WHERE flavour = 'topic' AND status = 200 GROUP BY ALL)
SELECT coalesce(l.topic, r.topic) AS topic, coalesce(l.consumer, r.consumer) AS consumer,
       coalesce(log_deliveries, 0) AS log_deliveries, coalesce(recorded, 0) AS recorded,
       coalesce(log_deliveries, 0) - coalesce(recorded, 0) AS diff
FROM l FULL OUTER JOIN r ON l.topic = r.topic AND l.consumer = r.consumer
"""

HOURLY_PROFILE_SQL = """
SELECT flavour, topic, date_trunc('hour', make_timestamp(coalesce(sent_ms, created_ms) * 1000)) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS deliveries,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status IS NULL OR (status <> 200 AND status <> 429)) AS other_failures,
       avg(sent_ms - created_ms) FILTER (WHERE status = 200) AS mean_latency_ms,
       max(sent_ms - created_ms) FILTER (WHERE status = 200) AS max_latency_ms
FROM attempts GROUP BY ALL
"""

# SQL can't tell invalid records: those without attempts are all "waiting" here.
MESSAGE_TRACE_SQL = """
WITH r AS (SELECT 'topic' AS flavour, topic || '-' || partition || '-' || "offset" AS message_id, topic, epoch_ms(timestamp) AS appended_ms
           FROM topic_records
           UNION ALL SELECT 'queue', message_id, queue, epoch_ms(enqueued_at) FROM queue_records),
s AS (SELECT flavour, message_id, count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS deliveries,
             min(created_ms) AS created_ms, min(sent_ms) FILTER (WHERE status = 200) AS delivered_ms
      FROM attempts GROUP BY ALL)
SELECT flavour, message_id, topic, CASE WHEN deliveries > 0 THEN 'delivered' WHEN attempts > 0 THEN 'failed' ELSE 'waiting' END AS state,
       coalesce(attempts, 0) AS attempts, coalesce(deliveries, 0) AS deliveries, created_ms, appended_ms, delivered_ms,
       appended_ms - created_ms AS before_broker_ms, delivered_ms - appended_ms AS after_broker_ms
FROM r LEFT JOIN s USING (flavour, message_id)
"""


def decode_messages(spark: SparkSession, data_dir: str, now_ms: int = REPORT_CLOCK_MS) -> DataFrame:
    """Every topic record decoded, with a validity flag."""
    decoded = msg.decode_messages(load(spark, data_dir, "topic_records"), now_ms)
    return decoded.select("message_id", "topic", "to", "subject", "body", "created_ms", "valid")


def split_invalid(
    spark: SparkSession, data_dir: str, now_ms: int = REPORT_CLOCK_MS, out_dir: str | None = None
) -> DataFrame:
    """Write valid messages and a quarantine of rejected records in one pass
    (``side=messages`` and ``side=quarantine`` folders), then return every
    record's side and reason from what was written."""
    out_dir = out_dir or new_run_dir(spark, "intake-split")
    decoded = msg.decode_messages(load(spark, data_dir, "topic_records"), now_ms)
    sides = decoded.withColumn(
        "side", F.when(F.col("reject_reason").isNull(), F.lit("messages")).otherwise(F.lit("quarantine"))
    ).drop("valid")
    sides.write.mode("overwrite").partitionBy("side").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.select(
        "message_id", (F.col("side") == "messages").alias("is_valid"), "reject_reason"
    )


def apply_defaults(spark: SparkSession, data_dir: str, default_from: str = msg.DEFAULT_FROM) -> DataFrame:
    return msg.apply_defaults(load(spark, data_dir, "queue_records"), "queue", default_from)


def build_requests(spark: SparkSession, data_dir: str, body: str = "") -> DataFrame:
    return msg.build_requests(load(spark, data_dir, "attempts"), body)


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.classify_outcomes(load(spark, data_dir, "attempts"))


def with_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.with_latency(load(spark, data_dir, "attempts")).select("attempt_id", "latency_ms")


def with_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.with_priority(load(spark, data_dir, "attempts"))


def reconcile(spark: SparkSession, data_dir: str, now_ms: int = REPORT_CLOCK_MS) -> DataFrame:
    published = att.published_messages(
        load(spark, data_dir, "topic_records"), load(spark, data_dir, "queue_records"), now_ms
    )
    return att.reconcile(published, load(spark, data_dir, "attempts"))


def throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.throughput_report(load(spark, data_dir, "attempts"))


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.batch_latency(load(spark, data_dir, "attempts"))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.error_breakdown(load(spark, data_dir, "attempts"))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.latency_quantiles_approx(load(spark, data_dir, "attempts"))


def distinct_recipients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.distinct_recipients_approx(load(spark, data_dir, "attempts"))


def retry_candidates(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    return att.retry_candidates(load(spark, data_dir, "attempts"), max_attempts)


def log_attempt_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = log_ops.parse_topic_log(load(spark, data_dir, "topic_log"))
    return att.log_attempt_reconcile(deliveries, load(spark, data_dir, "attempts"))


def hourly_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.hourly_delivery_profile(load(spark, data_dir, "attempts"))


def message_trace_job(spark: SparkSession, data_dir: str, now_ms: int = REPORT_CLOCK_MS) -> DataFrame:
    """What became of every message, and whether it was held up before or after the broker took it."""
    return att.trace_messages(*(load(spark, data_dir, name) for name in ("topic_records", "queue_records", "attempts")), now_ms)
