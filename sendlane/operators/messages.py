"""Message operators: build, encode, decode, validate, default and turn
messages into send requests; classify and annotate delivery attempts.

All are narrow (row-wise) transformations built from built-in functions,
so they work unchanged on batch and streaming DataFrames and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlane.functions import messages as msg
from sendlane.functions.priority import build_tier, report_priority, subject_class

# Sender used when a message carries none; the topic flavour always uses it.
DEFAULT_FROM = "sender@example.com"
# Body the topic producer puts in every generated message.
TOPIC_BODY = "Please process immediately."


def record_message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Identity of a topic record: topic, partition and offset joined by '-'."""
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))


def build_topic_messages(recipients: DataFrame, topic: str, created_ms: int) -> DataFrame:
    """Topic messages for numbered rows (column ``i``).

    The tier is ``VIP`` when the topic contains ``high`` (case-sensitive),
    else ``Standard``; key, recipient and subject are numbered by ``i``.
    """
    tier = build_tier(F.lit(topic))
    i = F.col("i").cast("string")
    return recipients.select(
        F.col("i").cast("bigint").alias("i"),
        F.lit(topic).alias("topic"),
        F.concat(F.lit("key-"), i).alias("key"),
        F.concat(F.lit("user-"), i, F.lit("@"), F.lower(tier), F.lit(".com")).alias("to"),
        F.concat(tier, F.lit(" Alert #"), i).alias("subject"),
        F.lit(TOPIC_BODY).alias("body"),
        F.lit(created_ms).cast("bigint").alias("created_ms"),
    )


def build_queue_messages(
    recipients: DataFrame, queue: str, subject: str, sender: str, body: str, created_ms: int
) -> DataFrame:
    """Queue messages for numbered rows: fixed sender and body, numbered
    recipient, the tier name as subject."""
    return recipients.select(
        F.col("i").cast("bigint").alias("i"),
        F.lit(queue).alias("queue"),
        F.lit(sender).alias("from"),
        F.concat(F.lit("user-"), F.col("i").cast("string"), F.lit("@student.com")).alias("to"),
        F.lit(subject).alias("subject"),
        F.lit(body).alias("body"),
        F.lit(created_ms).cast("bigint").alias("created_ms"),
    )


def encode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``value``: the JSON record of to, subject, body and createdAt."""
    value = msg.encode_value(F.col("to"), F.col("subject"), F.col("body"), F.col("created_ms"))
    return messages.select(*keep, value.alias("value"))


def decode_messages(records: DataFrame, now_ms: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records into message fields with a validity flag and a
    reject reason.  An absent ``createdAt`` takes ``now_ms``.  ``keep`` names
    extra input columns to carry along."""
    staged = records.withColumn("__parsed", msg.parse_value(F.col("value"))).withColumn(
        "__decoded", msg.decode_record(F.col("value"), F.lit(now_ms).cast("bigint"), F.col("__parsed")))
    d = msg.decoded_fields(F.col("__decoded"))
    return staged.select(
        record_message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("message_id"),
        "topic",
        "partition",
        "offset",
        d.to.alias("to"),
        d.subject.alias("subject"),
        d.body.alias("body"),
        d.created_ms.alias("created_ms"),
        d.reject_reason.alias("reject_reason"),
        *keep,
    ).withColumn("valid", F.col("reject_reason").isNull())


def split_invalid(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complementary filters: (valid messages, rejected records with reason)."""
    return decoded.where(F.col("reject_reason").isNull()), decoded.where(F.col("reject_reason").isNotNull())


def apply_defaults(
    queue_records: DataFrame,
    flavour: str = "queue",
    default_from: str = DEFAULT_FROM,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Sender and field defaults before sending.

    Queue: an absent, null or empty sender becomes ``default_from``; absent
    or null ``to``, ``subject`` and ``body`` become ''.  White space and case
    are kept.  Topic: the sender is always ``default_from``.  ``keep`` names
    extra input columns to carry along.
    """
    obj = F.try_parse_json(F.col("value"))
    given_from = F.try_variant_get(obj, "$.from", "string")
    if flavour == "topic":
        sender = F.lit(default_from)
    else:
        sender = F.when(given_from.isNull() | (given_from == ""), F.lit(default_from)).otherwise(given_from)
    return queue_records.select(
        "message_id",
        *keep,
        sender.alias("sender"),
        msg.string_or_empty(obj, "to").alias("to"),
        msg.string_or_empty(obj, "subject").alias("subject"),
        msg.string_or_empty(obj, "body").alias("body"),
    )


def build_requests(attempts: DataFrame, body: str | Column = "", keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Form-encoded request body: from, to, subject, text in that order.

    The authorisation header is added by the transport at send time and is
    never stored with the request.  ``keep`` adds input columns to carry.
    """
    text = body if isinstance(body, Column) else F.lit(body)
    form = F.concat(
        F.lit("from="), msg.form_encode(F.col("sender")),
        F.lit("&to="), msg.form_encode(F.col("recipient")),
        F.lit("&subject="), msg.form_encode(F.col("subject")),
        F.lit("&text="), msg.form_encode(text),
    )
    return attempts.select("attempt_id", *keep, form.alias("form"))


def outcome(status: Column) -> Column:
    """'sent' only for HTTP 200, 'network_failure' without a status,
    'http_failure' for every other code."""
    return (
        F.when(status == 200, F.lit("sent"))
        .when(status.isNull(), F.lit("network_failure"))
        .otherwise(F.lit("http_failure"))
    )


def classify_outcomes(attempts: DataFrame) -> DataFrame:
    return attempts.select("attempt_id", outcome(F.col("status")).alias("outcome"))


def with_latency(attempts: DataFrame) -> DataFrame:
    """End-to-end latency in ms (sent minus created); null when either is
    missing, negative values kept."""
    return attempts.withColumn("latency_ms", F.col("sent_ms") - F.col("created_ms"))


def with_priority(attempts: DataFrame) -> DataFrame:
    """The three priority rules side by side."""
    return attempts.select(
        "attempt_id",
        build_tier(F.col("topic")).alias("build_tier"),
        report_priority(F.col("topic")).alias("report_priority"),
        subject_class(F.col("subject")).alias("subject_class"),
    )
