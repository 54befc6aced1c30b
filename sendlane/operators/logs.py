"""Operators over consumer-log lines.

Inputs are DataFrames of log lines with at least a ``line`` column; the
table form also carries ``log_file`` and ``line_no``.  Every operator is a
narrow projection/filter or a hash aggregation with map-side partial
aggregation, so a hot topic, consumer or file cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlane.functions.columns import after_first, evaluate_once, strip_ws
from sendlane.functions.patterns import (
    ANNOUNCEMENT_MARKER,
    LAG,
    QUEUE_DELIVERY_MARKER,
    QUEUE_ERROR_TOKEN,
    RANGE,
    STARTED_CLASS,
    SUBJECT_LABEL,
    TOPIC_DELIVERY_LABELS,
    TOPIC_DELIVERY_MARKER,
    TOPIC_ERROR_TOKEN,
    WS,
    WS_CHARS,
)
from sendlane.functions.priority import subject_class

POSITION_COLUMNS = ("log_file", "line_no")
CLASSES = ("High", "Low")
UNKNOWN_RANGE = "Unknown"


def topic_parts(line: Column) -> Column:
    """What stands between the bars of a line that may be a delivery, cut once
    per line (see :func:`evaluate_once`); null for any other line."""
    return evaluate_once(F.when(line.contains(TOPIC_DELIVERY_MARKER), F.split(line, r"\|")))


def topic_delivery_start(parts: Column) -> Column:
    """The number of the part that a delivery starts with; null when there is none.

    A delivery is the first five neighbouring parts with the labels in their
    order: the first part contains its label, the others begin with theirs.
    """
    topic, consumer, recipient, created, sent = TOPIC_DELIVERY_LABELS

    def begins(i: Column) -> Column:
        part = [F.get(parts, i + F.lit(n)) for n in range(5)]
        return (
            part[0].contains(topic) & ~part[0].endswith(topic)
            & F.ltrim(part[1], F.lit(WS_CHARS)).startswith(consumer) & F.ltrim(part[2], F.lit(WS_CHARS)).startswith(recipient)
            & part[3].rlike(rf"(?U)^{WS}*{created}{WS}*[0-9]+{WS}*\z") & part[4].rlike(rf"(?U)^{WS}*{sent}{WS}*[0-9]")
        )

    # Most lines have just these five parts, so they need no search, which is slower.
    others = F.filter(F.sequence(F.lit(0), F.size(parts) - F.lit(5)), begins)
    return evaluate_once(F.when(F.size(parts) == 5, F.when(begins(F.lit(0)), F.lit(0))).otherwise(F.get(others, F.lit(0))))


def topic_delivery_record(parts: Column, start: Column) -> Column:
    """Topic, consumer, created_ms and sent_ms of a delivery as one struct;
    null when there is none. A number is null when it does not fit in 64 bits."""
    label = TOPIC_DELIVERY_LABELS[0]
    first, consumer, created, sent = (F.get(parts, start + F.lit(n)) for n in (0, 1, 3, 4))
    digits = F.regexp_extract(sent, "[0-9]+", 0)
    return evaluate_once(F.when(start.isNotNull(), F.struct(
        strip_ws(F.substr(first, F.instr(first, label) + F.lit(len(label)))).alias("topic"),
        strip_ws(after_first(consumer, ":")).alias("consumer"),
        strip_ws(after_first(created, ":")).try_cast("bigint").alias("created_ms"),
        digits.try_cast("bigint").alias("sent_ms"),
    )))


def topic_delivery_fields(record: Column) -> dict[str, Column]:
    """Columns of a staged delivery record; all null when the line is not a
    delivery.  A line whose creation or send time does not fit in 64 bits
    is dropped."""
    ok = record.getField("created_ms").isNotNull() & record.getField("sent_ms").isNotNull()
    return {name: F.when(ok, record.getField(name)) for name in ("topic", "consumer", "created_ms", "sent_ms")}


def stage_topic_records(lines: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep`` columns plus ``__record``: lines are cut, searched and
    read in one projection each, once per line."""
    staged = lines.select(*keep, topic_parts(F.col("line")).alias("__parts"))
    names = [c for c in staged.columns if c != "__parts"]
    found = staged.select("*", topic_delivery_start(F.col("__parts")).alias("__start"))
    return found.select(*names, topic_delivery_record(F.col("__parts"), F.col("__start")).alias("__record"))


def parse_topic_log(lines: DataFrame) -> DataFrame:
    """Topic delivery lines with topic, consumer, created, sent and latency.

    Latency is sent minus created in milliseconds; negative values are kept.
    Repeated lines stay repeated; every other line is dropped.
    """
    keep = [c for c in POSITION_COLUMNS if c in lines.columns]
    staged = stage_topic_records(lines, *keep)
    f = topic_delivery_fields(F.col("__record"))
    parsed = staged.select(*keep, *(expr.alias(name) for name, expr in f.items()))
    return parsed.where(F.col("sent_ms").isNotNull()).withColumn(
        "latency_ms", F.col("sent_ms") - F.col("created_ms")
    )


def after_subject_label(line: Column) -> Column:
    """The text after a queue line's subject label, cut once per line; null when there is none."""
    return evaluate_once(F.when(F.lower(line).contains(QUEUE_DELIVERY_MARKER), F.get(F.split(line, SUBJECT_LABEL, 2), F.lit(1))))


def queue_delivery_record(text: Column) -> Column:
    """Subject and lag of a queue delivery as one struct, computed once per
    line: the subject ends at the first bar, and the lag comes after it.
    Null when either is missing."""
    return evaluate_once(F.when(text.contains("|"), F.struct(
        strip_ws(F.substring_index(text, "|", 1)).alias("subject"),
        F.regexp_extract(after_first(text, "|"), LAG, 1).try_cast("bigint").alias("lag_ms"),
    )))


def queue_delivery_fields(record: Column) -> dict[str, Column]:
    """Subject and lag of a staged queue delivery record; null when none."""
    ok = record.getField("lag_ms").isNotNull()
    return {"subject": F.when(ok, record.getField("subject")), "lag_ms": record.getField("lag_ms")}


def parse_queue_log(lines: DataFrame) -> DataFrame:
    """Queue delivery lines with trimmed subject (case kept) and lag in ms."""
    keep = [c for c in POSITION_COLUMNS if c in lines.columns]
    staged = lines.select(*keep, after_subject_label(F.col("line")).alias("__text"))
    staged = staged.select(*keep, queue_delivery_record(F.col("__text")).alias("__record"))
    f = queue_delivery_fields(F.col("__record"))
    parsed = staged.select(*keep, f["subject"].alias("subject"), f["lag_ms"].alias("lag_ms"))
    return parsed.where(F.col("lag_ms").isNotNull())


def announcement_record(line: Column) -> Column:
    """Class word (as written) and range of a worker announcement as one
    struct, computed once per line: the range comes after the class. Null
    when either is missing."""
    found = F.regexp_extract(F.get(F.split(line, STARTED_CLASS, 2), F.lit(1)), RANGE, 1)
    return evaluate_once(F.when(F.lower(line).contains(ANNOUNCEMENT_MARKER) & (found != ""), F.struct(
        F.regexp_extract(line, STARTED_CLASS, 1).alias("class"), found.alias("range"),
    )))


def announcement_fields(record: Column) -> dict[str, Column]:
    """Class and range of a staged announcement record; null when none."""
    return {"class": record.getField("class"), "range": record.getField("range")}


def parse_concurrency(lines: DataFrame) -> DataFrame:
    """High/Low worker announcements with their log position.

    ``class`` is the word as written in the line (``High``, ``high``, ...).
    """
    keep = [c for c in POSITION_COLUMNS if c in lines.columns]
    staged = lines.select(*keep, announcement_record(F.col("line")).alias("__record"))
    f = announcement_fields(F.col("__record"))
    return staged.select(*keep, f["class"].alias("class"), f["range"].alias("range")).where(
        F.col("class").isNotNull()
    )


def error_flag(line: Column, flavour: str) -> Column:
    """True when a line counts as an error line for the flavour."""
    if flavour == "topic":
        return line.contains(TOPIC_ERROR_TOKEN)
    if flavour == "queue":
        return F.lower(line).contains(QUEUE_ERROR_TOKEN)
    raise ValueError(f"unknown flavour {flavour!r}")


def count_errors(lines: DataFrame, flavour: str) -> DataFrame:
    """One row: the number of error lines of the whole log."""
    return lines.agg(F.count_if(error_flag(F.col("line"), flavour)).alias("total_errors")).select(
        F.lit(flavour).alias("flavour"), F.col("total_errors").cast("bigint")
    )


def grand_total(lines: DataFrame) -> DataFrame:
    """One row: the number of topic delivery lines, every topic included."""
    staged = stage_topic_records(lines)
    sent = topic_delivery_fields(F.col("__record"))["sent_ms"]
    return staged.agg(F.count_if(sent.isNotNull()).cast("bigint").alias("grand_total_mails"))


def latest_concurrency(announcements: DataFrame) -> DataFrame:
    """Last announced range per class, by (log_file, line_no); 'Unknown' if none.

    Only the spellings ``High`` and ``Low`` take effect.  Always two rows.
    """
    spark = announcements.sparkSession
    last = (
        announcements.where(F.col("class").isin(*CLASSES))
        .groupBy("class")
        .agg(F.max_by("range", F.struct(*POSITION_COLUMNS)).alias("range"))
    )
    classes = spark.createDataFrame([(c,) for c in CLASSES], "class string")
    return classes.join(last, "class", "left").select(
        "class", F.coalesce("range", F.lit(UNKNOWN_RANGE)).alias("range")
    )


def attach_concurrency(report: DataFrame, settings: DataFrame) -> DataFrame:
    """Attach the concurrency range of each subject's class, else 'Unknown'.

    ``settings`` has at most one row per class (two rows), so it is broadcast.
    """
    with_class = report.withColumn("__class", subject_class(F.col("subject")))
    joined = with_class.join(
        F.broadcast(settings.withColumnRenamed("class", "__class").withColumnRenamed("range", "__range")),
        "__class",
        "left",
    )
    return joined.withColumn("concurrency", F.coalesce("__range", F.lit(UNKNOWN_RANGE))).drop(
        "__class", "__range"
    )


def order_report(deliveries: DataFrame) -> DataFrame:
    """Number (topic, consumer) groups by their first line in the log."""
    from sendlane.operators.ordering import number_rows

    # First line per file (a hash aggregation over all deliveries), then the
    # first file over those few rows.
    per_file = deliveries.groupBy("topic", "consumer", "log_file").agg(F.min("line_no").alias("line_no"))
    firsts = per_file.groupBy("topic", "consumer").agg(F.min(F.struct(*POSITION_COLUMNS)).alias("__first"))
    firsts = firsts.select(
        "topic",
        "consumer",
        F.col("__first.log_file").alias("first_log_file"),
        F.col("__first.line_no").alias("first_line_no"),
    )
    numbered = number_rows(
        firsts,
        [F.col("first_log_file"), F.col("first_line_no"), F.col("topic"), F.col("consumer")],
        name="row_order",
    )
    return numbered.withColumn("row_order", F.col("row_order").cast("int"))
