"""Summaries of archived consumer and subject reports.

Report tables hold one row per run and consumer or subject, so they are
small next to the logs, but every operator is still a plain aggregation,
union or distributed sort; none collects a table to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlane.operators.ordering import number_rows

_RANGE = r"^([0-9]+)-([0-9]+)\z"


def concurrency_bounds(concurrency: Column) -> tuple[Column, Column]:
    """Integer lower and upper bound of a ``min-max`` range; both null when
    the text is not of that form (``Unknown``) or a bound overflows."""
    low = F.regexp_extract(concurrency, _RANGE, 1).try_cast("int")
    high = F.regexp_extract(concurrency, _RANGE, 2).try_cast("int")
    both = low.isNotNull() & high.isNotNull()
    return F.when(both, low), F.when(both, high)


def consumer_label(topic: Column, consumer: Column) -> Column:
    """``High: 3``: the topic's first dash-separated word, capitalised
    (first letter upper, rest lower), then the consumer."""
    word = F.split_part(topic, F.lit("-"), F.lit(1))
    capitalised = F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 30)))
    return F.concat(capitalised, F.lit(": "), consumer)


def topic_summary(report: DataFrame) -> DataFrame:
    """Per run and topic: largest maximum and unweighted mean of consumer means."""
    return report.groupBy("experiment", "report_id", "topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("avg_s").alias("avg_s"),
        F.max("max_s").alias("max_s"),
    )


def consumer_volume(report: DataFrame) -> DataFrame:
    """Per run and consumer label: mean mails over repeated rows, high flag."""
    labelled = report.withColumn("label", consumer_label(F.col("topic"), F.col("consumer")))
    return labelled.groupBy("experiment", "report_id", "label").agg(
        F.avg("total_mails").alias("mails")
    ).withColumn("is_high", F.col("label").contains("High"))


def normalize_subject_report(report: DataFrame) -> DataFrame:
    """``STANDARD`` becomes ``STD``, the run id becomes text, and the range is
    split into numeric bounds."""
    low, high = concurrency_bounds(F.col("concurrency"))
    return report.select(
        "experiment",
        F.col("report_id").cast("string").alias("run"),
        F.when(F.col("subject") == "STANDARD", F.lit("STD")).otherwise(F.col("subject")).alias("subject"),
        "concurrency",
        low.alias("min_conc"),
        high.alias("max_conc"),
        "avg_s",
        "max_s",
        "total_mails",
        "total_errors",
    )


def subject_summary(report: DataFrame) -> DataFrame:
    """Per run and normalised subject: means of time, volume and bounds."""
    low, high = concurrency_bounds(F.col("concurrency"))
    normalised = report.select(
        "experiment",
        "report_id",
        F.when(F.col("subject") == "STANDARD", F.lit("STD")).otherwise(F.col("subject")).alias("subject"),
        "avg_s",
        "max_s",
        "total_mails",
        low.alias("min_conc"),
        high.alias("max_conc"),
    )
    return normalised.groupBy("experiment", "report_id", "subject").agg(
        F.avg("avg_s").alias("avg_s"),
        F.avg("max_s").alias("max_s"),
        F.avg("total_mails").alias("total_mails"),
        F.avg("min_conc").alias("min_conc"),
        F.avg("max_conc").alias("max_conc"),
    )


def concurrency_profile(reports: DataFrame) -> DataFrame:
    """Across experiments: mean of means and mean of maxima per subject and range."""
    grouped = reports.groupBy("subject", "concurrency").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("avg_s").alias("avg_s"), F.avg("max_s").alias("max_s")
    )
    low, high = concurrency_bounds(F.col("concurrency"))
    return grouped.select("subject", "concurrency", low.alias("min_conc"), high.alias("max_conc"),
                          "rows", "avg_s", "max_s")


def sort_by_concurrency(report: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number rows by range lower bound, upper bound (unknown ranges last),
    subject, experiment and run id."""
    low, high = concurrency_bounds(F.col("concurrency"))
    keyed = report.select("experiment", "report_id", "subject", "concurrency",
                          low.alias("__low"), high.alias("__high"))
    order = [F.col("__low").asc_nulls_last(), F.col("__high").asc_nulls_last(),
             F.col("subject").asc_nulls_last(), F.col("experiment").asc_nulls_last(),
             F.col("report_id").asc_nulls_last()]
    return number_rows(keyed, order, name="sort_rank", partitions=partitions).select(
        "experiment", "report_id", "subject", "concurrency", F.col("sort_rank").cast("bigint")
    )


COMBINED_COLUMNS = [
    "kind", "experiment", "report_id", "topic", "consumer", "subject", "concurrency",
    "total_mails", "avg_s", "max_s", "grand_total_mails", "total_errors",
]


def combine_reports(consumer_reports: DataFrame, subject_reports: DataFrame) -> DataFrame:
    """Both report kinds in one table by column name, duplicates kept."""
    a = consumer_reports.withColumn("kind", F.lit("consumer"))
    b = subject_reports.withColumn("kind", F.lit("subject"))
    return a.unionByName(b, allowMissingColumns=True).select(*COMBINED_COLUMNS)


def consumer_skew(report: DataFrame) -> DataFrame:
    """Per run and topic: consumers with mail, total mails, the largest
    consumer's share and the skew factor (largest share × consumers; 1.0 is
    an even spread), from per-consumer volumes with repeated rows averaged."""
    per_consumer = report.groupBy("experiment", "report_id", "topic", "consumer").agg(
        F.avg("total_mails").alias("mails")
    )
    per_run = per_consumer.groupBy("experiment", "report_id", "topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("consumers"),
        F.sum("mails").alias("total_mails"),
        F.max("mails").alias("__largest"),
    )
    share = F.when(F.col("total_mails") > 0, F.col("__largest") / F.col("total_mails"))
    return per_run.select(
        "experiment", "report_id", "topic", "consumers", "total_mails",
        share.alias("max_share"),
        (share * F.col("consumers")).alias("skew"),
    )
