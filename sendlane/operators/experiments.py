"""Experiment analysis: compare tuning arms, warm-up, workload balance,
ranking, capacity checks and load scaling.

Inputs are archived reports, the ``arms`` table mapping each analysed run to
an experiment arm and scenario, and the ``scenarios`` table of settings.
Windows are always partitioned by experiment/arm/topic or run, so each window
group is the handful of runs or consumers of one configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendlane.functions.priority import report_priority, subject_class

RUN_KEYS = ["experiment", "report_id"]
SETTINGS = ("partitions", "consumers", "threads", "batch", "poll_wait_ms")


def with_arms(report: DataFrame, arms: DataFrame) -> DataFrame:
    """Report rows of runs that belong to an arm (others are dropped).

    ``arms`` has one row per run (repeated rows of a run are copies), so the
    join never multiplies report rows.
    """
    return report.join(arms.select(*RUN_KEYS, "arm", "scenario").distinct(), RUN_KEYS)


def _pct_change(value: str, base: str):
    return F.when(
        (F.col("arm") != 0) & F.col(base).isNotNull() & (F.col(base) != 0),
        F.lit(100.0) * (F.col(value) - F.col(base)) / F.col(base),
    )


def compare_arms(report: DataFrame, arms: DataFrame) -> DataFrame:
    """Per experiment, arm and topic: mean of means, mean of maxima, true
    maximum and their percent change against arm 0 (unrounded)."""
    per_arm = with_arms(report, arms).groupBy("experiment", "arm", "topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("avg_s").alias("mean_avg_s"),
        F.avg("max_s").alias("mean_max_s"),
        F.max("max_s").alias("true_max_s"),
    )
    base = per_arm.where(F.col("arm") == 0).select(
        "experiment", "topic", F.col("mean_avg_s").alias("__base_avg"), F.col("mean_max_s").alias("__base_max")
    )
    joined = per_arm.join(base, ["experiment", "topic"], "left")
    return joined.select(
        "experiment", "arm", "topic", "rows", "mean_avg_s", "mean_max_s", "true_max_s",
        _pct_change("mean_avg_s", "__base_avg").alias("pct_change_avg"),
        _pct_change("mean_max_s", "__base_max").alias("pct_change_max"),
    )


def warmup_trend(report: DataFrame, arms: DataFrame) -> DataFrame:
    """Each run's mean latency against the previous run of the same arm."""
    per_run = with_arms(report, arms).groupBy("experiment", "arm", "topic", "report_id").agg(
        F.avg("avg_s").alias("avg_s")
    )
    w = Window.partitionBy("experiment", "arm", "topic").orderBy("report_id")
    return per_run.select(
        "experiment", "arm", "topic", "report_id",
        (F.row_number().over(w) - 1).cast("int").alias("run_index"),
        "avg_s",
        F.lag("avg_s").over(w).alias("prev_avg_s"),
    ).withColumn("delta_s", F.col("avg_s") - F.col("prev_avg_s"))


def workload_balance(report: DataFrame, arms: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per run and topic, every configured consumer's share of the mails;
    configured consumers without mails are shown as idle."""
    rows = with_arms(report, arms).withColumn(
        "priority", F.when(F.lower("topic").startswith("high"), F.lit("high")).otherwise(F.lit("low"))
    )
    # Rows of a scenario and priority are copies, so distinct keeps one.
    settings = scenarios.select("scenario", "priority", F.col("consumers").alias("__configured")).distinct()
    runs = rows.select("experiment", "report_id", "topic", "scenario", "priority").distinct().join(
        settings, ["scenario", "priority"], "left"
    )
    configured = runs.where(F.col("__configured") > 0).select(
        "experiment", "report_id", "topic",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("__configured") - 1), lambda i: i.cast("string"))).alias(
            "consumer"
        ),
    )
    present = rows.groupBy("experiment", "report_id", "topic", "consumer").agg(
        F.sum("total_mails").alias("total_mails")
    )
    slots = configured.unionByName(present.select("experiment", "report_id", "topic", "consumer")).distinct()
    full = slots.join(present, ["experiment", "report_id", "topic", "consumer"], "left").withColumn(
        "total_mails", F.coalesce("total_mails", F.lit(0)).cast("bigint")
    )
    run_total = F.sum("total_mails").over(Window.partitionBy("experiment", "report_id", "topic"))
    return full.select(
        "experiment", "report_id", "topic", "consumer", "total_mails",
        F.when(run_total != 0, F.col("total_mails") / run_total).alias("share"),
        (F.col("total_mails") == 0).alias("idle"),
    )


def rank_arms(consumer_reports: DataFrame, subject_reports: DataFrame, arms: DataFrame, k: int = 3) -> DataFrame:
    """Rank arms within each experiment by high-priority mean latency (then
    low-priority, then arm number) and keep the best ``k``."""
    topic_rows = consumer_reports.select(
        *RUN_KEYS, "avg_s",
        F.lower("topic").startswith("high").alias("is_high"),
        F.lower("topic").startswith("low").alias("is_low"),
    )
    subject_rows = subject_reports.select(
        *RUN_KEYS, "avg_s",
        F.upper("subject").contains("VIP").alias("is_high"),
        (F.upper("subject").contains("STANDARD") & ~F.upper("subject").contains("VIP")).alias("is_low"),
    )
    rows = with_arms(topic_rows.unionByName(subject_rows), arms)
    per_arm = rows.groupBy("experiment", "arm").agg(
        F.avg(F.when(F.col("is_high"), F.col("avg_s"))).alias("high_avg_s"),
        F.avg(F.when(F.col("is_low"), F.col("avg_s"))).alias("low_avg_s"),
    )
    scenario_of_arm = arms.groupBy("experiment", "arm").agg(F.min("scenario").alias("scenario"))
    w = Window.partitionBy("experiment").orderBy(
        F.col("high_avg_s").asc_nulls_last(), F.col("low_avg_s").asc_nulls_last(), F.col("arm")
    )
    ranked = per_arm.join(scenario_of_arm, ["experiment", "arm"], "left").withColumn(
        "rank", F.row_number().over(w).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select(
        "experiment", "arm", "scenario", "high_avg_s", "low_avg_s", "rank"
    )


def check_capacity(scenarios: DataFrame, limit: int = 800) -> DataFrame:
    """Topic configurations: partitions = consumers = threads on every
    priority, and Σ consumers × batch under the connection budget."""
    topic = scenarios.where(F.col("flavour") == "topic")
    load_term = F.col("consumers").cast("bigint") * F.col("batch").cast("bigint")
    aligned_row = F.coalesce(
        (F.col("partitions") == F.col("consumers")) & (F.col("consumers") == F.col("threads")), F.lit(False)
    )
    per = topic.groupBy("scenario").agg(
        F.when(F.count_if(load_term.isNull()) == 0, F.sum(load_term)).alias("socket_load"),
        F.bool_and(aligned_row).alias("aligned"),
    )
    return per.select(
        "scenario",
        F.col("socket_load").cast("bigint"),
        "aligned",
        (F.col("socket_load") < F.lit(limit)).alias("within_limit"),
    ).withColumn("ok", F.col("aligned") & F.col("within_limit"))


def load_scaling(report: DataFrame, arms: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One configuration under different loads: mean latency per load and its
    ratio to the smallest load of the same configuration and priority."""
    rows = with_arms(report, arms).withColumn("priority", report_priority(F.col("topic"))).where(
        F.col("priority").isNotNull()
    )
    settings = scenarios.select(
        "scenario", "priority", "num_mails",
        F.concat_ws("/", *(F.col(c).cast("string") for c in
                          ("partitions", "consumers", "threads", "batch", "poll_wait_ms"))).alias("config"),
    ).distinct()
    joined = rows.join(settings, ["scenario", "priority"])
    per_load = joined.groupBy("config", "priority", "num_mails").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("avg_s").alias("avg_s"), F.avg("max_s").alias("max_s")
    )
    w = Window.partitionBy("config", "priority").orderBy(F.col("num_mails").asc_nulls_last())
    smallest = F.first("avg_s").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per_load.withColumn("ratio_avg", F.try_divide(F.col("avg_s"), smallest))


def compare_brokers(consumer_reports: DataFrame, subject_reports: DataFrame, arms: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Topic system against queue system under the same load, by priority.

    Consumer reports come from topics, subject reports from queues. Means are
    weighted by mails. Rows are first reduced to one for each run, so runs are
    counted without a distinct count. Rows without a priority, an arm or a
    scenario of that priority are left out.
    """
    figures = ("avg_s", "max_s", "total_mails")
    rows = consumer_reports.select(
        F.lit("topic").alias("system"), report_priority(F.col("topic")).alias("priority"), *RUN_KEYS, *figures
    ).unionByName(subject_reports.select(
        F.lit("queue").alias("system"), F.lower(subject_class(F.col("subject"))).alias("priority"), *RUN_KEYS, *figures
    ))
    runs = rows.where("priority is not null").groupBy("system", "priority", *RUN_KEYS).agg(
        F.sum(F.col("avg_s") * F.col("total_mails")).alias("mail_seconds"), F.sum("total_mails").alias("mails"), F.max("max_s").alias("max_s")
    )
    loads = scenarios.select("scenario", "priority", "num_mails").distinct()

    def of(system: str) -> list:
        own = F.col("system") == system
        mean = F.try_divide(F.sum(F.when(own, F.col("mail_seconds"))), F.sum(F.when(own, F.col("mails"))))
        return [F.count_if(own).alias(f"{system}_runs"), mean.alias(f"{system}_avg_s"), F.max(F.when(own, F.col("max_s"))).alias(f"{system}_max_s")]

    return (
        with_arms(runs, arms).join(loads, ["scenario", "priority"])
        .groupBy("priority", F.col("num_mails").cast("bigint").alias("num_mails")).agg(*of("topic"), *of("queue"))
        .withColumn("ratio_avg", F.try_divide("topic_avg_s", "queue_avg_s"))
    )


def sweep_settings(report: DataFrame, arms: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Latency by the value of each tuning setting, for every priority and load,
    and how far it lies above the best value of that setting."""
    runs = report.select(report_priority(F.col("topic")).alias("priority"), *RUN_KEYS, "avg_s", "max_s").where("priority is not null")
    runs = runs.groupBy("priority", *RUN_KEYS).agg(
        F.count("*").alias("rows"), F.sum("avg_s").alias("avg_s"), F.sum("max_s").alias("max_s")
    )
    settings = F.inline(F.array(*(
        F.struct(F.lit(name).alias("setting"), F.col(name).cast("bigint").alias("value")) for name in SETTINGS
    )))
    values = scenarios.select("scenario", "priority", F.col("num_mails").cast("bigint").alias("num_mails"), settings)
    means = (
        with_arms(runs, arms).join(values.where("value is not null").distinct(), ["scenario", "priority"])
        .groupBy("priority", "num_mails", "setting", "value").agg(
            F.count("*").alias("runs"),
            (F.sum("avg_s") / F.sum("rows")).alias("mean_avg_s"),
            (F.sum("max_s") / F.sum("rows")).alias("mean_max_s"),
        )
    )
    best = F.min("mean_avg_s").over(Window.partitionBy("priority", "num_mails", "setting"))
    return means.withColumn("pct_over_best", F.try_divide(100 * (F.col("mean_avg_s") - best), best))
