"""Analyses of archived reports and experiments over a folder of tables.

Each function takes a session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendlane.operators import experiments as exp
from sendlane.operators import summaries as summ
from sendlane.sources.tables import load

_BOUNDS = """
  CASE WHEN regexp_full_match(concurrency, '[0-9]+-[0-9]+')
        AND TRY_CAST(split_part(concurrency, '-', 1) AS INTEGER) IS NOT NULL
        AND TRY_CAST(split_part(concurrency, '-', 2) AS INTEGER) IS NOT NULL
       THEN TRY_CAST(split_part(concurrency, '-', 1) AS INTEGER) END AS min_conc,
  CASE WHEN regexp_full_match(concurrency, '[0-9]+-[0-9]+')
        AND TRY_CAST(split_part(concurrency, '-', 1) AS INTEGER) IS NOT NULL
        AND TRY_CAST(split_part(concurrency, '-', 2) AS INTEGER) IS NOT NULL
       THEN TRY_CAST(split_part(concurrency, '-', 2) AS INTEGER) END AS max_conc"""

TOPIC_SUMMARY_SQL = """
SELECT experiment, report_id, topic, count(*) AS rows, avg(avg_s) AS avg_s, max(max_s) AS max_s
FROM consumer_reports GROUP BY experiment, report_id, topic
"""

CONSUMER_VOLUME_SQL = """
WITH l AS (
  SELECT experiment, report_id, total_mails,
         upper(substr(split_part(topic, '-', 1), 1, 1)) || lower(substr(split_part(topic, '-', 1), 2))
           || ': ' || consumer AS label
  FROM consumer_reports)
SELECT experiment, report_id, label, avg(total_mails) AS mails, contains(label, 'High') AS is_high
FROM l GROUP BY experiment, report_id, label
"""

NORMALIZED_SUBJECT_REPORT_SQL = f"""
SELECT experiment, CAST(report_id AS VARCHAR) AS run,
       CASE WHEN subject = 'STANDARD' THEN 'STD' ELSE subject END AS subject,
       concurrency, {_BOUNDS}, avg_s, max_s, total_mails, total_errors
FROM subject_reports
"""

SUBJECT_SUMMARY_SQL = f"""
WITH n AS (
  SELECT experiment, report_id, CASE WHEN subject = 'STANDARD' THEN 'STD' ELSE subject END AS subject,
         avg_s, max_s, total_mails, {_BOUNDS}
  FROM subject_reports)
SELECT experiment, report_id, subject, avg(avg_s) AS avg_s, avg(max_s) AS max_s,
       avg(total_mails) AS total_mails, avg(min_conc) AS min_conc, avg(max_conc) AS max_conc
FROM n GROUP BY experiment, report_id, subject
"""

CONCURRENCY_PROFILE_SQL = f"""
WITH g AS (SELECT subject, concurrency, count(*) AS rows, avg(avg_s) AS avg_s, avg(max_s) AS max_s
           FROM subject_reports GROUP BY subject, concurrency)
SELECT subject, concurrency, {_BOUNDS}, rows, avg_s, max_s FROM g
"""

COMBINED_REPORTS_SQL = """
SELECT 'consumer' AS kind, experiment, report_id, topic, consumer, NULL::VARCHAR AS subject,
       NULL::VARCHAR AS concurrency, total_mails, avg_s, max_s, grand_total_mails, total_errors
FROM consumer_reports
UNION ALL
SELECT 'subject', experiment, report_id, NULL, NULL, subject, concurrency, total_mails, avg_s, max_s,
       NULL, total_errors
FROM subject_reports
"""

_ARMED = """
armed AS (SELECT r.*, a.arm, a.scenario FROM consumer_reports r
          JOIN (SELECT DISTINCT experiment, report_id, arm, scenario FROM arms) a USING (experiment, report_id))
"""

ARM_COMPARISON_SQL = f"""
WITH {_ARMED},
per AS (SELECT experiment, arm, topic, count(*) AS rows, avg(avg_s) AS mean_avg_s,
               avg(max_s) AS mean_max_s, max(max_s) AS true_max_s FROM armed GROUP BY experiment, arm, topic),
base AS (SELECT experiment, topic, mean_avg_s AS b_avg, mean_max_s AS b_max FROM per WHERE arm = 0)
SELECT p.experiment, p.arm, p.topic, rows, mean_avg_s, mean_max_s, true_max_s,
       CASE WHEN p.arm <> 0 AND b_avg <> 0 THEN 100.0 * (mean_avg_s - b_avg) / b_avg END AS pct_change_avg,
       CASE WHEN p.arm <> 0 AND b_max <> 0 THEN 100.0 * (mean_max_s - b_max) / b_max END AS pct_change_max
FROM per p LEFT JOIN base b ON p.experiment = b.experiment AND p.topic IS NOT DISTINCT FROM b.topic
"""

WARMUP_TREND_SQL = f"""
WITH {_ARMED},
per AS (SELECT experiment, arm, topic, report_id, avg(avg_s) AS avg_s FROM armed
        GROUP BY experiment, arm, topic, report_id)
SELECT experiment, arm, topic, report_id,
       CAST(row_number() OVER w - 1 AS INTEGER) AS run_index, avg_s,
       lag(avg_s) OVER w AS prev_avg_s, avg_s - lag(avg_s) OVER w AS delta_s
FROM per WINDOW w AS (PARTITION BY experiment, arm, topic ORDER BY report_id)
"""

WORKLOAD_BALANCE_SQL = f"""
WITH {_ARMED},
rows AS (SELECT *, CASE WHEN starts_with(lower(topic), 'high') THEN 'high' ELSE 'low' END AS priority FROM armed),
runs AS (SELECT DISTINCT r.experiment, r.report_id, r.topic, s.consumers
         FROM (SELECT DISTINCT experiment, report_id, topic, scenario, priority FROM rows) r
         LEFT JOIN (SELECT DISTINCT scenario, priority, consumers FROM scenarios) s USING (scenario, priority)),
configured AS (SELECT experiment, report_id, topic, CAST(c AS VARCHAR) AS consumer
               FROM runs, range(0, consumers) t(c) WHERE consumers > 0),
present AS (SELECT experiment, report_id, topic, consumer, sum(total_mails) AS total_mails
            FROM rows GROUP BY experiment, report_id, topic, consumer),
slots AS (SELECT experiment, report_id, topic, consumer FROM configured
          UNION SELECT experiment, report_id, topic, consumer FROM present),
filled AS (SELECT s.experiment, s.report_id, s.topic, s.consumer, CAST(coalesce(p.total_mails, 0) AS BIGINT) AS total_mails
         FROM slots s LEFT JOIN present p ON s.experiment = p.experiment AND s.report_id = p.report_id
              AND s.topic IS NOT DISTINCT FROM p.topic AND s.consumer IS NOT DISTINCT FROM p.consumer)
SELECT experiment, report_id, topic, consumer, total_mails,
       CASE WHEN sum(total_mails) OVER w <> 0 THEN total_mails / sum(total_mails) OVER w END AS share,
       total_mails = 0 AS idle
FROM filled WINDOW w AS (PARTITION BY experiment, report_id, topic)
"""

ARM_RANKING_SQL = """
WITH rows AS (
  SELECT experiment, report_id, avg_s, starts_with(lower(topic), 'high') AS is_high,
         starts_with(lower(topic), 'low') AS is_low FROM consumer_reports
  UNION ALL
  SELECT experiment, report_id, avg_s, contains(upper(subject), 'VIP'),
         contains(upper(subject), 'STANDARD') AND NOT contains(upper(subject), 'VIP') FROM subject_reports),
armed AS (SELECT r.*, a.arm FROM rows r
          JOIN (SELECT DISTINCT experiment, report_id, arm FROM arms) a USING (experiment, report_id)),
per AS (SELECT experiment, arm, avg(avg_s) FILTER (WHERE is_high) AS high_avg_s,
               avg(avg_s) FILTER (WHERE is_low) AS low_avg_s FROM armed GROUP BY experiment, arm),
sc AS (SELECT experiment, arm, min(scenario) AS scenario FROM arms GROUP BY experiment, arm),
ranked AS (SELECT p.experiment, p.arm, sc.scenario, high_avg_s, low_avg_s,
                  CAST(row_number() OVER (PARTITION BY p.experiment
                       ORDER BY high_avg_s ASC NULLS LAST, low_avg_s ASC NULLS LAST, p.arm) AS INTEGER) AS rank
           FROM per p LEFT JOIN sc USING (experiment, arm))
SELECT * FROM ranked WHERE rank <= 3
"""

CAPACITY_CHECK_SQL = """
WITH per AS (
  SELECT scenario,
         CASE WHEN count(*) FILTER (WHERE consumers IS NULL OR batch IS NULL) = 0
              THEN sum(CAST(consumers AS BIGINT) * batch) END AS socket_load,
         bool_and(coalesce(partitions = consumers AND consumers = threads, false)) AS aligned
  FROM scenarios WHERE flavour = 'topic' GROUP BY scenario)
SELECT scenario, CAST(socket_load AS BIGINT) AS socket_load, aligned, socket_load < 800 AS within_limit,
       aligned AND socket_load < 800 AS ok
FROM per
"""

LOAD_SCALING_SQL = f"""
WITH {_ARMED},
rows AS (SELECT *, CASE WHEN starts_with(lower(topic), 'high') THEN 'high'
                        WHEN starts_with(lower(topic), 'low') THEN 'low' END AS priority FROM armed),
s AS (SELECT DISTINCT scenario, priority, num_mails,
             concat_ws('/', partitions, consumers, threads, batch, poll_wait_ms) AS config FROM scenarios),
per AS (SELECT config, s.priority, num_mails, count(*) AS rows, avg(avg_s) AS avg_s, avg(max_s) AS max_s
        FROM rows JOIN s USING (scenario, priority) WHERE rows.priority IS NOT NULL
        GROUP BY config, s.priority, num_mails)
SELECT *, avg_s / first_value(avg_s) OVER (PARTITION BY config, priority ORDER BY num_mails ASC NULLS LAST
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ratio_avg
FROM per
"""

CONSUMER_SKEW_SQL = """
WITH c AS (SELECT experiment, report_id, topic, consumer, avg(total_mails) AS mails
           FROM consumer_reports GROUP BY ALL),
r AS (SELECT experiment, report_id, topic, count(*) AS consumers, sum(mails) AS total_mails,
             max(mails) AS largest FROM c GROUP BY ALL)
SELECT experiment, report_id, topic, consumers, total_mails,
       CASE WHEN total_mails > 0 THEN largest / total_mails END AS max_share,
       CASE WHEN total_mails > 0 THEN largest / total_mails END * consumers AS skew
FROM r
"""

_PRIORITIES = """
topic_rows AS (SELECT *, CASE WHEN starts_with(lower(topic), 'high') THEN 'high'
                              WHEN starts_with(lower(topic), 'low') THEN 'low' END AS priority FROM consumer_reports),
subject_rows AS (SELECT *, CASE WHEN contains(upper(subject), 'VIP') THEN 'high'
                                WHEN contains(upper(subject), 'STANDARD') THEN 'low' END AS priority FROM subject_reports),
a AS (SELECT DISTINCT experiment, report_id, scenario FROM arms)
"""

BROKER_COMPARISON_SQL = f"""
WITH {_PRIORITIES},
r AS (SELECT 'topic' AS system, experiment, report_id, priority, avg_s, max_s, total_mails FROM topic_rows
      UNION ALL SELECT 'queue', experiment, report_id, priority, avg_s, max_s, total_mails FROM subject_rows),
l AS (SELECT DISTINCT scenario, priority, num_mails FROM scenarios),
g AS (SELECT priority, num_mails, system, count(DISTINCT (experiment, report_id)) AS runs,
             CASE WHEN sum(total_mails) <> 0 THEN sum(avg_s * total_mails) / sum(total_mails) END AS avg_s, max(max_s) AS max_s
      FROM r JOIN a USING (experiment, report_id) JOIN l USING (scenario, priority) GROUP BY ALL)
SELECT priority, num_mails, coalesce(t.runs, 0) AS topic_runs, t.avg_s AS topic_avg_s, t.max_s AS topic_max_s,
       coalesce(q.runs, 0) AS queue_runs, q.avg_s AS queue_avg_s, q.max_s AS queue_max_s,
       CASE WHEN q.avg_s <> 0 THEN t.avg_s / q.avg_s END AS ratio_avg
FROM (SELECT * FROM g WHERE system = 'topic') t FULL JOIN (SELECT * FROM g WHERE system = 'queue') q USING (priority, num_mails)
"""

SETTING_SWEEP_SQL = f"""
WITH {_PRIORITIES},
s AS (SELECT DISTINCT scenario, priority, num_mails, setting, value::BIGINT AS value
      FROM (UNPIVOT scenarios ON partitions, consumers, threads, batch, poll_wait_ms INTO NAME setting VALUE value)),
g AS (SELECT priority, num_mails, setting, value, count(DISTINCT (experiment, report_id)) AS runs,
             avg(avg_s) AS mean_avg_s, avg(max_s) AS mean_max_s
      FROM topic_rows JOIN a USING (experiment, report_id) JOIN s USING (scenario, priority) GROUP BY ALL),
b AS (SELECT *, min(mean_avg_s) OVER (PARTITION BY priority, num_mails, setting) AS best FROM g)
SELECT * EXCLUDE (best), CASE WHEN best <> 0 THEN 100 * (mean_avg_s - best) / best END AS pct_over_best FROM b
"""


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.topic_summary(load(spark, data_dir, "consumer_reports"))


def consumer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.consumer_volume(load(spark, data_dir, "consumer_reports"))


def normalize_subject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.normalize_subject_report(load(spark, data_dir, "subject_reports"))


def subject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.subject_summary(load(spark, data_dir, "subject_reports"))


def concurrency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.concurrency_profile(load(spark, data_dir, "subject_reports"))


def sort_by_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.sort_by_concurrency(load(spark, data_dir, "subject_reports"))


def combine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.combine_reports(load(spark, data_dir, "consumer_reports"), load(spark, data_dir, "subject_reports"))


def experiment_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's per-topic mean and mean-of-max latency against arm 0."""
    return exp.compare_arms(load(spark, data_dir, "consumer_reports"), load(spark, data_dir, "arms"))


def warmup_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.warmup_trend(load(spark, data_dir, "consumer_reports"), load(spark, data_dir, "arms"))


def workload_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.workload_balance(
        load(spark, data_dir, "consumer_reports"), load(spark, data_dir, "arms"), load(spark, data_dir, "scenarios")
    )


def rank_scenarios(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return exp.rank_arms(
        load(spark, data_dir, "consumer_reports"), load(spark, data_dir, "subject_reports"),
        load(spark, data_dir, "arms"), k,
    )


def check_capacity(spark: SparkSession, data_dir: str, limit: int = 800) -> DataFrame:
    return exp.check_capacity(load(spark, data_dir, "scenarios"), limit)


def load_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.load_scaling(
        load(spark, data_dir, "consumer_reports"), load(spark, data_dir, "arms"), load(spark, data_dir, "scenarios")
    )


def consumer_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.consumer_skew(load(spark, data_dir, "consumer_reports"))


def broker_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic system against queue system under the same load, over all archived experiments."""
    return exp.compare_brokers(*(load(spark, data_dir, name) for name in ("consumer_reports", "subject_reports", "arms", "scenarios")))


def setting_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value of each tuning setting gave the lowest latency under each load."""
    return exp.sweep_settings(*(load(spark, data_dir, name) for name in ("consumer_reports", "arms", "scenarios")))
