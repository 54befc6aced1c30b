"""Summaries and experiment analyses against SQL, plus the published figures
the formulas must reproduce."""

import pytest

from sendlane.operators import experiments as exp
from sendlane.operators import summaries as summ
from sendlane.plans import analysis as A
from tests.oracle import assert_same_rows

CASES = [
    (A.topic_summary, A.TOPIC_SUMMARY_SQL),
    (A.consumer_volume, A.CONSUMER_VOLUME_SQL),
    (A.normalize_subject_report, A.NORMALIZED_SUBJECT_REPORT_SQL),
    (A.subject_summary, A.SUBJECT_SUMMARY_SQL),
    (A.concurrency_profile, A.CONCURRENCY_PROFILE_SQL),
    (A.combine_reports, A.COMBINED_REPORTS_SQL),
    (A.experiment_review_job, A.ARM_COMPARISON_SQL),
    (A.warmup_trend, A.WARMUP_TREND_SQL),
    (A.workload_balance, A.WORKLOAD_BALANCE_SQL),
    (A.rank_scenarios, A.ARM_RANKING_SQL),
    (A.check_capacity, A.CAPACITY_CHECK_SQL),
    (A.load_scaling, A.LOAD_SCALING_SQL),
    (A.consumer_skew_report, A.CONSUMER_SKEW_SQL),
    (A.broker_comparison_job, A.BROKER_COMPARISON_SQL),
    (A.setting_sweep_job, A.SETTING_SWEEP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_sort_by_concurrency_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = A.sort_by_concurrency(spark, data_dir).collect()
    assert sorted(r.sort_rank for r in rows) == list(range(1, len(rows) + 1))

    def bounds(c):
        parts = c.split("-")
        if len(parts) == 2 and all(p.isdigit() for p in parts):
            return (0, int(parts[0]), int(parts[1]))
        return (1, 0, 0)

    keyed = sorted(rows, key=lambda r: r.sort_rank)
    keys = [(bounds(r.concurrency), r.subject, r.experiment, r.report_id) for r in keyed]
    assert keys == sorted(keys)


def _reports(spark, rows):
    return spark.createDataFrame(
        rows, "experiment string, report_id long, topic string, consumer string, total_mails long, "
              "avg_s double, max_s double, grand_total_mails long, total_errors long")


def test_unknown_range_sorts_last(spark):
    df = spark.createDataFrame(
        [("e", 0, "VIP", "10-20"), ("e", 0, "STANDARD", "Unknown"), ("e", 1, "VIP", "5-10")],
        "experiment string, report_id long, subject string, concurrency string")
    got = [r.concurrency for r in summ.sort_by_concurrency(df, partitions=2).orderBy("sort_rank").collect()]
    assert got == ["5-10", "10-20", "Unknown"]


def test_three_meanings_of_average(spark):
    # One consumer with 1 mail at 10 s, another with 9 mails at 1 s.
    report = _reports(spark, [("e", 0, "high-priority-mails", "0", 1, 10.0, 10.0, 10, 0),
                              ("e", 0, "high-priority-mails", "1", 9, 1.0, 1.0, 10, 0)])
    summary = summ.topic_summary(report).first()
    assert summary.avg_s == 5.5 and summary.max_s == 10.0
    arms = spark.createDataFrame([("e", 0, 0, "s")], "experiment string, report_id long, arm int, scenario string")
    arm = exp.compare_arms(report, arms).first()
    assert arm.mean_max_s == 5.5 and arm.true_max_s == 10.0


def test_published_arm_comparison_percentages(spark):
    # Baseline arm: 12 consumer rows whose means sum to 28.22 and maxima to 44.14;
    # the tuned arm: 23.06 and 36.74.  Spread evenly over 12 rows.
    rows = []
    for i in range(12):
        rows.append(("t1", i % 3, "high-priority-mails", str(i), 1, 28.22 / 12, 44.14 / 12, 0, 0))
        rows.append(("t1", 3 + i % 3, "high-priority-mails", str(i), 1, 23.06 / 12, 36.74 / 12, 0, 0))
    arms = spark.createDataFrame([("t1", r, 0 if r < 3 else 1, "s") for r in range(6)],
                                 "experiment string, report_id long, arm int, scenario string")
    got = exp.compare_arms(_reports(spark, rows), arms).where("arm = 1").first()
    assert round(-got.pct_change_avg, 2) == 18.28
    assert round(-got.pct_change_max, 2) == 16.76


def test_idle_consumers_are_shown(spark):
    report = _reports(spark, [("t2", 3, "high-priority-mails", c, n, 1.0, 2.0, 0, 0)
                              for c, n in [("1", 243), ("2", 224), ("3", 273), ("4", 260)]])
    arms = spark.createDataFrame([("t2", 3, 0, "six")], "experiment string, report_id long, arm int, scenario string")
    scenarios = spark.createDataFrame([("six", "high", 6), ("six", "low", 2)],
                                      "scenario string, priority string, consumers int")
    out = {r.consumer: r for r in exp.workload_balance(report, arms, scenarios).collect()}
    assert sorted(out) == ["0", "1", "2", "3", "4", "5"]
    assert out["0"].idle and out["5"].idle and not out["3"].idle
    assert abs(sum(r.share for r in out.values()) - 1.0) < 1e-12


def test_capacity_budget(spark):
    scenarios = spark.createDataFrame(
        [("a", "topic", "high", 5, 5, 5, 50), ("a", "topic", "low", 2, 2, 2, 200)],
        "scenario string, flavour string, priority string, partitions int, consumers int, threads int, batch int")
    row = exp.check_capacity(scenarios).first()
    assert (row.socket_load, row.aligned, row.within_limit, row.ok) == (650, True, True, True)


def test_brokers_are_compared_under_the_same_load_only(spark):
    report = "experiment string, report_id long, {} string, avg_s double, max_s double, total_mails long"
    topics = spark.createDataFrame([("e", 1, "High-a", 1.0, 3.0, 1), ("e", 1, "high-b", 4.0, 5.0, 2), ("e", 2, "low", 9.0, 9.0, 0),
                                    ("e", 1, "digest", 7.0, 7.0, 7), ("e", 9, "high", 8.0, 8.0, 8)], report.format("topic"))
    queues = spark.createDataFrame([("e", 3, "Standard vip", 2.0, 2.5, 5)], report.format("subject"))
    arms = spark.createDataFrame([("e", 1, 0, "s"), ("e", 1, 0, "s"), ("e", 2, 0, "s"), ("e", 3, 1, "s")],
                                 "experiment string, report_id long, arm int, scenario string")
    scenarios = spark.createDataFrame([("s", "high", 100), ("s", "low", 900)], "scenario string, priority string, num_mails int")
    found = {tuple(r) for r in exp.compare_brokers(topics, queues, arms, scenarios).collect()}
    assert found == {("high", 100, 1, 3.0, 5.0, 1, 2.0, 2.5, 1.5), ("low", 900, 1, None, 9.0, 0, None, None, None)}
