"""Log parsing and report jobs, against SQL over the same tables and small
hand-built logs with the tricky lines."""

import pytest

from sendlane.operators import logs as ops


def _lines(spark, texts, log_file="a.log"):
    return spark.createDataFrame(
        [(log_file, i + 1, t) for i, t in enumerate(texts)], "log_file string, line_no long, line string"
    )


# Log lines made up for the tests, one per tricky case.
TOPIC_LINES = [
    "2024-01-01 09:00:00 INFO  x.Consumer - Started Consumer 2 | Topic: high-priority-mails | Batch: 50 | Wait: 5ms",
    "2024-01-01 09:00:01 INFO  x.Sender - Topic: high-priority-mails | Consumer: 2 | Sent to: a@example.com | Created: 1000 | Sent: 1125",
    "2024-01-01 09:00:01 INFO  x.Sender - Topic: high-priority-mails | Consumer: 2 | Sent to: a@example.com | Created: 1000 | Sent: 1125",
    "2024-01-01 09:00:02 INFO  x.Sender - Topic:  \thigh-priority-mails\t | Consumer: 2 \t | Sent to: b@example.com | Created: 2000 | Sent: 2345\r",
    "2024-01-01 09:00:03 INFO  x.Sender - Topic: low-priority-mails | Consumer: 0 | Sent to: c@example.com | Created: 5000 | Sent: 4000",
    "2024-01-01 09:00:04 INFO  x.Sender - Topic:  | Consumer: 1 | Sent to: d@example.com | Created: 1 | Sent: 2",
    "2024-01-01 09:00:05 INFO  x.Sender - Topic: low | Consumer: 1 | Sent to: e@example.com | Created: 184467440737095516160 | Sent: 2",
    "2024-01-01 09:00:06 ERROR x.Sender - Failed: error@example.com | Status: 429",
    "2024-01-01 09:00:07 ERROR x.Sender - Error sending to f@example.com: timed out",
    "2024-01-01 09:00:08 INFO  x.Sender - Topic: low-priority-mails | Consumer: 0 | Sent to: error@example.com | Created: 7000 | Sent: 9675",
]


def test_topic_parsing_edge_cases(spark):
    rows = ops.parse_topic_log(_lines(spark, TOPIC_LINES)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5, 6, 10]
    assert rows[2].topic == "high-priority-mails" and rows[2].consumer == "2"
    assert rows[3].latency_ms == -1000
    assert rows[4].topic == ""


# Queue log lines made up for the tests.
QUEUE_LINES = [
    "2024-01-01 09:00:00 INFO  - Starting HighConsumers. Concurrency range: 5-10",
    "2024-01-01 09:00:00 INFO  - Starting LowConsumers. Concurrency range: 1-2",
    "2024-01-01 09:00:01 INFO  - | From: s | To: a | Subject: VIP | HTTP: 200 OK | Lag: 345ms",
    "2024-01-01 09:00:01 INFO  - | From: s | To: a | subject: vip | HTTP: 200 OK | Lag: 125ms",
    "2024-01-01 09:00:01 INFO  - | From: s | To: error@x | Subject: STANDARD VIP | HTTP: 200 OK | Lag: 1005ms",
    "2024-01-01 09:00:01 INFO  - | From: s | To: a | Subject: STANDARD | HTTP: 200 OK | Lag: -5ms",
    "2024-01-01 09:00:02 ERROR - Error, Mail Provider failed. Status: 500 | Body: unavailable",
    "2024-01-01 09:00:03 INFO  - Starting HighConsumers. Concurrency range: 10-20",
    "2024-01-01 09:00:03 INFO  - Starting lowconsumers. Concurrency range: 7-9",
    "2024-01-01 09:00:04 INFO  - | From: s | To: a | Subject: OTHER | HTTP: 200 OK | Lag: 2675ms",
]


def test_latest_concurrency_unknown_when_unannounced(spark):
    # Made-up announcement in a spelling that does not count.
    lines = ["INFO - Starting highconsumers. Concurrency range: 5-10"]
    got = {r["class"]: r["range"] for r in ops.latest_concurrency(ops.parse_concurrency(_lines(spark, lines))).collect()}
    assert got == {"High": "Unknown", "Low": "Unknown"}
