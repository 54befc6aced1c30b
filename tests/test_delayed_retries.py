"""Delayed retries against a plain loop, in any order of arrival and over restarts."""

import datetime

import pytest

from sendlane.plans import delivery as D
from sendlane.streaming import retries

MINUTE = 60_000
RULE = retries.RetryRule(retry_ms=4 * MINUTE, max_attempts=3, tasks=2)
START = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
SCHEMA = "message_id string, queue string, enqueued_at timestamp, value string"


@pytest.fixture
def outage():
    """A provider that is down in the first ten minutes of each hour."""

    def answer(request):
        return (503, "down") if request["at_ms"] % (60 * MINUTE) < 10 * MINUTE else (200, None)

    return answer


def expected(minute, start_ms=int(START.timestamp() * 1000)):
    for attempt in (1, 2, 3):
        at = minute + 4 * (attempt - 1)
        if at % 60 >= 10:
            break
    return attempt, start_ms + at * MINUTE, at % 60 >= 10


@pytest.mark.parametrize("order", [1, -1, 7])
def test_same_result_in_any_order_and_after_restarts(spark, outage, tmp_path, order):
    # Made-up messages, one a minute; every fifth has no value.
    rows = [(f"m{i}", "q", START + datetime.timedelta(minutes=i), None if i % 5 == 0 else f'{{"to": " {i}"}}') for i in range(70)]
    rows = [rows[i * order % 70] for i in range(70)] if order != 7 else sorted(rows, key=lambda r: r[0][::-1])
    table, out = str(tmp_path / "queue_records.parquet"), str(tmp_path / "out")
    for part in range(0, 70, 14):
        spark.createDataFrame(rows[part:part + 14], SCHEMA).coalesce(1).write.mode("append").parquet(table)
        if part == 42:
            D.delayed_retry_job(spark, str(tmp_path), outage, RULE, out, files_per_batch=1)
    found = D.delayed_retry_job(spark, str(tmp_path), outage, RULE, out, files_per_batch=1).collect()
    assert {r.message_id: (r.attempts, r.last_attempt_ms, r.delivered) for r in found} == {f"m{i}": expected(i) for i in range(70)}
    assert len(found) == 70
    values = {r[0]: r[3] for r in rows}
    dead = {r.message_id: r.value for r in retries.dead_letters(spark, out).collect()}
    assert dead == {key: values[key] for key in ("m0", "m1", "m60", "m61")}


def test_empty_queue(spark, outage, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "queue_records.parquet"))
    assert D.delayed_retry_job(spark, str(tmp_path), outage).count() == 0
