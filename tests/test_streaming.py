"""Streams equal their batch counterparts, resume without loss or repeats,
and delivery records every attempt."""

import pytest
from pyspark.sql import functions as F

from sendlane.operators import logs as log_ops
from sendlane.plans import delivery as D
from sendlane.plans import messages as M
from sendlane.sources import messages as src
from sendlane.streaming.delivery import Lane
from tests.oracle import assert_same_rows


def in_files(spark, data_dir, table, rows, folder):
    """A folder with one table, in files of up to ``rows`` rows, so that a stream takes several batches."""
    lines = spark.read.parquet(f"{data_dir}/{table}.parquet")
    lines.write.option("maxRecordsPerFile", rows).parquet(f"{folder}/tables/{table}.parquet")
    return f"{folder}/tables"


def test_read_messages_bounded_and_complete(spark, sf_medium, tmp_path):
    out = D.read_messages(spark, sf_medium, max_rows=100, out_dir=str(tmp_path / "r"))
    assert_same_rows(out, sf_medium, D.TOPIC_RECORDS_SQL)
    sizes = spark.read.parquet(str(tmp_path / "r" / "received")).groupBy("batch_id").count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) <= 100


def test_read_queue_messages(spark, sf_small, tmp_path):
    out = D.read_messages(spark, sf_small, source="queue", name="low-priority-mails", max_rows=50,
                          out_dir=str(tmp_path / "q"))
    rows = out.collect()
    table = spark.read.parquet(f"{sf_small}/queue_records.parquet").where("queue = 'low-priority-mails'")
    assert sorted(r.message_id for r in rows) == sorted(r.message_id for r in table.collect())
    assert all(r.key is None and r.partition is None and r.offset is None for r in rows)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_publish_round_trip(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(D.publish_messages(spark, data_dir, out_dir=str(tmp_path / "p")), data_dir,
                     D.PUBLISHED_RECORDS_SQL)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_render_matches_sql(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(D.render_delivery_log(spark, data_dir, out_dir=str(tmp_path / "l")), data_dir,
                     D.RENDERED_LOG_SQL)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_intake_stream_equals_batch(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    data_dir = in_files(spark, data_dir, "topic_records", 300, tmp_path)
    intake = {r.message_id: r for r in D.message_intake_job(spark, data_dir, files_per_batch=2,
                                                             out_dir=str(tmp_path / "i")).collect()}
    batch = {r.message_id: r for r in M.decode_messages(spark, data_dir).collect()}
    assert set(intake) == set(batch)
    for mid, b in batch.items():
        s = intake[mid]
        assert (s.reject_reason is None) == b.valid
        assert (s.to, s.subject, s.body, s.created_ms) == (b.to, b.subject, b.body, b.created_ms)
    counts = {r.topic: r for r in D.intake_stream_counts(spark, data_dir, files_per_batch=2,
                                                         out_dir=str(tmp_path / "c")).collect()}
    for topic, c in counts.items():
        mine = [b for b in batch.values() if b.topic == topic]
        assert (c.records, c.valid, c.rejected) == (len(mine), sum(b.valid for b in mine),
                                                    sum(not b.valid for b in mine))


def test_delivery_resumes_without_loss_or_repeats(spark, sf_small, flaky, tmp_path):
    out_dir = str(tmp_path / "d")
    lane = Lane("high", "high-priority-mails", partitions=3, max_rows=20)
    records = spark.read.parquet(f"{sf_small}/topic_records.parquet").where("topic = 'high-priority-mails'")
    first, second = records.where("offset % 2 = 0"), records.where("offset % 2 = 1")
    src.publish_messages(first, f"{out_dir}/topics", "topic", lane.max_rows)
    D.delivery_stream(spark, sf_small, flaky(), lane=lane, out_dir=out_dir, stage=False)
    src.publish_messages(second, f"{out_dir}/topics", "topic", lane.max_rows)
    out = D.delivery_stream(spark, sf_small, flaky(), lane=lane, out_dir=out_dir, stage=False).collect()
    valid = M.decode_messages(spark, sf_small).where("valid AND topic = 'high-priority-mails'")
    assert sorted(r.message_id for r in out) == sorted(r.message_id for r in valid.collect())


def test_lanes_keep_a_key_on_one_consumer(spark, sf_medium, flaky, tmp_path):
    both = D.run_lanes(spark, sf_medium, flaky(), out_dir=str(tmp_path / "lanes"))
    assert {r.flavour for r in both.select("flavour").distinct().collect()} == {"topic", "queue"}
    queue_ids = {r.message_id for r in both.where("flavour = 'queue'").collect()}
    assert queue_ids == {r.message_id for r in spark.read.parquet(f"{sf_medium}/queue_records.parquet").collect()}
    out = both.where("flavour = 'topic'")
    keys = spark.read.parquet(f"{sf_medium}/topic_records.parquet").select(
        F.concat_ws("-", "topic", "partition", "offset").alias("message_id"), "key")
    per_key = out.join(keys, "message_id").where("key IS NOT NULL").groupBy("lane", "batch_id", "key").agg(
        F.count_distinct("consumer").alias("n"))
    assert per_key.where("n > 1").count() == 0
    consumers = {(r.lane, r.consumer) for r in out.select("lane", "consumer").distinct().collect()}
    assert {int(c) for lane, c in consumers if lane == "high"} <= set(range(6))
    assert {int(c) for lane, c in consumers if lane == "low"} <= set(range(2))


def test_answers_are_recorded(spark, sf_small, tmp_path):
    def answer(request):
        status = request["recorded_status"]
        return (int(status) if status == status and status is not None else None), None

    out = D.deliver(spark, sf_small, answer, tasks=2, max_in_flight=8, out_dir=str(tmp_path / "x")).collect()
    assert len(out) == spark.read.parquet(f"{sf_small}/attempts.parquet").count()
    assert all(r.status == r.recorded_status for r in out)
    assert all((r.sent_ms is None) == (r.status is None) for r in out)


def test_queue_delivery_retries_until_limit(spark, sf_small, flaky, tmp_path):
    transport = flaky(0.5)
    out = D.queue_delivery_job(spark, sf_small, transport=transport, max_attempts=2,
                               out_dir=str(tmp_path / "q")).collect()
    per = {}
    for r in out:
        per.setdefault(r.message_id, []).append(r)
    queue = spark.read.parquet(f"{sf_small}/queue_records.parquet").count()
    assert len(per) == queue
    for rows in per.values():
        ok = [r for r in rows if r.status == 200]
        assert len(ok) <= 1 and len(rows) <= 2
        assert sorted(r.attempt for r in rows) == list(range(1, len(rows) + 1))
        assert rows[0].delivered == bool(ok)
        assert rows[0].exhausted == (not ok and len(rows) == 2)


@pytest.mark.parametrize("status,outcome", [(202, "http_failure"), (429, "http_failure"), (None, "network_failure")])
def test_failed_sends_are_recorded_and_the_stream_advances(spark, sf_small, flaky, tmp_path, status, outcome):
    out_dir = str(tmp_path / "f")
    lane = Lane("high", "high-priority-mails", partitions=2, max_rows=50)
    transport = flaky(1.0, status, "request timed out")
    first = D.delivery_stream(spark, sf_small, transport=transport, lane=lane, out_dir=out_dir).collect()
    assert first and {r.status for r in first} == {status}
    assert all((r.sent_ms is None) == (status is None) for r in first)
    classified = spark.createDataFrame([(r.attempt_id, r.status) for r in first], "attempt_id long, status int")
    from sendlane.operators.messages import classify_outcomes
    assert {r.outcome for r in classify_outcomes(classified).collect()} == {outcome}
    again = D.delivery_stream(spark, sf_small, transport=transport, lane=lane, out_dir=out_dir, stage=False)
    assert again.count() == len(first)


def test_topic_delivery_job_logs_every_outcome(spark, sf_small, flaky, tmp_path):
    out_dir = str(tmp_path / "t")
    outcomes = D.topic_delivery_job(spark, sf_small, flaky(), out_dir=out_dir).collect()
    logs = spark.read.text(f"{out_dir}/logs").select(
        F.lit("delivery.log").alias("log_file"), F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))
    assert logs.count() == len(outcomes)
    parsed = log_ops.parse_topic_log(logs).select("topic", "consumer", "created_ms", "sent_ms").collect()
    sent = [(r.topic, r.consumer, r.created_ms, r.sent_ms) for r in outcomes if r.status == 200]
    assert sorted(tuple(r) for r in parsed) == sorted(sent)


def test_intake_counts_resume_without_loss_or_repeats(spark, sf_medium, tmp_path):
    from sendlane.streaming.intake import current_counts, intake_counts

    records = spark.read.parquet(f"{sf_medium}/topic_records.parquet")
    staged, out_dir, checkpoint = str(tmp_path / "recs"), str(tmp_path / "out"), str(tmp_path / "ck")
    first, second = records.where("partition % 2 = 0"), records.where("partition % 2 = 1")
    src.publish_messages(first, staged, "topic", 400)

    def run():
        stream = spark.readStream.schema(src.TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 2).parquet(staged)
        intake_counts(stream, out_dir, checkpoint, M.REPORT_CLOCK_MS).awaitTermination()

    run()
    src.publish_messages(second, staged, "topic", 400)
    run()
    got = {r.topic: (r.records, r.valid, r.rejected) for r in current_counts(spark, out_dir).collect()}
    batch = M.decode_messages(spark, sf_medium).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("valid").alias("v")).collect()
    assert got == {r.topic: (r.n, r.v, r.n - r.v) for r in batch}


def test_every_topic_is_delivered(spark, sf_small, flaky, tmp_path):
    out = D.delivery_stream(spark, sf_small, flaky(), out_dir=str(tmp_path / "all"))
    valid = M.decode_messages(spark, sf_small).where("valid")
    assert sorted(r.message_id for r in out.collect()) == sorted(r.message_id for r in valid.collect())


def test_lanes_have_their_own_batch_size(spark, sf_medium, flaky, tmp_path):
    lanes = [Lane("high", "high-priority-mails", 2, max_rows=50), Lane("low", "low-priority-mails", 2, max_rows=400)]
    out = D.topic_delivery_job(spark, sf_medium, flaky(), lanes=lanes, out_dir=str(tmp_path / "sizes"))
    largest = {r.lane: r.n for r in out.groupBy("lane", "batch_id").count().groupBy("lane").agg(F.max("count").alias("n")).collect()}
    assert largest["high"] <= 50 < largest["low"] <= 400


def test_a_replayed_queue_batch_keeps_no_old_attempt(spark, sf_small, flaky, tmp_path):
    from sendlane.streaming.delivery import queue_batch_handler

    lane = Lane("high", "high-priority-mails", 2, max_rows=50)
    records = spark.read.parquet(f"{sf_small}/queue_records.parquet").limit(20).selectExpr(
        "message_id", "queue as topic", "null as key", "value", "enqueued_at as timestamp").persist()
    for share in (1.0, 0.0):
        queue_batch_handler(lane, flaky(share), str(tmp_path), 3)(records, 0)
    attempts = spark.read.parquet(f"{tmp_path}/outcomes").collect()
    assert len(attempts) == records.count() and {(r.attempt, r.status) for r in attempts} == {(1, 200)}


def test_a_malformed_reply_is_a_network_error(monkeypatch):
    import http.client
    import urllib.request

    from sendlane.operators.delivery import HttpTransport

    def reply(*args, **kwargs):
        raise http.client.BadStatusLine("nonsense")

    monkeypatch.setattr(urllib.request, "urlopen", reply)
    assert HttpTransport("http://mail.example", "key")({"form": "a=b"}) == (None, "nonsense")


@pytest.fixture(scope="module")
def empty_tables(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("topic_records", "queue_records", "attempts", "topic_log", "queue_log"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    D.message_intake_job, D.intake_stream_counts, D.read_messages, D.report_stream_job, D.subject_report_stream_job, D.topic_redelivery_job])
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


@pytest.mark.parametrize("job", [D.delivery_stream, D.topic_delivery_job, D.queue_delivery_job, D.run_lanes, D.retry_rounds])
def test_nothing_to_deliver(spark, empty_tables, flaky, job):
    assert job(spark, empty_tables, flaky()).collect() == []


def test_an_empty_lane_stops_no_other(spark, sf_small, flaky, tmp_path):
    lanes = [Lane("none", "no-such-topic", 2, max_rows=500), Lane("high", "high-priority-mails", 2, max_rows=500)]
    out = D.topic_delivery_job(spark, sf_small, flaky(), lanes=lanes, out_dir=str(tmp_path / "lanes"))
    valid = M.decode_messages(spark, sf_small).where("valid AND topic = 'high-priority-mails'")
    assert out.count() == valid.count() > 0


def test_retry_rounds_report_every_message_without_a_success(spark, sf_medium, flaky, tmp_path):
    # Without the second attempts, some messages have used up their only one.
    folder = str(tmp_path / "tables")
    spark.read.parquet(f"{sf_medium}/queue_records.parquet").write.parquet(f"{folder}/queue_records.parquet")
    spark.read.parquet(f"{sf_medium}/attempts.parquet").where("attempt = 1").write.parquet(f"{folder}/attempts.parquet")
    made, delivered = {}, set()
    for r in spark.read.parquet(f"{folder}/attempts.parquet").where("flavour = 'queue'").collect():
        made[r.message_id] = max(made.get(r.message_id, 0), r.attempt)
        delivered |= {r.message_id} if r.status == 200 else set()
    queued = {r.message_id for r in spark.read.parquet(f"{sf_medium}/queue_records.parquet").collect()}
    found = {r.message_id: r for r in D.retry_rounds(spark, folder, flaky(1.0), max_attempts=1, out_dir=str(tmp_path / "r")).collect()}
    assert set(found) == queued - delivered
    assert any(made.get(i, 0) >= 1 for i in found)
    assert all(r.exhausted and not r.delivered and r.attempts_made == max(made.get(i, 0), 1) for i, r in found.items())


def test_redelivery_publishes_what_was_never_delivered(spark, sf_medium, tmp_path):
    topics, folder = str(tmp_path / "topics"), str(tmp_path / "after")
    found = D.topic_redelivery_job(spark, sf_medium, topics=topics).collect()
    records, attempts = (spark.read.parquet(f"{sf_medium}/{name}.parquet") for name in ("topic_records", "attempts"))
    valid = {r.message_id for r in M.decode_messages(spark, sf_medium).where("valid").collect()}
    tries = {}
    for r in attempts.where("flavour = 'topic'").collect():
        tries.setdefault(r.message_id, []).append(r.status)
    messages = {}
    for r in records.collect():
        message_id = f"{r.topic}-{r.partition}-{r.offset}"
        if message_id in valid:
            messages.setdefault((r.topic, r.key, r.value), []).append(tries.get(message_id, []))
    expected = {key: (len(copies), sum(map(len, copies))) for key, copies in messages.items() if not any(200 in statuses for statuses in copies)}
    assert {(r.topic, r.key, r.value): (r.records, r.attempts) for r in found} == expected and len(found) == len(expected) > 0

    published = src.read_published(spark, topics)
    assert sorted((r.topic, r.key or "", r.value) for r in published.collect()) == sorted((t, k or "", v) for t, k, v in expected)
    assert published.join(records, ["topic", "partition", "offset"], "left_semi").isEmpty()
    # Once the new copies are delivered, nothing is left to publish.
    records.unionByName(published).write.parquet(f"{folder}/topic_records.parquet")
    sent = published.selectExpr("concat_ws('-', topic, partition, offset) message_id", "'topic' flavour", "200 status")
    attempts.unionByName(sent, allowMissingColumns=True).write.parquet(f"{folder}/attempts.parquet")
    assert D.topic_redelivery_job(spark, folder).isEmpty()


def test_a_slow_request_holds_up_no_other(spark):
    from sendlane.operators.delivery import deliver

    open_now = []

    def answer(request):
        import time

        open_now.append(1)
        n = len(open_now)
        time.sleep(2 if request["id"] == 0 else 0.01)
        open_now.pop()
        return 503, str(n)

    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "20")
    try:
        out = {r.id: r for r in deliver(spark.range(60).coalesce(1), answer, max_in_flight=4).collect()}
    finally:
        spark.conf.set(size, before)
    assert len(out) == 60 and max(int(r.error) for r in out.values()) == 4
    assert all(r.sent_ms < out[0].sent_ms for i, r in out.items() if i)


def test_consumers_share_the_open_requests_of_a_lane():
    assert Lane("high", None, partitions=4, max_rows=10, max_in_flight=11).share == 2
    with pytest.raises(ValueError):
        Lane("high", None, partitions=4, max_rows=10, max_in_flight=3)


def test_readers_see_the_last_complete_version(spark, tmp_path):
    from sendlane.sources.tables import VERSIONS, read_current, write_version

    path = str(tmp_path / "table")
    assert read_current(spark, path, "id long").collect() == []
    for number in range(VERSIONS + 2):
        write_version(spark.range(number, number + 2), path, number)
        assert sorted(r.id for r in read_current(spark, path, "id long").collect()) == [number, number + 1]
    # A version that was begun but not finished has no marker yet.
    (tmp_path / "table" / str(number % VERSIONS) / "_SUCCESS").unlink()
    assert sorted(r.id for r in read_current(spark, path, "id long").collect()) == [number - 1, number]


def test_published_files_are_full_however_the_records_were_stored(spark, sf_medium, tmp_path):
    records = spark.read.parquet(f"{sf_medium}/topic_records.parquet").repartition(40)
    src.publish_messages(records, str(tmp_path / "topics"), "topic", max_rows=500)
    files = src.read_published(spark, str(tmp_path / "topics")).groupBy("topic", F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == records.count() and max(r["count"] for r in files) <= 500
    assert len(files) <= records.count() / 500 + 6


def test_streams_share_the_records_of_a_topic(spark, sf_medium, tmp_path):
    out = D.read_messages(spark, sf_medium, max_rows=50, out_dir=str(tmp_path / "r"), readers=3)
    assert_same_rows(out, sf_medium, D.TOPIC_RECORDS_SQL)
    sizes = {r.batch_id: r["count"] for r in spark.read.parquet(str(tmp_path / "r" / "received")).groupBy("batch_id").count().collect()}
    assert {batch_id % 3 for batch_id in sizes} == {0, 1, 2} and max(sizes.values()) <= 50
    assert len(list((tmp_path / "r" / "checkpoints").iterdir())) == 3


def test_requests_reach_a_transport_with_their_own_types(spark):
    from sendlane.operators.delivery import deliver

    def answer(request):
        return (200, None) if request["n"] is None or type(request["n"]) is int else (500, type(request["n"]).__name__)

    requests = spark.createDataFrame([(1, "a"), (None, "b")], "n long, form string").coalesce(1)
    assert {(r.n, r.status, r.error) for r in deliver(requests, answer).collect()} == {(1, 200, None), (None, 200, None)}


def test_retries_pass_no_messages_through_the_driver(spark):
    from sendlane.operators.retries import due_messages

    content = spark.createDataFrame([("a",), ("b",)], "message_id string")
    history = spark.createDataFrame([("a", 1, 200), ("b", 1, 503)], "message_id string, attempt int, status int")
    due = due_messages(content, history, 3)
    assert [tuple(r) for r in due.collect()] == [("b", 2)]
    assert "Broadcast" not in due._jdf.queryExecution().executedPlan().toString()


def test_streams_share_a_lane_and_take_turns_at_its_consumers(spark, sf_medium, tmp_path):
    open_now, open_most = str(tmp_path / "open"), str(tmp_path / "most")

    class Counting:
        """Notes how many tasks send at the same time."""

        def answer_all(self, requests):
            import os
            import time
            import uuid

            mine = f"{open_now}/{uuid.uuid4().hex}"
            for folder in (open_now, open_most):
                os.makedirs(folder, exist_ok=True)
            open(mine, "w").close()
            time.sleep(0.05)
            open(f"{open_most}/{len(os.listdir(open_now))}", "w").close()
            os.remove(mine)
            return [(200, None)] * len(requests)

    lane = Lane("low", "low-priority-mails", partitions=2, max_rows=1000)
    out = D.topic_delivery_job(spark, sf_medium, Counting(), lanes=[lane], out_dir=str(tmp_path / "shared")).persist()
    valid = M.decode_messages(spark, sf_medium).where("valid AND topic = 'low-priority-mails'")
    assert sorted(r.message_id for r in out.collect()) == sorted(r.message_id for r in valid.collect())
    sizes = {r.batch_id: r["count"] for r in out.groupBy("batch_id").count().collect()}
    assert {batch_id % 3 for batch_id in sizes} == {0, 1, 2} and max(sizes.values()) <= 1000
    assert max(int(f.name) for f in (tmp_path / "most").iterdir()) <= lane.partitions
    # A key stays with one stream and one consumer over all batches.
    keys = spark.read.parquet(f"{sf_medium}/topic_records.parquet").selectExpr("concat_ws('-', topic, partition, offset) message_id", "key")
    places = out.join(keys, "message_id").where("key IS NOT NULL").groupBy("key").agg(
        F.count_distinct("consumer", F.col("batch_id") % 3).alias("n"))
    assert places.where("n > 1").isEmpty()
