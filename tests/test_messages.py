"""Message decoding, defaults, requests and attempt statistics.

Decoding has no SQL statement of its own (JSON strictness differs between
engines), so it is checked against a brute-force decoder written with
Python's strict ``json`` module.
"""

import json

import pytest
from pyspark.sql import functions as F

from sendlane.functions.messages import decode_value
from sendlane.operators import messages as msg
from sendlane.plans import messages as M
from tests.oracle import assert_same_rows

NOW = M.REPORT_CLOCK_MS
LONG_MAX = 2**63 - 1


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def brute_force_decode(value, now_ms):
    """(to, subject, body, created_ms) or None when the record is rejected."""
    if value is None:
        return None
    try:
        obj = json.loads(value, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    fields = [obj.get(k) for k in ("to", "subject", "body")]
    if not all(isinstance(f, str) for f in fields):
        return None
    if "createdAt" not in obj:
        created = now_ms
    else:
        c = obj["createdAt"]
        if isinstance(c, bool):
            return None
        if isinstance(c, int):
            created = c
        elif isinstance(c, float) and c.is_integer():
            created = int(c)
        elif isinstance(c, str) and c.isascii() and c.isdigit():
            created = int(c)
        else:
            return None
        if not -(2**63) <= created <= LONG_MAX:
            return None
    return (*fields, created)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_decode_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.message_id: r for r in M.decode_messages(spark, data_dir).collect()}
    records = spark.read.parquet(f"{data_dir}/topic_records.parquet").collect()
    assert len(got) == len(records)
    mismatches = []
    for rec in records:
        mid = f"{rec.topic}-{rec.partition}-{rec.offset}"
        expected = brute_force_decode(rec.value, NOW)
        row = got[mid]
        actual = (row.to, row.subject, row.body, row.created_ms) if row.valid else None
        if actual != expected:
            mismatches.append((rec.value, expected, actual))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_split_invalid_sides_add_up(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    out = M.split_invalid(spark, data_dir, out_dir=str(tmp_path / "split")).collect()
    n = spark.read.parquet(f"{data_dir}/topic_records.parquet").count()
    assert len(out) == n == len({r.message_id for r in out})
    assert all((r.reject_reason is None) == r.is_valid for r in out)
    assert all(r.reject_reason for r in out if not r.is_valid)
    quarantine = spark.read.parquet(str(tmp_path / "split" / "side=quarantine")).count()
    assert quarantine == sum(1 for r in out if not r.is_valid)


def test_decode_rules(spark):
    # Made-up record values covering each validity rule.
    values = [
        '{"to":"a","subject":"s","body":"b"}',
        '{"to":"a","subject":"s","body":"b","createdAt":null}',
        '{"to":"a","subject":"s","body":"b","createdAt":"12"}',
        '{"to":5,"subject":"s","body":"b"}',
        '{"to":"a","subject":"s"}',
        '[{"to":"a","subject":"s","body":"b"}]',
        None,
        '{"to":"a","subject":"say "hi"","body":"b"}',
        '{"to":"a","subject":"s","body":"b","extra":[1,2]}',
        '{"to":"a","subject":"s","body":"b"} trailing',
        '{"to":"a","subject":"s","body":"b"}] x}',
        '{"to":"a","subject":"s","body":"b"}}',
        ' {"to":"a","subject":"s","body":"b"}\n',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    d = decode_value(F.col("value"), F.lit(42).cast("bigint"))
    rows = df.select(d.created_ms.alias("c"), d.reject_reason.alias("r")).collect()
    assert [r.c for r in rows] == [42, None, 12, None, None, None, None, None, 42, None, None, None, 42]
    assert all((r.r is None) == (r.c is not None) for r in rows)


def test_encode_then_decode_is_identity(spark):
    # Made-up strings with quotes, backslashes, control and non-ASCII characters.
    rows = [("q\"uote\\back", "tab\there\u0001 ünïcødé ✉", "line\nbreak", 1709945760000),
            ("plain", "", "", 0), ("n", None, "x", -5)]
    df = spark.createDataFrame(rows, "to string, subject string, body string, created_ms long")
    encoded = msg.encode_messages(df, keep=("to", "subject", "body", "created_ms"))
    for r in encoded.collect():
        obj = json.loads(r.value)
        assert list(obj) == ["to", "subject", "body", "createdAt"]
        assert (obj["to"], obj["subject"], obj["body"], obj["createdAt"]) == (r.to, r.subject, r.body, r.created_ms)


def test_form_encoding(spark):
    df = spark.createDataFrame([(1, "", "a b*~@", None)], "attempt_id long, sender string, recipient string, subject string")
    form = msg.build_requests(df, "x y").first().form
    assert form == "from=&to=a+b*%7E%40&subject=&text=x+y"


def test_queue_defaults(spark):
    # Made-up queue record values.
    recs = [("1", '{"from":"","to":"a","subject":null,"body":"b"}'),
            ("2", '{"to":" A ","subject":"VIP"}'),
            ("3", '{"from":"me@x","to":"a","subject":"s","body":"b"}')]
    df = spark.createDataFrame(recs, "message_id string, value string")
    out = {r.message_id: r for r in msg.apply_defaults(df, "queue", "d@x").collect()}
    assert (out["1"].sender, out["1"].subject) == ("d@x", "")
    assert (out["2"].sender, out["2"].to, out["2"].body) == ("d@x", " A ", "")
    assert out["3"].sender == "me@x"
    assert {r.sender for r in msg.apply_defaults(df, "topic", "d@x").collect()} == {"d@x"}


CASES = [
    (M.build_requests, M.FORM_REQUESTS_SQL),
    (M.classify_outcomes, M.OUTCOMES_SQL),
    (M.with_latency, M.LATENCIES_SQL),
    (M.with_priority, M.PRIORITY_RULES_SQL),
    (M.apply_defaults, M.QUEUE_DEFAULTS_SQL),
    (M.throughput_report, M.THROUGHPUT_SQL),
    (M.batch_latency, M.BATCH_LATENCY_SQL),
    (M.error_breakdown, M.ERROR_BREAKDOWN_SQL),
    (M.retry_candidates, M.RETRY_CANDIDATES_SQL),
    (M.log_attempt_reconcile, M.LOG_ATTEMPT_RECONCILE_SQL),
    (M.hourly_delivery_profile, M.HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_trace_matches_sql_but_for_rejects(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    traced = M.message_trace_job(spark, data_dir)
    rejected = set(M.decode_messages(spark, data_dir).where("not valid").toPandas()["message_id"])
    unsent = {r.message_id: r.state for r in traced.where("flavour = 'topic' and attempts = 0").collect()}
    assert unsent and all(state == ("rejected" if key in rejected else "waiting") for key, state in unsent.items())
    assert_same_rows(traced.replace("rejected", "waiting", "state"), data_dir, M.MESSAGE_TRACE_SQL)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_reconcile_against_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.flavour, r.topic): r for r in M.reconcile(spark, data_dir).collect()}
    records = spark.read.parquet(f"{data_dir}/topic_records.parquet").collect()
    queue = spark.read.parquet(f"{data_dir}/queue_records.parquet").collect()
    attempts = spark.read.parquet(f"{data_dir}/attempts.parquet").collect()
    published = {}
    for r in records:
        if brute_force_decode(r.value, NOW) is not None:
            published[("topic", f"{r.topic}-{r.partition}-{r.offset}")] = r.topic
    for r in queue:
        published[("queue", r.message_id)] = r.queue
    ok, ok_topic = {}, {}
    for a in attempts:
        if a.status == 200:
            key = (a.flavour, a.message_id)
            ok[key] = ok.get(key, 0) + 1
            ok_topic[key] = min(ok_topic.get(key, a.topic), a.topic)
    expected = {}
    for key, topic in published.items():
        e = expected.setdefault((key[0], topic), [0, 0, 0, 0, 0])
        n = ok.get(key, 0)
        e[0] += 1
        e[1] += n >= 1
        e[2] += n >= 2
        e[3] += max(n - 1, 0)
    for key, n in ok.items():
        if key not in published:
            expected.setdefault((key[0], ok_topic[key]), [0, 0, 0, 0, 0])[4] += 1
    assert set(got) == set(expected)
    for k, (p, d, dup, extra, orphans) in expected.items():
        r = got[k]
        assert (r.published, r.delivered, r.missing, r.duplicated, r.extra_deliveries, r.orphans) == (
            p, d, p - d, dup, extra, orphans), k
