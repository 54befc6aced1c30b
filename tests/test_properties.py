"""Spark expressions against plain-Python definitions on many generated inputs.

The generated log lines and strings are made up for the tests (seeded, so
every run sees the same cases).
"""

import random

from pyspark.sql import functions as F

from sendlane.functions.columns import ms_to_report_seconds, strip_ws
from sendlane.operators import logs as ops

DIGITS = "0123456789"


def after(label, part, ignore_case=False):
    """What follows ``label`` in ``part``, without leading white space, or None."""
    at = (part.lower().find(label.lower()) if ignore_case else part.find(label))
    return None if at < 0 else part[at + len(label):].lstrip()


def leading_number(text):
    digits = text[: len(text) - len(text.lstrip(DIGITS))] if text else ""
    return int(digits) if digits else None


def topic_delivery(line):
    """Topic, consumer, creation and send time of five neighbouring labelled fields, else None."""
    parts = line.split("|")
    for i in range(len(parts) - 4):
        topic = after("Topic:", parts[i])
        rest = [after(label, part.lstrip()) if part.lstrip().startswith(label) else None
                for label, part in zip(("Consumer:", "Sent to:", "Created:", "Sent:"), parts[i + 1 : i + 5])]
        if topic is None or None in rest or not parts[i].split("Topic:", 1)[1]:
            continue
        created, sent = leading_number(rest[2]), leading_number(rest[3])
        if created is not None and sent is not None and rest[2].lstrip(DIGITS).strip() == "":
            return topic.strip(), rest[0].strip(), created, sent
    return None


def queue_delivery(line):
    """Subject and lag of a line with a subject field and, after it, a lag in ms."""
    parts = line.split("|")
    for i, part in enumerate(parts[:-1]):
        subject = after("Subject:", part, ignore_case=True)
        lag = after("Lag:", "|".join(parts[i + 1 :]), ignore_case=True)
        if subject is not None and part.lower().split("subject:", 1)[1] and lag:
            number = leading_number(lag)
            if number is not None and lag.lstrip(DIGITS).lower().startswith("ms"):
                return subject.strip(), number
    return None


SPACES = [" ", "  ", "\t", "\r", "\u00a0", "\u3000", "\x1f", "\u2009", ""]
LONG_MAX = 2**63 - 1


def test_report_rounding_matches_python_format(spark):
    df = spark.range(-200000, 200001).select(F.col("id"), ms_to_report_seconds(F.col("id")).alias("s"))
    for row in df.collect():
        assert row.s == float(f"{row.id / 1000.0:.2f}"), row


def test_mean_rounding_matches_python_format(spark):
    rng = random.Random(11)
    cases = [(rng.randint(-10**9, 10**12), rng.randint(1, 5000)) for _ in range(20000)]
    df = spark.createDataFrame(cases, "total long, n long").select(
        "total", "n", ms_to_report_seconds(F.col("total").cast("double") / F.col("n").cast("double")).alias("s"))
    for row in df.collect():
        assert row.s == float(f"{(row.total / row.n) / 1000.0:.2f}"), row


def test_trimming_matches_python_strip(spark):
    rng = random.Random(5)
    alphabet = SPACES + ["a", "b", "-", "|", "\u00e9", "1", "\x00", "\u200b"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string").select(
        "i", strip_ws(F.col("t")).alias("s")).collect()
    for row in got:
        assert row.s == texts[row.i].strip(), (texts[row.i], row.s)


def _topic_line(rng):
    def sp():
        return rng.choice(SPACES)

    topic = rng.choice(["high-priority-mails", "low-priority-mails", "", "x y", "a:b", "é"])
    consumer = rng.choice(["0", "1", "12", " 3 ", "c:4"])
    created = rng.choice(["1709945321219", "0", "184467440737095516160", "9223372036854775807", "12a"])
    sent = rng.choice(["1709945324924", "1", "9223372036854775808", "5"])
    label = rng.choice(["Topic:", "Topic:", "Topic:", "topic:", "Started Consumer 1 | Topic:"])
    body = (f"{label}{sp()}{topic}{sp()}|{sp()}Consumer:{sp()}{consumer}{sp()}|{sp()}Sent to:{sp()}a@b"
            f"{sp()}|{sp()}Created:{sp()}{created}{sp()}|{sp()}Sent:{sp()}{sent}{sp()}")
    if rng.random() < 0.1:
        body = body.replace("| Consumer", "Consumer")
    return f"2024-03-09 01:48:44 INFO  x.Sender - {body}" + rng.choice(["", "\r", " tail | Sent: 7"])


def test_topic_parsing_matches_field_by_field_reading(spark):
    rng = random.Random(7)
    lines = [_topic_line(rng) for _ in range(4000)]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "log_file string, line_no long, line string")
    got = {r.line_no: r for r in ops.parse_topic_log(df).collect()}
    for i, line in enumerate(lines):
        expected = topic_delivery(line)
        if expected and max(expected[2:]) > LONG_MAX:
            expected = None
        row = got.get(i)
        actual = (row.topic, row.consumer, row.created_ms, row.sent_ms) if row else None
        assert actual == expected, (line, actual, expected)


def _queue_line(rng):
    def sp():
        return rng.choice(SPACES)

    subject = rng.choice(["VIP", "STANDARD", "vip", " Standard ", "STANDARD VIP", "", "a:b"])
    lag = rng.choice(["345", "-5", "0", "99999999999999999999", "12x"])
    label = rng.choice(["Subject:", "subject:", "SUBJECT:"])
    lag_label = rng.choice(["Lag:", "lag:", "LAG:"])
    unit = rng.choice(["ms", "MS", "s"])
    return (f"2024-03-04 00:00:01 INFO  - | From: s | To: a | {label}{sp()}{subject}{sp()}| HTTP: 200{rng.choice([" ", chr(13), chr(0x85)])}OK |"
            f" {lag_label}{sp()}{lag}{unit}")


def test_queue_parsing_matches_field_by_field_reading(spark):
    rng = random.Random(9)
    lines = [_queue_line(rng) for _ in range(4000)]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "log_file string, line_no long, line string")
    got = {r.line_no: r for r in ops.parse_queue_log(df).collect()}
    for i, line in enumerate(lines):
        expected = queue_delivery(line)
        if expected and expected[1] > LONG_MAX:
            expected = None
        row = got.get(i)
        actual = (row.subject, row.lag_ms) if row else None
        assert actual == expected, (line, actual, expected)
