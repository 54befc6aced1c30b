"""Streaming delivery: priority lanes, per-batch delivery and commit.

Each lane (high or low priority) has its own streaming queries with their own
checkpoints, scheduler pool, parallelism and batch size, so a backlog in
one lane never delays the other.  The streams of a lane share its records and
take turns at its consumers: while one sends a batch, the others read, decode
and commit theirs.  Inside a micro-batch the messages are
decoded, validated, spread over ``partitions`` consumers (by key, so a key
always lands on the same consumer; round-robin when records have no key),
sent, and the outcomes written to ``…/lane=<lane>/batch_id=<id>``.

The stream's position advances only when ``foreachBatch`` returns, that is
after every message of the batch was attempted; after a stop the query
resumes from its checkpoint.  A replayed batch overwrites its own output
folder, so outcome tables stay exactly-once even though sends are at least
once.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlane.functions.messages import decode_record, decoded_fields, form_encode, parse_value
from sendlane.operators import messages as msg
from sendlane.operators.delivery import send_attempts
from sendlane.sources.tables import read_written


@dataclass(frozen=True)
class Lane:
    """One priority lane: which topic or queue it consumes and how.

    ``max_in_flight`` limits the open requests of the whole lane; its
    ``partitions`` consumers have equal shares.
    """

    name: str
    topic: str | None  # None: every topic
    partitions: int
    max_rows: int
    max_in_flight: int = 50

    def __post_init__(self):
        if self.max_in_flight < self.partitions:
            raise ValueError(f"{self.partitions} consumers need at least as many open requests, not {self.max_in_flight}")

    @property
    def share(self) -> int:
        """How many requests each consumer may have open."""
        return self.max_in_flight // self.partitions


STREAMS = 3  # per lane at most; preparing and committing a batch takes up to twice as long as sending it
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
FILES_PER_BATCH = 32  # Spark lists more files than these in a job of its own


def rows_per_file(lanes: list[Lane]) -> int:
    """Records per published file that let all consumers of a lane read its batches in parallel, from a bounded number of files."""
    parallel = min(lane.max_rows // lane.partitions for lane in lanes)
    fewest = -(-max(lane.max_rows for lane in lanes) // FILES_PER_BATCH)
    return max(1, min(max(parallel, fewest), *(lane.max_rows for lane in lanes)))


def streams_needed(records: DataFrame, column: str, lanes: list[Lane]) -> int:
    """How many streams each lane gets: no more than its largest backlog has batches.  ``column`` names the topic or queue."""
    waiting = records.agg(*[
        F.count_if(F.lit(True) if lane.topic is None else F.col(column) == lane.topic).alias(str(at)) for at, lane in enumerate(lanes)]).first()
    return max(1, min(STREAMS, max(-(-rows // lane.max_rows) for rows, lane in zip(waiting, lanes))))


ATTEMPT_COLUMNS = [
    "attempt_id", "flavour", "message_id", "topic", "consumer", "batch_id", "attempt", "sender",
    "recipient", "subject", "created_ms", "sent_ms", "status", "error",
]


def spread(df: DataFrame, partitions: int, key: str = "key") -> DataFrame:
    """Assign records to ``partitions`` consumers and add ``consumer``.

    Records with a key are hashed on it, so one key always reaches the same
    consumer; keyless records are spread by their message id.
    """
    route = F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col("message_id")))
    return df.repartition(partitions, route).withColumn("consumer", F.spark_partition_id().cast("string"))


def decode_batch(batch: DataFrame, now_ms: int) -> DataFrame:
    """Decode a batch of topic records, keeping their keys."""
    staged = batch.withColumn("__parsed", parse_value(F.col("value"))).withColumn(
        "__decoded", decode_record(F.col("value"), F.lit(now_ms).cast("bigint"), F.col("__parsed")))
    d = decoded_fields(F.col("__decoded"))
    return staged.select(
        msg.record_message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("message_id"),
        "topic", "partition", "offset", "key",
        d.to.alias("to"), d.subject.alias("subject"), d.body.alias("body"), d.created_ms.alias("created_ms"),
        d.reject_reason.alias("reject_reason"),
    )


def topic_requests(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Send requests and rejects from a decoded batch."""
    valid, rejected = msg.split_invalid(decoded)
    requests = valid.select(
        "message_id", "topic", "key",
        F.lit(msg.DEFAULT_FROM).alias("sender"),
        F.col("to").alias("recipient"),
        "subject", "body", "created_ms",
        F.lit(1).alias("attempt"),
    )
    return requests, rejected.select("message_id", "topic", "partition", "offset", "reject_reason")


def with_form(requests: DataFrame, body_override: str | None = None) -> DataFrame:
    """Add the form-encoded body of each request (the real body unless overridden)."""
    body = F.lit(body_override) if body_override is not None else F.col("body")
    return requests.withColumn(
        "form",
        F.concat(
            F.lit("from="), form_encode(F.col("sender")),
            F.lit("&to="), form_encode(F.col("recipient")),
            F.lit("&subject="), form_encode(F.col("subject")),
            F.lit("&text="), form_encode(body),
        ),
    )


def as_attempts(sent: DataFrame, flavour: str, batch_id: int | None, lane: str) -> DataFrame:
    """Outcome rows in the attempts table layout."""
    return sent.select(
        F.xxhash64(F.lit(lane), F.lit(batch_id), "message_id", "attempt").alias("attempt_id"),
        F.lit(flavour).alias("flavour"),
        "message_id", "topic", "consumer",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("attempt").cast("int").alias("attempt"),
        "sender", "recipient", "subject", "created_ms", "sent_ms", "status", "error",
    )


def topic_batch_handler(
    lane: Lane, transport, out_dir: str, on_outcomes: Callable[[DataFrame, str, int], None] | None = None,
    turn: AbstractContextManager = nullcontext(),
):
    """``foreachBatch`` function delivering one lane's micro-batch of decoded
    records; ``turn`` is held while requests are sent."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Rejects and requests come from one decode of the batch.
        decoded = batch.persist()
        try:
            requests, rejected = topic_requests(decoded)
            rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/lane={lane.name}/batch_id={batch_id}")
            routed = spread(with_form(requests), lane.partitions)
            sent = send_attempts(routed, transport, lane.share)
            target = f"{out_dir}/outcomes/lane={lane.name}/batch_id={batch_id}"
            attempts = as_attempts(sent, "topic", batch_id, lane.name).drop("batch_id")
            with turn:
                attempts.write.mode("overwrite").parquet(target)
        finally:
            decoded.unpersist()
        if on_outcomes is not None:
            written = batch.sparkSession.read.schema(attempts.schema).parquet(target).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            on_outcomes(written, lane.name, batch_id)

    return handle


def delivery_stream(
    records: DataFrame,
    lane: Lane,
    transport,
    out_dir: str,
    checkpoint_dir: str,
    now_ms: int,
    available_now: bool = True,
    on_outcomes: Callable[[DataFrame, str, int], None] | None = None,
):
    """Start delivering a stream of topic records; returns the query handle."""
    # Decoding is part of the stream, so that its long expressions are built once and not for each batch.
    return _start(decode_batch(records, now_ms), lane, topic_batch_handler(lane, transport, out_dir, on_outcomes), checkpoint_dir, available_now)


def _start(records: DataFrame, lane: Lane, handle: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool):
    """Start a query in the scheduler pool of ``lane``."""
    spark = records.sparkSession
    spark.sparkContext.setLocalProperty("spark.scheduler.pool", lane.name)
    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # Java only interprets methods above 8000 bytes, such as that for decoding, unless Spark splits them. The query keeps the setting.
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, "8000")
    try:
        return writer.start()
    finally:
        spark.conf.set(METHOD_LIMIT, before)
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)


def _start_shared(streams: list[DataFrame], lane: Lane, handle: Callable[[DataFrame, int], None], out_dir: str, available_now: bool) -> list:
    """Start the streams that share a lane, each with a checkpoint and batch numbers of its own."""
    if len(streams) > STREAMS:
        raise ValueError(f"a lane has at most {STREAMS} streams, not {len(streams)}")

    def numbered(reader: int):
        return lambda batch, batch_id: handle(batch, batch_id * STREAMS + reader)

    return [
        _start(records, lane, numbered(reader), f"{out_dir}/checkpoints/{lane.name}/{reader}", available_now)
        for reader, records in enumerate(streams)
    ]


def run_lanes(
    make_streams: Callable[[Lane], list[DataFrame]],
    lanes: list[Lane],
    transport,
    out_dir: str,
    now_ms: int,
    available_now: bool = True,
    on_outcomes: Callable[[DataFrame, str, int], None] | None = None,
) -> list:
    """Start independent delivery queries for each lane and return the handles.

    Lanes run concurrently in separate scheduler pools; the streams that share
    a lane have their checkpoints under ``out_dir/checkpoints/<lane>``.
    """
    queries = []
    for lane in lanes:
        decoded = [decode_batch(records, now_ms) for records in make_streams(lane)]
        handle = topic_batch_handler(lane, transport, out_dir, on_outcomes, Lock())
        queries += _start_shared(decoded, lane, handle, out_dir, available_now)
    return queries


def await_all(queries: list) -> None:
    """Wait for every lane; if one fails, stop the others and re-raise."""
    try:
        while any([q.isActive for q in queries]):
            for q in queries:
                q.awaitTermination(1)  # raises as soon as this lane has failed
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def queue_requests(batch: DataFrame, default_from: str = msg.DEFAULT_FROM) -> DataFrame:
    """First-attempt send requests for a batch of queue records (typed form),
    with sender and field defaults applied, in one projection."""
    created = F.coalesce(
        F.try_variant_get(F.try_parse_json(F.col("value")), "$.createdAt", "bigint"),
        F.unix_millis(F.col("timestamp")),
    )
    filled = msg.apply_defaults(batch.withColumn("__created", created), "queue", default_from,
                                keep=("topic", "key", "__created"))
    return filled.select(
        "message_id", "topic", "key", "sender",
        F.col("to").alias("recipient"),
        "subject", "body",
        F.col("__created").alias("created_ms"),
        F.lit(1).alias("attempt"),
    )


def queue_batch_handler(lane: Lane, transport, out_dir: str, max_attempts: int, turn: AbstractContextManager = nullcontext()):
    """``foreachBatch`` function for a queue lane: send every message once,
    then retry failures in rounds until delivered or ``max_attempts``.
    ``turn`` is held while requests are sent."""
    from sendlane.operators.retries import retry_rounds

    def send(requests: DataFrame) -> DataFrame:
        routed = spread(with_form(requests), lane.partitions)
        sent = send_attempts(routed, transport, lane.share)
        return as_attempts(sent, "queue", None, lane.name).drop("batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = f"{out_dir}/outcomes/lane={lane.name}/batch_id={batch_id}"
        # The first send and every retry round read the same decoded batch.
        content = queue_requests(batch).drop("attempt").persist()
        try:
            # Overwrites the whole batch, so a replay leaves no round of the abandoned try.
            first = send(content.withColumn("attempt", F.lit(1))).withColumn("round", F.lit(0))
            with turn:
                first.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("round").parquet(base)
            history = read_written(spark, f"{base}/round=0", first.drop("round").schema)
            retry_rounds(content, history, send, max_attempts, base, start_round=1, turn=turn)
        finally:
            content.unpersist()

    return handle


def run_queue_lanes(
    make_streams: Callable[[Lane], list[DataFrame]], lanes: list[Lane], transport, out_dir: str, max_attempts: int = 3, available_now: bool = True,
) -> list:
    """Start delivering queue records (typed form), with retries, in independent lanes like those of :func:`run_lanes`."""
    queries = []
    for lane in lanes:
        handle = queue_batch_handler(lane, transport, out_dir, max_attempts, Lock())
        queries += _start_shared(make_streams(lane), lane, handle, out_dir, available_now)
    return queries
