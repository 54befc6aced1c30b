"""Message records: publishing to and reading from topics and queues.

Two transports are supported:

* **Kafka topics** – ``write.format("kafka")`` and ``readStream.format("kafka")``
  with ``startingOffsets=earliest`` and ``maxOffsetsPerTrigger``; needs the
  Spark Kafka connector on the classpath and a reachable broker.
* **File-backed topics and queues** – a folder partitioned by topic (or
  queue) name, each file holding at most ``max_rows`` records, and nearly all
  of them just as many, however the records were stored before.  A stream
  reads as many files per micro-batch as fit in its ``max_rows``, and the
  checkpoint records which files were consumed, like committed offsets.

Whatever the transport, records are returned in one typed form:
``message_id, topic, key, value, partition, offset, timestamp``.  A topic
record's ``message_id`` is ``topic-partition-offset``; queue records keep
their stored id and have no key, partition or offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlane.operators.messages import record_message_id
from sendlane.sources.tables import exists

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

QUEUE_RECORD_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FILES_PER_TASK = 16  # files of ``max_rows`` that one task writes; only its last one may hold fewer

TYPED_COLUMNS = ["message_id", "topic", "key", "value", "partition", "offset", "timestamp"]


def publish_messages(
    records: DataFrame,
    target: str,
    kind: str = "topic",
    max_rows: int | None = None,
    kafka_options: dict[str, str] | None = None,
    readers: int | None = None,
    keep_keys: bool = False,
) -> None:
    """Append records to a topic or queue.

    ``kind="topic"`` writes a folder partitioned by ``topic``;
    ``kind="queue"`` one partitioned by ``queue``; ``kind="kafka"`` sends
    ``topic, key, value`` to a broker (``target`` is the bootstrap servers).
    ``max_rows`` caps the records per file, which bounds stream batches.
    With ``readers``, the records are dealt evenly to as many such folders,
    ``reader=0`` and on, for streams that share the work; ``keep_keys`` deals
    topic records by key, so that one stream gets all records of a key.
    """
    if kind == "kafka":
        writer = records.select("topic", "key", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", target
        )
        for k, v in (kafka_options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    column = {"topic": "topic", "queue": "queue"}[kind]
    folders, order = [column], "offset" if kind == "topic" else "message_id"
    if readers:
        dealt = F.coalesce("key", F.col(order).cast("string")) if keep_keys and kind == "topic" else F.col(order)
        records, folders = records.withColumn("reader", F.pmod(F.xxhash64(dealt), F.lit(readers))), ["reader", column]
    if max_rows:
        records = for_full_files(records, [*folders, order], max_rows)
    writer = records.write.mode("append").partitionBy(*folders)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", int(max_rows))
    writer.parquet(target)


def for_full_files(records: DataFrame, order: list[str], max_rows: int) -> DataFrame:
    """Deal records to tasks in ``order``, which starts with their folder, enough to each task to fill many files.

    Otherwise every task would end each folder with a small file, and a stream
    takes as long for a batch of a few records as for a full one.
    """
    tasks = -(-records.count() // (FILES_PER_TASK * max_rows))
    return records.repartitionByRange(max(1, tasks), *order)


def read_published(spark: SparkSession, target: str, kind: str = "topic") -> DataFrame:
    """Batch read of a file-backed topic or queue folder, names kept as text."""
    schema = TOPIC_RECORD_SCHEMA if kind == "topic" else QUEUE_RECORD_SCHEMA
    return spark.read.schema(schema).parquet(target)


def _typed_topic(df: DataFrame) -> DataFrame:
    return df.select(
        record_message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("message_id"),
        "topic", "key", "value", "partition", "offset", "timestamp",
    )


def _typed_queue(df: DataFrame) -> DataFrame:
    return df.select(
        "message_id",
        F.col("queue").alias("topic"),
        F.lit(None).cast("string").alias("key"),
        "value",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("enqueued_at").alias("timestamp"),
    )


def read_messages(
    spark: SparkSession,
    source: str,
    location: str,
    name: str | None,
    max_rows: int,
    kafka_options: dict[str, str] | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Stream the records of one topic or queue, or of all (``name`` None), from the earliest position.

    ``source`` is ``"topic"`` or ``"queue"`` for file-backed folders written
    by :func:`publish_messages`, or ``"kafka"`` for a broker (``location`` is
    the bootstrap servers).  Each micro-batch holds at most ``max_rows``:
    as many files as fit, if they have up to ``rows_per_file`` records.
    A topic or queue without records gives an empty stream.
    """
    if source == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", location)
            .option("subscribePattern" if name is None else "subscribe", name or ".*")
            .option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", int(max_rows))
        )
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load().select(
            "topic", "partition", "offset",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "timestamp",
        )
        return _typed_topic(raw)
    column = {"topic": "topic", "queue": "queue"}[source]
    schema = TOPIC_RECORD_SCHEMA if source == "topic" else QUEUE_RECORD_SCHEMA
    reader = spark.readStream.option("maxFilesPerTrigger", max(1, max_rows // (rows_per_file or max_rows)))
    if name is None:
        if not exists(spark, location):
            spark.createDataFrame([], schema).write.mode("append").partitionBy(column).parquet(location)
        raw = reader.schema(schema).parquet(location)
    else:
        data_schema = T.StructType([f for f in schema.fields if f.name != column])
        folder = f"{location.rstrip('/')}/{column}={name}"
        if not exists(spark, folder):
            spark.createDataFrame([], data_schema).write.mode("append").parquet(folder)
        raw = reader.schema(data_schema).parquet(folder).withColumn(column, F.lit(name))
    return _typed_topic(raw) if source == "topic" else _typed_queue(raw)
