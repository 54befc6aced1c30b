"""Helpers the corpus operators share: Arrow batches of documents, held-out documents."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import sendlane

ARCHIVE = "sendlane-workers.zip"
PORTION = 1000  # rows that Python code works on at a time, which bounds its memory


def ship_package(spark: SparkSession) -> None:
    """Give this package to the Python workers, once for each Spark application, so that it needn't be installed there."""
    context = spark.sparkContext
    if not any(path.endswith(ARCHIVE) for path in context.listFiles):
        folder = os.path.realpath(tempfile.mkdtemp(prefix="sendlane-"))
        source = os.path.dirname(os.path.dirname(os.path.abspath(sendlane.__file__)))
        context.addPyFile(shutil.make_archive(f"{folder}/{ARCHIVE[:-4]}", "zip", source, "sendlane"))


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The batch's texts; a null text is an empty one."""
    return [text or "" for text in batch.column(name).to_pylist()]


def in_workers(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` for functions that use this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """Apply ``work`` to ``df``, up to ``PORTION`` rows at a time. It returns the columns of ``schema`` by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PORTION):
                yield pa.RecordBatch.from_pydict(work(batch.slice(start, PORTION)))

    return in_workers(df, run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept out of every model's training: a quarter, by the CRC-32 of the id's decimal text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of ``key``."""
    share = rows / max(df.count(), 1)
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 32)) < int(share * (1 << 32)))


def in_shards(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows put together until their ``column`` has ``size`` bytes; a longer value comes with few others."""
    held, bytes_held = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, PORTION):
            held.append(batch.slice(start, PORTION))
            bytes_held += pc.sum(pc.binary_length(held[-1].column(column))).as_py() or 0
            if bytes_held >= size:
                yield pa.concat_batches(held)
                held, bytes_held = [], 0
    if held:
        yield pa.concat_batches(held)
