"""Keeping the reports of growing logs current.

A stream keeps the report's groups (counts, exact sums, maxima, error lines
and announcements) in Spark's checkpointed state store, without a watermark:
groups are consumers or subjects, not free text. After each micro-batch the
groups are written over those of the batch before, and the report that follows
from them becomes the current version. So storage stays as it is over many
batches, readers always see a whole report, and a restart neither loses nor
repeats lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sendlane.operators.reports import consumer_rows, subject_details, subject_groups, subject_rows, topic_groups
from sendlane.sources.reports import SCHEMAS
from sendlane.sources.tables import read_current, write_version


def keep_current(groups: DataFrame, report: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint_dir: str, available_now: bool):
    """Write ``report`` of a streaming aggregation after each batch; see :func:`current_report`."""

    def handle(state: DataFrame, batch_id: int) -> None:
        state.write.mode("overwrite").parquet(f"{out_dir}/groups")
        write_version(report(state.sparkSession.read.parquet(f"{out_dir}/groups")), f"{out_dir}/current_report", batch_id)

    writer = groups.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_report(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The ``consumer`` or ``subject`` report as of the last finished batch, also while the stream runs."""
    return read_current(spark, f"{out_dir}/current_report", SCHEMAS[kind])


def report_stream(lines: DataFrame, report_id: int, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the consumer report of a stream of topic log lines."""
    return keep_current(topic_groups(lines.select("line")), lambda groups: consumer_rows(groups, report_id), out_dir, checkpoint_dir, available_now)


def subject_report_stream(lines: DataFrame, report_id: int, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the subject report of a stream of queue log lines.

    The last announcement by file and line number counts for the whole log,
    also if it arrives before others.
    """
    return keep_current(
        subject_details(lines), lambda details: subject_rows(subject_groups(details), report_id), out_dir, checkpoint_dir, available_now)
