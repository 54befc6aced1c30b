"""Loading the project's Parquet tables by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = (
    "topic_records",
    "queue_records",
    "attempts",
    "topic_log",
    "queue_log",
    "scenarios",
    "arms",
    "consumer_reports",
    "subject_reports",
)

VERSIONS = 3


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; later projections and filters are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream(spark: SparkSession, base_dir: str, name: str, schema: str | StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` from where they are, by default one for each core at a time."""
    # Spark takes a plain path for a folder; a pattern can also be a single file.
    pattern = table_path(base_dir, f"{name[:-1]}[{name[-1]}]")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or spark.sparkContext.defaultParallelism).parquet(pattern)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    try:
        spark.read.schema("x int").parquet(path)
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_version(table: DataFrame, path: str, number: int) -> None:
    """Write version ``number`` of a table that is written again and again, without touching the ones before it.

    Versions take turns in ``VERSIONS`` folders, so storage doesn't grow.
    """
    table.withColumn("version", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{path}/{number % VERSIONS}")


def read_current(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The newest version that is complete; no rows if there is none.

    It can be read until ``VERSIONS - 1`` newer ones have been written.
    """
    empty = spark.createDataFrame([], schema)
    whole = [folder for folder in (f"{path}/{n}" for n in range(VERSIONS)) if exists(spark, f"{folder}/_SUCCESS")]
    if not whole:
        return empty
    newest = max(whole, key=lambda folder: spark.read.parquet(folder).agg(F.max("version")).first()[0] or 0)
    return spark.read.schema(empty.schema).parquet(newest)


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The columns of ``schema`` of a table that a job has written; no rows if it had nothing to write."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
