"""Column expressions shared by the report and message jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendlane.functions.patterns import WS_CHARS


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space, tabs and CR included."""
    return F.btrim(col, F.lit(WS_CHARS))


def after_first(col: Column, sep: str) -> Column:
    """The text after the first ``sep`` (the whole text when absent)."""
    return F.substr(col, F.instr(col, sep) + F.lit(1))


def decimal_text(value: Column) -> Column:
    """A double as text with two decimals, rounded by its exact binary value."""
    return F.regexp_replace(F.format_number(value, 2), ",", "")


def two_decimals(value: Column) -> Column:
    """Round a double to two decimals by its exact binary value.

    Reports print seconds with two decimals, so 0.345 (stored as
    0.34499999...) gives 0.34 and 0.125 gives 0.12 (ties to even).
    ``format_number`` rounds the exact binary value half-even; ``round`` and
    ``bround`` round the shortest decimal form and differ on such values.
    """
    return decimal_text(value).cast("double")


def ms_to_report_seconds(ms: Column) -> Column:
    """Milliseconds (a double or long) to report seconds with two decimals."""
    return two_decimals(ms.cast("double") / F.lit(1000.0))


def mean_ms(total_ms: Column, count: Column) -> Column:
    """Mean of integer milliseconds from an exact sum and a count."""
    return total_ms.cast("double") / count.cast("double")


def contains_ci(col: Column, token: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(col).contains(token.lower())


def evaluate_once(expr: Column) -> Column:
    """Pin a costly expression (a regex search, a JSON parse) to the
    projection that computes it.

    Catalyst copies aliased expressions into pushed-down filters and into
    every later projection that uses them, so a parse referenced by several
    derived columns can run several times per row, and before a repartition
    meant to spread it.  The condition below is always true, but
    ``spark_partition_id`` is nondeterministic, so Catalyst evaluates the
    column exactly once, where it is defined.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), expr)
