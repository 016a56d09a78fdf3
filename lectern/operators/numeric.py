"""Numeric summary and square roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def root(col: str = "number"):
    """Double square root; NaN for a negative value, null for null."""
    c = F.col(col)
    return F.when(c < 0, F.lit(float("nan"))).otherwise(F.sqrt(c.cast("double")))


def with_roots(numbers: DataFrame, col: str = "number") -> DataFrame:
    """Every row with its root, repeats kept."""
    return numbers.select(col, root(col).alias("root"))


def summarize(numbers: DataFrame, col: str = "number") -> DataFrame:
    """One row: 64-bit total of non-null values (null if none), rows, values."""
    return numbers.agg(F.sum(F.col(col).cast("bigint")).alias("total"),
                       F.count(F.lit(1)).alias("row_count"),
                       F.count(col).alias("value_count"))


def distinct_roots(numbers: DataFrame, col: str = "number") -> DataFrame:
    """Per distinct non-null value: its root and how many rows hold it."""
    return (numbers.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(col, root(col).alias("root"), "occurrences"))
