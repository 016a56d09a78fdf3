"""Number jobs: the summary (the package's main job) and square roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import numeric as N
from lectern.sources.tables import Tables


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: 64-bit sum of non-null numbers, rows, non-null values."""
    return N.summarize(Tables(spark, base_dir).numbers)


def number_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every number with its square root (NaN for negatives)."""
    return N.with_roots(Tables(spark, base_dir).numbers)


def number_root_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct numbers with their roots and how many rows hold them."""
    return N.distinct_roots(Tables(spark, base_dir).numbers)
