"""Small in-memory inputs as DataFrames: a list of scalars or of pairs, with
an explicit schema. For fixtures, parameters and lookup lists; the data of a
job comes from the table readers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_values(spark: SparkSession, values: Iterable, column: str = "value",
                type_name: str = "bigint") -> DataFrame:
    """One row per value."""
    return spark.createDataFrame([(v,) for v in values], f"{column} {type_name}")


def from_pairs(spark: SparkSession, pairs: Iterable[tuple], key: str = "key", value: str = "value",
               key_type: str = "bigint", value_type: str = "bigint") -> DataFrame:
    """One row per (key, value) pair; keys may repeat."""
    return spark.createDataFrame(list(pairs), f"{key} {key_type}, {value} {value_type}")
