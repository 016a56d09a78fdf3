"""Joins with sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with more than one of so many parts of all rows are large: there are fewer than this.
LARGE_GROUPS = 1000
SALTS = 64


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], members: str, spread_by: str) -> DataFrame:
    """Rows with the values of their group; rows of other groups are left out.

    ``groups`` is stored, has one row for each group and its number of rows in
    ``members``. A large group's rows are spread over many tasks by the value of
    ``spread_by``, so that the join suits groups of any size.
    """
    part = (groups.agg(F.sum(members)).first()[0] or 0) / LARGE_GROUPS
    is_large = F.col(members) > part
    large = groups.where(is_large).select(*keys, F.lit(SALTS).alias("salts"))
    salt = F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("salts")), F.lit(0)).cast("int")
    salted = rows.join(F.broadcast(large), keys, "left").withColumn("salt", salt).drop("salts")
    copies = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(is_large, SALTS - 1).otherwise(0))))
    return salted.join(copies.hint("merge"), [*keys, "salt"]).drop("salt")
