"""Helpers for DataFrame unions and equi-joins on skewed keys."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``df.join(lookup, on, how)``, with a plan that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. That rules out joins that directly
    follow or precede a grouping by the join key. Adding the key's hash as an extra join key leaves
    the result unchanged but gives the join its own partitioning. A small side is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(F.col(join_keys[0]).cast(df.schema[join_keys[0]].dataType))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")
