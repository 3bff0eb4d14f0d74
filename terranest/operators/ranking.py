"""Ranking within groups of any size, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terranest.runtime.scratch import materialise


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the window group limit before the shuffle, so each task shuffles at most ``n``
    rows of a skewed group.
    """
    ranked = df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )
    return ranked.filter(f"{rank_column} <= {n}")


def rank_within_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], rank_column: str
) -> DataFrame:
    """Number the rows of each group from 1, in ascending order of ``order_by``.

    Rows are range-partitioned, so a large group spans many partitions. Each partition numbers its
    rows locally, and one count per group and partition gives the offsets to the final row numbers.
    """
    partitioned = materialise(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*group_by or [F.lit(0)]).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_row").alias("_last"))
        .select(
            *group_by,
            "_slice",
            (F.sum("_rows").over(cumulative_window) - F.col("_last")).alias("_shift"),
        )
        .withColumnsRenamed(
            {column: f"_of{column}" for column in [*group_by, "_slice"]}
        )
    )
    join_condition = " AND ".join(
        f"{column} <=> _of{column}" for column in [*group_by, "_slice"]
    )
    return partitioned.join(offsets, F.expr(join_condition)).selectExpr(
        *df.columns, f"_row + _shift AS {rank_column}"
    )
