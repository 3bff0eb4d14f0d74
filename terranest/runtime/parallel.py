"""Helpers to increase parallelism for inputs with few files and for independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from terranest.runtime import files


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. All actions finish before any exception is raised."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer input files than cores, ahead of expensive per-row work.

    Large tables have many files and are returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 0 < files.count_input_files(df) < n_cores else df


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into all shuffle partitions. AQE would coalesce them by size, ignoring compute cost."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
