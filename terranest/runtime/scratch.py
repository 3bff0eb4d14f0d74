"""Intermediate results, kept as Parquet tables in the shared folder ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts the lineage. It also tells the planner
its true size, so a later broadcast rests on a measurement. Scratch tables lie in a new subfolder,
which goes away when the application ends, or sooner for those written within a ``scratch_scope``.
"""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from terranest.runtime import files

_current_scope: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique scratch path that every executor can access."""
    folder = _current_scope.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written in this context on exit. DataFrames that read them must not outlive it."""
    folder = files.TemporaryFolder(spark, _get_shared_folder(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the DataFrame returned by ``build_df`` and delete its intermediate scratch tables."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Materialise a DataFrame and compute one aggregate over it in the same pass."""
    observation = Observation()
    materialised = materialise(df.observe(observation, aggregate.alias("value")))
    return materialised, observation.get["value"]


def materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame and count its rows in the same pass."""
    return materialise_with_aggregate(df, F.count("*"))


def materialise_partitioned(
    df: DataFrame, column: str, values: Iterable
) -> list[DataFrame]:
    """Materialise a DataFrame partitioned by ``column`` and return one DataFrame for each of ``values``."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.partitionBy(column).parquet(path)
    schema = df.drop(column).schema
    partition_paths = (
        files.glob_paths(spark, f"{path}/{column}={value}") for value in values
    )
    return [spark.read.schema(schema).parquet(*paths) for paths in partition_paths]


class IterationCheckpoint:
    """A rolling checkpoint for iterative jobs. Writing a new checkpoint deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, None

    def measure(self, df: DataFrame, aggregate: Column) -> tuple[DataFrame, object]:
        """Like ``materialise_with_aggregate``, but invalidates DataFrames that read an earlier checkpoint."""
        folder = files.TemporaryFolder(
            self._spark,
            (_current_scope.get() or _get_application_folder(self._spark)).path,
        )
        token = _current_scope.set(folder)
        try:
            result = materialise_with_aggregate(df, aggregate)
        finally:
            _current_scope.reset(token)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return result

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialise``, but invalidates DataFrames that read an earlier checkpoint."""
        return self.measure(df, F.count("*"))[0]


@functools.lru_cache(maxsize=8)
def _get_application_folder(spark: SparkSession) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, _get_shared_folder(spark))


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
