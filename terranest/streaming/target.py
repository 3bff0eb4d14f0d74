"""Streaming file source, and storage for a stream's output tables and checkpoint."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from terranest.runtime.session import ROCKSDB_STATE_CONFIG
from terranest.schemas import TABLE_SCHEMAS
from terranest.sources.versioned import VersionedTable


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the table can be either a single file or a directory.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


@dataclass(frozen=True)
class StreamTarget:
    """The output directory of a stream. Restarting on the same directory resumes from its checkpoint.

    With a trigger ``interval`` such as ``"1 minute"`` the stream runs indefinitely; without one it
    stops after processing all available data.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(
        self, name: str, schema: str, key: Sequence[str], by_range: bool = False
    ) -> VersionedTable:
        """Return the named versioned table in this stream's directory."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, by_range
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer with this stream's checkpoint location and trigger.

        State is stored on disk in RocksDB unless the session already configures a state store.
        """
        for key, value in ROCKSDB_STATE_CONFIG.items():
            if self.spark.conf.get(key, None) is None:
                self.spark.conf.set(key, value)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        ).trigger(**trigger)

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its batch number."""
        writer = self.writer(stream).outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_no: handler(self.stage(batch_df, "batch"), batch_no)
        ).start()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise ``df`` to a staging path, overwriting the previous batch's data.

        The result is read back as a regular table, so downstream plans use actual size statistics and
        adaptive query execution, which Spark disables within a stateful stream.
        """
        path = f"{self.folder}/_staged/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
