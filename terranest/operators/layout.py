"""Spatial clustering of rows, so that Parquet statistics serve as a spatial index."""

from pyspark.sql import DataFrame

from terranest.functions.curve import hilbert_index
from terranest.runtime.scratch import materialise


def cluster_spatially(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition rows by the Hilbert index of ``geom``, so that bounding box filters skip most files.

    Each partition is sorted by ``sort_columns`` and then by Hilbert index. This requires a shuffle.
    """
    spatial_key = hilbert_index(
        "(geom.xmin + geom.xmax) / 2", "(geom.ymin + geom.ymax) / 2"
    )
    indexed = materialise(df.withColumn("_place", spatial_key))
    return (
        indexed.repartitionByRange("_place", "id")
        .sortWithinPartitions(*sort_columns, "_place")
        .drop("_place")
    )
