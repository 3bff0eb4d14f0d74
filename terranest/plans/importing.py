"""Import job: load an OSM PBF extract into the three raw feature tables."""

from dataclasses import replace

from pyspark.sql import SparkSession

from terranest.extract.assembly import project_to_web_mercator
from terranest.extract.features import extract_features
from terranest.quality.repair import IS_REPAIRED, repair_boundaries
from terranest.runtime.scratch import scratch_scope
from terranest.sources.pbf import read_extract
from terranest.sources.tables import Features


def import_extract(
    spark: SparkSession,
    extract_path: str,
    target: str,
    web_mercator: bool = False,
    repair: bool = False,
) -> Features:
    """Overwrite the raw tables in ``target`` with the extract's features, and return them as read back.

    The extract is fully decoded before any write, so a missing or malformed one leaves the target
    unchanged. Coordinates are in degrees, or in metres with ``web_mercator``; the hierarchy can be
    built from either, but spherical measurements require degrees. With ``repair``, boundaries with
    unclosed rings are repaired where possible instead of being dropped.
    """
    with scratch_scope(spark):
        elements = read_extract(spark, extract_path)
        if web_mercator:
            elements = replace(elements, nodes=project_to_web_mercator(elements.nodes))
        features = extract_features(elements)
        boundaries = features.boundaries
        if repair:
            repaired = repair_boundaries(elements).filter(IS_REPAIRED)
            boundaries = boundaries.unionByName(repaired.select(*boundaries.columns))
        # Readers filter boundaries by level, so sort by it to enable data skipping via Parquet statistics.
        replace(
            features, boundaries=boundaries.sortWithinPartitions("hierarchy_level")
        ).write(target)
    return Features.read(spark, target)
