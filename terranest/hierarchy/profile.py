"""Summary statistics for each unit of a release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.sphere import area_km2, length_m
from terranest.hierarchy.build import deduplicate_units
from terranest.levels import parent_level, recorded_parent_id, explode_recorded_units
from terranest.sources.tables import Release


def unit_profile(release: Release) -> DataFrame:
    """Compute each unit's area, border length, child count, and road count, length and density.

    Geometries are measured before any shuffle, so only the numeric results are shuffled.
    """
    unit_key = ["hierarchy_level", "id"]
    unit_metrics = release.units.withColumns(
        {"area_km2": area_km2(), "border_km": length_m() / 1000}
    )
    child_counts = (
        release.units.select(parent_level(), recorded_parent_id(), "id")
        .toDF(*unit_key, "child_id")
        .groupBy(*unit_key)
        .agg(F.count_distinct("child_id").alias("n_children"))
    )
    road_stats = (
        release.roads.withColumn("km", length_m() / 1000)
        .select("id", "km", explode_recorded_units())
        .filter("unit_id IS NOT NULL")
        .distinct()
        .groupBy("hierarchy_level", F.col("unit_id").alias("id"))
        .agg(F.count("*").alias("n_roads"), F.sum("km").alias("road_km"))
    )
    return (
        deduplicate_units(unit_metrics, "name", "area_km2", "border_km")
        .join(child_counts, unit_key, "left")
        .join(road_stats, unit_key, "left")
        .fillna(0, ["n_children", "n_roads", "road_km"])
        .withColumn("road_density", F.try_divide("road_km", "area_km2"))
    )
