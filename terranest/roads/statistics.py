"""Road rollups, directories and approximate statistics. Lengths are computed on read, so no geometry is shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.sphere import length_m
from terranest.functions.text import normalise_text
from terranest.hierarchy.build import deduplicate_units
from terranest.levels import deepest_id, deepest_level, explode_recorded_units
from terranest.operators.joins import skew_safe_join
from terranest.sources.tables import Release

# Grouping columns for each rollup scope.
SCOPES = {
    "city": ("country_id", "province_id", "city_id"),
    "province": ("country_id", "province_id"),
    "country": ("country_id",),
    "all": (),
}
QUANTILES = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}


def rollup_road_lengths(roads: DataFrame) -> DataFrame:
    """Aggregate road count and kilometres by class at each scope. A road counts once in each group it appears in."""
    id_columns = SCOPES["city"]
    grouping_sets = ", ".join(
        f"struct('{scope}' AS scope, {', '.join(c if c in scope_columns else f'bigint(NULL) AS {c}' for c in id_columns)})"
        for scope, scope_columns in SCOPES.items()
    )
    return (
        roads.withColumn("km", length_m() / 1000)
        .selectExpr(
            f"inline(array({grouping_sets}))",
            "highway",
            "id",
            "name != '' AS is_named",
            "km",
        )
        .distinct()
        .groupBy("scope", *id_columns, "highway")
        .agg(
            F.count("*").alias("n_roads"),
            F.count_if("is_named").alias("n_named"),
            F.sum("km").alias("length_km"),
        )
    )


def street_directory(release: Release) -> DataFrame:
    """Return one row per unit and street name, grouping each road under its deepest unit."""
    unit_keys = ["unit_id", "hierarchy_level"]
    streets = (
        release.roads.withColumns(
            {
                "unit_id": deepest_id(),
                "hierarchy_level": deepest_level(),
                "metres": length_m(),
            }
        )
        .filter("unit_id IS NOT NULL AND name != ''")
        .selectExpr(*unit_keys, "name AS street_name", "id", "highway", "metres")
        .distinct()
        .groupBy(*unit_keys, "street_name")
        .agg(
            F.count("*").alias("n_roads"),
            F.sum("metres").alias("length_m"),
            F.expr("array_join(sort_array(collect_set(highway)), ',') AS classes"),
        )
    )
    unit_names = deduplicate_units(release.units, "name").toDF(
        "hierarchy_level", "unit_id", "unit_name"
    )
    return skew_safe_join(streets, unit_names, unit_keys, "left").select(
        "hierarchy_level",
        "unit_id",
        "street_name",
        "unit_name",
        "n_roads",
        "length_m",
        "classes",
    )


def approx_street_counts(roads: DataFrame) -> DataFrame:
    """Estimate the number of distinct street names in each recorded unit.

    The theta sketch is exact up to 8192 names and within about 1 percent above that. Each task emits
    one sketch per unit, so a country's names are never shuffled to a single partition.
    """
    return (
        roads.select(explode_recorded_units(), "name")
        .filter("unit_id IS NOT NULL")
        .groupBy("hierarchy_level", "unit_id")
        .agg(
            F.expr(
                "theta_sketch_estimate(theta_sketch_agg(nullif(name, ''), 13)) AS n_names"
            )
        )
    )


def approx_length_quantiles(raw_roads: DataFrame) -> DataFrame:
    """Estimate road length quantiles for each class, with a relative rank error of 1/10,000."""
    estimates = F.percentile_approx(length_m(), list(QUANTILES.values()), 10_000)
    return (
        raw_roads.groupBy(normalise_text("highway").alias("highway"))
        .agg(F.count("*").alias("n_roads"), estimates.alias("estimates"))
        .selectExpr(
            "highway",
            "n_roads",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )
