"""Predict a boundary's hierarchy level from its size, shape, name and nesting within other boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import area_anchor
from terranest.functions.geometry import vertex_count
from terranest.functions.sphere import area_km2, length_m
from terranest.models.classifier import classify, log_bucket_tokens, split
from terranest.operators.containment import containment_join
from terranest.runtime.scratch import materialise


def predict_levels(boundaries: DataFrame) -> DataFrame:
    """Classify every boundary. ``label`` is its level; no feature uses any boundary's level, to avoid leakage."""
    shapes = materialise(
        boundaries.withColumns(
            {"km2": area_km2(), "km": length_m() / 1000, "n_vertices": vertex_count()}
        ).select(
            "id", "hierarchy_level", "name", "km2", "km", "n_vertices", area_anchor()
        )
    )
    tokens = [
        log_bucket_tokens("area", "km2", 0.5),
        log_bucket_tokens("vertices", "n_vertices", 1.5),
        log_bucket_tokens("raggedness", "try_divide(km * km, km2)", 2),
        log_bucket_tokens("holds", "n_inside + 1", 1),
        "concat('depth=', n_around)",
        "concat('depth=', n_around, ' holds ', floor(log2(n_inside + 1)))",
        r"concat('kind=', regexp_extract(lower(trim(coalesce(name, ''))), r'^(\S+)\s', 1))",
        "concat('numbered=', coalesce(name RLIKE '[0-9]', false))",
    ]
    features = shapes.join(
        _compute_nesting_features(shapes, boundaries), "id", "left"
    ).fillna(0, ["n_around", "n_inside"])
    tokens_col = F.expr(f"array({', '.join(tokens)}) AS tokens")
    return classify(
        features.select(
            "id", split("id"), F.col("hierarchy_level").alias("label"), tokens_col
        )
    )


def _compute_nesting_features(shapes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """For each boundary, count the larger boundaries containing its anchor and the smaller ones anchored inside it."""
    containers = boundaries.select(
        F.col("id").alias("holder_id"), area_km2().alias("holder_km2"), "geom"
    )
    return (
        containment_join(shapes.select("id", "km2", "x", "y"), containers)
        .filter("holder_km2 > km2 * 1.001")
        .selectExpr(
            "inline(array(struct(id, true AS is_held), struct(holder_id AS id, false AS is_held)))"
        )
        .groupBy("id")
        .agg(
            F.count_if("is_held").alias("n_around"),
            F.expr("count_if(NOT is_held) AS n_inside"),
        )
    )
