"""Predict a road's class from its shape, name, route number and other tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.fragments import remove_nulls
from terranest.functions.geometry import LINE, vertex_count
from terranest.functions.sphere import distance_m, length_m
from terranest.functions.text import normalise_text
from terranest.models.classifier import classify, log_bucket_tokens, split

# Tags whose values are used as features. All other tags only contribute their presence.
DESCRIPTIVE_TAGS = (
    "surface",
    "lanes",
    "oneway",
    "tracktype",
    "maxspeed",
    "access",
    "service",
    "lit",
    "bridge",
)


def predict_road_classes(raw_roads: DataFrame) -> DataFrame:
    """Classify every road. ``label`` is its normalised class; ``road`` and the empty string mean unknown."""
    start_point = f"{LINE}[0]"
    end_point = f"element_at({LINE}, -1)"
    features = raw_roads.withColumns(
        {
            "label": normalise_text("highway"),
            "metres": length_m(),
            "beeline": distance_m(
                f"{start_point}.x",
                f"{start_point}.y",
                f"{end_point}.x",
                f"{end_point}.y",
            ),
            "n_vertices": vertex_count(),
        }
    )
    shape_tokens = [
        log_bucket_tokens("length", "metres", 0.5),
        log_bucket_tokens("step", "metres / greatest(n_vertices - 1, 1)", 0.5),
        log_bucket_tokens("vertices", "n_vertices", 1.5),
        log_bucket_tokens(
            "detour", "greatest(try_divide(metres, beeline) - 1, 1e-6)", 0.5
        ),
    ]
    name_tokens = [
        r"concat('kind=', regexp_extract(lower(trim(name)), r'^(\S+)\s', 1))",
        r"concat('network=', regexp_extract(lower(trim(ref)), r'^\p{L}*', 0))",
    ]
    tag_tokens = f"""transform(sort_array(array_remove(map_keys(tags), 'highway')), key ->
                   IF(key IN {DESCRIPTIVE_TAGS}, concat(key, '=', lower(trim(tags[key]))), key))"""
    tokens = remove_nulls(
        f"concat(array({', '.join(shape_tokens + name_tokens)}), {tag_tokens})"
    )
    is_labelled = "label NOT IN ('road', '')"
    return classify(
        features.select(
            "id", split("id", is_labelled), "label", F.expr(f"{tokens} AS tokens")
        )
    )
