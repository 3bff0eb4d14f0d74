"""Spatial joins between places and the boundaries that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.anchors import anchor
from terranest.functions.text import normalise_text
from terranest.levels import LOCALITY, at_level
from terranest.operators.containment import containment_join
from terranest.runtime.parallel import repartition_if_few_files

# Place kinds in descending order of importance; unlisted kinds rank last.
PLACE_KINDS_BY_IMPORTANCE = (
    "city",
    "town",
    "suburb",
    "village",
    "neighbourhood",
    "hamlet",
)
RURAL_SETTLEMENTS = ("village", "hamlet")


def select_place_points(places: DataFrame, *kinds: str) -> DataFrame:
    """Select the places with point geometry, optionally filtered to ``kinds``.

    The result has ``place_id``, normalised ``place`` and ``name``, ``x`` and ``y``.
    """
    points = (
        places.filter("geom.kind = 'point'")
        .select(
            "id",
            normalise_text("place"),
            normalise_text("name"),
            "geom.xmin",
            "geom.ymin",
        )
        .toDF("place_id", "place", "name", "x", "y")
    )
    return points.filter(F.col("place").isin(*kinds)) if kinds else points


def build_gazetteer(places: DataFrame, unit_areas: DataFrame) -> DataFrame:
    """Return every place with its anchor point and deepest containing unit, breaking ties by lowest unit id.

    ``unit_areas`` is the output of ``get_unit_areas``.
    """
    anchored_places = places.select(
        "id",
        normalise_text("place").alias("place"),
        normalise_text("name").alias("name"),
        anchor(),
    )
    units = unit_areas.selectExpr(
        "hierarchy_level", "id AS unit_id", "name AS unit_name", "geom"
    )
    deepest_units = (
        containment_join(
            repartition_if_few_files(anchored_places.select("id", "x", "y")), units
        )
        .groupBy("id")
        .agg(
            F.expr(
                "min_by(struct(hierarchy_level, unit_id, unit_name), struct(-hierarchy_level, unit_id)) AS unit"
            )
        )
    )
    return anchored_places.join(deepest_units.select("id", "unit.*"), "id", "left")


def match_boundary_centres(boundaries: DataFrame, places: DataFrame) -> DataFrame:
    """Match each named boundary to the same-name place points inside it, returning the count and lowest-id match."""
    named_boundaries = _prepare_boundaries(boundaries).filter("name != ''")
    matches = (
        containment_join(
            select_place_points(places),
            named_boundaries.drop("hierarchy_level"),
            on=["name"],
        )
        .groupBy("boundary_id")
        .agg(
            F.count("*").alias("n_matches"),
            *(F.min_by(c, "place_id").alias(c) for c in ("place_id", "x", "y")),
        )
    )
    return (
        named_boundaries.drop("geom")
        .join(matches, "boundary_id", "left")
        .fillna(0, "n_matches")
    )


def find_name_candidates(boundaries: DataFrame, places: DataFrame) -> DataFrame:
    """Return each unnamed boundary with the most important named place point inside it."""
    unnamed_boundaries = (
        _prepare_boundaries(boundaries).filter("name IS NULL OR name = ''").drop("name")
    )
    rank = f"array_position(array{PLACE_KINDS_BY_IMPORTANCE} || array(place), place)"
    best_candidate = F.expr(
        f"min_by(struct(place_id, name AS proposed_name), struct({rank}, place_id)) AS best"
    )
    candidates = (
        containment_join(
            select_place_points(places).filter("name != ''"),
            unnamed_boundaries.drop("hierarchy_level"),
        )
        .groupBy("boundary_id")
        .agg(F.count("*").alias("n_candidates"), best_candidate)
        .select("boundary_id", "n_candidates", "best.*")
    )
    return (
        unnamed_boundaries.drop("geom")
        .join(candidates, "boundary_id", "left")
        .fillna(0, "n_candidates")
    )


def find_unmapped_settlements(boundaries: DataFrame, places: DataFrame) -> DataFrame:
    """Return the villages and hamlets outside every raw locality, with their deepest containing raw boundary."""
    settlements = select_place_points(places, *RURAL_SETTLEMENTS)
    areas = boundaries.filter(at_level(LOCALITY, *LOCALITY.ancestors)).selectExpr(
        "hierarchy_level AS holder_level", "id AS holder_id", "geom"
    )
    deepest_boundaries = (
        containment_join(settlements.select("place_id", "x", "y"), areas)
        .groupBy("place_id")
        .agg(
            F.expr(
                "min_by(struct(holder_level, holder_id), struct(-holder_level, holder_id)) AS holder"
            )
        )
    )
    with_boundary = settlements.select("place_id", "name").join(
        deepest_boundaries.select("place_id", "holder.*"), "place_id", "left"
    )
    return with_boundary.filter(f"holder_level IS DISTINCT FROM {LOCALITY.number}")


def _prepare_boundaries(boundaries: DataFrame) -> DataFrame:
    normalised = boundaries.withColumn("name", normalise_text("name"))
    return normalised.selectExpr("id AS boundary_id", "hierarchy_level", "name", "geom")
