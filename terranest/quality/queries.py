"""Query entry points that run quality reports and repairs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from terranest.extract.features import extract_boundaries
from terranest.functions.geometry import to_multipolygon_wkt, vertex_count
from terranest.functions.sphere import area_km2
from terranest.hierarchy.build import build_hierarchy
from terranest.quality import alignment, boundaries, elements, repair, traces
from terranest.quality.simplify import simplify_areas
from terranest.runtime.parallel import run_concurrently
from terranest.runtime.scratch import materialise
from terranest.sources.tables import Elements, read_table


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ways and relations that reference missing elements."""
    return elements.find_broken_references(Elements.read(spark, data_dir))


def boundary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the administrative relations rejected during import, with the reason for each."""
    return elements.find_rejected_boundaries(Elements.read(spark, data_dir))


def repair_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how each boundary with open rings can be repaired, and the impact on the hierarchy."""
    osm_elements = Elements.read(spark, data_dir)
    jobs = [
        lambda: materialise(extract_boundaries(osm_elements)),
        lambda: materialise(repair.repair_boundaries(osm_elements)),
    ]
    valid_boundaries, repair_results = run_concurrently(spark, jobs)
    repaired_boundaries = repair_results.filter(repair.IS_REPAIRED).select(
        *valid_boundaries.columns
    )
    report = repair.with_hierarchy_impact(
        repair_results,
        build_hierarchy(valid_boundaries.unionByName(repaired_boundaries)),
    )
    return report.withColumns(
        {"area_km2": area_km2(), "outline": to_multipolygon_wkt()}
    ).drop("tags", "geom")


def subarea_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the subareas declared by mappers against the geometry."""
    return elements.validate_subareas(Elements.read(spark, data_dir))


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency and value statistics for each tag key."""
    return elements.profile_tags(Elements.read(spark, data_dir))


def contributor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the elements last edited by each account."""
    return elements.summarise_contributors(Elements.read(spark, data_dir))


def unit_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node count, edit recency and number of contributing accounts for each boundary."""
    return elements.compute_unit_freshness(Elements.read(spark, data_dir))


def unit_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent boundaries and the length of their shared border."""
    return boundaries.compute_adjacency(_read_boundaries(spark, data_dir))


def boundary_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping same-level boundaries, which cause duplicate unit and road rows."""
    return boundaries.find_boundary_overlaps(_read_boundaries(spark, data_dir))


def child_overhang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each unit's area that lies outside its parent."""
    raw_boundaries = _read_boundaries(spark, data_dir)
    return boundaries.compute_child_overhang(
        raw_boundaries, build_hierarchy(raw_boundaries)
    )


def level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each boundary's area that is covered by the next level."""
    return boundaries.compute_level_coverage(_read_boundaries(spark, data_dir))


def align_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align borders so that each level tiles the one above, and report how each unit changed."""
    return _build_aligned_outlines(_read_boundaries(spark, data_dir))


def align_traced_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align independently traced boundaries, removing the overlaps and slivers between them."""
    return _build_aligned_outlines(read_table(spark, data_dir, "traced_boundaries"))


def dropped_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries missing from the hierarchy, with the reason for each."""
    raw_boundaries = _read_boundaries(spark, data_dir)
    return boundaries.dropped_boundaries(
        raw_boundaries, build_hierarchy(raw_boundaries)
    )


def duplicate_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads with duplicate geometry, regardless of direction."""
    return traces.find_duplicate_roads(read_table(spark, data_dir, "osm_roads"))


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boundary's outline as WKT, simplified with a tolerance of 0.01 degrees."""
    simplified = simplify_areas(
        _read_boundaries(spark, data_dir).select(
            "id", vertex_count().alias("n_before"), "geom"
        )
    )
    return simplified.select(
        "id",
        to_multipolygon_wkt().alias("outline"),
        "n_before",
        vertex_count().alias("n_after"),
    )


def _build_aligned_outlines(raw_boundaries: DataFrame) -> DataFrame:
    return (
        alignment.align_borders(raw_boundaries, build_hierarchy(raw_boundaries))
        .withColumn("outline", to_multipolygon_wkt())
        .drop("geom")
    )


def _read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "osm_boundaries")
