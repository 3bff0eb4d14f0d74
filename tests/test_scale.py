"""Test query plan and scratch storage properties that matter only at scale and are not visible in query results."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from terranest.addresses.lookup import lookup_addresses
from terranest.addresses.patterns import FORM_FIELDS
from terranest.extract.assembly import build_way_paths
from terranest.operators import containment, tiles
from terranest.operators.joins import skew_safe_join
from terranest.operators.layout import cluster_spatially
from terranest.operators.ranking import rank_within_group, top_n_per_group
from terranest.places.queries import containment_join
from terranest.runtime import files, scratch
from terranest.runtime.parallel import run_concurrently
from terranest.sources.tables import read_table
from tests.support import assert_same_rows, executed_plan, settings

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with the session configured to treat it as large."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 60_000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS value"
        )


def test_skew_join_splits_hot_key_between_two_aggregations(skewed):
    joined_df = skew_safe_join(skewed, skewed.groupBy("key").count(), "key")
    aggregated_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
    assert "skew=true" in executed_plan(aggregated_df)
    assert_same_rows(
        aggregated_df, skewed.groupBy("key").agg(F.max("value"), F.count("*"))
    )


def test_skewed_group_is_ranked_across_multiple_tasks(skewed):
    ranked_df = rank_within_group(skewed, ["key"], ["value"], "position")
    hot_key_rows = ranked_df.filter("key = 0").orderBy("value").collect()
    assert [row.position for row in hot_key_rows] == list(range(1, 20_001)) and len(
        ranked_df.inputFiles()
    ) > 10


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in executed_plan(
        top_n_per_group(skewed, ["key"], ["value"], 3)
    )


def test_containment_join_broadcasts_small_areas_and_prunes_point_vertices(
    spark, tiny_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        plan = executed_plan(containment_join(spark, tiny_dir, "inner"))
    assert "BroadcastHashJoin" in plan
    assert (
        "ReadSchema: struct<id:bigint,geom:struct<kind:string,xmin:double,ymin:double>>"
        in plan
    )


def test_containment_join_uses_sort_merge_join_on_cells_for_large_areas(
    spark, tiny_dir
):
    with settings(spark, {tiles.BROADCAST_THRESHOLD_KEY: "0"}):
        plan = executed_plan(containment_join(spark, tiny_dir, "inner"))
    assert (
        "SortMergeJoin [_zoom" in plan
        and "Broadcast" not in plan
        and "Cartesian" not in plan
    )


def test_probe_side_is_computed_once_for_two_tile_layers(spark, tiny_dir):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    points_df = read_table(spark, tiny_dir, "osm_places").selectExpr(
        "geom.xmin AS x", "geom.ymin AS y"
    )
    with settings(spark, {tiles.BROADCAST_THRESHOLD_KEY: "20000"}):
        tiled_areas = tiles.tile_areas(
            read_table(spark, tiny_dir, "osm_boundaries").select("id", "geom")
        )
    assert set(tiled_areas.strategies.values()) == {"broadcast", "merge"}
    assert containment.containment_join(
        points_df.mapInArrow(count_rows, points_df.schema), tiled_areas
    ).count()
    assert row_counter.value == points_df.count()


def test_build_way_paths_shuffles_nodes_once(spark, tiny_dir):
    ways_df, nodes_df = (
        read_table(spark, tiny_dir, name) for name in ("osm_ways", "osm_nodes")
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = executed_plan(build_way_paths(ways_df, nodes_df))
    assert (
        plan.count("Exchange hashpartitioning(node") == 2
        and plan.count("Exchange") == 3
    )
    assert_same_rows(
        build_way_paths(ways_df.union(ways_df), nodes_df.union(nodes_df)),
        build_way_paths(ways_df, nodes_df),
    )


def test_clustered_files_cover_small_regions(spark, sample_dir, tmp_path):
    with settings(spark, LARGE_SCALE_CONF):
        cluster_spatially(read_table(spark, sample_dir, "osm_roads")).write.parquet(
            str(tmp_path / "roads")
        )
    roads_df = spark.read.parquet(str(tmp_path / "roads"))
    extent = F.expr(
        "(max(geom.xmin) - min(geom.xmin)) * (max(geom.ymin) - min(geom.ymin)) AS extent"
    )
    file_extents = [
        row.extent
        for row in roads_df.groupBy("_metadata.file_name").agg(extent).collect()
    ]
    assert (
        len(file_extents) > 10
        and sum(file_extents) < 2 * roads_df.agg(extent).first().extent
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        checkpoint_dir.removeprefix("file:")
        in scratch.materialise(spark.range(1)).inputFiles()[0]
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialise(spark.range(1))
    with scratch.scratch_scope(spark):
        (inner_df,) = run_concurrently(
            spark, [lambda: scratch.materialise(spark.range(1))]
        )
        assert files.exists(spark, inner_df.inputFiles()[0])
    assert not files.exists(spark, inner_df.inputFiles()[0]) and outer_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    class ClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(ClusterSession())


def test_address_lookup_avoids_combinatorial_explosion_on_hundreds_of_names(spark):
    name_exprs = (f"concat('{field}', id) AS {field}_name" for field in FORM_FIELDS)
    text = ",".join(f"{field}{n}" for field in FORM_FIELDS for n in range(200))
    requests_df = (
        spark.range(1)
        .selectExpr("id AS request_id")
        .withColumn("free_text", F.lit(text))
    )
    matches_df = lookup_addresses(
        requests_df, spark.range(300).selectExpr("id AS locality_id", *name_exprs)
    )
    assert_same_rows(matches_df, [(0, n + 1, n, 4, 200) for n in range(3)])
