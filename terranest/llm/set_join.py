"""Exact Jaccard self-join of feature sets, computed as a blocked product of the incidence matrix with itself.

Equivalent rows are deduplicated, then partitioned by set length and cluster into blocks of bounded
size. Prefix and length filtering limit the product of two blocks to rows that share a prefix column
with a row of compatible size in the other block. Each pair of rows is compared at most once, and
tasks never emit the full list of matching pairs.
"""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.llm.block_product import LINKS_SCHEMA, link_blocks
from terranest.llm.incidence import FeatureExtractor, build_incidence_rows
from terranest.operators.components import connected_components
from terranest.operators.joins import skew_safe_join
from terranest.runtime.parallel import repartition_by_key
from terranest.runtime.scratch import (
    materialise,
    materialise_with_count,
    materialise_with_aggregate,
)

BLOCK_ROWS = 1024

# Rows with more columns than this count as proportionally more rows when sizing blocks.
_COLUMNS_PER_ROW = 256


def join_sets(
    documents: DataFrame,
    features: FeatureExtractor,
    threshold: float,
    count_links: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose feature sets have a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``identity``, set ``size`` and ``n_links``, plus ``component_id``
    and ``component_identity``, taken from the row with the lowest id in its connected component.

    Counting links is quadratic in the number of distinct near-duplicates in a group. If
    ``count_links`` is false, ``n_links`` is null and large groups are connected up front, so
    further comparisons within them can be skipped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    rows = materialise(
        build_incidence_rows(documents, features, min_similarity).withColumn(
            "twins", _equivalence_key(min_similarity)
        )
    )
    rows = rows.withColumn(
        "first", F.expr("struct(doc_id IS NULL AS unnamed, doc_id, identity)")
    )
    linkable_df = rows.filter("twins IS NOT NULL")
    isolated_df = rows.filter("twins IS NULL")

    classes, total_load = materialise_with_aggregate(
        _deduplicate_equivalent_rows(linkable_df, min_similarity), F.sum("load")
    )
    num_blocks = math.ceil((total_load or 1) / block_rows)
    if not count_links:
        classes = _connect_oversized_clusters(classes, min_similarity, block_rows)
    blocked_df = materialise(_assign_blocks(classes, num_blocks, block_rows))
    links_df = materialise(
        _multiply(
            blocked_df.join(
                _find_candidate_blocks(blocked_df, min_similarity), "row", "left"
            ),
            min_similarity,
        )
    )

    known_edges_df = blocked_df.filter("crowd IS NOT NULL").select("row", "crowd")
    components_df = connected_components(
        links_df.select("row", "leader").union(known_edges_df).toDF("src", "dst")
    )
    labelled_df = materialise(
        blocked_df.join(components_df.withColumnRenamed("vertex", "row"), "row", "left")
        .join(links_df.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
        .selectExpr(
            "twins",
            "first",
            "coalesce(component, row) AS component",
            "copies - 1 + nvl(links, 0) AS links",
        )
    )
    representatives_df = labelled_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    resolved_df = skew_safe_join(
        labelled_df.drop("first"), representatives_df, "component"
    )
    output_exprs = [
        *(
            "doc_id",
            "identity",
            "size",
            f"{'links' if count_links else 'bigint(NULL)'} AS n_links",
        ),
        *("first.doc_id AS component_id", "first.identity AS component_identity"),
    ]
    linked_df = skew_safe_join(
        linkable_df.drop("first"), resolved_df, "twins"
    ).selectExpr(*output_exprs)
    return linked_df.union(
        isolated_df.withColumn("links", F.lit(0)).selectExpr(*output_exprs)
    )


def _equivalence_key(least: Fraction) -> Column:
    """Build a key shared by rows that match each other and overlap equally with all others, such as exact duplicates."""
    meets_threshold = (
        f"shared * {least.denominator} >= (2 * size - shared) * {least.numerator}"
    )
    key_fields = f"xxhash64(size, columns) AS a, xxhash64(columns, size) AS b, if({meets_threshold}, -1, row) AS only"
    return F.expr(f"if(size(columns) > 0, struct({key_fields}), NULL)")


def _deduplicate_equivalent_rows(rows: DataFrame, least: Fraction) -> DataFrame:
    counts_df = rows.groupBy("twins").agg(
        F.min("row").alias("row"),
        F.count("*").alias("copies"),
        F.min("first").alias("first"),
    )
    length_bucket = F.floor(F.log(max(1 / float(least), 1.05), F.col("size")))
    return counts_df.join(rows.drop("twins", "first"), "row").select(
        *counts_df.columns,
        *("size", "columns", "weights", "limits"),
        F.xxhash64(length_bucket, "cluster").alias("cluster"),
        F.greatest(F.size("columns") / _COLUMNS_PER_ROW, F.lit(1)).alias("load"),
        F.lit(None).cast("bigint").alias("crowd"),
    )


def _find_oversized_clusters(classes: DataFrame, block_rows: int) -> DataFrame:
    return (
        classes.groupBy("cluster")
        .agg(F.ceil(F.sum("load") / block_rows).alias("parts"))
        .filter("parts > 1")
    )


def _assign_blocks(classes: DataFrame, num_blocks: int, block_rows: int) -> DataFrame:
    """Hash small clusters into ``num_blocks`` shared blocks and split oversized ones across dedicated blocks."""
    block_expr = f"if(parts IS NULL, pmod(cluster, {num_blocks}), xxhash64(cluster, pmod(xxhash64(row), parts)))"
    with_parts_df = skew_safe_join(
        classes, _find_oversized_clusters(classes, block_rows), "cluster", "left"
    )
    return with_parts_df.withColumn("block", F.expr(block_expr))


def _connect_oversized_clusters(
    classes: DataFrame, least: Fraction, block_rows: int
) -> DataFrame:
    """Assign preliminary components (``crowd``) in oversized clusters by comparing blocks only along a binary tree."""
    oversized_df, num_oversized = materialise_with_count(
        _find_oversized_clusters(classes, block_rows)
    )
    if not num_oversized:
        return classes
    adjacent_parts = "filter(array((part - 1) div 2, 2 * part + 1, 2 * part + 2), other -> other != part AND other < parts)"
    blocked_df = skew_safe_join(classes, oversized_df, "cluster").selectExpr(
        "*",
        "pmod(xxhash64(row), parts) AS part",
        "xxhash64(cluster, part) AS block",
        f"transform({adjacent_parts}, other -> xxhash64(cluster, other)) AS others",
    )
    components_df = connected_components(
        _multiply(blocked_df, least).selectExpr("row AS src", "leader AS dst")
    )
    labelled_df = classes.drop("crowd").join(
        components_df.toDF("row", "crowd"), "row", "left"
    )
    return materialise(
        labelled_df.withColumn(
            "cluster", F.expr("if(crowd IS NULL, cluster, xxhash64(crowd))")
        )
    )


def _find_candidate_blocks(blocked_df: DataFrame, least: Fraction) -> DataFrame:
    """For each ``row``, list the other blocks (``others``) that may contain a match not already known."""
    prefix_expr = "inline(transform(limits, (most, place) -> struct(columns[place] AS column, most AS most)))"
    prefixes_df = blocked_df.selectExpr("row", "block", "size", "crowd", prefix_expr)
    common_component_expr = "if(count(crowd) = count(*) AND min(crowd) = max(crowd), min(crowd), NULL) AS their_crowd"
    inverted_index_df = (
        prefixes_df.groupBy("column", "block")
        .agg(
            F.min("size").alias("smallest"),
            F.max("most").alias("most"),
            F.expr(common_component_expr),
        )
        .groupBy("column", "their_crowd")
        .agg(F.collect_list(F.struct("block", "smallest", "most")).alias("blocks"))
    )
    is_candidate = (
        "other.block != block AND other.smallest <= most AND size <= other.most"
    )
    return (
        skew_safe_join(prefixes_df, inverted_index_df, "column")
        .filter("(crowd = their_crowd) IS NOT TRUE")
        .selectExpr("row", f"filter(blocks, other -> {is_candidate}).block AS others")
        .filter("size(others) > 0")
        .groupBy("row")
        .agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))
    )


def _multiply(rows: DataFrame, least: Fraction) -> DataFrame:
    """Multiply each row's ``block`` with itself and with the row's candidate blocks (``others``)."""

    def link_block_pair(block_pair: pa.Table) -> pa.Table:
        return link_blocks(block_pair.sort_by("row"), least)

    replicated_df = rows.withColumn(
        "other", F.expr("explode(array_append(coalesce(others, array()), block))")
    ).selectExpr(
        *("least(block, other) AS low", "greatest(block, other) AS high"),
        *("block", "row", "size", "copies", "columns", "weights"),
    )
    return (
        repartition_by_key(replicated_df, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(link_block_pair, LINKS_SCHEMA)
    )
