"""Streaming jobs that consume the OSM change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terranest.changes.feed import ELEMENT_KEY, of_type, winning_change
from terranest.extract.features import IS_ADMINISTRATIVE, IS_PLACE
from terranest.operators.joins import skew_safe_join
from terranest.schemas import LAST_EDIT_FIELDS, MEMBERS_TYPE, TAGS_TYPE
from terranest.sources.versioned import DELETED, VersionedTable
from terranest.streaming.target import StreamTarget

_STATE_SCHEMA = (
    "element_type string, element_id bigint, change_id bigint, is_deleted boolean, n_changes bigint, "
    f"lon double, lat double, refs array<bigint>, members {MEMBERS_TYPE}, tags {TAGS_TYPE}, {LAST_EDIT_FIELDS}"
)
_PLACES_SCHEMA = (
    "id bigint, version_no int, place string, name string, lon double, lat double"
)
_PLACE_COLUMNS = ["id", "version_no", "tags.place", "tags.name", "lon", "lat"]
_WATCHED_SCHEMA = (
    "element_id bigint, element_type string, relation_id bigint, admin_level string"
)
_ALERTS_SCHEMA = (
    "change_id bigint, relation_id bigint, element_type string, element_id bigint, "
    "change_kind string, admin_level string"
)


def element_state(target: StreamTarget) -> VersionedTable:
    """Return the table of each edited element's full latest state. Tombstones stop older edits from undoing deletes."""
    return target.table("element_state", _STATE_SCHEMA, ELEMENT_KEY)


def start_element_state_stream(
    changes: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start the stream that maintains ``element_state``."""
    states = (
        changes.dropDuplicates(["change_id"])
        .groupBy(*ELEMENT_KEY)
        .agg(winning_change(), F.count("*").alias("n_changes"))
        .selectExpr(
            *ELEMENT_KEY,
            "winner.*",
            "winner.change_kind = 'delete' AS is_deleted",
            "n_changes",
        )
    )
    return target.for_each_batch(states, element_state(target).merge)


def point_places(target: StreamTarget) -> VersionedTable:
    """Return the table of nodes that currently have a ``place`` tag."""
    return target.table("point_places", _PLACES_SCHEMA, ["id"])


def start_point_places_stream(
    changes: DataFrame, nodes: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start the stream that maintains ``point_places``, seeded with the places in ``nodes``.

    Node versions are stored once, range-partitioned by ID, so each batch reads only the partitions it needs.
    """
    places = point_places(target)
    node_versions = target.table(
        "node_versions", "id bigint, held_version int", ["id"], by_range=True
    )
    if not places.exists():
        places.replace(nodes.filter(IS_PLACE).select(*_PLACE_COLUMNS).distinct())
    if not node_versions.exists():
        node_versions.replace(
            nodes.groupBy("id").agg(F.max("version_no").alias("held_version"))
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        base_versions = node_versions.read_near(batch_df.select("id"))
        stale_ids = (
            base_versions.join(batch_df, "id")
            .filter("held_version >= version_no")
            .select("id")
        )
        places.merge(batch_df.join(stale_ids, "id", "anti"), batch_id + 1)

    latest_changes = (
        of_type(changes, "node").groupBy("element_id").agg(winning_change())
    )
    states = latest_changes.selectExpr("element_id AS id", "winner.*")
    deleted_expr = f"change_kind = 'delete' OR NOT ({IS_PLACE}) AS {DELETED}"
    return target.for_each_batch(
        states.selectExpr(*_PLACE_COLUMNS, deleted_expr), merge_batch
    )


def boundary_alerts(target: StreamTarget) -> VersionedTable:
    """Return the alerts table, with one row per change and affected administrative relation."""
    return target.table("boundary_alerts", _ALERTS_SCHEMA, ["change_id", "relation_id"])


def start_boundary_alerts_stream(
    changes: DataFrame, relations: DataFrame, ways: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start the stream that appends to ``boundary_alerts``. The watched elements are fixed on the first run."""
    watched = target.table(
        "watched",
        _WATCHED_SCHEMA,
        ["element_id", "element_type", "relation_id"],
        by_range=True,
    )
    if not watched.exists():
        watched.replace(get_watched_elements(relations, ways))

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts = skew_safe_join(
            batch_df, watched.read_near(batch_df.select("element_id")), ELEMENT_KEY
        )
        boundary_alerts(target).merge(alerts, batch_id)

    unique_changes = changes.select(
        "change_id", *ELEMENT_KEY, "change_kind"
    ).dropDuplicates(["change_id"])
    return target.for_each_batch(unique_changes, append_alerts)


def get_watched_elements(relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Map each administrative relation to the elements defining its geometry: itself, its ways and their nodes."""
    relation_columns = ["relation_id", "admin_level"]
    admin_relations = relations.filter(IS_ADMINISTRATIVE).selectExpr(
        "id AS relation_id", "tags.admin_level", "members"
    )
    member_ways = admin_relations.selectExpr(
        *relation_columns, "explode(filter(members, m -> m.type = 'way').ref) AS id"
    ).distinct()
    way_refs = (
        ways.join(member_ways.select("id").distinct(), "id", "semi")
        .select("id", "refs")
        .distinct()
    )
    return (
        admin_relations.selectExpr(
            *relation_columns, "'relation' AS element_type", "relation_id AS element_id"
        )
        .union(member_ways.selectExpr(*relation_columns, "'way'", "id"))
        .union(
            skew_safe_join(member_ways, way_refs, "id").selectExpr(
                *relation_columns, "'node'", "explode(refs)"
            )
        )
        .distinct()
    )
