"""Streaming aggregations of application address requests, evaluated against a static release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terranest.addresses.patterns import FORM_FIELDS
from terranest.addresses.validation import count_pattern_matches, validate
from terranest.functions.sphere import is_valid_position
from terranest.functions.time import HOUR_MICROS, utc_date, utc_hour
from terranest.hierarchy.build import deduplicate_units
from terranest.levels import CITY, at_level
from terranest.operators.containment import containment_join
from terranest.operators.joins import union_by_name
from terranest.operators.tiles import tile_areas
from terranest.sources.versioned import VersionedTable
from terranest.streaming.target import StreamTarget

_REQUEST_TIME = "coalesce(requested_at, received_at)"


def hourly_outcomes(target: StreamTarget) -> VersionedTable:
    """Return the table of request counts by UTC hour and validation status.

    ``n_late`` counts the requests that arrived more than an hour late.
    """
    schema = "hour_start timestamp, status string, n_requests bigint, n_late bigint"
    return target.table("hourly_outcomes", schema, ["hour_start", "status"])


def start_hourly_outcomes_stream(
    requests: DataFrame, units: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start the stream that validates requests and maintains ``hourly_outcomes``."""
    match_counts = count_pattern_matches(units)
    is_late = f"unix_micros(received_at) - unix_micros({_REQUEST_TIME}) > {HOUR_MICROS}"

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        outcomes = validate(batch_df, match_counts).selectExpr(
            "hour_start", "status", "1L AS n_requests", "n_late"
        )
        _add_counts(hourly_outcomes(target), outcomes, batch_no)

    forms = requests.select(
        "request_id",
        *FORM_FIELDS,
        utc_hour(_REQUEST_TIME).alias("hour_start"),
        F.expr(f"bigint({is_late}) AS n_late"),
    )
    return target.for_each_batch(forms.dropDuplicates(["request_id"]), process_batch)


def city_demand(target: StreamTarget) -> VersionedTable:
    """Return the table of request counts and distinct application counts by UTC date and city."""
    schema = "request_date date, city_id bigint, n_requests bigint, n_apps bigint"
    return target.table("city_demand", schema, ["request_date", "city_id"])


def start_city_demand_stream(
    requests: DataFrame, units: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start the stream that maintains ``city_demand``.

    Each request is assigned to the city that contains its position. If several do, the lowest id is used.
    """
    cities = deduplicate_units(units.filter(at_level(CITY)), "geom").selectExpr(
        "id AS city_id", "geom"
    )
    tiles = tile_areas(cities)
    app_key = ["request_date", "city_id", "app_id"]
    seen_apps = target.table(
        "seen_apps", "request_date date, city_id bigint, app_id bigint", app_key
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        by_request = containment_join(batch_df, tiles).groupBy(
            "request_id", "request_date", "app_id"
        )
        app_counts = (
            by_request.agg(F.min("city_id").alias("city_id"))
            .groupBy(*app_key)
            .agg(F.count("*").alias("n_requests"))
        )
        app_counts = target.stage(app_counts, "per_app")
        new_apps = (
            app_counts.select(*app_key)
            .dropna()
            .join(seen_apps.read(before=batch_no), app_key, "anti")
        )
        increments = union_by_name(
            [app_counts, new_apps.withColumn("n_apps", F.lit(1))]
        )
        _add_counts(city_demand(target), increments.drop("app_id"), batch_no)
        seen_apps.merge(new_apps, batch_no)

    points = requests.filter(is_valid_position()).withColumn(
        "request_date", utc_date(_REQUEST_TIME)
    )
    points = points.selectExpr(
        "request_id", "request_date", "app_id", "lon AS x", "lat AS y"
    )
    return target.for_each_batch(points.dropDuplicates(["request_id"]), process_batch)


def _add_counts(table: VersionedTable, increments: DataFrame, batch_no: int) -> None:
    """Add ``increments`` to the table's counts from before this batch, so that replaying a batch is idempotent."""
    key_columns = list(table.key)
    sum_exprs = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in increments.columns
        if column not in key_columns
    ]
    batch_counts = increments.groupBy(*key_columns).agg(*sum_exprs)
    previous_counts = table.read(before=batch_no).join(
        batch_counts, key_columns, "semi"
    )
    table.merge(
        batch_counts.unionByName(previous_counts).groupBy(*key_columns).agg(*sum_exprs),
        batch_no,
    )
