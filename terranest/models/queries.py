"""Queries that train and apply the models on a data directory. Each prints its test accuracy to stderr."""

import sys

from pyspark.sql import DataFrame, SparkSession

from terranest.models.address_match import predict_localities
from terranest.models.admin_level import predict_levels
from terranest.models.classifier import evaluate_predictions
from terranest.models.road_class import predict_road_classes
from terranest.sources.tables import read_table, read_units


def road_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of every road, to impute unknown classes and flag suspect ones."""
    predictions = _report_score(
        "road class", predict_road_classes(read_table(spark, data_dir, "osm_roads"))
    )
    return predictions.withColumnsRenamed(
        {"label": "actual_class", "predicted": "predicted_class"}
    )


def admin_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the level of every boundary, to flag those that are probably mistagged."""
    predictions = _report_score(
        "level", predict_levels(read_table(spark, data_dir, "osm_boundaries"))
    )
    return predictions.withColumnsRenamed(
        {"label": "hierarchy_level", "predicted": "predicted_level"}
    )


def address_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the locality of every user-entered address, tolerating typos, missing accents and filler words."""
    requests = read_table(spark, data_dir, "address_requests")
    predictions = _report_score(
        "locality", predict_localities(requests, read_units(spark, data_dir))
    )
    return predictions.drop("label").withColumnRenamed("predicted", "locality_id")


def _report_score(target_name: str, predictions: DataFrame) -> DataFrame:
    metrics = evaluate_predictions(predictions)
    if metrics.n_test:
        print(
            f"{target_name}: {metrics.accuracy:.1%} of {metrics.n_test} test rows right, "
            f"against {metrics.baseline or 0:.1%} for always the commonest {target_name}",
            file=sys.stderr,
        )
    return predictions
