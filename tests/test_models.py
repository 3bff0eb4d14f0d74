"""Test that the models beat the baseline on held-out rows without label leakage."""

import pytest
from pyspark.sql import functions as F

from terranest.models import queries
from terranest.models.address_match import predict_localities
from terranest.models.admin_level import predict_levels
from terranest.models.classifier import classify, evaluate_predictions
from terranest.models.road_class import predict_road_classes
from terranest.sources.tables import read_table
from tests.support import NOON, assert_same_rows, create_df, read_rows


def assert_same_predictions(left_df, right_df) -> None:
    assert_same_rows(
        left_df.drop("label", "split"), right_df.drop("label", "split"), tolerance=2e-6
    )


def test_road_class_model_beats_baseline_without_label_leakage(spark, sample_dir):
    roads_df = read_table(spark, sample_dir, "osm_roads")
    predictions_df = predict_road_classes(roads_df)
    metrics = evaluate_predictions(predictions_df)
    assert metrics.n_test > 200 and metrics.accuracy >= metrics.baseline + 0.1

    relabelled_df = roads_df.withColumn(
        "highway", F.expr("IF(id % 5 = 0, 'ferry', highway)")
    )
    retagged_df = relabelled_df.withColumn(
        "tags",
        F.expr("transform_values(tags, (k, v) -> IF(k = 'highway', highway, v))"),
    )
    assert_same_predictions(
        predictions_df, predict_road_classes(retagged_df.repartition(3))
    )


def test_admin_level_model_beats_baseline_without_label_leakage(spark, sample_dir):
    boundaries_df = read_table(spark, sample_dir, "osm_boundaries")
    predictions_df = predict_levels(boundaries_df)
    metrics = evaluate_predictions(predictions_df)
    assert metrics.accuracy >= metrics.baseline + 0.15
    relabelled_df = boundaries_df.withColumn(
        "hierarchy_level", F.expr("IF(id % 5 = 0, 3, hierarchy_level)")
    )
    assert_same_predictions(predictions_df, predict_levels(relabelled_df))


def test_address_matching_is_accurate_without_label_leakage(spark, sample_dir):
    requests_df, units_df = (
        read_table(spark, sample_dir, name)
        for name in ("address_requests", "admin_units")
    )
    predictions_df = predict_localities(requests_df, units_df)
    assert evaluate_predictions(predictions_df).accuracy >= 0.85
    perturbed_df = requests_df.union(requests_df).withColumns(
        {
            "confirmed_locality_id": F.expr(
                "IF(request_id % 5 = 0, NULL, confirmed_locality_id)"
            ),
            "free_text": F.expr("concat(' ', upper(free_text))"),
        }
    )
    assert_same_predictions(predictions_df, predict_localities(perturbed_df, units_df))


def test_address_matching_works_without_confirmed_labels(spark):
    cities = [
        {"id": city_id, "name": name, "hierarchy_level": 6}
        for city_id, name in ((1, "mbandaka"), (2, "beni"))
    ]
    same_name_localities = [
        {
            "id": 10 + city_id,
            "name": "étoile du nord",
            "hierarchy_level": 9,
            "city_id": city_id,
        }
        for city_id in (1, 2)
    ]
    # The typos are made up for the test.
    texts = ["près de Etiole du Nord BENI", "mbandka / etoile-du-nord", "nowhere", " "]
    requests = [
        {"request_id": i, "received_at": NOON, "free_text": text}
        for i, text in enumerate(texts)
    ]
    predictions_df = predict_localities(
        create_df(spark, "address_requests", requests),
        create_df(spark, "admin_units", cities + same_name_localities),
    )
    assert_same_rows(
        predictions_df.selectExpr("request_id", "predicted", "confidence > 0"),
        [(0, 12, True), (1, 11, True), (2, None, None)],
    )


@pytest.mark.parametrize(
    ("split", "expected"), [("train", ("path", 1.0)), ("test", (None, None))]
)
def test_classify_handles_single_class_or_empty_training_set(spark, split, expected):
    df = create_df(
        spark,
        "split string, label string, tokens array<string>",
        [(split, "path", []), ("test", "track", ["a"])],
    )
    assert_same_rows(classify(df).select("predicted", "confidence"), [expected] * 2)


@pytest.mark.parametrize(
    ("query", "table"),
    [("road_class_model", "osm_roads"), ("admin_level_model", "osm_boundaries")],
)
def test_predicts_all_edge_case_rows_and_reports_accuracy(
    spark, odd_dir, capsys, query, table
):
    result_df = (
        getattr(queries, query)(spark, odd_dir)
        .dropna()
        .filter("confidence BETWEEN 0 AND 1")
    )
    assert_same_rows(
        result_df.select("id"), [(row["id"],) for row in read_rows(odd_dir, table)]
    )
    assert "test rows right, against" in capsys.readouterr().err


def test_every_training_class_can_be_predicted(spark):
    df = spark.range(80 * 40).selectExpr(
        "IF(id < 80, 'test', 'train') AS split", "id % 80 AS label"
    )
    tokens = F.expr("array(concat('is', label), string(label))")
    assert evaluate_predictions(classify(df.withColumn("tokens", tokens))).accuracy == 1
