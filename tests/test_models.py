"""Evaluate models against simple baselines on held-out data and check for temporal leakage."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql.functions import col, regexp_replace, when

from firegrid.functions.text import category, is_ground_sensor, is_known_label
from firegrid.models import fire_readings, name_categories, wind
from firegrid.sources.files import read_table
from tests.support.rows import at, weather, write_data_dir


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def roc_auc(score: pd.Series, label: pd.Series) -> float:
    return (score.rank()[label].mean() - (label.sum() + 1) / 2) / (~label).sum()


def f1(predicted: pd.Series, label: pd.Series) -> float:
    return 2 * (predicted & label).sum() / (predicted.sum() + label.sum())


def test_fire_classifier_matches_best_temperature_threshold_baseline(spark, data_dir):
    labelled_df = read_table(spark, data_dir, "fire_events").dropna(
        subset=["is_fire", "temperature"]
    )
    train_df = labelled_df.where(
        is_ground_sensor() & (col("event_time") < fire_readings.SCORE_FROM)
    )
    train_df = train_df.select("temperature", "is_fire").toPandas()
    threshold = (
        max(
            range(600),
            key=lambda t: f1(train_df.temperature >= t / 4, train_df.is_fire),
        )
        / 4
    )

    scores_df = fire_readings.fire_reading_classifier(spark, data_dir)
    assert scores_df.where("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
    test_df = scores_df.join(
        labelled_df.select("arrival_no", "temperature", "is_fire"), "arrival_no"
    ).toPandas()
    label = test_df.is_fire
    assert roc_auc(test_df.score, label) >= roc_auc(test_df.temperature, label) - 0.005
    assert (
        f1(test_df.predicted_fire, label)
        >= f1(test_df.temperature >= threshold, label) - 0.02
    )


def test_fire_scores_do_not_depend_on_held_out_labels(spark, sample_data):
    events_df = read_table(spark, sample_data, "fire_events")
    train_label = when(col("event_time") < fire_readings.SCORE_FROM, col("is_fire"))
    masked_df = events_df.withColumn("is_fire", train_label).repartition(3)
    original_scores, masked_scores = (
        fire_readings.score_readings(df).collect() for df in (events_df, masked_df)
    )
    assert sorted(original_scores) == sorted(masked_scores)


def test_name_classifier_beats_majority_class_baseline(spark, data_dir):
    labelled_df = read_table(spark, data_dir, "pois").where(is_known_label("type"))
    predictions_df = name_categories.poi_category_classifier(spark, data_dir)
    test_df = (
        labelled_df.select("name", category("type").alias("truth"))
        .join(predictions_df, "name")
        .toPandas()
    )
    baseline_accuracy = test_df.truth.value_counts(normalize=True).max()
    assert (test_df.category == test_df.truth).mean() >= baseline_accuracy + 0.3
    assert test_df.confidence.between(0, 1).all()


def test_name_classifier_ignores_case_and_surrounding_whitespace(
    spark, sample_data, empty_data
):
    spellings = ["Straße Clinic", "  STRASSE CLINIC ", "straße clinic"]
    names_df = spark.createDataFrame([(name,) for name in spellings], "name string")
    for train_dir, expected in ((sample_data, "Medical"), (empty_data, "Civic/Other")):
        predictions_df = name_categories.categorise_names(
            names_df, read_table(spark, train_dir, "facilities")
        )
        ((predicted, _),) = predictions_df.drop("name").distinct().collect()
        assert predicted == expected


def test_wind_nowcast_beats_persistence_baseline(spark, data_dir):
    test_df = wind.wind_nowcast(spark, data_dir).toPandas()
    mae = (
        test_df[["predicted_mph", "last_mph"]]
        .sub(test_df.actual_mph, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_mph <= 0.9 * mae.last_mph
    assert (test_df.predicted_mph >= 0).all()


def test_wind_nowcast_handles_small_training_sets(spark, small_data, tmp_path):
    test_df = wind.wind_nowcast(spark, small_data).toPandas()
    assert len(test_df) and (test_df.predicted_mph != test_df.last_mph).all()
    responses = [weather(at(days=days), mph) for days, mph in ((0, 4), (1, 6), (2, 9))]
    actual_df = wind.wind_nowcast(
        spark, write_data_dir(tmp_path, weather_responses=responses)
    )
    assert actual_df.collect() == [(3, 9, 6, 6)]


def test_last_known_wind_is_latest_cell_reading_at_least_one_hour_old(spark, tmp_path):
    speeds = [(-60, 1), (-60, 2), (-59, 3), (-30, None), (0, 4), (59, 5), (60, 6)]
    responses = [weather(at(days=2, minutes=minutes), mph) for minutes, mph in speeds]
    other_cell_response = weather(at(days=3), latitude=10.0)
    actual_df = wind.wind_nowcast(
        spark,
        write_data_dir(tmp_path, weather_responses=[*responses, other_cell_response]),
    )
    assert sorted(actual_df.collect()) == [(5, 4, 2, 2), (6, 5, 3, 3), (7, 6, 4, 4)]


def test_wind_predictions_do_not_use_data_from_the_last_hour(spark, sample_data):
    responses_df = read_table(spark, sample_data, "weather_responses")
    cutoff = at(days=3)
    high_wind_body = regexp_replace("body", r'("wind_speed_10m": ?)(\d)', "$19$2")
    perturbed_df = responses_df.withColumn(
        "body", when(col("fetched_at") > cutoff, high_wind_body).otherwise(col("body"))
    )
    unaffected_df = responses_df.where(col("fetched_at") <= at(days=3, hours=1)).select(
        "response_no"
    )

    def collect_predictions(df) -> dict:
        predictions_df = wind.predict_wind(df).join(unaffected_df, "response_no")
        return dict(predictions_df.select("response_no", "predicted_mph").collect())

    before = collect_predictions(responses_df)
    after = collect_predictions(perturbed_df)
    assert before and before == pytest.approx(after)
