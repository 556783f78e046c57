"""Classify readings as fire or normal, for ground sensors that send no flag or use another unit."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    exp,
    isnotnull,
    lit,
    radians,
    rint,
    sin,
    when,
)

from firegrid.functions.text import is_ground_sensor
from firegrid.plans.sensors import with_celsius
from firegrid.sources.files import read_table
from firegrid.sources.storage import materialize

SCORE_FROM = datetime(2026, 8, 11, tzinfo=UTC)
TEMPERATURE_RANGE_C = (-20.0, 120.0)
TEMPERATURE_STEP_C = 0.25


def score_readings(events: DataFrame, score_from: datetime = SCORE_FROM) -> DataFrame:
    """Train on ground readings before ``score_from`` and predict a fire ``score`` for the rest.

    The model is a logistic regression on temperature (converted to Celsius per sensor) and hour of
    day, since a temperature that is high at night is normal at noon. The fire flags of the scored
    readings are nulled first to prevent label leakage. Readings with no temperature get the base
    rate.
    """
    is_training = col("event_time") < score_from
    readings = events.filter(is_ground_sensor() & isnotnull("event_time"))
    readings = with_celsius(
        readings.withColumn("is_fire", when(is_training, col("is_fire")))
    )
    min_temp, max_temp = TEMPERATURE_RANGE_C
    readings = readings.selectExpr(
        "arrival_no",
        "event_time",
        "double(is_fire) AS label",
        f"if(temperature_c IS NULL, NULL, least(greatest(temperature_c, {min_temp}), {max_temp}))"
        " AS celsius",
        "pmod(unix_seconds(event_time) div 3600, 24) AS hour",
    )
    return (
        readings.filter(~is_training)
        .select(
            "arrival_no",
            _fit_score_expression(readings.filter("label IS NOT NULL")).alias("score"),
        )
        .withColumn("predicted_fire", col("score") >= 0.5)
    )


def _feature_columns() -> list[Column]:
    angle = radians(col("hour") * 15)
    return [col("celsius"), sin(angle), cos(angle)]


def _fit_score_expression(labelled: DataFrame) -> Column:
    """Fit the model and return its score as a column expression.

    Readings are pre-aggregated by hour, temperature bucket and label. This bounds the size of the
    training set, so solver iterations are cheap and always see the same rows in the same order.
    """
    temp_bucket = rint(col("celsius") / TEMPERATURE_STEP_C) * TEMPERATURE_STEP_C
    counts = labelled.groupBy(temp_bucket.alias("celsius"), "hour", "label").count()
    counts = materialize(
        counts.coalesce(1).sortWithinPartitions(*counts.columns), "training"
    )
    fire_rate, num_classes = counts.selectExpr(
        "sum(label * count) / sum(count)",
        "count(DISTINCT if(celsius IS NULL, NULL, label))",
    ).first()
    base_rate = lit(fire_rate or 0.0)
    if num_classes < 2:
        return base_rate
    training = counts.dropna().withColumn(
        "features", array_to_vector(array(*_feature_columns()))
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-5
    ).fit(training)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    )
    return coalesce(1 / (1 + exp(-sum(terms, lit(model.intercept)))), base_rate)


def fire_reading_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fire probability of each recent ground reading without using its own flag."""
    return score_readings(read_table(spark, data_dir, "fire_events"))
