"""Forecast wind speed one hour ahead, so that cones need not rely on stale weather data.

A cell's wind speed is modelled as its long-run mean, plus daily seasonality, plus a residual that
decays over time. All three are linear in a few running sums over the cell's history, so one as-of
join builds the features and one least-squares pass fits the model.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    exp,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    sin,
    struct,
)

from firegrid.functions.timestamps import (
    HOUR_S,
    add_seconds,
    day_angle,
    seconds_between,
)
from firegrid.functions.values import is_valid_position
from firegrid.operators.running import asof_join
from firegrid.plans.weather import flatten_weather, weather_cell
from firegrid.sources.files import read_table, repartition_small_scan
from firegrid.sources.storage import materialize

PREDICT_FROM = datetime(2026, 8, 12, tzinfo=UTC)
LEAD_S = HOUR_S
RECENT_S = 4 * HOUR_S
"""Trailing window whose mean estimates the current residual with less noise than a single value."""
DECAY_S = 12 * HOUR_S
PRIOR_EXAMPLES = 4
"""Regularization strength as an equivalent number of examples. Limits small-sample overfitting."""

_SIGNALS = ["mph", "sin", "cos"]


def wind_examples(responses: DataFrame) -> DataFrame:
    """Return each complete response with ``last_mph`` and ``features`` as of one hour earlier."""
    angle = day_angle("fetched_at")
    observations = materialize(
        flatten_weather(responses.filter(is_valid_position()))
        .filter("complete")
        .withColumns({"cell": weather_cell(), "sin": sin(angle), "cos": cos(angle)})
        .selectExpr(
            "cell", "fetched_at", "response_no", "wind_speed_mph AS mph", "sin", "cos"
        ),
        "wind",
    )
    probes = observations.withColumn("lag", explode(lit([LEAD_S, LEAD_S + RECENT_S])))
    probes = probes.withColumn("until", add_seconds("fetched_at", -col("lag")))
    history = observations.withColumn("n", lit(1))
    sum_cols = [*_SIGNALS, "n"]
    sums = (coalesce(f"sum_{name}", lit(0)).alias(name) for name in sum_cols)
    snapshot = struct("latest", *sums)
    return (
        asof_join(
            probes, history, ["cell"], "until", ["fetched_at", "response_no"], sum_cols
        )
        .groupBy("response_no", "fetched_at", *_SIGNALS)
        .agg(
            min_by(snapshot, "lag").alias("past"),
            max_by(snapshot, "lag").alias("older"),
        )
        .filter("past.latest IS NOT NULL")
        .select(
            "response_no",
            "fetched_at",
            col("mph").alias("actual_mph"),
            col("past.latest.mph").alias("last_mph"),
            array(*_feature_columns()).alias("features"),
        )
    )


def _feature_columns() -> list[Column]:
    decay = exp(-seconds_between("past.latest.fetched_at", "fetched_at") / DECAY_S)
    features = [col("sin"), col("cos")]
    for name in _SIGNALS:
        mean = expr(f"past.{name} / past.n")
        last = col(f"past.latest.{name}")
        recent_mean = (expr(f"past.{name} - older.{name}") + last) / expr(
            "past.n - older.n + 1"
        )
        features += [mean, decay * (recent_mean - mean), decay * (last - mean)]
    return features


def predict_wind(
    responses: DataFrame, predict_from: datetime = PREDICT_FROM
) -> DataFrame:
    """Train on responses before ``predict_from`` and return ``predicted_mph`` for the rest.

    Falls back to the last known speed only if there are no training examples.
    """
    examples = materialize(wind_examples(responses), "wind-examples")
    training = examples.filter(col("fetched_at") < predict_from)
    prediction = col("last_mph")
    if count := training.count():
        reg_param = PRIOR_EXAMPLES / count
        estimator = LinearRegression(
            labelCol="actual_mph", solver="normal", regParam=reg_param
        )
        model = estimator.fit(
            training.withColumn("features", array_to_vector(col("features")))
        )
        weights = model.coefficients.toArray().tolist()
        terms = (weight * col("features")[i] for i, weight in enumerate(weights))
        prediction = sum(terms, lit(model.intercept))
    return examples.filter(col("fetched_at") >= predict_from).select(
        "response_no",
        "actual_mph",
        "last_mph",
        greatest(prediction, lit(0.0)).alias("predicted_mph"),
    )


def wind_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent wind speeds with the last known and predicted speeds as of an hour earlier."""
    return predict_wind(
        repartition_small_scan(read_table(spark, data_dir, "weather_responses"))
    )
