"""Rank documents by quality with a Bradley-Terry model and filter out the lowest quantile.

The probability that one document is preferred to another is modelled as the logistic function of
the difference between their *strengths*. A strength is a sum of piecewise linear functions of text
statistics, so training reduces to logistic regression on feature differences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    expr,
    row_number,
    xxhash64,
)

from firegrid.llm import texts
from firegrid.llm.text_features import FEATURES, text_features
from firegrid.operators.sampling import exact_sample
from firegrid.sources.storage import materialize

MAX_LABELLED = 10_000
MAX_PAIRS = 40_000
PAIRS_PER_DOCUMENT = 4
SEGMENTS = 8
RIDGE_PENALTY = 1.0
# Strengths are rounded and clipped so that a bounded-size histogram gives exact quantiles.
DECIMALS, MAX_STRENGTH = 2, 100.0


@dataclass(frozen=True)
class Ranker:
    """Piecewise linear ranker with per-feature ``knots`` and per-segment weights (``rises``).

    Strength 0 is the point where winners and losers of the training pairs are equally likely.
    """

    knots: np.ndarray
    rises: np.ndarray
    neutral: float = 0.0

    def ramps(self, features: np.ndarray) -> np.ndarray:
        """Encode features in the piecewise linear basis: one value in [0, 1] per segment."""
        fractions = (features[:, :, None] - self.knots[:, :-1]) / np.diff(
            self.knots
        ).clip(1e-9)
        return (fractions.clip(0, 1) * (np.diff(self.knots) > 0)).reshape(
            -1, self.rises.size
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the strength of each feature row. Texts without words get the minimum."""
        strengths = (self.ramps(features) * self.rises).sum(axis=1) - self.neutral
        strengths = np.where(features.any(axis=1), strengths, -MAX_STRENGTH)
        return strengths.clip(-MAX_STRENGTH, MAX_STRENGTH).round(DECIMALS)


@dataclass(frozen=True)
class QualityModel:
    """A ranker, its rejection threshold (``cut``), and the scored corpus used to set it."""

    ranker: Ranker
    cut: float
    rated: DataFrame

    def scores(self, pass_score: float = 0.5, id_col: str = "doc_id") -> DataFrame:
        """Return the id, ``strength``, ``score`` and ``kept`` flag for every row of the corpus.

        The score is the probability of being preferred to a fixed reference, calibrated so that a
        document at the threshold scores ``pass_score``. All ties at the threshold are kept.
        """
        odds_against = (1 - pass_score) * exp(self.cut - col("strength"))
        return self.rated.select(
            col("id").alias(id_col),
            "strength",
            (pass_score / (pass_score + odds_against)).alias("score"),
            (col("strength") >= self.cut).alias("kept"),
        )

    def keep(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter any corpus to rows that meet the threshold, with all columns and no shuffle."""
        ranker, threshold = self.ranker, self.cut

        @arrow_udf("boolean")
        def meets_threshold(values: pa.Array) -> pa.Array:
            chunks = texts.rebatch_by_size([pa.record_batch({"text": values})], "text")
            strengths = [
                ranker.strengths(text_features(chunk["text"])) for chunk in chunks
            ]
            return pa.array(np.concatenate([[], *strengths]) >= threshold)

        return docs.filter(meets_threshold(texts.clean_text(text_col)))


def pairs_from_labels(labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Build preference pairs (``better``, ``worse``) from ``doc_id`` and a 0/1 ``quality`` label.

    Samples at most ``max_labelled`` documents per label and pairs each with the other label at
    least ``PAIRS_PER_DOCUMENT`` times. Rows with nulls and ids with conflicting labels are dropped.
    """
    mean_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    mean_labels = materialize(
        mean_labels.agg(avg("quality").alias("quality")), "labels"
    )
    good, poor = (
        exact_sample(
            mean_labels.filter(col("quality") == label), "doc_id", max_labelled
        )
        for label in (1, 0)
    )
    n_good, n_poor = good.count(), poor.count()
    index = (
        row_number().over(Window.partitionBy("quality").orderBy(xxhash64("doc_id"))) - 1
    )
    pairs = labels.sparkSession.range(
        0, PAIRS_PER_DOCUMENT * max(n_good, n_poor), 1, 1
    ).selectExpr(
        f"(id DIV {PAIRS_PER_DOCUMENT}) % {max(n_good, 1)} AS good_seat",
        f"(id DIV {PAIRS_PER_DOCUMENT} + id % {PAIRS_PER_DOCUMENT}) % {max(n_poor, 1)} AS poor_seat",
    )
    return (
        pairs.join(
            good.select(expr("doc_id AS better"), index.alias("good_seat")), "good_seat"
        )
        .join(
            poor.select(expr("doc_id AS worse"), index.alias("poor_seat")), "poor_seat"
        )
        .select("better", "worse")
    )


def train_quality_model(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a ranker on ``preferences`` (``better`` and ``worse`` ids) and score all ``docs``.

    The ranker is fitted on at most ``max_pairs`` pairs using only text features. The threshold is
    the ``reject_share`` quantile of all document strengths. By default, that share is estimated as
    the fraction of documents that resemble the pairs' losers more than their winners.

    Null text is treated as empty, and texts without words get the minimum strength. Duplicate rows
    and null ids are scored like any other row. For training, pairs are deduplicated, features are
    averaged for ids with several texts, and pairs with an unknown or empty document are dropped.
    If no pairs remain, all texts with words tie and are kept.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.rebatch_by_size(batches, "text"):
            features = texts.matrix_to_list_array(text_features(chunk["text"]))
            yield pa.record_batch({"id": chunk["id"], "features": features})

    text_df = docs.select(
        col(id_col).cast("bigint").alias("id"), texts.clean_text(text_col).alias("text")
    )
    features_df = materialize(
        text_df.mapInArrow(extract_features, "id long, features array<double>"),
        "features",
    )
    ranker = _fit_ranker(features_df, preferences, max_pairs)

    @arrow_udf("double")
    def predict(features: pa.Array) -> pa.Array:
        return pa.array(
            ranker.strengths(features.flatten().to_numpy().reshape(-1, len(FEATURES)))
        )

    scored_df = materialize(
        features_df.select("id", predict("features").alias("strength")), "strengths"
    )
    return QualityModel(ranker, _quantile_threshold(scored_df, reject_share), scored_df)


def _fit_ranker(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int
) -> Ranker:
    pairs = preferences.filter("better != worse").selectExpr(
        "array(better, worse) AS pair"
    )
    pairs = exact_sample(materialize(pairs.distinct(), "pairs"), "pair", max_pairs)
    sampled_ids = broadcast(pairs.selectExpr("explode(pair) AS id"))
    means = [avg(col("features")[i]).alias(name) for i, name in enumerate(FEATURES)]
    train_data = (
        features_df.join(sampled_ids, "id", "left_semi").groupBy("id").agg(*means)
    )
    train_data = train_data.filter("log_words > 0").toArrow().sort_by("id")

    ids = train_data["id"].to_numpy()
    id_pairs = np.array(sorted(pair for (pair,) in pairs.collect()), np.int64).reshape(
        -1, 2
    )
    winners, losers = np.searchsorted(
        ids, id_pairs[np.isin(id_pairs, ids).all(axis=1)]
    ).T
    ranker = Ranker(
        np.zeros((len(FEATURES), SEGMENTS + 1)), np.zeros(len(FEATURES) * SEGMENTS)
    )
    if not len(winners):
        return ranker

    features = np.column_stack([train_data[name].to_numpy() for name in FEATURES])
    ranker = replace(ranker, knots=_compute_knots(features))
    basis = ranker.ramps(features)
    weights = _fit_logistic_weights(basis[winners] - basis[losers])
    # Classify winners vs. losers by strength alone; the decision boundary becomes strength 0.
    design = np.column_stack([basis @ weights, np.ones(len(basis))])
    mean = design[np.append(winners, losers), 0].mean()
    design[:, 0] -= mean
    slope, intercept = _fit_logistic_weights(
        np.concatenate([design[winners], -design[losers]])
    )
    return replace(
        ranker, rises=weights, neutral=mean - intercept / slope if slope > 0 else mean
    )


def _compute_knots(features: np.ndarray) -> np.ndarray:
    """Return evenly spaced knots over each feature's range, excluding outliers."""
    return np.linspace(
        *np.quantile(features, [0.005, 0.995], axis=0), SEGMENTS + 1, axis=1
    )


def _fit_logistic_weights(x: np.ndarray) -> np.ndarray:
    """Minimise ridge-penalised logistic loss by Newton's method, treating every row as positive."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -x @ weights).sum() + RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(x.shape[1])
    while True:
        residual = np.exp(-np.logaddexp(0, x @ weights))
        neg_gradient = residual @ x - RIDGE_PENALTY * weights
        hessian = x.T * (residual * (1 - residual)) @ x + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, neg_gradient)
        if neg_gradient @ step < 1e-6:
            return weights
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step


def _quantile_threshold(scored_df: DataFrame, reject_share: float | None) -> float:
    """Return the midpoint between the highest rejected strength and the lowest accepted one."""
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("the share to reject must lie from 0 to 1")
    histogram = scored_df.groupBy("strength").count().toArrow().sort_by("strength")
    strengths = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    if reject_share is None:
        reject_share = counts[strengths < 0].sum() / max(counts.sum(), 1)
    n_rejected = math.floor(round(reject_share * counts.sum(), 6))
    if not n_rejected:
        return float(strengths.min(initial=0))
    boundary_bins = np.searchsorted(np.cumsum(counts), [n_rejected, n_rejected + 1])
    return float(np.append(strengths, MAX_STRENGTH + 1)[boundary_bins].mean())
