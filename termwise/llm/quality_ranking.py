"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of their strength difference, and the weights are fitted
to known preferences by maximum likelihood. A quantile of all strengths is the pass/fail threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.llm.corpus import store
from termwise.llm.labels import sample_examples, clean_quality_labels
from termwise.llm.text_statistics import compute_document_statistics, compute_ratios
from termwise.llm.thresholds import Histogram
from termwise.operators.joins import join_dimension

_MAX_STRENGTH = 32.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class RankingOptions:
    """Options for training and thresholding the ranking model.

    Training samples up to `max_examples` documents per class. Each majority-class document is paired
    with `opponents` random documents from the other class, so the pair count grows linearly. Explicit
    preferences are downsampled to `max_examples * opponents` pairs. `penalty` is the L2 regularization
    weight relative to the mean logistic loss. A document at the threshold quantile scores `pass_score`.
    """

    max_examples: int = 10_000
    opponents: int = 8
    penalty: float = 1e-4
    pass_score: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class RankingModel:
    """A linear model with feature `weights`, centred so that the mean training example has strength 0."""

    weights: np.ndarray
    centre: np.ndarray

    @classmethod
    def fit(
        cls, winners: pa.StructArray, losers: pa.StructArray, penalty: float
    ) -> RankingModel:
        """Fit the weights by Newton's method on the text statistics of winner/loser pairs."""
        winner_features = _build_features(winners)
        loser_features = _build_features(losers)
        differences = winner_features - loser_features
        n_pairs = max(len(winner_features), 1)
        weights = np.zeros(differences.shape[1])
        for _ in range(_NEWTON_STEPS):
            error_prob = np.exp(-np.logaddexp(0, differences @ weights))
            gradient = penalty * weights - differences.T @ error_prob / n_pairs
            hessian = (
                penalty * np.eye(len(weights))
                + (differences.T * (error_prob * (1 - error_prob)))
                @ differences
                / n_pairs
            )
            weights -= np.linalg.solve(hessian, gradient)
        return cls(
            weights, (winner_features + loser_features).sum(axis=0) / (2 * n_pairs)
        )

    def strength(self, statistics: Column) -> Column:
        """Compute the Bradley-Terry strength from a text statistics column."""

        def predict_strength(counts: pa.Array) -> pa.Array:
            strengths = ((_build_features(counts) - self.centre) * self.weights).sum(
                axis=1
            )
            return pa.array(strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH))

        return F.arrow_udf(predict_strength, "double")(statistics)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    options: RankingOptions = RankingOptions(),
) -> DataFrame:
    """Return each row's `doc_id`, `strength`, a `score` from 0 to 1 that increases with strength, and `passes`.

    See `labels.clean_quality_labels` for the `labels` format; any good document is preferred to any bad
    one. The lowest-scoring `drop_share` of the corpus fails; the default is the fraction that best
    separates the labelled documents. Scores depend only on the text, so identical texts tie, and ties
    pass or fail together. Unless both classes have labels, all documents tie and pass by default.

    Null text is scored as empty, and long text is never truncated. Duplicate rows and rows with a
    null ID each get their own result. Empty input returns an empty result.
    """
    doc_stats = store(
        compute_document_statistics(docs).join(
            clean_quality_labels(labels), "doc_id", "left"
        ),
        "examples",
    )
    return _apply_ranking_model(
        doc_stats,
        RankingModel.fit(*_build_training_pairs(doc_stats, options), options.penalty),
        drop_share,
        options,
    )


def score_by_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    drop_share: float,
    options: RankingOptions = RankingOptions(),
) -> DataFrame:
    """Score documents like `score_quality`, training on `winner_id`/`loser_id` pairs. Unknown IDs are ignored."""
    doc_stats = compute_document_statistics(docs)
    pairs = preferences.select("winner_id", "loser_id")
    for side in ("winner", "loser"):
        pairs = join_dimension(
            pairs, doc_stats.toDF(f"{side}_id", side), [f"{side}_id"]
        )
    sample = sample_examples(
        store(pairs, "preferences"), options.max_examples * options.opponents
    )
    model = RankingModel.fit(
        sample["winner"].combine_chunks(),
        sample["loser"].combine_chunks(),
        options.penalty,
    )
    return _apply_ranking_model(
        doc_stats.selectExpr("*", "boolean(NULL) AS is_good"),
        model,
        drop_share,
        options,
    )


def _apply_ranking_model(
    doc_stats: DataFrame,
    model: RankingModel,
    drop_share: float | None,
    options: RankingOptions,
) -> DataFrame:
    strengths = doc_stats.select(
        "doc_id", "is_good", model.strength(F.col("statistics")).alias("strength")
    )
    histogram = Histogram.of(
        strengths, "strength", "is_good", -_MAX_STRENGTH, _MAX_STRENGTH
    )
    if drop_share is None:
        drop_share = (
            histogram.share_below(histogram.best_cut())
            if histogram.has_both_labels
            else 0.0
        )
    midpoint = histogram.quantile(drop_share) - log(
        options.pass_score / (1 - options.pass_score)
    )
    scored = strengths.selectExpr(
        "doc_id", "strength", f"1 / (1 + exp({midpoint}D - strength)) AS score"
    )
    return scored.selectExpr("*", f"score >= {options.pass_score}D AS passes")


def _build_training_pairs(
    doc_stats: DataFrame, options: RankingOptions
) -> tuple[pa.StructArray, pa.StructArray]:
    """Sample training pairs and return the winner and loser statistics as aligned arrays."""
    positives, negatives = (
        sample_examples(doc_stats.where(condition), options.max_examples)[
            "statistics"
        ].combine_chunks()
        for condition in ("is_good", "NOT is_good")
    )
    if not (len(positives) and len(negatives)):
        return positives[:0], negatives[:0]
    rng = np.random.default_rng(options.seed)
    n_pairs = options.opponents * max(len(positives), len(negatives))
    return positives.take(rng.permutation(n_pairs) % len(positives)), negatives.take(
        rng.permutation(n_pairs) % len(negatives)
    )


def _build_features(statistics: pa.StructArray) -> np.ndarray:
    """Build the feature matrix: ratios, their square roots and squares for nonlinearity, and scaled log length."""
    n_words, n_distinct_words = (
        statistics.field(name).to_numpy() for name in ("n_words", "n_distinct_words")
    )
    ratios = np.column_stack(
        [compute_ratios(statistics), n_distinct_words / np.maximum(n_words, 1)]
    )
    return np.column_stack([ratios, np.sqrt(ratios), ratios**2, np.log1p(n_words) / 10])
