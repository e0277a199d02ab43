"""Quality filtering with two fixed rules and an isolation forest over text statistics.

The forest is trained unsupervised to model typical statistics. Labels are used only to calibrate
the anomaly score threshold at which a document is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.llm.corpus import store
from termwise.llm.isolation_forest import IsolationForest
from termwise.llm.labels import sample_examples, clean_quality_labels
from termwise.llm.text_statistics import (
    compute_document_statistics,
    compute_ratios,
    text_statistics_column,
)
from termwise.llm.thresholds import Histogram


@dataclass(frozen=True)
class RuleOptions:
    """Options for the fixed rules and the isolation forest.

    A document fails if it has fewer than `min_words` words or over `max_repeat_percent` of them are in
    repeated n-grams. The forest has `trees` trees, trained on up to `max_examples` labelled documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    max_examples: int = 6_400
    seed: int = 0


@dataclass(frozen=True)
class QualityRules:
    """A quality filter that combines the fixed rules, an isolation forest and an anomaly score threshold."""

    options: RuleOptions
    forest: IsolationForest
    threshold: float = inf

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        labels: DataFrame,
        options: RuleOptions = RuleOptions(),
    ) -> QualityRules:
        """Train the forest and pick the threshold that minimizes errors on labelled documents that pass the rules."""
        examples = store(
            doc_stats.join(clean_quality_labels(labels), "doc_id"), "examples"
        )
        features = compute_ratios(
            sample_examples(examples, options.max_examples)[
                "statistics"
            ].combine_chunks()
        )
        rules = cls(
            options, IsolationForest.grow(features, options.trees, options.seed)
        )
        evaluated = examples.select(
            "is_good", rules.verdict(F.col("statistics")).alias("verdict")
        )
        histogram = Histogram.of(
            evaluated,
            "verdict.anomaly_score",
            "IF(verdict.base_failed, NULL, NOT is_good)",
            0.0,
            1.0,
        )
        return (
            replace(rules, threshold=histogram.best_cut())
            if histogram.has_both_labels
            else rules
        )

    def verdict(self, statistics: Column) -> Column:
        """Evaluate a text statistics column, returning a struct of `base_failed`, `kept` and `anomaly_score`."""
        options = self.options
        forest = self.forest
        threshold = self.threshold

        def evaluate_batch(counts: pa.Array) -> pa.Array:
            n_words, n_repeat_words = (
                counts.field(name).to_numpy() for name in ("n_words", "n_repeat_words")
            )
            base_failed = (n_words < options.min_words) | (
                100 * n_repeat_words > options.max_repeat_percent * n_words
            )
            scores = forest.anomaly_scores(compute_ratios(counts))
            passed = ~base_failed & (scores < threshold)
            return pa.StructArray.from_arrays(
                [base_failed, passed, scores], ["base_failed", "kept", "anomaly_score"]
            )

        return F.arrow_udf(
            evaluate_batch, "base_failed boolean, kept boolean, anomaly_score double"
        )(statistics)


def evaluate_quality_rules(
    docs: DataFrame, labels: DataFrame, options: RuleOptions = RuleOptions()
) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics.COUNT_FIELDS`, `base_failed`, `kept` and `anomaly_score`.

    See `labels.clean_quality_labels` for the `labels` format. Unless both good and bad labelled documents
    pass the fixed rules, the threshold cannot be calibrated and the forest rejects nothing.

    Null or empty text has no words and fails. Long text is never truncated, and identical texts get
    identical results. Duplicate rows and rows with a null ID each get their own result. Empty input
    returns an empty result.
    """
    doc_stats = compute_document_statistics(docs)
    verdict = QualityRules.fit(doc_stats, labels, options).verdict(F.col("statistics"))
    return doc_stats.withColumn("verdict", verdict).select(
        "doc_id", "statistics.*", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, options: RuleOptions = RuleOptions()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, with all columns. Text is read twice but never shuffled."""
    rules = QualityRules.fit(compute_document_statistics(docs), labels, options)
    return docs.where(rules.verdict(text_statistics_column(F.col("text")))["kept"])
