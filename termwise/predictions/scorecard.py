"""Logistic regression over categorical features such as 'plan=team' or 'logins=2', used by all prediction jobs.

Each feature gets an interpretable weight. The objective is convex and training uses no sampling, so
the same training data gives the same probabilities regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inverse variance of the prior on each weight (L2 regularization). Keeps the weights of rare features near zero.
PRIOR_PRECISION = 10.0

_ALL_FEATURES_LIMIT = 2**31 - 1


def build_feature_column(definitions: Mapping[str, str]) -> Column:
    """Build the `traits` array column, with 'name=value' for each named SQL expression. Null is its own category."""
    feature_exprs = (
        f"concat_ws('=', '{name}', string({value_sql}))"
        for name, value_sql in definitions.items()
    )
    return F.expr(f"array({', '.join(feature_exprs)}) AS traits")


def log2_bucket(value_sql: str) -> str:
    """Return SQL that rounds a number down to 0, 1, 2, 4, 8 and so on, for use as a categorical feature."""
    return f"IF({value_sql} < 1, 0, bigint(pow(2, floor(log2({value_sql})))))"


@dataclass(frozen=True)
class Scorecard:
    """A fitted model. Predicts `base_rate` for every row if the training data was empty or had only one class."""

    base_rate: float
    encoder: CountVectorizerModel | None = None
    regression: LogisticRegressionModel | None = None

    @classmethod
    def fit(cls, training_df: DataFrame, label_col: str) -> Scorecard:
        """Fit a model that predicts the boolean `label_col` from `traits`. Rows with a null label are ignored.

        Every observed feature gets a weight. Feature vectors are sparse, so each pass processes only
        the features present in each row.
        """
        labelled_df = training_df.where(f"{label_col} IS NOT NULL").selectExpr(
            "traits", f"double({label_col}) AS label"
        )
        total, positives = labelled_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        base_rate = (positives + 1) / (total + 2)
        if positives in (0, total):
            return cls(base_rate)

        encoder = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_ALL_FEATURES_LIMIT
        ).fit(labelled_df)
        regression = LogisticRegression(
            regParam=PRIOR_PRECISION / total, standardization=False, tol=1e-3
        )
        return cls(base_rate, encoder, regression.fit(encoder.transform(labelled_df)))

    @property
    def weights(self) -> dict[str, float]:
        """The log-odds coefficient of each feature."""
        if self.regression is None:
            return {}
        return dict(
            zip(
                self.encoder.vocabulary,
                self.regression.coefficients.tolist(),
                strict=True,
            )
        )

    def score(self, df: DataFrame, probability_col: str) -> DataFrame:
        """Replace `traits` with the predicted probability in `probability_col`, rounded to six decimal places."""
        if self.regression is None:
            return df.drop("traits").withColumn(
                probability_col, F.lit(round(self.base_rate, 6))
            )
        scored_df = self.regression.transform(self.encoder.transform(df))
        probability = F.round(vector_to_array("probability")[1], 6)
        return scored_df.select(
            *df.drop("traits").columns, probability.alias(probability_col)
        )
