"""Jobs that train on historical outcomes and score a later period.

Each job is a backtest: the model is trained only on data available at a cutoff, and each predicted
probability is returned with the actual outcome. Scores are stored under the job's name and evaluation
metrics under `<name>_evaluation`, in `output_dir` or a new directory in the shared scratch space.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.columns import literal
from termwise.functions.dates import MICROS_PER_DAY, end_of_utc_day, to_micros
from termwise.models.derived import Models
from termwise.predictions import accounts, leads, signups
from termwise.predictions.evaluation import evaluate_predictions
from termwise.predictions.scorecard import Scorecard
from termwise.settings import DEFAULT_SETTINGS, Settings
from termwise.sources.feeds import Feeds
from termwise.sources.scratch import materialize
from termwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Last quarter's trials are held out and scored by a model trained on data from before that quarter.
HELD_OUT_MONTHS = 3
CONVERSION_DAYS = 30
# Account outcomes are labelled two months after the observation date.
ACCOUNT_HORIZON_MONTHS = 2


def trial_abuse_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score last quarter's trial signups for abuse, training on the reviews completed before that quarter."""
    feeds = Feeds.open(spark, data_dir)
    cutoff = literal(end_of_utc_day(settings.months_back(HELD_OUT_MONTHS).as_of))
    features_df = signups.build_signup_features(feeds["raw_trial_signups"]).join(
        feeds["trial_abuse_reviews"], "signup_id", "left"
    )
    trials = materialize(features_df, "signups")
    scorecard = Scorecard.fit(trials.where(f"reviewed_at < {cutoff}"), "is_abuse")
    scored_df = scorecard.score(
        trials.where(f"started_at >= {cutoff}"), "abuse_probability"
    )
    result = scored_df.select(
        "signup_id", "customer_id", "abuse_probability", "is_abuse"
    )
    return _publish(
        Warehouse(spark, output_dir),
        "trial_abuse_model",
        result,
        "abuse_probability",
        "is_abuse",
    )


def lead_quality_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a purchase within 30 days, for last quarter's trials up to the previous month end."""
    models = Models.open(spark, data_dir, settings)
    models_at_cutoff = models.months_back(HELD_OUT_MONTHS)
    cutoff = models_at_cutoff.settings.as_of
    holdout_end = settings.months_back(1).as_of
    features_df = leads.build_trial_features(
        models.entry_touches,
        models.touches_with_repeats,
        models.feeds["raw_transactions"],
    )
    trials = materialize(features_df, "trials")

    training_end_micros = (
        to_micros(end_of_utc_day(cutoff)) - CONVERSION_DAYS * MICROS_PER_DAY
    )
    training_trials = trials.where(f"unix_micros(trial_ts) <= {training_end_micros}")
    training_df = materialize(
        leads.with_conversion(
            training_trials, models_at_cutoff.purchases, CONVERSION_DAYS
        ),
        "examples",
    )
    holdout_trials = trials.where(
        f"trial_date > DATE '{cutoff}' AND trial_date <= DATE '{holdout_end}'"
    )
    holdout_df = leads.with_conversion(
        holdout_trials, models.purchases, CONVERSION_DAYS
    )
    scored_df = Scorecard.fit(training_df, "converted").score(
        holdout_df, "conversion_probability"
    )
    result = scored_df.select("customer_id", "conversion_probability", "converted")
    return _publish(
        Warehouse(spark, output_dir),
        "lead_quality_model",
        result,
        "conversion_probability",
        "converted",
    )


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    training_months: int | None = None,
) -> DataFrame:
    """Predict the churn probability of each customer who was paying two months ago, using the data available then.

    Trains on every earlier month end whose outcome was known, or only the last `training_months` of them.
    """
    models = Models.open(spark, data_dir, settings)
    result = _score_accounts(
        models, "churn_probability", "churned", training_months
    ).drop("mrr")
    return _publish(
        Warehouse(spark, output_dir),
        "churn_risk_model",
        result,
        "churn_probability",
        "churned",
    )


def expansion_potential_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    training_months: int | None = None,
) -> DataFrame:
    """Predict the MRR expansion probability of each customer paying two months ago, using the data available then.

    Trains on every earlier month end whose outcome was known, or only the last `training_months` of them.
    """
    models = Models.open(spark, data_dir, settings)
    warehouse = Warehouse(spark, output_dir)
    result = _score_accounts(
        models, "expansion_probability", "expanded", training_months
    )
    return _publish(
        warehouse,
        "expansion_potential_model",
        result,
        "expansion_probability",
        "expanded",
    )


def _score_accounts(
    models: Models, probability_col: str, label_col: str, training_months: int | None
) -> DataFrame:
    models_at_cutoff = models.months_back(ACCOUNT_HORIZON_MONTHS)
    observations = materialize(
        accounts.build_observations(
            models_at_cutoff, ACCOUNT_HORIZON_MONTHS, training_months
        ),
        "accounts",
    )
    holdout_df = observations.where(
        f"observed_on = DATE '{models_at_cutoff.settings.as_of}'"
    ).select("customer_id", "mrr", "traits")
    scored_df = Scorecard.fit(observations, label_col).score(
        holdout_df, probability_col
    )
    return accounts.with_outcome(scored_df, models.current_states, label_col)


def _publish(
    warehouse: Warehouse,
    name: str,
    scored_df: DataFrame,
    probability_col: str,
    label_col: str,
) -> DataFrame:
    stored_df = warehouse.store(name, scored_df)
    metrics_df = warehouse.store(
        f"{name}_evaluation",
        evaluate_predictions(stored_df, probability_col, label_col),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, metrics_df.first().asDict())
    return stored_df
