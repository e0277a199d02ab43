from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from termwise.definitions import render_definition
from termwise.predictions import accounts, jobs
from termwise.predictions.evaluation import evaluate_predictions
from termwise.predictions.scorecard import Scorecard, build_feature_column
from termwise.sources.feeds import LOADED_AT_COLUMNS
from tests.builders import make_df, make_models, rows, version, write_feeds
from tests.compare import assert_same_rows, run_sql
from tests.tangled import generate_edge_case_feeds

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
FEBRUARY = datetime(2025, 2, 1, tzinfo=UTC)
MIN_ROC_AUC = {
    jobs.trial_abuse_model: 0.80,
    jobs.churn_risk_model: 0.65,
    jobs.lead_quality_model: 0.60,
    jobs.expansion_potential_model: 0.60,
}
OUTCOME_DEFINITIONS = {
    jobs.trial_abuse_model: "signup_verdicts",
    jobs.churn_risk_model: "account_outcomes",
    jobs.lead_quality_model: "lead_conversions",
    jobs.expansion_potential_model: "account_outcomes",
}


def assert_expected_rows_and_outcomes(job, scores_df, data_dir):
    outcomes_df = scores_df.drop(scores_df.columns[-2])
    assert_same_rows(
        outcomes_df,
        run_sql(render_definition(OUTCOME_DEFINITIONS[job]), data_dir).select(
            outcomes_df.columns
        ),
    )


def test_scorecard_recovers_outcome_rates_of_training_data(spark):
    training_df = spark.range(20_000).selectExpr(
        "id", "id % 2 AS kind", "id % 20 < IF(id % 2 = 0, 4, 16) AS outcome"
    )
    features_df = training_df.select(
        "*", build_feature_column({"kind": "kind", "constant": "1"})
    )
    scorecard = Scorecard.fit(features_df, "outcome")
    assert scorecard.weights == pytest.approx(
        {"kind=0": -1.38, "kind=1": 1.38, "constant=1": 0}, abs=0.02
    )
    scores = dict(
        rows(scorecard.score(features_df, "chance").select("kind", "chance").distinct())
    )
    assert scores == pytest.approx({0: 0.2, 1: 0.8}, abs=0.005)


def test_scorecard_learns_every_value_of_high_cardinality_feature(spark):
    training_df = spark.range(100_001).selectExpr(
        "IF(id = 100000, -1, id % 2000) AS source", "id % 2 = 0 AS outcome"
    )
    features_df = training_df.select("*", build_feature_column({"source": "source"}))
    scorecard = Scorecard.fit(features_df, "outcome")
    assert len(scorecard.weights) == 2001 and 0 < scorecard.weights["source=-1"] < 0.1
    scores_df = scorecard.score(features_df.where("source >= 0"), "chance")
    assert rows(scores_df, "bool_and(IF(outcome, chance > 0.6, chance < 0.4))") == [
        (True,)
    ]


@pytest.mark.parametrize(
    ("training_months", "months"), [(None, range(1, 11)), (3, range(8, 11))]
)
def test_observations_cover_all_labeled_months_unless_training_months_is_set(
    spark, training_months, months
):
    models = make_models(
        spark, as_of=366, raw_subscriptions=[version(1, None, updated=31)]
    )
    labeled_df = accounts.build_observations(models, 2, training_months).where(
        "churned IS NOT NULL"
    )
    assert rows(labeled_df, "month(observed_on)") == list(zip(months))


def test_single_class_scorecard_predicts_smoothed_base_rate(spark):
    features_df = (
        spark.range(98)
        .selectExpr("false AS outcome", "id % 2 AS kind")
        .select("*", build_feature_column({"kind": "kind"}))
    )
    assert set(
        rows(
            Scorecard.fit(features_df, "outcome").score(features_df, "chance"), "chance"
        )
    ) == {(0.01,)}


def test_evaluation_gives_half_credit_for_ties_and_skips_null_labels(spark):
    scores_df = make_df(
        spark,
        "p double, y boolean",
        [(0.0, False), (0.5, False), (0.5, True), (1.0, True), (0.9, None)],
    )
    metrics = rows(
        evaluate_predictions(scores_df, "p", "y"),
        "roc_auc",
        "brier_score",
        "false_positive_rate",
        "recall_rate",
    )
    assert metrics == [(0.875, 0.125, 0.5, 1.0)]


@pytest.mark.parametrize("job", MIN_ROC_AUC)
def test_holdout_roc_auc_meets_threshold(spark, large_sample_dir, warehouse, job):
    scores_df = job(spark, large_sample_dir, output_dir=warehouse.root)
    key_col = scores_df.columns[0]
    probability_col = scores_df.columns[-2]
    assert rows(
        scores_df,
        f"count_if({probability_col} BETWEEN 0 AND 1) = count(*)",
        f"count(DISTINCT {key_col}) = count(*)",
    ) == [(True, True)]
    assert (
        warehouse.table(f"{job.__name__}_evaluation").read().first().roc_auc
        >= MIN_ROC_AUC[job]
    )
    assert_expected_rows_and_outcomes(job, scores_df, large_sample_dir)


@pytest.mark.parametrize("job", OUTCOME_DEFINITIONS)
def test_rows_and_outcomes_match_sql_on_edge_case_feeds(
    spark, tangled_dir, as_if_large, job
):
    assert_expected_rows_and_outcomes(job, job(spark, tangled_dir), tangled_dir)


@pytest.mark.parametrize("job", MIN_ROC_AUC)
def test_empty_feeds_produce_no_scores(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def assert_same_probabilities(spark, job, base_dir, original_feeds, **feed_overrides):
    """Assert that overriding the feeds changes only the outcome column of the job's output."""
    before_df = job(spark, write_feeds(base_dir / "before", **original_feeds))
    after_df = job(
        spark, write_feeds(base_dir / "after", **{**original_feeds, **feed_overrides})
    )
    *_, probability_col, outcome_col = before_df.columns
    assert len(set(rows(before_df, probability_col))) > 1
    assert rows(before_df) != rows(after_df)
    assert_same_rows(after_df.drop(outcome_col), before_df.drop(outcome_col))


def test_later_reviews_do_not_leak_into_abuse_probabilities(spark, tmp_path):
    original_feeds = generate_edge_case_feeds(seed=2)
    reviews = original_feeds["trial_abuse_reviews"]
    flipped_reviews = [
        (signup_id, reviewed_at, label != (reviewed_at >= NEW_YEAR))
        for signup_id, reviewed_at, label in reviews
    ]
    assert_same_probabilities(
        spark,
        jobs.trial_abuse_model,
        tmp_path,
        original_feeds,
        trial_abuse_reviews=flipped_reviews,
    )


@pytest.mark.parametrize("job", [jobs.churn_risk_model, jobs.expansion_potential_model])
def test_rows_loaded_after_cutoff_do_not_leak_into_account_probabilities(
    spark, sample_dir, tmp_path, job
):
    loaded_at_cols = {
        name: LOADED_AT_COLUMNS[name]
        for name in ("raw_events", "raw_transactions", "raw_subscriptions")
    }
    original_feeds = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in loaded_at_cols
    }
    pre_cutoff_feeds = {
        name: [
            row
            for row in original_feeds[name]
            if row[loaded_at_col] and row[loaded_at_col] < FEBRUARY
        ]
        for name, loaded_at_col in loaded_at_cols.items()
    }
    assert_same_probabilities(spark, job, tmp_path, original_feeds, **pre_cutoff_feeds)


def test_purchases_after_trial_start_do_not_leak_into_lead_probabilities(
    spark, tmp_path
):
    trial_starts = {
        f"c{n}": datetime(2024, 11, 1, tzinfo=UTC) if n < 60 else FEBRUARY
        for n in range(80)
    }
    events = [
        (ts, user_id, "start_trial", f"s{n % 2}", None, None)
        for n, (user_id, ts) in enumerate(trial_starts.items())
    ]
    purchases = [
        (user_id, user_id, ts.replace(day=9), None, "purchase")
        for user_id, ts in list(trial_starts.items())[::4]
    ]
    original_feeds = {"raw_events": events, "raw_transactions": purchases}
    pre_cutoff_purchases = [row for row in purchases if row[2] < NEW_YEAR]
    assert_same_probabilities(
        spark,
        jobs.lead_quality_model,
        tmp_path,
        original_feeds,
        raw_transactions=pre_cutoff_purchases,
    )
