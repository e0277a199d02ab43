"""Tests for the quality rules and quality ranking, evaluated on held-out documents."""

import zlib

import numpy as np
import pytest

from termwise.llm import jobs
from termwise.llm.isolation_forest import IsolationForest
from termwise.llm.quality_ranking import (
    RankingOptions,
    score_by_preferences,
    score_quality,
)
from termwise.llm.quality_rules import (
    RuleOptions,
    drop_low_quality,
    evaluate_quality_rules,
)
from tests.builders import make_df, rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_labelled_texts,
    write_corpus,
)

TEXTS, QUALITY = make_labelled_texts(800)
HELD_OUT_IDS = {doc_id for doc_id in TEXTS if zlib.crc32(str(doc_id).encode()) % 5 == 0}


@pytest.fixture
def labels(spark):
    return make_df(
        spark,
        "doc_id bigint, quality int",
        [row for row in QUALITY.items() if row[0] not in HELD_OUT_IDS],
    )


def held_out_accuracy(predictions):
    return np.mean(
        [predictions[doc_id][0] == QUALITY[doc_id] for doc_id in HELD_OUT_IDS]
    )


def test_isolation_forest_scores_outlier_above_all_inliers():
    points = np.vstack([np.random.default_rng(0).normal(size=(200, 3)), [[0, 12, 0]]])
    *inlier_scores, outlier_score = IsolationForest.grow(
        points, trees=50, seed=0
    ).anomaly_scores(points)
    assert np.median(inlier_scores) < 0.5 and max(inlier_scores) < outlier_score


def test_rules_reject_held_out_junk_and_keep_held_out_prose(spark, labels):
    docs = make_documents(spark, TEXTS)
    options = RuleOptions(max_examples=400)
    predictions = collect_by_id(evaluate_quality_rules(docs, labels, options), "kept")
    assert held_out_accuracy(predictions) >= 0.99
    assert rows(drop_low_quality(docs.repartition(3), labels, options)) == [
        row for row in TEXTS.items() if predictions[row[0]][0]
    ]


def test_without_labels_only_fixed_rules_apply_and_boundary_values_pass(spark, labels):
    distinct = [f"w{n}" for n in range(50)]
    texts = {
        1: distinct[1:],
        2: distinct,
        3: distinct + ["x"] * 50,
        4: distinct + ["x"] * 51,
        5: TEXTS[8].split(),
    }
    docs = make_documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    assert rows(
        evaluate_quality_rules(docs, labels.limit(0)).where("kept"), "doc_id"
    ) == [(2,), (3,), (5,)]


def test_ranking_predicts_held_out_labels_without_leakage(spark, tmp_path):
    def compute_scores(name, flipped_ids):
        label_rows = [
            (doc_id, label ^ (doc_id in flipped_ids), 0)
            for doc_id, label in QUALITY.items()
        ]
        data_dir = write_corpus(
            tmp_path / name,
            documents=[*TEXTS.items(), (-1, TEXTS[1])],
            labels=label_rows,
        )
        return collect_by_id(
            jobs.quality_scores(spark, data_dir), "predicted", "score", "held_out"
        )

    baseline = compute_scores("honest", ())
    assert held_out_accuracy(baseline) >= 0.99
    assert {doc_id for doc_id in TEXTS if baseline[doc_id][2]} == HELD_OUT_IDS
    assert baseline[-1][1] == baseline[1][1]
    assert compute_scores("flipped", HELD_OUT_IDS) == baseline


def test_requested_fraction_of_corpus_fails(spark, labels):
    scored_df = score_quality(
        make_documents(spark, TEXTS), labels, 0.4, RankingOptions(max_examples=50)
    )
    assert rows(scored_df, "avg(int(NOT passes))")[0][0] == pytest.approx(0.4, abs=0.01)


def test_pairwise_preferences_generalize_to_unseen_documents(spark):
    texts = {
        n_uppercase: f"{'LOUD ' * n_uppercase}{TEXTS[1]}" for n_uppercase in range(40)
    }
    pairs = [
        *((n_uppercase, n_uppercase + 4) for n_uppercase in range(0, 36, 2)),
        (None, 1),
        (99, 1),
    ]
    preferences = make_df(spark, "winner_id bigint, loser_id bigint", pairs)
    scored_df = score_by_preferences(
        make_documents(spark, texts), preferences, drop_share=0.25
    )
    assert rows(scored_df.where("passes"), "doc_id") == list(zip(range(30)))


def test_without_preferences_all_documents_tie_and_pass(spark, labels):
    scored_df = score_quality(make_documents(spark, TEXTS), labels.where("quality = 1"))
    assert rows(scored_df, "count(DISTINCT score)", "bool_and(passes)") == [(1, True)]
