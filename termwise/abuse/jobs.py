"""Trial abuse detection jobs that read a directory of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwise.abuse import network, score, signals
from termwise.models.derived import Models
from termwise.settings import DEFAULT_SETTINGS, Settings
from termwise.sources.feeds import Feeds
from termwise.sources.warehouse import Warehouse


def shared_trial_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices, payment instruments and IP addresses that multiple customers used to start trials."""
    return signals.find_shared_identifiers(
        Feeds.open(spark, data_dir)["raw_trial_signups"]
    )


def ip_subnet_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of trial signups by different customers from the same IPv4 subnet."""
    return signals.find_subnet_bursts(Feeds.open(spark, data_dir)["raw_trial_signups"])


def rapid_trial_loops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find customers who cancel a trial without paying and start another soon after."""
    return signals.find_trial_loops(Models.open(spark, data_dir, settings).changes)


def trial_abuse_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store a point-in-time risk score and recommended action for each signup."""
    scores = score.compute_risk_scores(Feeds.open(spark, data_dir)["raw_trial_signups"])
    return Warehouse(spark, output_dir).store("trial_abuse_score", scores)


def abuse_false_positive_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the monthly false positive rate at each risk score threshold."""
    feeds = Feeds.open(spark, data_dir)
    scores = score.compute_risk_scores(feeds["raw_trial_signups"])
    return score.compute_error_rates(
        scores, feeds["trial_abuse_reviews"], settings.timezone
    )


def trial_abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of customers transitively linked by shared devices or payment instruments."""
    return network.find_abuse_rings(Feeds.open(spark, data_dir)["raw_trial_signups"])


def abuse_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's shared-identifier hop count to the nearest confirmed abuser, to prioritize manual review."""
    feeds = Feeds.open(spark, data_dir)
    return network.compute_distance_to_abusers(
        feeds["raw_trial_signups"], feeds["trial_abuse_reviews"]
    )
