import pytest
from pyspark.sql import functions as F

from termwise.operators.joins import join_dimension, semi_join, anti_join
from termwise.operators.rows import deduplicate_by_key
from termwise.operators.sizing import repartition_by_keys, fits_broadcast
from tests.builders import make_df, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the join keys are 0 and another third are null."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, as_if_large, how):
    assert rows(join_dimension(facts, dimension, ["key"], how)) == rows(
        facts.join(dimension, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    facts, dimension, as_if_large, eight_tasks
):
    partition_sizes_df = (
        join_dimension(facts, dimension, ["key"], "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(rows(partition_sizes_df, "count")) < (600,)


def test_fits_broadcast_uses_input_size_instead_of_estimated_output_size(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(
        spark.range(10**9).where("id % 2 = 0").groupBy(F.expr("id % 5")).count()
    )


@pytest.mark.parametrize("records", [10, 2_400_000])
def test_small_input_partition_count_is_multiple_of_default_parallelism(spark, records):
    num_partitions = repartition_by_keys(
        spark.range(records), "id"
    ).rdd.getNumPartitions()
    assert num_partitions % spark.sparkContext.defaultParallelism == 0


def test_semi_and_anti_joins_are_null_safe(spark):
    input_df = make_df(spark, "key string, value int", [(None, 1), ("a", 2), ("b", 3)])
    keys_df = make_df(spark, "key string", [(None,), ("a",), ("a",)])
    assert rows(semi_join(input_df, keys_df)) == [(None, 1), ("a", 2)]
    assert rows(anti_join(input_df, keys_df)) == [("b", 3)]


def test_deduplicate_by_key_keeps_whole_top_ranked_row_with_nulls_last(spark):
    input_df = make_df(
        spark,
        "key string, rank int, note string",
        [("a", None, "z"), ("a", 1, "x"), ("a", 1, "y")],
    )
    assert rows(deduplicate_by_key(input_df, ["key"], ["rank"])) == [("a", 1, "y")]
