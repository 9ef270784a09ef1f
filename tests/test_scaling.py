"""Scalability tests: column pruning, predicate pushdown, shuffle avoidance and data skew."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from gablemark.operators.lookups import join_lookup, measure
from gablemark.operators.ranking import with_rank
from gablemark.plans import cleaning, features, markets, scoring, valuations
from tests.support import get_physical_plan, values


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_homes,
        features.engineer_listing_features,
        features.stable_holdout_split,
        scoring.score_with_latest_model,
        valuations.manual_review_list,
    ],
)
def test_fitted_transforms_avoid_shuffles_python_udfs_and_unused_columns(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    for forbidden in ("Exchange", "Python", "remarks", "received_at"):
        assert forbidden not in plan


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(markets.location_price_lines(spark, small_dir))
    assert (
        "IsNotNull(location)" in plan.partition("PushedFilters")[2].partition("\n")[0]
    )


def test_top_k_uses_partial_window_group_limit(spark, small_dir):
    plan = get_physical_plan(valuations.worst_predictions(spark, small_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_non_broadcast_lookup_spreads_hot_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(0, 30_000, 1, 16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) as key"
    )
    lookup_df = skewed_df.distinct().selectExpr("key", "coalesce(key, 0) * 2 as twice")
    joined = (
        join_lookup(skewed_df, lookup_df, ["key"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(joined) == 30_000
    assert (joined.twice == 2 * joined.key.fillna(0)).all()
    assert joined[joined.twice == 0].task.value_counts().max() < 5000


@pytest.mark.usefixtures("as_if_huge")
def test_large_table_is_ranked_across_partitions(spark):
    ranked_df = with_rank(measure(spark.range(500)), [desc("id")]).frame
    assert values(ranked_df.orderBy("id"), "rank_no") == list(range(500, 0, -1))
