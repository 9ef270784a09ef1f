"""Tests that forest training uses available heap memory to make fewer passes over the data."""

import uuid

from gablemark.models.design import filter_trainable_rows
from gablemark.models.trees import forest
from gablemark.settings import Forest
from tests.test_tree_models import fit_model


def test_larger_heap_trains_same_tree_in_fewer_passes(spark, monkeypatch):
    # Prices in this synthetic data increase linearly so that every tree level is full.
    homes_df = spark.range(8192).selectExpr(
        "id as home_id",
        "500 + id as square_feet",
        "3 as bedrooms",
        "2d as bathrooms",
        "20 + id / 100 as age",
        "'Rural' as location",
        "1e5 + 100 * id as price",
    )
    sc = spark.sparkContext

    def train_and_count_jobs(heap_bytes):
        monkeypatch.setattr(forest, "task_heap_bytes", lambda spark: heap_bytes)
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            regressor = fit_model(
                Forest(1, max_depth=11, bins=1024), filter_trainable_rows(homes_df)
            ).regressor
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        nodes = (
            forest.node_table(spark, *regressor.groves).orderBy("nodeData.id").collect()
        )
        return nodes, len(sc.statusTracker().getJobIdsForGroup(job_group))

    (expected, small_heap_jobs), (actual, large_heap_jobs) = train_and_count_jobs(
        0
    ), train_and_count_jobs(2**30)
    assert actual == expected
    assert large_heap_jobs < small_heap_jobs
