"""End-to-end tests for the batch jobs, from input path to written outputs."""

import json
import logging
import math

import pandas as pd
import pytest

from gablemark.jobs import ingest, score
from gablemark.plans import scoring
from gablemark.sources.tables import load_table, table_path
from gablemark.sources.workspace import OUTPUT_SETTING
from tests.support import (
    predict_least_squares,
    read_processed_homes,
    read_pandas_table,
    rmse,
    values,
    with_terms,
)

ERROR_REPORTS = {
    "test_predictions",
    "errors_by_segment",
    "error_histograms",
    "residual_boxes",
    "scatter_points",
    "worst_predictions",
}


@pytest.fixture
def outputs(configure, tmp_path):
    """Configure and return the output directory for named query runs."""
    configure({OUTPUT_SETTING: str(tmp_path)})
    return tmp_path


def names(directory, pattern):
    return {
        path.name for path in directory.glob(pattern) if not path.name.startswith(".")
    }


def test_batch_job_scores_or_quarantines_every_listing(spark, small_dir, outputs):
    listings = read_pandas_table(small_dir, "listings")
    scorable = with_terms(listings).sort_values("revision_id")
    scored = (
        scoring.score_listings_batch(spark, small_dir).orderBy("revision_id").toPandas()
    )
    assert list(scored.revision_id) == list(scorable.revision_id)
    baseline_error = (
        (
            scorable.price
            - predict_least_squares(read_processed_homes(small_dir), scorable)
        )
        .abs()
        .median()
    )
    assert (
        scorable.price - scored.predicted_price.values
    ).abs().median() <= 1.1 * baseline_error

    written = pd.concat(map(pd.read_csv, outputs.glob("*/scored.csv/part-*")))
    assert set(written.columns) > {*listings.columns, "total_rooms", "predicted_price"}
    assert len(written) + len(pd.read_parquet(*outputs.glob("*/quarantine"))) == len(
        listings
    )


def test_malformed_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    ingest.load_rows(
        spark, table_path(awkward_dir, "home_file_lines"), str(tmp_path / "aside")
    )
    quarantined = pd.read_parquet(tmp_path / "aside").set_index(["file_id", "line_no"])
    assert quarantined.reason.to_dict() == {
        (1, 23): "wrongly quoted",
        (1, 24): "surplus cells",
        (6, 2): "no readable header",
        (7, 2): "no readable header",
        (8, 2): "no readable header",
        (9, 10): "wrongly quoted",
    }


def test_rejects_files_missing_required_columns(
    spark, awkward_dir, ridge_model, tmp_path
):
    score.score_files(
        spark, table_path(awkward_dir, "home_file_lines"), ridge_model, str(tmp_path)
    )
    rejected = pd.read_parquet(tmp_path / "refused_files")
    assert sorted(rejected.file_id) == [5, 6, 7, 8]
    assert {len(missing) for missing in rejected.missing_columns} == {5}
    quarantined = pd.read_parquet(tmp_path / "quarantine").set_index(
        ["file_id", "line_no"]
    )
    assert list(quarantined.reasons[10, 3]) == ["missing:bed_bath_ratio"]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    listings_df = load_table(spark, awkward_dir, "listings")
    quarantined_df = ingest.quarantine_rows(listings_df, str(tmp_path)).drop("reasons")
    combined_df = spark.read.parquet(str(tmp_path / "good")).unionByName(quarantined_df)
    assert combined_df.count() == listings_df.count()
    assert listings_df.exceptAll(combined_df).isEmpty()
