"""Queries for feature engineering, scaling, train/test splits and correlation analysis."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gablemark.jobs.prepare import prepare
from gablemark.models.design import (
    FeatureEncoder,
    filter_scorable_rows,
    filter_unscorable_rows,
)
from gablemark.operators import correlation, splits
from gablemark.operators.cleaning import Cleaner
from gablemark.operators.features import add_features
from gablemark.session import run_concurrently
from gablemark.settings import (
    HOME_COLUMNS,
    HOME_FEATURES,
    HOME_NUMERIC_COLUMNS,
    FeatureSpec,
)
from gablemark.sources.files import write_table
from gablemark.sources.tables import load_table, table_path
from gablemark.sources.workspace import new_run_dir

log = logging.getLogger(__name__)


def build_processed_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the processed table: cleaned sales with all derived features."""
    processed_path = f"{new_run_dir(spark, 'preparation')}/processed"
    return prepare(spark, table_path(data_dir, "homes"), processed_path)


def engineer_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived features for every raw listing row."""
    listings = load_table(spark, data_dir, "listings").select(
        "revision_id", *HOME_COLUMNS
    )
    return add_features(listings).drop(*HOME_COLUMNS)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric model features of sales to zero mean and unit variance."""
    homes = add_features(load_table(spark, data_dir, "homes"))
    encoder = FeatureEncoder.fit(homes, FeatureSpec(categories={}))
    return encoder.transform(homes).select("home_id", *encoder.formulas)


def listing_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix for scorable listing rows using an encoder fitted on sales.

    Unscorable rows are written to a separate table with their rejection reasons.
    """
    homes, listings = (
        load_table(spark, data_dir, name) for name in ("homes", "listings")
    )
    rejects_path = f"{new_run_dir(spark, 'design_matrix')}/rejected"
    encoder, n_rejected = run_concurrently(
        spark,
        [
            lambda: FeatureEncoder.fit(filter_scorable_rows(homes)),
            lambda: write_table(filter_unscorable_rows(listings), rejects_path).count(),
        ],
    )
    log.info("Rejected %d listing rows; see %s", n_rejected, rejects_path)
    return encoder.transform(filter_scorable_rows(listings)).select(
        "revision_id", *encoder.formulas
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 80/20 train/test split of sales, stratified by location."""
    homes = load_table(spark, data_dir, "homes").select("home_id", "location")
    return splits.stratified_split(homes, "home_id", "location")


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales into a holdout set and five folds based on row content.

    Assignments are stable as new sales arrive, and duplicates share the same split and fold.
    """
    assigned = splits.content_split(load_table(spark, data_dir, "homes"), HOME_COLUMNS)
    return assigned.select("home_id", "location", "split", "fold")


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by their correlation with price on cleaned sales."""
    homes = load_table(spark, data_dir, "homes")
    processed = add_features(Cleaner.fit(homes, HOME_NUMERIC_COLUMNS).transform(homes))
    return correlation.target_correlations(
        processed, HOME_FEATURES.numeric, HOME_FEATURES.target
    )


def collinear_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated feature pairs that make linear model coefficients unstable."""
    homes = add_features(load_table(spark, data_dir, "homes"))
    return correlation.collinear_pairs(homes, HOME_FEATURES.numeric)
