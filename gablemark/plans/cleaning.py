"""Queries for missing value imputation and outlier removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.operators import missing
from gablemark.operators.cleaning import STEP_SCHEMA, Cleaner, clean
from gablemark.operators.outliers import remove_outliers
from gablemark.session import run_concurrently, create_small_dataframe
from gablemark.settings import (
    HOME_COLUMNS,
    HOME_FEATURES,
    HOME_NUMERIC_COLUMNS,
    RANK_TOLERANCE,
)
from gablemark.sources.files import write_table
from gablemark.sources.tables import load_table
from gablemark.sources.workspace import new_run_dir


def _load_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "homes").select("home_id", *HOME_COLUMNS)


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listings").select("revision_id", *HOME_COLUMNS)


def clean_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in sales with the median and remove extreme outliers."""
    return clean(_load_homes(spark, data_dir), HOME_NUMERIC_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in listings with the column median."""
    return missing.handle_missing(
        _load_listings(spark, data_dir), "median", HOME_COLUMNS, "n_filled"
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in sales with the column mean."""
    return missing.handle_missing(
        _load_homes(spark, data_dir), "mean", HOME_COLUMNS, "n_filled"
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing values in sales, including location, with the column mode."""
    return missing.handle_missing(
        _load_homes(spark, data_dir), "mode", HOME_COLUMNS, "n_filled"
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listing rows with a missing value in any of the six home columns."""
    return missing.handle_missing(_load_listings(spark, data_dir), "drop", HOME_COLUMNS)


def compare_imputation_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how each missing value strategy affects the numeric sales columns."""
    return missing.compare_strategies(_load_homes(spark, data_dir).drop("home_id"))


def remove_listing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listing rows with missing values or outliers, first by price, then by square footage."""
    listings = load_table(spark, data_dir, "listings").select(
        "revision_id", "listing_id", "square_feet", "location", "price"
    )
    return remove_outliers(listings, ["price", "square_feet"])


def outlier_removal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill value, bounds and removed row count for each sales cleaning step."""
    homes = _load_homes(spark, data_dir)
    return create_small_dataframe(
        spark, Cleaner.fit(homes, HOME_NUMERIC_COLUMNS).audit(homes), STEP_SCHEMA
    )


def remove_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers iteratively and report which pass and column, if any, removed each sale."""
    traced = Cleaner.trace_until_stable(
        _load_homes(spark, data_dir), HOME_NUMERIC_COLUMNS
    )
    return traced.select("home_id", "removed_in_pass", "removed_by")


def clean_listings_like_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute listing rows and flag outliers using the medians and bounds fitted on sales."""
    cleaner = Cleaner.fit(_load_homes(spark, data_dir), HOME_NUMERIC_COLUMNS)
    return cleaner.flag(
        _load_listings(spark, data_dir).select("revision_id", *HOME_FEATURES.base)
    )


def approx_clean_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales using approximate quantiles, write the result and return per-step statistics."""
    homes = _load_homes(spark, data_dir)
    cleaner = Cleaner.fit(homes, HOME_NUMERIC_COLUMNS, tolerance=RANK_TOLERANCE)
    path = f"{new_run_dir(spark, 'approximate_cleaning')}/homes"
    steps, _ = run_concurrently(
        spark,
        [
            lambda: cleaner.audit(homes),
            lambda: write_table(cleaner.transform(homes), path),
        ],
    )
    return create_small_dataframe(spark, steps, STEP_SCHEMA)
