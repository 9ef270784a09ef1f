"""Queries for data quality checks and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gablemark.jobs.ingest import quarantine_rows
from gablemark.operators import validation
from gablemark.operators.duplicates import count_duplicates, deduplicate_with_counts
from gablemark.operators.missing import null_non_finite
from gablemark.settings import HOME_COLUMNS, HOME_RULES
from gablemark.sources.tables import load_table
from gablemark.sources.workspace import new_run_dir


def null_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null ratio of every listing column against the threshold."""
    listings = load_table(spark, data_dir, "listings")
    return validation.null_ratio_report(listings, HOME_RULES.max_null_share)


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the numeric listing columns against their allowed ranges."""
    return validation.range_report(load_table(spark, data_dir, "listings"), HOME_RULES)


def invalid_location_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each invalid location value in listings."""
    listings = load_table(spark, data_dir, "listings")
    return validation.count_invalid_values(listings, HOME_RULES["location"])


def feed_validation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and all rule violations for each listing feed."""
    return validation.validate_groups(
        load_table(spark, data_dir, "listings"), ["feed"], HOME_RULES
    )


def quarantine_bad_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid listing rows separately and return the invalid rows with reasons."""
    listings = load_table(spark, data_dir, "listings")
    quarantined = quarantine_rows(listings, new_run_dir(spark, "quarantine"))
    return quarantined.select("revision_id", "listing_id", "feed", "reasons")


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in sales and listings, both on all columns and on the six home columns."""
    home_counts, listing_counts = (
        count_duplicates(
            null_non_finite(load_table(spark, data_dir, name)), HOME_COLUMNS
        ).select(lit(name).alias("table_name"), "*")
        for name in ("homes", "listings")
    )
    return home_counts.unionByName(listing_counts)


def drop_duplicate_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the first record of each with its occurrence count."""
    homes = null_non_finite(load_table(spark, data_dir, "homes"))
    return deduplicate_with_counts(homes, "home_id", HOME_COLUMNS)
