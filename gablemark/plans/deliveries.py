"""Queries for validating, ingesting and exporting CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.jobs import ingest
from gablemark.operators.deliveries import DeliveredFiles
from gablemark.operators.file_checks import infer_column_types, header_report
from gablemark.settings import HOME_COLUMNS, HOME_RULES
from gablemark.sources.files import read_table, write_table
from gablemark.sources.tables import load_table, table_path
from gablemark.sources.workspace import new_run_dir

LINES_TABLE = "home_file_lines"


def validate_home_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's schema, null ratios, ranges and locations, reporting all errors."""
    return ingest.validate_files(spark, table_path(data_dir, LINES_TABLE)).drop(
        "extra_columns"
    )


def ingest_home_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files that pass file-level validation into a typed sales table."""
    return ingest.ingest_files(
        spark, table_path(data_dir, LINES_TABLE), new_run_dir(spark, "ingest")
    )


def load_home_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every parseable CSV line as a typed row, listing the columns that failed to cast."""
    quarantine_path = f"{new_run_dir(spark, 'load_rows')}/unreadable_lines"
    return ingest.load_rows(spark, table_path(data_dir, LINES_TABLE), quarantine_path)


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all listing rows to CSV files with headers, then read them back."""
    listings = load_table(spark, data_dir, "listings")
    path = f"{new_run_dir(spark, 'listing_export')}/listings.csv"
    write_table(listings, path)
    return read_table(spark, path, listings.schema).select(
        "revision_id", "listing_id", "feed", *HOME_COLUMNS, "remarks", "withdrawn"
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the present, missing and extra columns in each file's header."""
    return header_report(load_table(spark, data_dir, LINES_TABLE), HOME_COLUMNS)


def file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's inferred column types with the declared types."""
    return infer_column_types(
        DeliveredFiles.of(load_table(spark, data_dir, LINES_TABLE)), HOME_RULES
    )
