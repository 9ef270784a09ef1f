"""Queries for profiling sales and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.jobs import reports
from gablemark.operators import correlation, profiling
from gablemark.operators.features import add_price_per_sqft
from gablemark.settings import HOME_NUMERIC_COLUMNS, RANK_TOLERANCE
from gablemark.sources.tables import load_table, table_path
from gablemark.sources.workspace import get_output_root


def data_understanding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each home column in raw sales: type, nulls, statistics, duplicates and validity."""
    return reports.first_look(
        spark, table_path(data_dir, "homes"), get_output_root(spark)
    )


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables for all EDA charts of raw sales and return the key metrics."""
    return reports.explore(spark, table_path(data_dir, "homes"), get_output_root(spark))


def numeric_summary_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric column by listing feed to help identify anomalous feeds."""
    listings = load_table(spark, data_dir, "listings")
    unpivoted = profiling.unpivot_columns(listings, HOME_NUMERIC_COLUMNS, ["feed"])
    return profiling.describe(unpivoted, ["feed", "column_name"], "value")


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric sales columns using approximate quartiles."""
    homes = add_price_per_sqft(load_table(spark, data_dir, "homes"))
    return profiling.describe_columns(
        homes, [*HOME_NUMERIC_COLUMNS, "price_per_sqft"], RANK_TOLERANCE
    )


def location_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, proportion and rank of sales by location."""
    return profiling.count_frequencies(load_table(spark, data_dir, "homes"), "location")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram, mean and median for each numeric sales column."""
    return profiling.column_histograms(
        load_table(spark, data_dir, "homes"), HOME_NUMERIC_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of raw sales."""
    return correlation.correlation_matrix(
        load_table(spark, data_dir, "homes"), HOME_NUMERIC_COLUMNS
    )
