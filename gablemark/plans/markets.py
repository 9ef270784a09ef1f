"""Queries for price statistics by location, district, size and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.functions.bands import AGE_BANDS
from gablemark.models.design import filter_trainable_rows
from gablemark.models.explanations import price_index
from gablemark.operators import market, profiling
from gablemark.operators.correlation import fit_lines
from gablemark.plans.results import QueryResult, model_query
from gablemark.sources.tables import load_table


def price_box_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of sale price by location."""
    sales = market.filter_priced_sales(load_table(spark, data_dir, "homes"), "location")
    return profiling.box_statistics(sales, ["location"], "price")


def price_per_sqft_box_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of price per square foot by location."""
    sales = market.get_sales_with_price_per_sqft(
        load_table(spark, data_dir, "homes"), "location"
    )
    return profiling.box_statistics(sales, ["location"], "price_per_sqft")


def price_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sale price for each ten-year age band."""
    return profiling.mean_by_band(
        load_table(spark, data_dir, "homes"), "age", AGE_BANDS, "price"
    )


def size_price_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 500 sales per location for a price vs. size plot."""
    return market.sample_size_price_points(
        load_table(spark, data_dir, "homes"), "location", "home_id"
    )


def location_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on square footage for each location."""
    sales = market.filter_priced_sales(load_table(spark, data_dir, "homes"), "location")
    return fit_lines(sales, ["location"], "square_feet", "price")


def location_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's median prices and per-square-foot premium over the cheapest one."""
    return market.segment_premiums(load_table(spark, data_dir, "homes"), "location")


def district_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of price on square footage for each district."""
    sales = market.filter_priced_sales(
        load_table(spark, data_dir, "homes"), "district_id"
    )
    regressions = fit_lines(sales, ["district_id"], "square_feet", "price")
    return market.with_district_names(
        regressions, load_table(spark, data_dir, "districts")
    )


def district_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's median price per square foot with the median for its location."""
    homes, districts = (
        load_table(spark, data_dir, name) for name in ("homes", "districts")
    )
    return market.district_indexes(homes, districts)


def district_price_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price per square foot is an outlier within their district."""
    sales = market.get_sales_with_price_per_sqft(
        load_table(spark, data_dir, "homes"), "district_id"
    )
    prices_per_sqft = sales.select("home_id", "district_id", "price_per_sqft")
    return profiling.find_outliers(prices_per_sqft, ["district_id"], "price_per_sqft")


def approx_district_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of price per square foot by district in a single pass."""
    sales = market.get_sales_with_price_per_sqft(
        load_table(spark, data_dir, "homes"), "district_id"
    )
    summary = profiling.describe(sales, ["district_id"], "price_per_sqft", exact=False)
    return summary.withColumnRenamed("n_values", "n_rows").drop("mean", "std")


def size_age_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale counts and prices by location, size category and age category."""
    return market.size_age_grid(load_table(spark, data_dir, "homes"), "location")


def new_home_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-square-foot premium of new homes over older homes by location."""
    return market.new_home_premiums(load_table(spark, data_dir, "homes"), "location")


@model_query(
    "location string, month_start date, n_rows bigint, mean_price double, price_index double"
)
def monthly_price_index(spark: SparkSession, data_dir: str) -> QueryResult:
    """Compute a monthly price index by location, adjusted for the mix of homes sold."""
    return price_index(
        filter_trainable_rows(load_table(spark, data_dir, "homes")),
        "location",
        "sold_at",
    )
