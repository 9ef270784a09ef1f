"""Queries that analyze model prediction errors in the valuation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.operators import errors
from gablemark.operators.market import with_district_names
from gablemark.operators.profiling import box_statistics
from gablemark.operators.quantiles import approx_quantile_exprs
from gablemark.operators.ranking import flag_lowest
from gablemark.sources.tables import load_table

BY_MODEL = ["model_name"]
BY_MODEL_AND_LOCATION = ["model_name", "location"]
PRICE_COLUMNS = ("actual", "predicted")
ERROR_COLUMNS = ("residual", "abs_error", "pct_error")


def _load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.with_errors(load_table(spark, data_dir, "valuations"))


def _load_errors_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_errors(spark, data_dir).filter("location is not null")


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual, absolute error and percentage error for each valuation."""
    return _load_errors(spark, data_dir).select(
        "valuation_id", *BY_MODEL_AND_LOCATION, *PRICE_COLUMNS, *ERROR_COLUMNS
    )


def manual_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valuations whose absolute error exceeds the review threshold."""
    return errors.filter_for_review(_load_errors(spark, data_dir)).select(
        "valuation_id",
        "home_id",
        *BY_MODEL_AND_LOCATION,
        *PRICE_COLUMNS,
        "residual",
        "direction",
    )


def model_metrics_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared per model and flag the model with the lowest RMSE."""
    return flag_lowest(
        errors.compute_regression_metrics(_load_errors(spark, data_dir), BY_MODEL),
        "rmse",
        "model_name",
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten valuations with the largest absolute error for each model."""
    return errors.get_largest_errors(
        _load_errors(spark, data_dir), BY_MODEL, "valuation_id"
    ).select(
        "model_name",
        "rank_no",
        "valuation_id",
        "home_id",
        "location",
        *PRICE_COLUMNS,
        *ERROR_COLUMNS,
    )


def bias_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias (mean residual) by model and location."""
    return errors.compute_bias(
        _load_errors_with_location(spark, data_dir), BY_MODEL_AND_LOCATION
    )


def bias_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and MAE by model and district to find effects not captured by location."""
    homes, districts = (
        load_table(spark, data_dir, name) for name in ("homes", "districts")
    )
    valuations = _load_errors(spark, data_dir)
    bias = errors.compute_bias_by_lookup(
        valuations, BY_MODEL, homes, "home_id", "district_id"
    )
    return with_district_names(bias, districts)


def error_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics by model and price band."""
    return errors.errors_by_band(_load_errors(spark, data_dir), BY_MODEL)


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of residuals and percentage errors for each model."""
    return errors.error_histograms(_load_errors(spark, data_dir), BY_MODEL)


def residual_box_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of residuals by model and location."""
    return box_statistics(
        _load_errors_with_location(spark, data_dir), BY_MODEL_AND_LOCATION, "residual"
    )


def residual_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 500 valuations per model for residual plots."""
    return errors.scatter_points(
        _load_errors(spark, data_dir), BY_MODEL, "valuation_id"
    )


def location_adjusted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each prediction by its model's bias in that location over prior months."""
    valuations = _load_errors(spark, data_dir)
    return errors.adjust_by_past_bias(
        valuations, BY_MODEL_AND_LOCATION, "valued_at"
    ).select(
        "valuation_id",
        *BY_MODEL_AND_LOCATION,
        *("predicted", "n_history", "adjustment", "adjusted_price"),
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 absolute error by model and location in a single pass."""
    n_rows, max_abs_error = errors.error_metric_exprs("n_rows", "max_abs_error")
    quantiles = approx_quantile_exprs(
        "abs_error", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    grouped = _load_errors_with_location(spark, data_dir).groupBy(
        *BY_MODEL_AND_LOCATION
    )
    return grouped.agg(n_rows, *quantiles, max_abs_error)
