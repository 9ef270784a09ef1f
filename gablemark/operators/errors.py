"""Model-agnostic error analysis for any DataFrame with ``actual`` and ``predicted`` columns.

Call ``with_errors`` first; the other operators take its result. Their ``keys`` are grouping
columns, such as the model name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    trunc,
    when,
)

from gablemark.functions.bands import PRICE_RANGES, Bands
from gablemark.functions.numeric import is_finite
from gablemark.functions.sql import literal, with_sql_columns
from gablemark.operators.lookups import join_lookup
from gablemark.operators.profiling import histogram
from gablemark.operators.ranking import sample_per_group, top_per_group
from gablemark.settings import REVIEW_THRESHOLD


def with_errors(predictions: DataFrame, check_prices: bool = True) -> DataFrame:
    """Keep rows where both prices are finite and add ``residual``, ``abs_error`` and ``pct_error``.

    A positive residual means that the model underpredicted. ``check_prices=False`` skips the
    filter for rows that are known to be complete.
    """
    if check_prices:
        predictions = predictions.filter(is_finite("actual") & is_finite("predicted"))
    error_exprs = {
        "residual": "actual - predicted",
        "abs_error": "abs(actual - predicted)",
        "pct_error": "try_divide(abs(actual - predicted), actual) * 100",
    }
    return with_sql_columns(predictions, error_exprs)


def error_metric_exprs(
    *names: str, review_threshold: float = REVIEW_THRESHOLD
) -> list[Column]:
    """Return aggregate expressions for the named metrics, so all reports share one definition."""
    mse = "avg(residual * residual)"
    metrics = {
        "n_rows": "count(*)",
        "mean_residual": "avg(residual)",
        "mae": "avg(abs_error)",
        "mean_abs_error": "avg(abs_error)",
        "max_abs_error": "max(abs_error)",
        "mean_pct_error": "avg(pct_error)",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": f"if(min(actual) < max(actual), 1 - try_divide({mse}, var_pop(actual)), null)",
        "n_review": f"count_if(abs_error > {literal(review_threshold)})",
    }
    return [expr(f"{metrics[name]} as {name}") for name in names]


def compute_regression_metrics(
    errors: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mae`` and ``r2`` (null if all actual prices are equal)."""
    return errors.groupBy(*keys).agg(*error_metric_exprs("n_rows", "rmse", "mae", "r2"))


def compute_bias(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``mean_residual`` per group."""
    return errors.groupBy(*keys).agg(*error_metric_exprs("n_rows", "mean_residual"))


def compute_bias_by_lookup(
    errors: DataFrame,
    keys: Sequence[str],
    lookup: DataFrame,
    join_key: str,
    segment_column: str,
) -> DataFrame:
    """Compute ``n_rows``, ``mean_residual`` and ``mae`` per segment from a large lookup table.

    Errors are pre-aggregated by ``join_key`` so that hot keys cannot skew the join.
    """
    totals_df = errors.groupBy(*keys, join_key).agg(
        count("*").alias("n"),
        F.sum("residual").alias("residual"),
        F.sum("abs_error").alias("abs_error"),
    )
    return (
        totals_df.join(
            lookup.select(join_key, segment_column).filter(isnotnull(segment_column)),
            join_key,
        )
        .groupBy(*keys, segment_column)
        .agg(
            F.sum("n").alias("n_rows"),
            (F.sum("residual") / F.sum("n")).alias("mean_residual"),
            (F.sum("abs_error") / F.sum("n")).alias("mae"),
        )
    )


def get_largest_errors(
    errors: DataFrame, keys: Sequence[str], row_key: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` absolute errors per group with ``rank_no``; ``row_key`` breaks ties."""
    return top_per_group(errors, keys, [desc("abs_error"), row_key], k)


def filter_for_review(
    errors: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return rows whose absolute error exceeds the threshold, with the error's ``direction``."""
    direction = when(col("residual") > 0, "under_predicted").otherwise("over_predicted")
    return errors.filter(col("abs_error") > threshold).withColumn(
        "direction", direction
    )


def errors_by_band(
    errors: DataFrame, keys: Sequence[str], bands: Bands = PRICE_RANGES
) -> DataFrame:
    """Compute error metrics per ``price_range`` of the actual price, rounded to one decimal."""
    metrics = ("mean_abs_error", "max_abs_error", "mean_pct_error")
    return (
        errors.withColumn("price_range", bands.label("actual"))
        .filter(isnotnull("price_range"))
        .groupBy(*keys, "price_range")
        .agg(*error_metric_exprs("n_rows", *metrics))
        .withColumns({name: bround(name, 1) for name in metrics})
    )


def errors_by_segment(
    errors: DataFrame, category_column: str, bands: Bands = PRICE_RANGES
) -> DataFrame:
    """Compute bias and error metrics overall, per category and per price range in one pass."""
    segments_df = errors.withColumns(
        {
            "all": lit("all"),
            category_column: col(category_column).cast("string"),
            "price_range": bands.label("actual"),
        }
    ).unpivot(
        ["residual", "abs_error", "pct_error"],
        ["all", category_column, "price_range"],
        "dimension",
        "segment",
    )
    metrics = (
        "n_rows",
        "mean_residual",
        "mean_abs_error",
        "max_abs_error",
        "mean_pct_error",
    )
    non_null_df = segments_df.filter(isnotnull("segment"))
    return non_null_df.groupBy("dimension", "segment").agg(
        *error_metric_exprs(*metrics)
    )


def error_histograms(
    errors: DataFrame, keys: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute residual and percentage error histograms per group, labeled by ``measure``."""
    values_df = errors.unpivot(
        list(keys), ["residual", "pct_error"], "measure", "value"
    )
    return histogram(values_df, [*keys, "measure"], "value", bins)


def scatter_points(
    errors: DataFrame, keys: Sequence[str], row_key: str, sample_size: int = 500
) -> DataFrame:
    """Sample each group for plotting, with identity line endpoints taken from the full group."""
    line_bounds = [
        expr("min(least(actual, predicted)) as line_min"),
        expr("max(greatest(actual, predicted)) as line_max"),
    ]
    points_df = errors.select(
        row_key, *keys, "actual", "predicted", "residual", "abs_error"
    )
    return sample_per_group(points_df, keys, row_key, sample_size, line_bounds).drop(
        "n_eligible"
    )


def adjust_by_past_bias(
    errors: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Correct each prediction by its group's mean residual over all earlier calendar months.

    Adds ``n_history``, ``adjustment`` and ``adjusted_price``. A row with a null key has no
    history. The window runs over monthly aggregates rather than individual predictions.
    """
    with_month_df = errors.withColumn(
        "_month", trunc(col(time_column).cast("date"), "month")
    )
    history_window = (
        Window.partitionBy(*keys)
        .orderBy("_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_history = F.sum(count("*")).over(history_window)
    history_df = (
        with_month_df.dropna(subset=list(keys))
        .groupBy(*keys, "_month")
        .agg(
            n_history.alias("n_history"),
            (F.sum(F.sum("residual")).over(history_window) / n_history).alias(
                "adjustment"
            ),
        )
    )
    return (
        join_lookup(with_month_df, history_df, [*keys, "_month"], "left")
        .fillna(0, ["n_history", "adjustment"])
        .withColumn("adjusted_price", col("predicted") + col("adjustment"))
        .drop("_month")
    )
