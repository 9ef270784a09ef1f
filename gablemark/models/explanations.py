"""Per-home price attribution and market price indices from fitted linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, trunc, try_divide

from gablemark.functions.sql import literal, quoted, with_sql_columns
from gablemark.models.design import NotEnoughRows, filter_scorable_rows, term_exprs
from gablemark.models.linear import LinearFit, compute_fold_moments, solve_least_squares
from gablemark.models.moments import Moments
from gablemark.operators.features import add_features
from gablemark.settings import HOME_FEATURES, FeatureSpec

SIZE = "square_feet"

# Model terms attributed to each factor when size is held constant.
VALUE_FACTORS = {
    "rooms": (
        "bedrooms",
        "bathrooms",
        "total_rooms",
        "bed_bath_ratio",
        "sqft_per_room",
    ),
    "age": ("age", "is_new"),
    "location": ("location_Rural", "location_Suburbs"),
}


def with_value_factors(
    homes: DataFrame,
    fit: LinearFit,
    sales_moments: Moments,
    factors: Mapping[str, Sequence[str]] = VALUE_FACTORS,
) -> DataFrame:
    """Return scorable homes with each factor's dollar contribution relative to the mean sale.

    Contributions are computed at the mean home size. ``size_value`` is the change in prediction
    when the actual size is restored, including its effect on derived features. The contributions
    and ``typical_price`` sum to the prediction, provided that the model was fitted on the sales
    summarized by ``sales_moments`` and the factors cover its terms.
    """
    exprs = term_exprs(fit.spec)
    means = dict(zip(sales_moments.names, sales_moments.mean, strict=True))
    term_effects = {
        term: f"({exprs[term]} - {literal(means[term])}) * {literal(coefficient / scale)}"
        for term, coefficient, _, scale in fit.table()[:-1]
    }
    contributions = {
        f"{factor}_value": " + ".join(term_effects[term] for term in terms)
        for factor, terms in factors.items()
    }
    contributions |= {
        "typical_price": literal(means[fit.spec.target]),
        "_at_mean_size": fit.formula,
    }
    mean_size_exprs = {"_size": SIZE, SIZE: literal(means[SIZE])}
    mean_size_df = add_features(
        with_sql_columns(filter_scorable_rows(homes, fit.spec), mean_size_exprs)
    )
    actual_size_df = add_features(
        with_sql_columns(mean_size_df, contributions | {SIZE: "_size"})
    )
    result_df = with_sql_columns(
        actual_size_df, {"size_value": f"{fit.formula} - _at_mean_size"}
    )
    return result_df.drop("_size", "_at_mean_size")


def price_index(
    sales: DataFrame, market_col: str, time_col: str, spec: FeatureSpec = HOME_FEATURES
) -> DataFrame:
    """Compute the ratio of actual to expected prices of usable sales, per market and month.

    ``market_col`` must be one of the model's categorical columns. Each market gets its own
    least-squares model because price per square foot varies by market, so a shift toward larger
    homes does not affect ``price_index``. The base is the full period: the index over all of a
    market's sales is 1.
    """
    moments_by_market = compute_fold_moments(sales, col(quoted(market_col)), spec)
    if not moments_by_market:
        raise NotEnoughRows("There are no usable sales to build an index from")
    when_clauses = (
        f"when {literal(market)} then {solve_least_squares(moments, spec).formula}"
        for market, moments in moments_by_market.items()
    )
    price = quoted(spec.target)
    expected_price = expr(f"case {quoted(market_col)} {' '.join(when_clauses)} end")
    month = trunc(col(time_col).cast("date"), "month").alias("month_start")
    return (
        sales.filter(isnotnull(time_col))
        .groupBy(market_col, month)
        .agg(
            count("*").alias("n_rows"),
            avg(price).alias("mean_price"),
            try_divide(F.sum(price), F.sum(expected_price)).alias("price_index"),
        )
    )
