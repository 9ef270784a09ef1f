"""Market statistics from recorded sales: price levels by location, district, size and age."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from gablemark.functions.bands import AGE_CATEGORIES, SIZE_CATEGORIES
from gablemark.functions.logic import all_not_null_sql
from gablemark.functions.numeric import is_finite
from gablemark.functions.sql import aliased_exprs
from gablemark.operators.features import add_features, add_price_per_sqft
from gablemark.operators.lookups import join_lookup
from gablemark.operators.profiling import group_medians, with_premium
from gablemark.operators.quantiles import group_quantiles
from gablemark.operators.ranking import sample_per_group
from gablemark.session import run_concurrently

_PRICE_COLUMNS = ("price", "price_per_sqft")


def filter_priced_sales(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Return sales with a finite price and no nulls in ``required_columns``."""
    return sales.filter(is_finite("price") & expr(all_not_null_sql(required_columns)))


def get_sales_with_price_per_sqft(
    sales: DataFrame, *required_columns: str
) -> DataFrame:
    """Apply ``filter_priced_sales``, drop null or zero sizes and add ``price_per_sqft``."""
    return add_price_per_sqft(
        filter_priced_sales(sales, *required_columns).filter("square_feet <> 0")
    )


def segment_premiums(sales: DataFrame, segment: str) -> DataFrame:
    """Compute each segment's median prices and per-square-foot premium over the cheapest segment."""
    medians = group_medians(
        get_sales_with_price_per_sqft(sales, segment), [segment], _PRICE_COLUMNS
    )
    return with_premium(medians, "median_price_per_sqft")


def district_indexes(sales: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute each district's median prices and ``price_index`` relative to its whole market."""
    markets = districts.select("district_id", "location").dropna()
    market_sales = join_lookup(
        get_sales_with_price_per_sqft(sales.drop("location"), "district_id"),
        markets,
        ["district_id"],
    )
    by_district, by_market = run_concurrently(
        sales.sparkSession,
        [
            partial(group_medians, market_sales, ["district_id"], _PRICE_COLUMNS),
            partial(
                group_quantiles,
                market_sales,
                ["location"],
                "price_per_sqft",
                {"market_median": 0.5},
            ),
        ],
    )
    return (
        by_district.join(districts, "district_id")
        .join(by_market.frame, "location")
        .select(
            *districts.columns,
            *by_district.drop("district_id").columns,
            "market_median",
            try_divide("median_price_per_sqft", "market_median").alias("price_index"),
        )
    )


def with_district_names(df: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``district_name`` after ``district_id``; it is null for an unknown district."""
    columns = df.columns
    columns.insert(columns.index("district_id") + 1, "district_name")
    district_names = districts.select("district_id", "district_name")
    return df.join(district_names, "district_id", "left").select(*columns)


def size_age_grid(sales: DataFrame, segment: str) -> DataFrame:
    """Compute count, mean and median price by segment, size category and age category."""
    default_label = lit("Other")
    categories = {
        "size_category": coalesce(SIZE_CATEGORIES.label("square_feet"), default_label),
        "age_category": coalesce(AGE_CATEGORIES.label("age"), default_label),
    }
    categorized = filter_priced_sales(sales, segment).withColumns(categories)
    keys = [segment, *categories]
    means = categorized.groupBy(*keys).agg(
        *aliased_exprs(n_rows="count(*)", mean_price="avg(price)")
    )
    medians = group_quantiles(
        categorized, keys, "price", {"median_price": 0.5}
    ).frame.drop("n_values")
    return means.join(medians, keys)


def sample_size_price_points(
    sales: DataFrame, segment: str, key: str, sample_size: int = 500
) -> DataFrame:
    """Sample each segment's sales for plotting, with the population size in ``n_eligible``."""
    points = sales.select(key, segment, "square_feet", "price")
    return sample_per_group(
        filter_priced_sales(points, segment, "square_feet"), [segment], key, sample_size
    )


def new_home_premiums(sales: DataFrame, segment: str) -> DataFrame:
    """Compute each segment's percent premium of new over older homes in median price per square foot.

    Homes of unknown age are excluded. The premium is null if a segment lacks new or older homes.
    """
    features = add_features(
        get_sales_with_price_per_sqft(sales, segment).filter(is_finite("age"))
    )
    medians = group_quantiles(
        features, [segment, "is_new"], "price_per_sqft", {"median": 0.5}
    )
    pivot_exprs = aliased_exprs(
        n_new="sum(n_values * is_new)",
        n_older="sum(n_values * (1 - is_new))",
        new_median="max(median) filter (where is_new = 1)",
        older_median="max(median) filter (where is_new = 0)",
    )
    premium = aliased_exprs(
        premium_pct="(try_divide(new_median, older_median) - 1) * 100"
    )
    return medians.frame.groupBy(segment).agg(*pivot_exprs).select("*", *premium)
