"""DuckDB SQL equivalents of the queries in ``markets``."""

from gablemark.plans.shared_sql import (
    AGE_BAND,
    AGE_CATEGORY,
    SIZE_CATEGORY,
    HOMES_WITH_PRICE_PER_SQFT,
    boxes,
)

_PRICED_HOMES = "(select * from homes where isfinite(price))"
_MEDIANS = """count(*) as n_rows, median(price) as median_price,
    median(price_per_sqft) as median_price_per_sqft"""


def _price_regression_sql(group_key: str) -> str:
    has_size_variance = "min(square_feet) < max(square_feet)"
    return f"""
        select {group_key}, count(*) as n_rows,
            case when {has_size_variance} then regr_slope(price, square_feet) end as slope,
            case when {has_size_variance} then regr_intercept(price, square_feet) end as intercept,
            case when {has_size_variance} and min(price) < max(price)
                then regr_r2(price, square_feet) end as r2
        from {_PRICED_HOMES} where {group_key} is not null and square_feet is not null group by {group_key}"""


PRICE_BOX_BY_LOCATION = boxes(_PRICED_HOMES, "location", "price")

PRICE_PER_SQFT_BOX_BY_LOCATION = boxes(
    HOMES_WITH_PRICE_PER_SQFT, "location", "price_per_sqft"
)

PRICE_BY_AGE_BAND = f"""
    select {AGE_BAND} as age_band, count(*) as n_rows, avg(price) as mean_price
    from {_PRICED_HOMES} where age_band is not null group by all"""

LOCATION_PRICE_LINES = _price_regression_sql("location")

LOCATION_PRICE_PREMIUM = f"""
    select *, (median_price_per_sqft / nullif(min(median_price_per_sqft) over (), 0) - 1) * 100
        as premium_pct
    from (select location, {_MEDIANS} from {HOMES_WITH_PRICE_PER_SQFT} where location is not null group by all)"""

DISTRICT_PRICE_LINES = f"""
    select district_id, district_name, n_rows, slope, intercept, r2
    from ({_price_regression_sql("district_id")}) left join districts using (district_id)"""

DISTRICT_PRICE_PREMIUM = f"""
    with sales as (
        select district_id, district_name, d.location, price, price_per_sqft,
            median(price_per_sqft) over (partition by d.location) as market_median
        from {HOMES_WITH_PRICE_PER_SQFT} join districts d using (district_id) where d.location is not null)
    select *, median_price_per_sqft / nullif(market_median, 0) as price_index
    from (select district_id, district_name, location, {_MEDIANS}, market_median
        from sales group by all)"""

DISTRICT_PRICE_FLIERS = f"""
    with quartiles as (
        select district_id, quantile_cont(price_per_sqft, 0.25) as q1,
            quantile_cont(price_per_sqft, 0.75) as q3
        from {HOMES_WITH_PRICE_PER_SQFT} group by all)
    select home_id, district_id, price_per_sqft, q1 - 1.5 * (q3 - q1) as lower_fence,
        q3 + 1.5 * (q3 - q1) as upper_fence,
        case when price_per_sqft < lower_fence then 'low' else 'high' end as side
    from {HOMES_WITH_PRICE_PER_SQFT} join quartiles using (district_id)
    where price_per_sqft < lower_fence - 1e-6 or price_per_sqft > upper_fence + 1e-6"""

SIZE_AGE_PRICE_GRID = f"""
    select location, coalesce({SIZE_CATEGORY}, 'Other') as size_category,
        coalesce({AGE_CATEGORY}, 'Other') as age_category, count(*) as n_rows,
        avg(price) as mean_price, median(price) as median_price
    from {_PRICED_HOMES} where location is not null group by all"""

NEW_HOME_PREMIUM = f"""
    select location, count(*) filter (age <= 10) as n_new, count(*) filter (age > 10) as n_older,
        median(price_per_sqft) filter (age <= 10) as new_median,
        median(price_per_sqft) filter (age > 10) as older_median,
        (new_median / nullif(older_median, 0) - 1) * 100 as premium_pct
    from {HOMES_WITH_PRICE_PER_SQFT} where location is not null and isfinite(age) group by location"""
