"""DuckDB SQL equivalents of the queries in ``profiles``."""

from itertools import product

from gablemark.plans.shared_sql import (
    AGE_BAND,
    HOME_SELECT_LIST,
    KNOWN_LOCATION,
    LIMITS,
    NUMERIC_COLUMNS,
    SUMMARY_STATS,
    correlations_sql,
    nullify_non_finite_sql,
    histograms_sql,
    unpivot_sql,
)

_VALIDATED_NUMERIC_CELLS = " union all ".join(f"""
    select '{name}' as column_name,
        case typeof({name}) when 'BIGINT' then 'int' else 'float' end as data_type,
        {name}::double as value, {name} between {low} and {high} as allowed
    from sales""" for name, (low, high) in LIMITS.items())

DATA_UNDERSTANDING_REPORT = f"""
    with sales as {nullify_non_finite_sql("homes")},
    cells as (
        {_VALIDATED_NUMERIC_CELLS} union all select 'location', 'str', null, {KNOWN_LOCATION} from sales)
    select column_name, data_type, count(*) as n_rows, count(*) - count(allowed) as n_null,
        {SUMMARY_STATS},
        count(*) - (select count(*) from (select distinct {HOME_SELECT_LIST} from sales))
            as duplicate_rows,
        20 * n_null <= n_rows and coalesce(bool_and(allowed), true) as passed
    from cells group by column_name, data_type"""

EDA_REPORT = f"""
    with sales as {nullify_non_finite_sql("homes")}, cells as {unpivot_sql("sales")}
    select 'mean' as topic, column_name as item, avg(value) as figure from cells group by all
    union all select 'median', column_name, median(value) from cells group by all
    union all select 'price_correlation', column_a, correlation
        from {correlations_sql("sales", ((name, "price") for name in NUMERIC_COLUMNS))}
    union all select 'location_median_price', location, median(price)
        from sales where location is not null group by all
    union all select 'location_median_price_per_sqft', location,
            median(price / nullif(square_feet, 0))
        from sales where location is not null group by all
    union all select 'age_band_mean_price', band, avg(price)
        from (select unnest(['0-10', '11-20', '21-30', '31-40', '41-50']) as band)
        left join sales on band = {AGE_BAND} group by all"""

NUMERIC_SUMMARY_BY_FEED = f"""
    select feed, column_name, count(value) as n_values, {SUMMARY_STATS}
    from {unpivot_sql(nullify_non_finite_sql("listings"), "feed,")} group by all"""

LOCATION_FREQUENCIES = """
    select location, count(*) as n_rows, count(*) / sum(count(*)) over () as share,
        (row_number() over (order by count(*) desc, location))::int as rank_no
    from homes where location is not null group by location"""

NUMERIC_HISTOGRAMS = histograms_sql(
    unpivot_sql(nullify_non_finite_sql("homes")), "column_name", 40, "mean, median"
)

CORRELATION_MATRIX = f"""
    with sales as {nullify_non_finite_sql("homes")}
    select * from {correlations_sql("sales", product(NUMERIC_COLUMNS, NUMERIC_COLUMNS))}"""
