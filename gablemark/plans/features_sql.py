"""DuckDB SQL equivalents of the queries in ``features``."""

from itertools import combinations

from gablemark.plans.shared_sql import (
    AGE_CATEGORY,
    CLEANING_CTES,
    FEATURE_COLUMNS,
    HOME_SELECT_LIST,
    SIZE_CATEGORY,
    correlations_sql,
    expand_template,
    add_features_sql,
    nullify_non_finite_sql,
)

_DERIVED_COLUMNS = f"""price / nullif(square_feet, 0) as price_per_sqft, sqft_per_room, total_rooms,
    bed_bath_ratio, is_new, {SIZE_CATEGORY} as size_category, {AGE_CATEGORY} as age_category"""

_SCALER_STATS = expand_template(
    "avg(@) as mean_@, case when min(@) < max(@) then stddev_pop(@) else 1 end as scale_@",
    FEATURE_COLUMNS,
)
_STANDARDIZED = expand_template("(@ - mean_@) / scale_@ as z_@", FEATURE_COLUMNS)

BUILD_PROCESSED_HOMES = f"""
    with {CLEANING_CTES} select home_id, {HOME_SELECT_LIST}, {_DERIVED_COLUMNS} from {add_features_sql("cleaned")}"""

ENGINEER_LISTING_FEATURES = f"select revision_id, {_DERIVED_COLUMNS} from {add_features_sql(nullify_non_finite_sql('listings'))}"

STANDARDIZE_FEATURES = f"""
    with sales as {add_features_sql(nullify_non_finite_sql("homes"))}
    select home_id, {_STANDARDIZED} from sales, (select {_SCALER_STATS} from sales)"""

LISTING_DESIGN_MATRIX = f"""
    select revision_id, {_STANDARDIZED}, (location = 'Rural')::int as location_rural,
        (location = 'Suburbs')::int as location_suburbs
    from {add_features_sql(nullify_non_finite_sql("listings"))},
        (select {_SCALER_STATS} from {add_features_sql(nullify_non_finite_sql("homes"))} where scorable)
    where scorable"""

TARGET_CORRELATIONS = f"""
    with {CLEANING_CTES}, sales as {add_features_sql("cleaned")}
    select column_a as feature, n_rows, correlation,
        (row_number() over (order by correlation desc nulls last, column_a))::int as rank_no
    from {correlations_sql("sales", ((name, "price") for name in FEATURE_COLUMNS))}"""

COLLINEAR_FEATURE_PAIRS = f"""
    with sales as {add_features_sql(nullify_non_finite_sql("homes"))}
    select column_a as feature_a, column_b as feature_b, n_rows, correlation
    from {correlations_sql("sales", combinations(sorted(FEATURE_COLUMNS), 2))}
    where abs(correlation) > 0.9"""
