"""DuckDB SQL equivalents of the queries in ``cleaning``."""

from gablemark.plans.shared_sql import (
    CLEANING_CTES,
    HOME_COLUMNS,
    HOME_SELECT_LIST,
    NUMERIC_COLUMNS,
    expand_template,
    outlier_filter_ctes,
    nullify_non_finite_sql,
    matching_names_sql,
    unpivot_sql,
)

_IS_COMPLETE = expand_template("@ is not null", HOME_COLUMNS, " and ")
_MODE = "(select @ from source where @ is not null group by @ order by count(*) desc, @ limit 1)"


def _impute_sql(
    table: str, key: str, columns: tuple[str, ...], fill_template: str
) -> str:
    return f"""
        with source as (select {key}, {HOME_SELECT_LIST} from {nullify_non_finite_sql(table)}),
        fills as (select {expand_template(f"{fill_template} as fill_@", columns)})
        select source.* replace ({expand_template("coalesce(@, fill_@) as @", columns)}),
            {expand_template("(@ is null and fill_@ is not null)::int", columns, " + ")} as n_filled
        from source, fills"""


CLEAN_HOMES = f"with {CLEANING_CTES} select * from cleaned"

IMPUTE_MEDIAN = _impute_sql(
    "listings", "revision_id", NUMERIC_COLUMNS, "(select median(@::double) from source)"
)

IMPUTE_MEAN = _impute_sql(
    "homes", "home_id", NUMERIC_COLUMNS, "(select avg(@) from source)"
)

IMPUTE_MODE = _impute_sql("homes", "home_id", HOME_COLUMNS, _MODE)

DROP_INCOMPLETE_ROWS = f"""
    select revision_id, {HOME_SELECT_LIST} from {nullify_non_finite_sql("listings")} where {_IS_COMPLETE}"""

COMPARE_IMPUTATION_STRATEGIES = f"""
    with cells as {unpivot_sql(nullify_non_finite_sql("homes"), f"{_IS_COMPLETE} as complete,")},
    fills as (
        select 'median' as strategy, column_name, median(value) as fill_value
            from cells group by all
        union all select 'mean', column_name, avg(value) from cells group by all
        union all select 'mode', column_name, first(value order by n desc, value)
            from (select column_name, value, count(value) as n from cells group by all) group by all
        union all select distinct 'drop', column_name, null from cells),
    treated as (
        select strategy, column_name, fill_value,
            case when strategy <> 'drop' or complete then coalesce(value, fill_value) end as value
        from cells join fills using (column_name))
    select strategy, column_name, fill_value, count(value) as n_values, avg(value) as mean,
        stddev_samp(value) as std
    from treated group by all"""

REMOVE_LISTING_OUTLIERS = f"""
    with source as {nullify_non_finite_sql("listings")}, {outlier_filter_ctes("source", ("price", "square_feet"))}
    select revision_id, listing_id, square_feet, location, price from after_square_feet"""

OUTLIER_REMOVAL_LOG = f"with {CLEANING_CTES} " + " union all ".join(f"""
    select '{name}' as column_name, {step} as step_no, median_{name} as fill_value, b.*,
        rows_in - (select count(*) from after_{name}) as n_removed
    from bounds_{name} b, medians""" for step, name in enumerate(NUMERIC_COLUMNS, 1))

_OUTLIER_PREDICATES = {
    name: f"(select l.{name} not between lower_bound and upper_bound from bounds_{name})"
    for name in NUMERIC_COLUMNS[:4]
}

CLEAN_LISTINGS_LIKE_TRAINING = f"""
    with {CLEANING_CTES}
    select *, {matching_names_sql(_OUTLIER_PREDICATES)} as outlier_columns
    from (select revision_id, {expand_template("coalesce(@::double, median_@) as @", NUMERIC_COLUMNS[:4])}
        from {nullify_non_finite_sql("listings")}, medians) l"""
