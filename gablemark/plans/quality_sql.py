"""DuckDB SQL equivalents of the queries in ``quality``."""

from gablemark.plans.shared_sql import (
    HOME_SELECT_LIST,
    KNOWN_LOCATION,
    LIMITS,
    ROW_VIOLATIONS,
    expand_template,
    nullify_non_finite_sql,
    validate_listings_sql,
    matching_names_sql,
)

_WITHOUT_NAN = expand_template(
    "case when not isnan(@) then @ end as @", ("bathrooms", "age", "price")
)

NULL_SHARE_CHECK = f"""
    with counts as (
        select count(*) as n_rows, count(columns(*))
        from (select * replace ({_WITHOUT_NAN}) from listings))
    select column_name, n_rows, n_rows - n as n_null, n_null / nullif(n_rows, 0) as null_share,
        20 * n_null <= n_rows as passed
    from (unpivot counts on columns(* exclude (n_rows)) into name column_name value n)"""

RANGE_CHECK = " union all ".join(f"""
    select '{name}' as column_name, {low}::double as lower_limit, {high}::double as upper_limit,
        min({name})::double as min_value, max({name})::double as max_value,
        count(*) filter ({name} < {low}) as n_below, count(*) filter ({name} > {high}) as n_above,
        n_below + n_above = 0 as passed
    from listings where not isnan({name})""" for name, (low, high) in LIMITS.items())

INVALID_LOCATION_VALUES = f"""
    select location, count(*) as n_rows from listings where not {KNOWN_LOCATION} group by all"""

FEED_VALIDATION_VERDICTS = validate_listings_sql("feed")

QUARANTINE_BAD_LISTINGS = f"""
    select revision_id, listing_id, feed, {matching_names_sql(ROW_VIOLATIONS)} as reasons
    from listings where len(reasons) > 0"""

DUPLICATE_ROW_COUNTS = " union all ".join(f"""
    select '{table}' as table_name, count(*) as n_rows,
        count(*) - (select count(*) from (select distinct * from {nullify_non_finite_sql(table)}))
            as exact_duplicates,
        count(*) - (select count(*) from (select distinct {HOME_SELECT_LIST} from {nullify_non_finite_sql(table)}))
            as value_duplicates
    from {table}""" for table in ("homes", "listings"))

DROP_DUPLICATE_HOMES = f"""
    select min(home_id) as home_id, {HOME_SELECT_LIST}, count(*) as n_copies
    from {nullify_non_finite_sql("homes")} group by all"""
