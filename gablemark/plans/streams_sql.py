"""DuckDB reference SQL for the queries in ``streams``, run in batch over the full tables."""

from gablemark.plans.shared_sql import (
    CURRENT_LISTINGS,
    HOME_SELECT_LIST,
    ROW_VIOLATIONS,
    VALUATION_ERRORS,
    nullify_non_finite_sql,
    validate_listings_sql,
    matching_names_sql,
    predict_price_sql,
)

STREAM_INGEST_LISTINGS = f"""
    with good as (select * from listings where len({matching_names_sql(ROW_VIOLATIONS)}) = 0)
    select distinct revision_id, listing_id, feed, {HOME_SELECT_LIST}, withdrawn from {nullify_non_finite_sql("good")}"""

STREAM_VALIDATION_MONITOR = validate_listings_sql(
    "feed, date_trunc('month', updated_at)::date as month_start"
)

UPSERT_LISTING_SCORES = f"""
    select listing_id, revision_id, location, price, predicted_price
    from {predict_price_sql(CURRENT_LISTINGS)}"""

STREAM_REVIEW_QUEUE = f"""
    select *, price - predicted_price as deviation
    from ({UPSERT_LISTING_SCORES}) where abs(deviation) > 40000"""

STREAM_ERROR_MONITOR = f"""
    select model_name, location, date_trunc('week', valued_at)::date as week_start,
        count(*) as n_rows, avg(residual) as mean_residual, avg(abs_error) as mae,
        sqrt(avg(residual ** 2)) as rmse, count(*) filter (abs_error > 40000) as n_review
    from {VALUATION_ERRORS} where location is not null group by all"""
