"""DuckDB reference SQL for the queries in ``valuations``."""

from gablemark.plans.shared_sql import (
    REGRESSION_METRICS,
    VALUATION_ERRORS,
    boxes,
    histograms_sql,
    unpivot_sql,
)

PREDICTION_ERRORS = f"""
    select valuation_id, model_name, location, actual, predicted, residual, abs_error, pct_error
    from {VALUATION_ERRORS}"""

MANUAL_REVIEW_LIST = f"""
    select valuation_id, home_id, model_name, location, actual, predicted, residual,
        case when residual > 0 then 'under_predicted' else 'over_predicted' end as direction
    from {VALUATION_ERRORS} where abs_error > 40000"""

MODEL_METRICS_COMPARISON = f"""
    select *, row_number() over (order by rmse, model_name) = 1 as is_best
    from (select model_name, {REGRESSION_METRICS} from {VALUATION_ERRORS} group by model_name)"""

WORST_PREDICTIONS = f"""
    select model_name,
        (row_number() over (partition by model_name order by abs_error desc, valuation_id))::int
            as rank_no,
        valuation_id, home_id, location, actual, predicted, residual, abs_error, pct_error
    from {VALUATION_ERRORS} qualify rank_no <= 10"""

BIAS_BY_LOCATION = f"""
    select model_name, location, count(*) as n_rows, avg(residual) as mean_residual
    from {VALUATION_ERRORS} where location is not null group by all"""

BIAS_BY_DISTRICT = f"""
    select model_name, district_id, district_name, count(*) as n_rows,
        avg(residual) as mean_residual, avg(abs_error) as mae
    from {VALUATION_ERRORS} join homes using (home_id) left join districts using (district_id)
    where district_id is not null group by all"""

ERROR_BY_PRICE_BAND = f"""
    select model_name,
        case when actual <= 250000 then '<$250K' when actual <= 400000 then '$250-400K'
            when actual <= 550000 then '$400-550K' else '>$550K' end as price_range,
        count(*) as n_rows, round_even(avg(abs_error), 1) as mean_abs_error,
        round_even(max(abs_error), 1) as max_abs_error,
        round_even(avg(pct_error), 1) as mean_pct_error
    from {VALUATION_ERRORS} where actual > 0 and actual <= 900000 group by all"""

_MEASURES = f"""(
    select model_name, column_name as measure, value
    from {unpivot_sql(VALUATION_ERRORS, "model_name,", ("residual", "pct_error"))})"""

ERROR_HISTOGRAMS = histograms_sql(_MEASURES, "model_name, measure", 30, "mean")

RESIDUAL_BOX_BY_LOCATION = boxes(VALUATION_ERRORS, "model_name, location", "residual")

LOCATION_ADJUSTED_PREDICTIONS = f"""
    select valuation_id, model_name, location, predicted, count(location) over past as n_history,
        coalesce(avg(residual) filter (location is not null) over past, 0) as adjustment,
        predicted + adjustment as adjusted_price
    from {VALUATION_ERRORS}
    window past as (
        partition by model_name, location order by 12 * year(valued_at) + month(valued_at)
        range between unbounded preceding and 1 preceding)"""
