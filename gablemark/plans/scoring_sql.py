"""DuckDB reference SQL for the queries in ``scoring``."""

from gablemark.plans.shared_sql import (
    REGRESSION_METRICS,
    CLEANING_CTES,
    CURRENT_LISTINGS,
    FILE_CELLS_CTES,
    LIMITS,
    LINEAR_PRICE,
    NUMERIC_COLUMNS,
    expand_template,
    add_features_sql,
    nullify_non_finite_sql,
    predict_price_sql,
)

SCORE_PROCESSED_HOMES = f"""
    with {CLEANING_CTES}
    select home_id, location, price, model_id, predicted_price, 'medium' as prediction_confidence
    from {predict_price_sql("cleaned")} where scorable"""

SCORE_WITH_LATEST_MODEL = f"""
    select revision_id, listing_id, model_id, predicted_price,
        case when scorable then 'medium' end as prediction_confidence
    from {predict_price_sql(nullify_non_finite_sql("listings"))}"""

SCORE_HOME_FILES = f"""
    with {FILE_CELLS_CTES},
    typed as (
        select file_id, line_no,
            {expand_template("max(as_float) filter (column_name = '@') as @", NUMERIC_COLUMNS[:4])},
            max(text) filter (column_name = 'location') as location
        from file_cells group by all)
    select file_id, line_no, predicted_price, 'medium' as prediction_confidence
    from {predict_price_sql("typed")} where scorable"""

BACKTEST_SAVED_MODELS = f"""
    with predictions as (
        select model_id, price as actual, {LINEAR_PRICE} as predicted
        from saved_models, {add_features_sql(nullify_non_finite_sql("homes"))} where scorable and price is not null)
    select *, rmse is not null and row_number() over (order by rmse, model_id) = 1 as is_best
    from (select model_id, model_name, {REGRESSION_METRICS}
        from saved_models left join predictions using (model_id) group by model_id, model_name)"""

_IN_RANGE = " and ".join(
    f"{name} between {low} and {high}" for name, (low, high) in LIMITS.items()
)

UNDERVALUED_LISTINGS = f"""
    select listing_id, revision_id, location, price, predicted_price,
        predicted_price - price as discount,
        (row_number() over (partition by location order by discount desc, listing_id))::int
            as rank_no
    from {predict_price_sql(CURRENT_LISTINGS)} where discount > 0 and {_IN_RANGE}
    qualify rank_no <= 100"""

_RESIDUAL_QUANTILES = f"""(
    select location, quantile_cont(price - predicted_price, 0.05) as low,
        quantile_cont(price - predicted_price, 0.95) as high
    from {predict_price_sql(nullify_non_finite_sql("homes"))} group by all)"""
_INTERVAL_COLUMNS = "predicted_price, predicted_price + low as price_low, predicted_price + high as price_high"

PREDICTION_INTERVALS = f"""
    select distinct revision_id, location, {_INTERVAL_COLUMNS}
    from {predict_price_sql(nullify_non_finite_sql("listings"))} left join {_RESIDUAL_QUANTILES} using (location) where scorable"""

ASKING_PRICE_VERDICTS = f"""
    select listing_id, revision_id, location, price, {_INTERVAL_COLUMNS},
        case when price between price_low and price_high then 'fair'
            when price < price_low then 'low' when price > price_high then 'high' end as verdict
    from {predict_price_sql(CURRENT_LISTINGS)} left join {_RESIDUAL_QUANTILES} using (location)
    where scorable and predicted_price > 0 and {_IN_RANGE}"""
