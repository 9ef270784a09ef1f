"""Score DataFrames, single records and JSON requests with a fitted model."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when

from gablemark.functions.json_objects import parse_numeric_fields, parse_string_fields
from gablemark.functions.logic import evaluate_once, matching_names_sql
from gablemark.functions.numeric import is_finite
from gablemark.functions.sql import quoted
from gablemark.models.design import filter_scorable_rows, filter_unscorable_rows
from gablemark.models.price_model import PriceModel
from gablemark.models.selection import with_prediction_errors
from gablemark.operators.lookups import join_lookup
from gablemark.operators.quantiles import group_quantiles

# Fixed label attached to every prediction. Use ``with_price_range`` for an empirical interval.
CONFIDENCE = "medium"


def predict_all(model: PriceModel, df: DataFrame) -> DataFrame:
    """Add features, ``predicted_price`` and ``prediction_confidence``; null if unscorable."""
    confidence = when(isnotnull("predicted_price"), CONFIDENCE)
    return model.predict(df, "predicted_price").withColumn(
        "prediction_confidence", confidence
    )


def predict_scorable(model: PriceModel, df: DataFrame) -> DataFrame:
    """Like ``predict_all``, but drop unscorable rows."""
    return predict_all(model, filter_scorable_rows(df, model.spec))


def predict_one(
    spark: SparkSession, model: PriceModel, home: Mapping[str, Any]
) -> float:
    """Predict one home's price from its column values. Raises ``ValueError`` if unscorable."""
    home_df = spark.createDataFrame(
        pa.table({name: [value] for name, value in home.items() if value is not None})
    )
    price = predict_all(model, home_df).first().predicted_price
    if price is None:
        reasons = filter_unscorable_rows(home_df, model.spec).first().reasons
        raise ValueError(f"The home cannot be priced: {', '.join(reasons)}")
    return price


def score_requests(
    model: PriceModel, requests: DataFrame, key_col: str, payload_col: str
) -> DataFrame:
    """Score each JSON payload, returning ``predicted_price`` and a validation ``status``.

    ``malformed`` means the payload is not a single, strictly valid JSON object. ``missing`` means
    required keys are absent or null; they are listed in ``missing_fields``. ``invalid`` means a
    value has the wrong type or the home cannot be scored. Otherwise the status is ``ok``.
    """
    spec, payload = model.spec, col(payload_col)
    missing_conditions = {
        name: f"_given is not null and _given.{quoted(name)} is null"
        for name in spec.required
    }
    parsed_df = (
        requests.withColumn(
            "_given", evaluate_once(parse_string_fields(payload, spec.required))
        )
        .withColumn("_numbers", evaluate_once(parse_numeric_fields(payload, spec.base)))
        .selectExpr(
            quoted(key_col),
            "_given is null as _malformed",
            f"{matching_names_sql(missing_conditions)} as missing_fields",
            "_numbers.*",
            *(f"_given.{quoted(name)}" for name in spec.categories),
        )
    )
    status_sql = """case
        when _malformed then 'malformed'
        when size(missing_fields) > 0 then 'missing'
        when predicted is null then 'invalid'
        else 'ok' end as status"""
    price_sql = "if(_malformed, null, predicted) as predicted_price"
    return model.predict(parsed_df).selectExpr(
        quoted(key_col), status_sql, "missing_fields", price_sql
    )


def with_price_verdict(df: DataFrame) -> DataFrame:
    """Add ``verdict``: whether a finite ``price`` is ``low``, ``fair`` or ``high`` for its range."""
    verdict_sql = """case
        when price < price_low then 'low'
        when price <= price_high then 'fair'
        when price > price_high then 'high' end"""
    return df.withColumn("verdict", when(is_finite("price"), expr(verdict_sql)))


def with_price_range(
    model: PriceModel,
    predictions_df: DataFrame,
    sales: DataFrame,
    segment_col: str,
    coverage: float = 0.9,
) -> DataFrame:
    """Add ``price_low`` and ``price_high`` from the model's residuals on sales in the same segment.

    The prediction interval spans the central ``coverage`` fraction of those residuals. Both bounds
    are null for segments with no sales.
    """
    tail_prob = round((1 - coverage) / 2, 12)
    residual_quantiles = group_quantiles(
        with_prediction_errors(model, sales),
        [segment_col],
        "residual",
        {"_from": tail_prob, "_to": 1 - tail_prob},
    )
    price = col("predicted_price")
    return (
        join_lookup(predictions_df, residual_quantiles, [segment_col], "left")
        .withColumns(
            {"price_low": price + col("_from"), "price_high": price + col("_to")}
        )
        .drop("n_values", "_from", "_to")
    )
