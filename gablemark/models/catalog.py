"""A catalog of linear price models stored as table rows.

Each row has ``model_id``, ``model_name``, ``saved_at``, ``intercept`` and a ``w_<term>`` weight for
each unscaled term.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gablemark.functions.sql import literal, quoted
from gablemark.models.design import term_exprs, filter_trainable_rows
from gablemark.models.linear import LinearFit
from gablemark.models.price_model import PriceModel
from gablemark.operators.errors import compute_regression_metrics, with_errors
from gablemark.operators.ranking import flag_lowest
from gablemark.session import create_small_dataframe
from gablemark.settings import HOME_FEATURES, FeatureSpec

_MODELS_PER_PASS = 1000
_BACKTEST_SCHEMA = "model_id bigint, n_rows bigint, rmse double, mae double, r2 double"


class EmptyCatalog(LookupError):
    """Raised when the model catalog is empty."""


def _weights(entry: Row, spec: FeatureSpec) -> list[float]:
    return [entry[f"w_{term.lower()}"] for term in spec.terms]


def get_latest_model(
    catalog: DataFrame, spec: FeatureSpec = HOME_FEATURES
) -> tuple[int, PriceModel]:
    """Return the id and model with the latest ``saved_at``, breaking ties by highest id."""
    entry = catalog.orderBy(desc("saved_at"), desc("model_id")).first()
    if entry is None:
        raise EmptyCatalog("There is no saved model to score with")
    fit = LinearFit.from_weights(spec, entry.intercept, _weights(entry, spec))
    return entry.model_id, PriceModel(entry.model_name, fit)


def backtest(
    catalog: DataFrame, sales: DataFrame, spec: FeatureSpec = HOME_FEATURES
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mae``, ``r2`` and ``is_best`` per model on the valid sales.

    Weights are inlined as SQL literals, so up to a thousand models are scored in one pass over the
    sales without a join.
    """
    terms = [
        f"{expr} as x{index}" for index, expr in enumerate(term_exprs(spec).values())
    ]
    sales = filter_trainable_rows(sales, spec).selectExpr(
        f"{quoted(spec.target)} as actual", *terms
    )
    weight_cols = [f"w{index}" for index in range(len(terms))]
    formula = " + ".join(
        ["intercept", *(f"x{index} * {w}" for index, w in enumerate(weight_cols))]
    )

    def to_struct_literal(entry: Row) -> str:
        coefficients = map(literal, [entry.intercept, *_weights(entry, spec)])
        return f"({entry.model_id}L, {', '.join(coefficients)})"

    def evaluate_batch(entries: tuple[Row, ...]) -> DataFrame:
        models_sql = f"inline(array({', '.join(map(to_struct_literal, entries))}))"
        scored = sales.selectExpr(
            "*", f"{models_sql} as (model_id, intercept, {', '.join(weight_cols)})"
        )
        errors = with_errors(
            scored.withColumn("predicted", F.expr(formula)), check_prices=False
        )
        return compute_regression_metrics(errors, ["model_id"])

    batch_metrics = [
        evaluate_batch(entries)
        for entries in batched(catalog.toLocalIterator(), _MODELS_PER_PASS)
    ]
    metrics = reduce(
        DataFrame.unionByName,
        batch_metrics,
        create_small_dataframe(catalog.sparkSession, [], _BACKTEST_SCHEMA),
    )
    report = catalog.select("model_id", "model_name").join(metrics, "model_id", "left")
    return flag_lowest(report.fillna(0, ["n_rows"]), "rmse", "model_id")
