"""Incrementally refit a ridge model on streaming sales, reading each sale only once."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame

from gablemark.models.design import NotEnoughRows, filter_trainable_rows
from gablemark.models.linear import compute_total_moments, solve_least_squares
from gablemark.models.moments import Moments, total
from gablemark.models.price_model import PriceModel
from gablemark.session import create_small_dataframe
from gablemark.settings import HOME_FEATURES, FeatureSpec
from gablemark.sources.stored_tables import BatchNotes
from gablemark.streaming.running import StreamJob, start


def refit_ridge(
    sales: DataFrame,
    output_dir: str,
    alpha: float = 1.0,
    spec: FeatureSpec = HOME_FEATURES,
    interval: str | None = None,
) -> StreamJob:
    """After each batch with trainable rows, refit on all sales so far and save to ``models``.

    Reading the job returns the current model's ``term``, ``coefficient`` and ``n_rows``.
    """
    spark = sales.sparkSession
    history = BatchNotes(spark, f"{output_dir}/moments", label="through_batch")

    def load_cumulative_moments() -> Moments | None:
        batch_ids = history.numbers()
        return Moments.from_dict(history.read(batch_ids[-1])) if batch_ids else None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with suppress(NotEnoughRows):
            parts = filter(
                None, [load_cumulative_moments(), compute_total_moments(batch_df, spec)]
            )
            history.write(batch_id, total(parts).to_dict())
            fit = solve_least_squares(load_cumulative_moments(), spec, alpha)
            PriceModel("Ridge", fit).save(spark, f"{output_dir}/models")

    def get_coefficients() -> DataFrame:
        moments = load_cumulative_moments()
        terms = solve_least_squares(moments, spec, alpha).table() if moments else []
        rows = [(term, coefficient, moments.n_rows) for term, coefficient, *_ in terms]
        return create_small_dataframe(
            spark, rows, "term string, coefficient double, n_rows bigint"
        )

    train_df = filter_trainable_rows(sales, spec).select(*spec.inputs, spec.target)
    return StreamJob(
        start(train_df, output_dir, process_batch, interval), get_coefficients
    )
