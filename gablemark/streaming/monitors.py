"""Streaming validation results and error metrics per calendar period.

There is no watermark, so a row counts toward its own period no matter how late it arrives. State
is a few counters per group and period, so it grows with the number of periods rather than rows.
Each batch writes only the groups it updated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, trunc

from gablemark.operators.errors import error_metric_exprs, with_errors
from gablemark.operators.validation import validate_groups
from gablemark.settings import HOME_RULES, ValidationRules
from gablemark.sources.stored_tables import KeyedTable
from gablemark.streaming.running import StreamJob, start

# Enough for millions of groups. A job's state partition count is fixed on its first run.
STATE_PARTITIONS = 8


def monitor_feeds(
    revisions: DataFrame,
    output_dir: str,
    rules: ValidationRules = HOME_RULES,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamJob:
    """Maintain validation results per feed and month of ``updated_at``."""
    keys = ["feed", "month_start"]
    monthly_df = revisions.withColumn(
        "month_start", _period_start("updated_at", "month")
    )
    validation_df = validate_groups(monthly_df, keys, rules)
    return _start_aggregate_stream(
        validation_df, keys, output_dir, interval, state_partitions
    )


def monitor_errors(
    valuations: DataFrame,
    output_dir: str,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamJob:
    """Maintain bias, MAE, RMSE and review counts per model, location and week of ``valued_at``."""
    keys = ["model_name", "location", "week_start"]
    metrics_df = (
        with_errors(valuations.filter(isnotnull("location")))
        .withColumn("week_start", _period_start("valued_at", "week"))
        .groupBy(*keys)
        .agg(*error_metric_exprs("n_rows", "mean_residual", "mae", "rmse", "n_review"))
    )
    return _start_aggregate_stream(
        metrics_df, keys, output_dir, interval, state_partitions
    )


def _period_start(timestamp_col: str, period: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), period)


def _start_aggregate_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    interval: str | None,
    n_partitions: int,
) -> StreamJob:
    # A group's row count increases monotonically, so the highest count marks its latest update.
    table = KeyedTable(
        agg_df.sparkSession, f"{output_dir}/figures", keys, order=["n_rows"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_id, batch_df)

    return StreamJob(
        start(agg_df, output_dir, process_batch, interval, n_partitions), table.read
    )
