"""Whole-column quantiles as scalars, for imputation, outlier bounds, bins and fold boundaries.

All columns are bucketed by value and counted in one pass, and only the buckets containing the
requested ranks are collected. A column of rounded amounts resolves in that pass, since each bucket
holds one distinct value. For other columns, further passes subdivide the collected buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from gablemark.functions.sql import array_literal_sql, literal, aliased_exprs
from gablemark.operators.quantiles import initial_bucket_sql

# About 19,000 buckets per order of magnitude that a column spans, regardless of row count.
FIRST_RESOLUTION = 8192
PIECES_PER_SLICE = 32_768


class OrderStatistics(NamedTuple):
    """A column's values at selected zero-based ranks."""

    n_values: int
    n_nulls: int
    at_rank: dict[int, float]


def column_quantiles(
    df: DataFrame,
    exprs: Mapping[str, str],
    probabilities: Sequence[float],
    relative_error: float = 0.0,
    nulls_as_median: bool = False,
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles of each ``name: SQL expression``.

    Values must be finite. Results are exact unless ``relative_error`` allows ranks to be off by
    that fraction of the value count, which usually saves all passes but the first. Nulls are
    ignored, or imputed with the median if ``nulls_as_median``. An empty column gives ``None``.
    """
    rank_params = set(map(float, probabilities))
    rank_exprs = _bounding_ranks("(n_values - 1) * mark")
    if nulls_as_median:
        # After imputation, a value either keeps its rank or shifts up by the null count.
        imputed_ranks = _bounding_ranks("(n_values + n_nulls - 1) * mark")
        rank_exprs += [*imputed_ranks, *(f"{rank} - n_nulls" for rank in imputed_ranks)]
        rank_params.add(0.5)

    double_exprs = {name: f"double({expr})" for name, expr in exprs.items()}
    stats_by_column = column_order_statistics(
        df, double_exprs, sorted(rank_params), rank_exprs, relative_error
    )
    quantiles = {name: [None] * len(probabilities) for name in exprs}
    for name, stats in stats_by_column.items():
        if nulls_as_median:
            value_at, n = _median_imputed_lookup(stats), stats.n_values + stats.n_nulls
        else:
            value_at, n = stats.at_rank.get, stats.n_values
        quantiles[name] = [
            _interpolate(value_at, n, probability) for probability in probabilities
        ]
    return quantiles


def _bounding_ranks(position_sql: str) -> list[str]:
    return [f"floor({position_sql})", f"ceil({position_sql})"]


def _interpolate(value_at: Callable[[int], float], n: int, probability: float) -> float:
    position = (n - 1) * probability
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    return lower + (upper - lower) * (position % 1)


def _median_imputed_lookup(stats: OrderStatistics) -> Callable[[int], float]:
    """Return a rank-to-value lookup after imputation, which shifts up ranks above the median."""
    median = _interpolate(stats.at_rank.get, stats.n_values, 0.5)

    def value_at(rank: int) -> float:
        shifted_value = stats.at_rank.get(rank - stats.n_nulls, -math.inf)
        return min(stats.at_rank.get(rank, math.inf), max(median, shifted_value))

    return value_at


def column_order_statistics(
    df: DataFrame,
    exprs: Mapping[str, str],
    rank_params: Iterable[float],
    rank_exprs: Sequence[str],
    relative_error: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Return the values at the given ranks for each ``name: SQL expression`` with non-null values.

    ``rank_exprs`` are SQL expressions over ``n_values``, ``n_nulls`` and ``mark``, evaluated with
    each of the ``rank_params`` as ``mark``. Out-of-range ranks are omitted.
    """
    values_df = df.selectExpr(
        f"posexplode(array({', '.join(exprs.values())})) as (pos, value)"
    )
    initial_buckets = _locate_rank_buckets(
        values_df,
        "0",
        initial_bucket_sql("value", FIRST_RESOLUTION),
        rank_params,
        rank_exprs,
    )

    buckets = dict(initial_buckets)
    while unresolved := {
        key: bucket
        for key, bucket in buckets.items()
        if bucket.low < bucket.high
        and bucket.size > relative_error * initial_buckets[key].n_values
    }:
        refined = _refine_buckets(values_df, list(unresolved.values()))
        buckets |= {key: refined[key] for key in unresolved}

    names, stats_by_column = list(exprs), {}
    for (pos, rank), initial_bucket in initial_buckets.items():
        empty_stats = OrderStatistics(
            initial_bucket.n_values, initial_bucket.n_nulls, {}
        )
        stats_by_column.setdefault(names[pos], empty_stats).at_rank[rank] = buckets[
            pos, rank
        ].low
    return stats_by_column


def _refine_buckets(
    values_df: DataFrame, buckets: Sequence[Row]
) -> dict[tuple[int, int], Row]:
    """Split the buckets into equal-width sub-buckets and locate the requested ranks in them."""
    offset_cases, fraction_cases = "", ""
    bounds = {(bucket.pos, bucket.start, bucket.low, bucket.high) for bucket in buckets}
    for pos, offset, low, high in sorted(bounds):
        when_clause = f" when pos = {pos} and value >= {literal(low)} and value <= {literal(high)} then "
        offset_cases += f"{when_clause}{offset}"
        fraction_cases += (
            f"{when_clause}(value - {literal(low)}) / {literal(high - low)}"
        )
    offset = f"case{offset_cases} end"
    bucket_sql = f"floor(case{fraction_cases} end * {PIECES_PER_SLICE})"
    ranks = sorted({bucket.rank for bucket in buckets})
    return _locate_rank_buckets(
        values_df.filter(f"{offset} is not null"), offset, bucket_sql, ranks, ["mark"]
    )


def _locate_rank_buckets(
    values_df: DataFrame,
    offset_sql: str,
    bucket_sql: str,
    rank_params: Iterable[float],
    rank_exprs: Sequence[str],
) -> dict[tuple[int, int], Row]:
    """Find the bucket for each (column position, rank). ``offset_sql`` is a range's first rank."""
    window_prefix = (
        "partition by pos, origin order by low rows between unbounded preceding and"
    )
    running_window = f"over ({window_prefix} current row)"
    full_window = f"over ({window_prefix} unbounded following)"
    window_columns = aliased_exprs(
        start=f"origin + sum(size) {running_window} - size",
        n_values=f"sum(size) {full_window}",
        n_nulls=f"sum(n_rows - size) {full_window}",
    )
    buckets_df = (
        values_df.groupBy("pos", *aliased_exprs(origin=offset_sql, slice_no=bucket_sql))
        .agg(
            *aliased_exprs(
                low="min(value)",
                high="max(value)",
                size="count(value)",
                n_rows="count(*)",
            )
        )
        .select("pos", "low", "high", "size", *window_columns)
        .selectExpr("*", f"explode({array_literal_sql(rank_params)}) as mark")
        .selectExpr("*", f"explode(array({', '.join(rank_exprs)})) as rank")
        .filter("rank >= start and rank < start + size")
    )
    return {(bucket.pos, bucket.rank): bucket for bucket in buckets_df.collect()}
