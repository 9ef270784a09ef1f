"""Exact per-group quantiles that scale to any group size and any number of groups.

Spark's ``percentile`` collects all distinct values of a group in one task. Here a first pass counts
the values in narrow buckets to find the bucket containing each target rank. Later passes subdivide
only those buckets, until each contains a single distinct value. Only bucket counts are shuffled,
so a heavily repeated value costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx

from gablemark.functions.sql import literal, aliased_exprs, quoted
from gablemark.operators.lookups import MaterializedTable, join_lookup, measure
from gablemark.settings import RANK_TOLERANCE

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets start coarse because there may be many groups. A bucket containing a target rank is
# subdivided until it has few enough rows to sort its distinct values.
FIRST_RESOLUTION = 64
PIECES_PER_SLICE = 16_384
SORTABLE_ROWS = 100_000


def initial_bucket_sql(value: str, resolution: int) -> str:
    """Return SQL for an order-preserving bucket ID; relative width is about ``1 / resolution``."""
    return f"floor(signum({value}) * ln(1 + abs(double({value}))) * {resolution})"


def group_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> MaterializedTable:
    """Compute per-group ``n_values`` and a linearly interpolated quantile per ``name: fraction``.

    Nulls are ignored and all-null groups are omitted. The values must be finite.
    """
    ranks, quantile_exprs = {}, []
    for index, (name, fraction) in enumerate(fractions.items()):
        position = f"(n_values - 1) * {literal(fraction)}"
        lower = f"_a{index}"
        upper = f"_b{index}"
        ranks |= {lower: f"floor({position})", upper: f"ceil({position})"}
        quantile_exprs.append(
            expr(f"{lower} + ({upper} - {lower}) * ({position} % 1) as {quoted(name)}")
        )
    order_stats = group_order_statistics(rows, keys, value, ranks)
    return order_stats.derive(lambda df: df.select(*keys, "n_values", *quantile_exprs))


def approx_quantile_exprs(value: str, fractions: Mapping[str, float]) -> list[Column]:
    """Build aggregate expressions that approximate quantiles in one pass with a mergeable sketch."""
    sketch = percentile_approx(
        value, list(fractions.values()), round(1 / RANK_TOLERANCE)
    )
    return [sketch[index].alias(name) for index, name in enumerate(fractions)]


def group_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    center: float = 0.0,
) -> MaterializedTable:
    """Compute per-group ``n_values`` and, for each ``name: rank``, the value at that sorted position.

    Ranks are zero-based SQL expressions over ``n_values``. An out-of-range rank yields null.
    Buckets are narrowest around ``center``, so a good estimate of the target values saves passes.
    """
    values = rows.select(*keys, rows[value].alias("_value")).filter(
        "_value is not null"
    )
    bucket_sql = initial_bucket_sql(f"_value - {literal(center)}", FIRST_RESOLUTION)
    initial_buckets = _aggregate_buckets(values, keys, bucket_sql).withColumns(
        {"n_values": F.sum("_size").over(Window.partitionBy(*keys)), "_start": lit(0)}
    )
    unresolved_sizes = ", ".join(
        f"if({r}._low < {r}._high, {r}._size, 0)" for r in ranks
    )
    bucket_cases = " ".join(
        f"when _value between {r}._low and {r}._high then {r}" for r in ranks
    )

    def materialize_rank_buckets(buckets: DataFrame) -> MaterializedTable:
        max_unresolved_size = expr(f"coalesce(max(greatest(0, {unresolved_sizes})), 0)")
        return measure(
            _locate_rank_buckets(buckets, keys, ranks), widest=max_unresolved_size
        )

    def split_buckets(
        parent_buckets: MaterializedTable, sub_bucket_sql: str
    ) -> DataFrame:
        candidates = (
            join_lookup(values, parent_buckets, keys)
            .withColumn("_holder", expr(f"case {bucket_cases} end"))
            .filter("_holder is not null")
            .select(*keys, "n_values", "_value", "_holder.*")
        )
        return _aggregate_buckets(
            candidates, [*keys, "n_values", "_start"], sub_bucket_sql
        ).repartition(*keys)

    rank_buckets = materialize_rank_buckets(initial_buckets)
    while rank_buckets.figures["widest"] > SORTABLE_ROWS:
        sub_bucket_sql = (
            f"floor(try_divide(_value - _low, _high - _low) * {PIECES_PER_SLICE})"
        )
        rank_buckets = materialize_rank_buckets(
            split_buckets(rank_buckets, sub_bucket_sql)
        )
    resolved = rank_buckets.frame
    if rank_buckets.figures["widest"]:
        resolved = _locate_rank_buckets(
            split_buckets(rank_buckets, "_value"), keys, ranks
        )
    rank_values = (expr(f"{name}._low as {name}") for name in ranks)
    return replace(rank_buckets, frame=resolved.select(*keys, "n_values", *rank_values))


def _aggregate_buckets(
    values: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    grouped = values.groupBy(*keys, *aliased_exprs(_slice=bucket_sql))
    return grouped.agg(
        *aliased_exprs(_low="min(_value)", _high="max(_value)", _size="count(*)")
    )


def _locate_rank_buckets(
    buckets: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with the bucket that contains each rank.

    ``_start`` is the parent bucket's first rank on input and each sub-bucket's first rank on output.
    """
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*keys, "_start")
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    contains_rank = {
        name: f"{rank} >= _start and {rank} < _start + _size"
        for name, rank in ranks.items()
    }
    agg_exprs = (
        expr(
            f"max(if({predicate}, struct(_low, _high, _size, _start), null)) as {name}"
        )
        for name, predicate in contains_rank.items()
    )
    return (
        buckets.withColumn("_start", expr("_start - _size") + cumulative_count)
        .filter(" or ".join(contains_rank.values()))
        .groupBy(*keys, "n_values")
        .agg(*agg_exprs)
    )
