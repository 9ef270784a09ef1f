"""Per-group summary statistics for distribution charts and box plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    stddev_samp,
    try_divide,
)

from gablemark.functions.bands import Bands
from gablemark.functions.numeric import finite_or_null, finite_sql
from gablemark.functions.sql import array_literal_sql, literal, aliased_exprs, quoted
from gablemark.operators.column_quantiles import column_quantiles
from gablemark.operators.lookups import join_lookup, null_safe_join, measure
from gablemark.operators.quantiles import (
    QUARTILES,
    group_quantiles,
    approx_quantile_exprs,
)
from gablemark.operators.ranking import with_rank

# Box plot whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def select_finite_doubles(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Select ``keys`` and cast ``columns`` to double, replacing NaN and infinities with null."""
    cast_exprs = (f"double({finite_sql(name)}) as {quoted(name)}" for name in columns)
    return rows.selectExpr(*map(quoted, keys), *cast_exprs)


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``select_finite_doubles`` into ``column_name`` and ``value`` for grouping by column."""
    doubles = select_finite_doubles(rows, columns, keys)
    return doubles.unpivot(
        list(keys), list(map(quoted, columns)), "column_name", "value"
    )


def describe_columns(
    rows: DataFrame, columns: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Return one row per column with the same statistics as ``describe``.

    ``tolerance`` is the allowed rank error of the quartiles, as a fraction of the value count.
    """
    values = select_finite_doubles(rows, columns)
    quoted_names = {name: quoted(name) for name in columns}
    quartiles = column_quantiles(
        values, quoted_names, list(QUARTILES.values()), tolerance
    )
    stat_structs = []
    for name, value in quoted_names.items():
        q1, median, q3 = (
            f"double({literal(quartile)})" for quartile in quartiles[name]
        )
        stat_structs.append(
            f"""struct({literal(name)} as column_name, count({value}) as n_values,
                avg({value}) as mean, stddev_samp({value}) as std, min({value}) as min_value,
                {q1} as q1, {median} as median, {q3} as q3, max({value}) as max_value)"""
        )
    return values.selectExpr(f"inline(array({', '.join(stat_structs)}))")


def describe(
    rows: DataFrame, keys: Sequence[str], value: str, exact: bool = True
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of each group's non-null values.

    With ``exact=False`` the quartiles are approximate and only a single pass is needed.
    """
    agg_exprs = [
        count(value).alias("n_values"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
    if exact:
        quartiles = group_quantiles(rows, keys, value, QUARTILES).frame.drop("n_values")
        summary = null_safe_join(
            rows.groupBy(*keys).agg(*agg_exprs), quartiles, keys, "left"
        )
    else:
        summary = rows.groupBy(*keys).agg(
            *agg_exprs, *approx_quantile_exprs(value, QUARTILES)
        )
    return summary.select(
        *keys, "n_values", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def count_frequencies(rows: DataFrame, column: str) -> DataFrame:
    """Return ``n_rows``, ``share`` and ``rank_no`` for each non-null value, most frequent first."""
    counts = (
        rows.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("n_rows"))
    )
    materialized = measure(counts, total=F.sum("n_rows"))
    return with_rank(materialized, [desc("n_rows"), column]).frame.select(
        column,
        "n_rows",
        (col("n_rows") / lit(materialized.figures["total"])).alias("share"),
        col("rank_no").cast("int"),
    )


def histogram(rows: DataFrame, keys: Sequence[str], value: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram from each group's min to its max, with the group's mean.

    Empty bins are included. If a group's values are all equal, its range is padded by 0.5 each way.
    """
    values = rows.select(*keys, rows[value].alias("_value")).filter(
        "_value is not null"
    )
    bounds = values.groupBy(*keys).agg(*_histogram_bounds("min(_value)", "max(_value)"))
    return _count_bins(join_lookup(values, bounds, keys), keys, bins)


def column_histograms(
    rows: DataFrame, columns: Sequence[str], bins: int = 40
) -> DataFrame:
    """Compute the ``histogram`` and ``median`` of each column that has finite values."""
    value_exprs = {name: f"double({finite_sql(name)})" for name in columns}
    quantiles = zip(
        *column_quantiles(rows, value_exprs, (0, 0.5, 1)).values(), strict=True
    )
    low, median, high = (
        f"double({array_literal_sql(by_column)}[_pos])" for by_column in quantiles
    )
    exploded = (
        rows.selectExpr(
            f"posexplode(array({', '.join(value_exprs.values())})) as (_pos, _value)"
        )
        .filter("_value is not null")
        .select("*", *_histogram_bounds(low, high))
    )
    return _count_bins(exploded, ["_pos"], bins).selectExpr(
        f"{array_literal_sql(columns)}[_pos] as column_name",
        "* except (_pos)",
        f"{median} as median",
    )


def _histogram_bounds(min_sql: str, max_sql: str) -> list[Column]:
    padding = f"if({min_sql} = {max_sql}, 0.5d, 0)"
    return aliased_exprs(_low=f"{min_sql} - {padding}", _high=f"{max_sql} + {padding}")


def _count_bins(values: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Count ``_value`` in equal-width bins between each group's ``_low`` and ``_high``."""
    bin_sql = f"int(least(floor(try_divide({bins} * (_value - _low), _high - _low)), {bins - 1}))"
    bounds = aliased_exprs(_low="min(_low)", _high="max(_high)")
    counts_sql = "map_from_entries(collect_list(struct(bin_no, _size)))"
    return (
        values.groupBy(*keys, expr(f"{bin_sql} as bin_no"))
        .agg(*bounds, *aliased_exprs(_size="count(*)", _total="sum(_value)"))
        .groupBy(*keys)
        .agg(
            *bounds, *aliased_exprs(_counts=counts_sql, mean="sum(_total) / sum(_size)")
        )
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) as bin_no")
        .selectExpr(
            *map(quoted, keys),
            "bin_no",
            f"_low + bin_no * (_high - _low) / {bins} as bin_low",
            f"_low + (bin_no + 1) * (_high - _low) / {bins} as bin_high",
            "coalesce(try_element_at(_counts, bin_no), 0) as n_values",
            "mean",
        )
    )


def _with_fences(
    rows: DataFrame, keys: Sequence[str], value: str, quartiles: Mapping[str, float]
) -> DataFrame:
    quartile_table = group_quantiles(rows, keys, value, quartiles)
    fence_offset = f"{literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    fences = aliased_exprs(
        lower_fence=f"q1 - {fence_offset}", upper_fence=f"q3 + {fence_offset}"
    )
    return join_lookup(
        rows.filter(f"{quoted(value)} is not null"), quartile_table, keys
    ).select("*", *fences)


def box_statistics(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute each group's exact quartiles, whiskers ending at data points, and outlier counts."""
    value_sql = quoted(value)
    agg_exprs = aliased_exprs(
        n_rows="count(*)",
        q1="first(q1)",
        median="first(median)",
        q3="first(q3)",
        whisker_low=f"min(least(q1, if({value_sql} >= lower_fence, {value_sql}, null)))",
        whisker_high=f"max(greatest(q3, if({value_sql} <= upper_fence, {value_sql}, null)))",
        n_low_fliers=f"count_if({value_sql} < lower_fence)",
        n_high_fliers=f"count_if({value_sql} > upper_fence)",
    )
    return (
        _with_fences(rows.select(*keys, value_sql), keys, value, QUARTILES)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def find_outliers(
    rows: DataFrame, keys: Sequence[str], value: str, tolerance: float = 1e-6
) -> DataFrame:
    """Return rows outside their group's IQR fences, with both fences and the ``side``.

    ``tolerance`` prevents rounding errors from flagging a value that lies exactly on a fence.
    """
    side_sql = f"""case
        when {quoted(value)} < lower_fence - {literal(tolerance)} then 'low'
        when {quoted(value)} > upper_fence + {literal(tolerance)} then 'high' end as side"""
    rows_with_fences = _with_fences(rows, keys, value, {"q1": 0.25, "q3": 0.75})
    flagged = rows_with_fences.selectExpr(
        *map(quoted, rows.columns), "lower_fence", "upper_fence", side_sql
    )
    return flagged.filter("side is not null")


def group_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median_<column>`` per group, processing all columns in the same passes.

    ``n_rows`` is the largest count of finite values among the columns in the group.
    """
    unpivoted = unpivot_columns(rows, columns, keys)
    medians = group_quantiles(
        unpivoted, [*keys, "column_name"], "value", {"median": 0.5}
    )
    return medians.frame.groupBy(*keys).agg(
        F.max("n_values").alias("n_rows"),
        *(
            expr(f"max(if(column_name = {literal(name)}, median, null))").alias(
                f"median_{name}"
            )
            for name in columns
        ),
    )


def with_premium(groups: DataFrame, metric: str) -> DataFrame:
    """Add ``premium_pct``, the percentage by which ``metric`` exceeds its minimum across groups."""
    table = measure(groups, lowest=F.min(metric))
    ratio = try_divide(metric, lit(table.figures["lowest"]))
    return table.frame.withColumn("premium_pct", (ratio - 1) * 100)


def mean_by_band(rows: DataFrame, column: str, bands: Bands, value: str) -> DataFrame:
    """Compute ``n_rows`` and ``mean_<value>`` for each ``<column>_band`` that has finite values."""
    band_column = f"{column}_band"
    banded = rows.select(
        bands.label(column).alias(band_column), finite_or_null(value).alias(value)
    )
    agg_exprs = count("*").alias("n_rows"), avg(value).alias(f"mean_{value}")
    return banded.dropna().groupBy(band_column).agg(*agg_exprs)
