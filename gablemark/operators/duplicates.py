"""Count and remove duplicate rows.

Every operator here is an aggregation, so partial aggregation reduces a row with millions of
duplicates to one per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    when,
)

from gablemark.functions.sql import quoted

_DIGEST_BYTES = 64


def count_duplicates(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows`` and duplicate counts by full row and by ``value_columns``."""
    other_columns = [
        _to_dedup_key(col(quoted(name)), sql_type).alias(f"_other_{index}")
        for index, (name, sql_type) in enumerate(df.dtypes)
        if name not in value_columns
    ]
    row_counts = df.groupBy(*value_columns, *other_columns).agg(
        count("*").alias("_copies")
    )
    value_counts = row_counts.groupBy(*value_columns).agg(
        F.sum("_copies").alias("_copies"), count("*").alias("_variants")
    )
    n_rows = coalesce(F.sum("_copies"), lit(0))
    return value_counts.agg(
        n_rows.alias("n_rows"),
        (n_rows - coalesce(F.sum("_variants"), lit(0))).alias("exact_duplicates"),
        (n_rows - count("*")).alias("value_duplicates"),
    )


def _to_dedup_key(column: Column, sql_type: str) -> Column:
    """Hash long strings (SHA-256) to shrink the shuffle. Shorter ones cannot equal a digest."""
    if sql_type != "string":
        return column
    return when(octet_length(column) >= _DIGEST_BYTES, sha2(column, 256)).otherwise(
        column
    )


def deduplicate_with_counts(
    df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``value_columns``, keeping the smallest key and adding ``n_copies``."""
    deduplicated_df = df.groupBy(*value_columns).agg(
        F.min(key).alias(key), count("*").alias("n_copies")
    )
    return deduplicated_df.select(key, *value_columns, "n_copies")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
