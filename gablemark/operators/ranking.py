"""Ranking, top-k selection and sampling without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from gablemark.functions.hashing import uniform_draw
from gablemark.operators.lookups import MaterializedTable, join_lookup, measure
from gablemark.settings import SEED
from gablemark.sources.workspace import checkpoint_reliably

_NUM_SALT_BUCKETS = 256


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered in ``rank_no``. ``order_by`` must have no ties.

    Each task keeps its local top ``k`` before any shuffle. These are reduced per salt bucket and
    then per group, so the final ranking task has bounded input regardless of the number of tasks.
    """
    salted = df.withColumn("_heat", spark_partition_id() % _NUM_SALT_BUCKETS)
    candidates = _filter_top_k(salted, [*keys, "_heat"], order_by, k).drop(
        "_heat", "rank_no"
    )
    return _filter_top_k(candidates, keys, order_by, k)


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    row_key: str,
    sample_size: int,
    agg_exprs: Sequence[Column] = (),
    seed: int = SEED,
) -> DataFrame:
    """Take a uniform, deterministic sample of ``sample_size`` rows per group, or all if fewer.

    Adds the group size as ``n_eligible``, plus any ``agg_exprs`` computed over the whole group.
    Rows with the lowest random values are selected. A pre-filter limits the sort to about twice
    the sample size; the probability that it leaves too few rows is below one in 10**40.
    """
    group_stats = df.groupBy(*keys).agg(count("*").alias("n_eligible"), *agg_exprs)
    random_value = uniform_draw([row_key], seed, "sample")
    candidates = join_lookup(df, group_stats, keys).filter(
        random_value * col("n_eligible") < 2 * sample_size + 100
    )
    return _filter_top_k(candidates, keys, [random_value, row_key], sample_size).drop(
        "rank_no"
    )


def _filter_top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(f"rank_no <= {k}")


def with_rank(
    table: MaterializedTable, order_by: Sequence[Column | str]
) -> MaterializedTable:
    """Add a global row number, starting at 1, as ``rank_no``. ``order_by`` must have no ties.

    A table too large for one task is range-partitioned and numbered using per-partition offsets.
    """

    def rank_single_partition(df: DataFrame) -> DataFrame:
        # Sorting with a limit equal to the row count keeps every row and yields a single partition.
        sorted_df = df.orderBy(*order_by).limit(table.n_rows)
        return sorted_df.withColumn("rank_no", monotonically_increasing_id() + 1)

    def rank_range_partitions(df: DataFrame) -> DataFrame:
        row_id = col("_slot")
        sorted_df = checkpoint_reliably(
            df.orderBy(*order_by).withColumns(
                {"_slot": monotonically_increasing_id(), "_range": spark_partition_id()}
            )
        )
        cumulative_count = F.sum(count("*")).over(Window.orderBy("_range"))
        offsets = sorted_df.groupBy("_range").agg(
            (cumulative_count - F.max(row_id)).alias("_shift")
        )
        ranked = join_lookup(sorted_df, offsets, ["_range"]).withColumn(
            "rank_no", row_id + col("_shift")
        )
        return ranked.drop("_slot", "_range", "_shift")

    return table.derive(
        rank_single_partition if table.fits_broadcast else rank_range_partitions
    )


def flag_lowest(df: DataFrame, score: str, key: str) -> DataFrame:
    """Add ``is_best``, true only for the lowest non-null score and, on ties, the smallest key."""
    sort_key = when(col(score).isNotNull(), struct(score, key))
    table = measure(df, best=F.min(sort_key)[key])
    is_best = coalesce(col(key) == lit(table.figures["best"]), lit(False))
    return table.frame.withColumn("is_best", is_best)
