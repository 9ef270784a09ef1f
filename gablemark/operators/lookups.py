"""Skew-tolerant joins of per-group aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from gablemark.functions.sql import quoted
from gablemark.sources.workspace import checkpoint_reliably

BROADCAST_SETTING = "spark.gablemark.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# A shuffle join salts every key that has more than 1 / _NUM_SALT_BUCKETS of the rows.
_NUM_SALT_BUCKETS = 4096
_SALT = "_salt"


@dataclass(frozen=True)
class MaterializedTable:
    """A checkpointed DataFrame with its size and any metrics observed while writing it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(threshold)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if small enough. Use for joins without hot keys."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame

    def derive(self, transform: Callable[[DataFrame], DataFrame]) -> MaterializedTable:
        """Apply ``transform``, reusing the measured size. It must not add rows or much width."""
        return replace(self, frame=transform(self.frame))


def measure(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Checkpoint a DataFrame, observing its size and the given metrics in the same pass."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"] + [
        f"coalesce(octet_length(string({quoted(name)})), 0)"
        for name, sql_type in df.dtypes
        if any(
            type_name in sql_type
            for type_name in ("string", "binary", "array", "map", "struct")
        )
    ]
    all_metrics = {
        "_n_rows": count("*"),
        "_n_bytes": F.sum(expr(" + ".join(size_exprs))),
        **metrics,
    }
    observation = Observation()
    checkpointed = checkpoint_reliably(
        df.observe(observation, *(c.alias(n) for n, c in all_metrics.items()))
    )
    observed = dict(observation.get)
    return MaterializedTable(
        checkpointed, observed.pop("_n_rows"), observed.pop("_n_bytes") or 0, observed
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " and ".join(f"{quoted(a)} <=> {quoted(b)}" for a, b in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key to a DataFrame whose join keys may be skewed.

    The lookup is broadcast if its measured size allows. Otherwise both sides are shuffled, with
    each hot key salted in proportion to its row count to spread it across tasks.
    """
    if not isinstance(lookup, MaterializedTable):
        lookup = measure(lookup)
    if lookup.fits_broadcast:
        return null_safe_join(df, broadcast(lookup.frame), keys, how)
    return _salted_join(df, lookup.frame, keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_counts = measure(
        df.groupBy(*keys).agg(count("*").alias("_size")), total=F.sum("_size")
    )
    bucket_size = (key_counts.figures["total"] or 0) // _NUM_SALT_BUCKETS + 1
    # Fewer than _NUM_SALT_BUCKETS keys can exceed bucket_size, which bounds this broadcast.
    hot_keys = broadcast(
        key_counts.frame.filter(col("_size") > bucket_size).select(
            *keys, ceil(col("_size") / bucket_size).alias("_n_salts")
        )
    )
    n_salts = coalesce("_n_salts", lit(1))
    # Salting by input partition ID also spreads identical rows and is stable across task retries.
    salted = null_safe_join(df, hot_keys, keys, "left").withColumn(
        _SALT, spark_partition_id() % n_salts
    )
    replicated = null_safe_join(lookup, hot_keys, keys, "left").withColumn(
        _SALT, explode(sequence(lit(0), n_salts - 1))
    )
    joined = null_safe_join(
        salted.drop("_n_salts"), replicated.drop("_n_salts"), [*keys, _SALT], how
    )
    return joined.drop(_SALT)
