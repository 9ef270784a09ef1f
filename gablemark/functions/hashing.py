"""Deterministic, hash-based pseudorandom numbers.

Results depend only on row values, so they are stable across row order, partitioning and task
retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, lit, pmod, xxhash64

from gablemark.functions.sql import literal, quoted


def seeded_hash_sql(columns: Sequence[str], seed: int, salt: str) -> str:
    """Build SQL for a uniform 64-bit hash. Different salts produce independent hashes.

    The hash is collision-free for a single integer column.
    """
    return f"xxhash64({literal(salt)}, {seed}, {', '.join(map(quoted, columns))})"


def uniform_draw(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1). Equal keys (null-safe) get the same value."""
    n_buckets = 2**53
    row_hash = xxhash64(
        expr(seeded_hash_sql(columns, seed, salt)), *map(isnull, columns)
    )
    return pmod(row_hash, lit(n_buckets)) / n_buckets
