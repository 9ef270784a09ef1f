"""Helpers for rendering SQL identifiers and literals.

Large expressions are built as SQL strings, which Spark parses in one JVM call instead of hundreds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so it resolves even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a value as a SQL literal. Floats become full-precision doubles."""
    if value is None:
        return "null"
    if isinstance(value, str):
        # Escape the brace to prevent Spark's "${...}" variable substitution.
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def array_literal_sql(values: Iterable[str | float | None]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in_sql(name: str, values: Iterable[str | float]) -> str:
    return f"{quoted(name)} in ({', '.join(map(literal, values))})"


def aliased_exprs(**exprs: str) -> list[Column]:
    """Build an aliased column for each ``name=SQL expression``, for ``select`` or ``agg``."""
    return [F.expr(f"{expr} as {quoted(name)}") for name, expr in exprs.items()]


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace a column for each ``name: SQL expression``."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
