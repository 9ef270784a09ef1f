"""Expressions for numeric columns that may contain null, NaN or infinite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gablemark.functions.sql import quoted


def is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so this one comparison rules out both.
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_sql(name: str) -> str:
    return f"if({is_finite_sql(name)}, {quoted(name)}, null)"


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return expr(is_finite_sql(name))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(finite_sql(name))


def nan_to_null(name: str) -> Column:
    """Replace NaN with null in a floating-point column, preserving infinite values."""
    return expr(f"nanvl({quoted(name)}, null)")
