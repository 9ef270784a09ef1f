"""Helpers for combining SQL predicates into a single expression."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from gablemark.functions.sql import literal, quoted


def all_of_sql(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND, returning ``true`` if there are none."""
    return " and ".join(f"({condition})" for condition in conditions) or "true"


def all_not_null_sql(columns: Iterable[str]) -> str:
    return all_of_sql(f"{quoted(name)} is not null" for name in columns)


def first_match_sql(cases: Iterable[tuple[str, str | float]]) -> str:
    """Build a CASE expression that returns the value of the first true condition, or null."""
    branches = "".join(
        f" when {condition} then {literal(value)}" for condition, value in cases
    )
    return f"case{branches} end" if branches else "null"


def matching_names_sql(conditions: Mapping[str, str]) -> str:
    # Unlike array_compact, array_remove supports codegen.
    names = "".join(
        f", if({conditions[name]}, {literal(name)}, '')" for name in sorted(conditions)
    )
    return f"array_remove(array(''{names}), '')"


def matching_names(conditions: Mapping[str, str]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.expr(matching_names_sql(conditions))


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator, for use as a top-level ``select`` expression.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which
    repeats the work and can make the generated code too large for the JVM to compile. The
    generator acts as an optimization barrier.
    """
    return explode(array(expr))
