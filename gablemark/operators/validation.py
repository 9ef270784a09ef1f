"""Validate tables, groups and individual rows against declared rules.

Each check runs as one aggregation regardless of the number of rules, and reports every violation
instead of failing fast. NaN counts as missing; infinities are treated as ordinary values.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, desc, expr, lit, size, try_divide
from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

from gablemark.functions.logic import all_of_sql, matching_names
from gablemark.functions.sql import literal, quoted
from gablemark.operators.lookups import measure
from gablemark.operators.missing import floating_columns
from gablemark.session import create_small_dataframe
from gablemark.settings import ColumnRule, ValidationRules

log = logging.getLogger(__name__)

ERROR, WARNING = "error", "warning"
_ACCEPTED_TYPES = {"int": IntegralType, "float": NumericType, "str": StringType}
_EXAMPLES_PER_MESSAGE = 20


class Finding(NamedTuple):
    """A rule violation in a column. Only errors make a table invalid; warnings do not."""

    rule: str
    column_name: str
    message: str
    severity: str = ERROR


class ValidationError(ValueError):
    """Raised when the input fails validation. ``report`` holds all findings."""

    def __init__(self, report: ValidationReport):
        super().__init__(
            "Validation failed: " + "; ".join(e.message for e in report.errors)
        )
        self.report = report


@dataclass(frozen=True)
class ValidationReport:
    """Validation findings, with the table's row count and per-column missing value counts."""

    findings: Sequence[Finding]
    n_rows: int
    n_missing: Mapping[str, int]

    @property
    def errors(self) -> list[Finding]:
        return [finding for finding in self.findings if finding.severity == ERROR]

    @property
    def is_valid(self) -> bool:
        return not self.errors

    def raise_if_invalid(self) -> None:
        if self.errors:
            raise ValidationError(self)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "rule string, column_name string, message string, severity string"
        return create_small_dataframe(spark, self.findings, schema)


def validate_table(df: DataFrame, rules: ValidationRules) -> ValidationReport:
    """Validate columns, types, null ratios, ranges and allowed values, and log the findings.

    An undeclared column is only a warning, but the null ratio limit still applies to it.
    """
    predicates = {("nulls", name): _is_missing_sql(df, name) for name in df.columns}
    predicates |= _build_violation_predicates(df, rules)
    count_exprs = (f"count_if({predicate})" for predicate in predicates.values())
    min_max_sql = ", ".join(
        f"{literal(name)}, array(min({_to_double_sql(name)}), max({_to_double_sql(name)}))"
        for rule, name in predicates
        if rule == "below"
    )
    n_rows, min_max, *count_values = df.selectExpr(
        "count(*)", f"map({min_max_sql})", *count_exprs
    ).first()
    counts = dict(zip(predicates, count_values, strict=True))
    findings = list(check_schema(df.schema, rules))
    findings += _check_values(df, rules, n_rows, counts, min_max)
    for finding in findings:
        log.log(
            logging.ERROR if finding.severity == ERROR else logging.WARNING,
            finding.message,
        )
    n_missing = {name: counts["nulls", name] for name in df.columns}
    return ValidationReport(findings, n_rows, n_missing)


def check_schema(schema: StructType, rules: ValidationRules) -> Iterator[Finding]:
    """Yield findings for missing, mistyped and extra columns. Float columns also accept integers."""
    for rule in rules.columns:
        if rule.name not in schema.names:
            yield Finding(
                "missing", rule.name, f"Required column {rule.name} is absent"
            )
            continue
        actual_type = schema[rule.name].dataType
        is_compatible = isinstance(actual_type, _ACCEPTED_TYPES.get(rule.kind, ()))
        if not is_compatible and actual_type.simpleString() != rule.kind:
            message = f"{rule.name} is stored as {actual_type.simpleString()}, not as {rule.kind}"
            yield Finding("type", rule.name, message)
    for name in schema.names:
        if name not in rules.names:
            yield Finding("extra", name, f"Column {name} is not declared", WARNING)


def _check_values(
    df: DataFrame,
    rules: ValidationRules,
    n_rows: int,
    counts: Mapping[tuple[str, str], int],
    min_max: Mapping[str, Sequence[float]],
) -> Iterator[Finding]:
    for (rule, name), n in counts.items():
        if not n or (rule == "nulls" and n / n_rows <= rules.max_null_share):
            continue
        if rule == "nulls":
            detail = f"missing values, over the limit of {rules.max_null_share:.1%}"
        elif rule == "domain":
            invalid_values = measure(count_invalid_values(df, rules[name]))
            most_frequent = invalid_values.frame.orderBy(desc("n_rows"), quoted(name))
            examples = [value for value, _ in most_frequent.take(_EXAMPLES_PER_MESSAGE)]
            detail = (
                f"invalid values, {invalid_values.n_rows} distinct, such as {examples}"
            )
        elif rule == "below":
            detail = f"values below {rules[name].limits[0]}, down to {min_max[name][0]}"
        else:
            detail = f"values above {rules[name].limits[1]}, up to {min_max[name][1]}"
        yield Finding(rule, name, f"{name}: {n} of {n_rows} rows have {detail}")


def _is_missing_sql(df: DataFrame, name: str) -> str:
    nan_clause = f" or isnan({quoted(name)})" if name in floating_columns(df) else ""
    return f"{quoted(name)} is null{nan_clause}"


def _to_double_sql(name: str) -> str:
    return f"nanvl(try_cast({quoted(name)} as double), null)"


def _not_allowed_sql(rule: ColumnRule) -> str:
    allowed = ", ".join(literal(str(value)) for value in rule.allowed)
    return f"string({quoted(rule.name)}) not in ({allowed})"


def _build_violation_predicates(
    df: DataFrame, rules: ValidationRules
) -> dict[tuple[str, str], str]:
    """Map each row-level ``(rule, column)`` to a SQL predicate that matches violating rows."""
    predicates = {}
    for rule in rules.columns:
        if rule.name in df.columns and rule.limits:
            lower, upper = map(literal, rule.limits)
            predicates["below", rule.name] = f"{_to_double_sql(rule.name)} < {lower}"
            predicates["above", rule.name] = f"{_to_double_sql(rule.name)} > {upper}"
        if rule.name in df.columns and rule.allowed:
            predicates["domain", rule.name] = _not_allowed_sql(rule)
    return predicates


def with_violation_reasons(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Add ``reasons``, each row's violations (if any) as sorted ``rule:column`` strings."""
    predicates = {
        ":".join(key): predicate
        for key, predicate in _build_violation_predicates(df, rules).items()
    }
    return df.withColumn("reasons", matching_names(predicates))


def split_by_validity(
    df: DataFrame, rules: ValidationRules
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows unchanged and the invalid rows with their ``reasons``."""
    is_valid = all_of_sql(
        f"({predicate}) is not true"
        for predicate in _build_violation_predicates(df, rules).values()
    )
    return df.filter(is_valid), with_violation_reasons(
        df.filter(f"not ({is_valid})"), rules
    )


def validate_groups(
    df: DataFrame, keys: Sequence[str], rules: ValidationRules
) -> DataFrame:
    """Validate the declared columns of each group independently. Supports streaming DataFrames.

    Returns the keys, ``n_rows``, ``errors`` as sorted ``rule:column`` strings, and ``is_valid``.
    """
    violations = {
        ":".join(key): f"bool_or({predicate})"
        for key, predicate in _build_violation_predicates(df, rules).items()
    }
    for name in rules.names:
        if name in df.columns:
            null_ratio = f"count_if({_is_missing_sql(df, name)}) / count(*)"
            violations[f"nulls:{name}"] = (
                f"{null_ratio} > {literal(rules.max_null_share)}"
            )
        else:
            violations[f"missing:{name}"] = "true"
    errors = matching_names(violations).alias("errors")
    report = df.groupBy(*keys).agg(count("*").alias("n_rows"), errors)
    return report.withColumn("is_valid", size("errors") == 0)


def null_ratio_report(df: DataFrame, threshold: float) -> DataFrame:
    """Report missing values per column; only a null ratio strictly above ``threshold`` fails."""
    counts_sql = ", ".join(
        f"struct({literal(name)} as column_name, count(*) as n_rows, "
        f"count_if({_is_missing_sql(df, name)}) as n_null)"
        for name in df.columns
    )
    null_ratio = try_divide("n_null", "n_rows")
    return df.selectExpr(f"inline(array({counts_sql}))").withColumns(
        {
            "null_share": null_ratio,
            "passed": coalesce(null_ratio <= threshold, lit(True)),
        }
    )


def range_report(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Report the min, max and out-of-range counts of each column with declared limits."""
    stat_structs = []
    for rule in rules.columns:
        if rule.limits and rule.name in df.columns:
            value_sql, (lower, upper) = _to_double_sql(rule.name), map(
                literal, map(float, rule.limits)
            )
            stat_structs.append(f"""struct({literal(rule.name)} as column_name,
                    {lower} as lower_limit, {upper} as upper_limit,
                    min({value_sql}) as min_value, max({value_sql}) as max_value,
                    count_if({value_sql} < {lower}) as n_below,
                    count_if({value_sql} > {upper}) as n_above)""")
    report = df.selectExpr(f"inline(array({', '.join(stat_structs)}))")
    return report.withColumn("passed", expr("n_below + n_above = 0"))


def count_invalid_values(df: DataFrame, rule: ColumnRule) -> DataFrame:
    """Return each non-null value outside the allowed set, with its count in ``n_rows``."""
    invalid_df = df.filter(_not_allowed_sql(rule))
    return invalid_df.groupBy(quoted(rule.name)).agg(count("*").alias("n_rows"))
