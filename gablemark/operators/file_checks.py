"""Validate each delivered file against the declared columns, types, null limit, ranges and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_element_at

from gablemark.functions import csv_cells
from gablemark.functions.logic import first_match_sql, matching_names_sql
from gablemark.functions.sql import array_literal_sql, is_in_sql, literal, aliased_exprs
from gablemark.operators.deliveries import (
    HEADER_LINE,
    DeliveredFiles,
    header_names_sql,
    header_index_sql,
)
from gablemark.settings import ValidationRules


def header_report(lines: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Report ``status``, ``column_no`` and ``passed`` per file and expected or delivered column."""
    status = f"""case
        when place < 0 then 'missing'
        when {is_in_sql("column_name", expected)} then 'present'
        else 'extra' end"""
    # Deduplicate to two rows per file first, because max() on a string forces a sort aggregate.
    headers = (
        lines.selectExpr(
            "file_id", f"if(line_no = {HEADER_LINE}, line_text, null) as header"
        )
        .distinct()
        .groupBy("file_id")
        .agg(F.max("header").alias("header"))
        .selectExpr("file_id", f"{header_names_sql('header')} as names")
    )
    return _explode_columns(headers, expected).selectExpr(
        "file_id",
        "column_name",
        f"{status} as status",
        "nullif(place + 1, 0) as column_no",
        "place >= 0 as passed",
    )


def find_files_missing_columns(
    deliveries: DeliveredFiles, required: Sequence[str]
) -> DataFrame:
    """Return the files that lack required columns, each with its sorted ``missing_columns``."""
    files = deliveries.with_names(deliveries.lines.select("file_id").distinct())
    missing_sql = (
        f"array_except({array_literal_sql(sorted(required))}, names) as missing_columns"
    )
    return files.selectExpr("file_id", missing_sql).filter("size(missing_columns) > 0")


def infer_column_types(deliveries: DeliveredFiles, rules: ValidationRules) -> DataFrame:
    """Infer the type of each declared column in a file and check it against the declared type."""
    profiles = _profile_columns(deliveries, rules).filter(
        "place >= 0 and declared_type is not null"
    )
    return profiles.selectExpr(
        "file_id",
        "column_name",
        "declared_type",
        "found_type",
        """found_type in (declared_type, 'empty')
            or (found_type = 'int' and declared_type = 'float') as passed""",
    )


def file_verdicts(deliveries: DeliveredFiles, rules: ValidationRules) -> DataFrame:
    """Validate each file, returning ``n_rows``, ``errors``, ``is_valid`` and ``extra_columns``."""
    limits = {
        _is_column(rule.name): rule.limits for rule in rules.columns if rule.limits
    }
    lower = first_match_sql((is_column, low) for is_column, (low, _) in limits.items())
    upper = first_match_sql(
        (is_column, high) for is_column, (_, high) in limits.items()
    )
    violations = {
        "missing": "place < 0",
        "type": """declared_type in ('int', 'float')
            and found_type not in (declared_type, 'int', 'empty')""",
        "nulls": f"place >= 0 and null_share > {literal(rules.max_null_share)}",
        "below": f"profile.lowest < {lower}",
        "above": f"profile.highest > {upper}",
        "domain": "array_contains(profile.broken_domains, column_name)",
    }
    errors_sql = f"transform({matching_names_sql(violations)}, rule -> rule || ':' || column_name)"
    agg_exprs = aliased_exprs(
        errors=f"sort_array(flatten(collect_list({errors_sql})))",
        extra_columns="sort_array(collect_list(column_name) filter (where declared_type is null))",
    )
    return (
        _profile_columns(deliveries, rules)
        .groupBy("file_id", "n_rows")
        .agg(*agg_exprs)
        .selectExpr(
            "file_id",
            "n_rows",
            "errors",
            "size(errors) = 0 as is_valid",
            "extra_columns",
        )
    )


def _is_column(name: str) -> str:
    return f"column_name = {literal(name)}"


def _explode_columns(files: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return a row per file and expected or delivered ``column_name``, with its index in ``place``."""
    explode_sql = (
        f"explode(array_union(names, {array_literal_sql(expected)})) as column_name"
    )
    return files.selectExpr("*", explode_sql).selectExpr(
        "*", f"{header_index_sql('column_name')} as place"
    )


def _profile_columns(deliveries: DeliveredFiles, rules: ValidationRules) -> DataFrame:
    """Profile the values of each declared or delivered column in each file."""
    agg_exprs = aliased_exprs(
        n_rows="max(n_cells)",
        by_place="map_from_entries(collect_list(struct(place, profile)))",
    )
    file_profiles = (
        _profile_by_position(deliveries, rules).groupBy("file_id").agg(*agg_exprs)
    )
    declared_type = first_match_sql(
        (_is_column(rule.name), rule.kind) for rule in rules.columns
    )
    return (
        _explode_columns(deliveries.with_names(file_profiles), rules.names)
        .withColumn("profile", try_element_at("by_place", "place"))
        .selectExpr(
            "* except (names, by_place)",
            f"{declared_type} as declared_type",
            "coalesce(profile.found_type, 'empty') as found_type",
            "try_divide(n_rows - coalesce(profile.n_values, 0), n_rows) as null_share",
        )
    )


def _profile_by_position(
    deliveries: DeliveredFiles, rules: ValidationRules
) -> DataFrame:
    """Aggregate cells by column position, avoiding a column name lookup for every cell.

    Headers and skipped lines are included but not counted, so files without data rows still appear.
    """
    domain_violations = {
        rule.name: f"bool_or(not {is_in_sql('text', map(str, rule.allowed))})"
        for rule in rules.columns
        if rule.allowed
    }
    profile = f"""struct(
        count(text) as n_values,
        case when count(text) = 0 then 'empty'
            when count(number) < count(text) then 'str'
            when bool_or(contains(text, '.')) then 'float'
            else 'int' end as found_type,
        min(number) as lowest,
        max(number) as highest,
        {matching_names_sql(domain_violations)} as broken_domains)"""
    return (
        deliveries.split()
        .selectExpr(
            "file_id",
            "is_row",
            "posexplode(if(is_row, cells, array(''))) (place, cell)",
        )
        .selectExpr("*", f"{csv_cells.cell_text('cell')} as text")
        .selectExpr("*", f"{csv_cells.typed_value('text', 'float')} as number")
        .groupBy("file_id", "place")
        .agg(*aliased_exprs(n_cells="count_if(is_row)", profile=profile))
    )
