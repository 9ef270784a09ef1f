"""Tests for table-level validation rules."""

import math

import pytest
from pyspark.sql.functions import lit

from gablemark.operators.validation import ValidationError, validate_table
from gablemark.settings import HOME_RULES, ColumnRule, ValidationRules
from tests.support import HOME_COLUMNS, HOME_SCHEMA

VALID_HOME = dict(
    zip(HOME_COLUMNS, (1850, 3, 2.25, 12.0, "Suburbs", 365_000.0), strict=True)
)


@pytest.fixture
def homes(table):
    """Return a factory that builds 20 valid homes and applies overrides to the first rows."""

    def build_homes(*overrides):
        rows = [VALID_HOME | override for override in overrides] + [VALID_HOME] * (
            20 - len(overrides)
        )
        return table(HOME_SCHEMA, [tuple(row.values()) for row in rows])

    return build_homes


def get_rule_violations(df, rules=HOME_RULES):
    return sorted(
        f"{error.rule}:{error.column_name}"
        for error in validate_table(df, rules).errors
    )


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ([], []),
        ([{"price": 50_000.0, "square_feet": 5000, "age": 0.0}], []),
        ([{"age": None, "location": None}], []),
        ([{"age": None}, {"age": math.nan}], ["nulls:age"]),
        ([{"age": None}] * 20, ["nulls:age"]),
        ([{"price": 49_999.0}], ["below:price"]),
        ([{"price": math.inf}, {"bedrooms": 0}], ["above:price", "below:bedrooms"]),
        ([{"location": "suburbs"}], ["domain:location"]),
    ],
)
def test_reports_all_rule_violations(homes, changes, expected):
    assert get_rule_violations(homes(*changes)) == expected


def test_missing_column_reports_single_error(homes):
    assert get_rule_violations(homes().drop("price")) == ["missing:price"]


def test_empty_table_is_valid(homes):
    assert validate_table(homes().limit(0), HOME_RULES).is_valid


def test_extra_column_is_warning_unless_null_threshold_exceeded(homes):
    report = validate_table(homes().withColumn("lot.size", lit(1)), HOME_RULES)
    assert report.is_valid
    assert [(finding.column_name, finding.severity) for finding in report.findings] == [
        ("lot.size", "warning")
    ]
    assert get_rule_violations(
        homes().withColumn("notes", lit(None).cast("string"))
    ) == ["nulls:notes"]


def test_accepts_int_as_float_but_rejects_float_as_int(homes):
    retyped_df = homes().withColumns({"price": lit(365_000), "bedrooms": lit(3.0)})
    assert get_rule_violations(retyped_df) == ["type:bedrooms"]


def test_string_in_numeric_column_is_type_error(homes):
    assert get_rule_violations(homes().withColumn("age", lit("old"))) == ["type:age"]


def test_any_spark_type_can_be_declared(table):
    rules = ValidationRules([ColumnRule("sold", "boolean"), ColumnRule("day", "date")])
    assert get_rule_violations(
        table("sold boolean, day string", [(True, "x")]), rules
    ) == ["type:day"]


def test_validation_error_lists_all_violations_with_examples(homes):
    overrides = [{"location": "Lakeside", "price": price} for price in (1.0, 7.0, 3e6)]
    report = validate_table(homes(*overrides, {"location": "Hills"}), HOME_RULES)
    assert [finding.message for finding in report.errors] == [
        "location: 4 of 20 rows have invalid values, 2 distinct, such as ['Lakeside', 'Hills']",
        "price: 2 of 20 rows have values below 50000, down to 1.0",
        "price: 1 of 20 rows have values above 2000000, up to 3000000.0",
    ]
    with pytest.raises(ValidationError, match=r"invalid values.*Lakeside.*below 50000"):
        report.raise_if_invalid()
