"""Tests for table I/O and settings loading. The malformed CSV data is synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from gablemark.settings import HOME_RULES, Boosting, Forest, Settings
from gablemark.sources.file_lines import read_file_lines
from gablemark.sources.files import (
    FORMATS,
    read_with_declared_types,
    read_table,
    write_table,
)
from gablemark.sources.workspace import get_checkpoint_dir
from tests.support import assert_same_rows, values


@pytest.mark.parametrize("file_format", FORMATS)
def test_table_round_trip_preserves_rows(table, tmp_path, file_format):
    rows = [
        (1, 0.1 + 0.2, 'two\nlines, "quoted"'),
        (None, None, " NA "),
        (3, -1e300, None),
    ]
    path = str(tmp_path / "new" / f"rows.{file_format}")
    written_df = write_table(table("n bigint, x double, text string", rows), path)
    assert_same_rows(written_df.collect(), rows)


def test_csv_serializes_arrays_as_json(table, tmp_path):
    written_df = write_table(
        table("errors array<string>", [(["a", "b"],)]), f"{tmp_path}/rows.csv"
    )
    assert values(written_df, "errors") == ['["a","b"]']


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Input not found: .*sales.csv"):
        read_table(spark, str(tmp_path / "sales.csv"))


def test_csv_columns_are_resolved_by_name_and_cast_to_declared_types(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("price,notes,age,bedrooms\n250000,12,NA,3\n")
    df = read_with_declared_types(spark, str(path), HOME_RULES)
    assert [dtype for _, dtype in df.dtypes] == ["double", "string", "double", "bigint"]
    assert df.first().asDict() == {
        "price": 250_000,
        "notes": "12",
        "age": None,
        "bedrooms": 3,
    }


def test_each_csv_file_is_parsed_with_its_own_header(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    (tmp_path / "a.csv").write_text("bedrooms,bathrooms\n" + "4,2\n" * 200)
    (tmp_path / "b [1] 5%.csv").write_text("\N{BOM}bathrooms,age,bedrooms\r\n2,7,4\r\n")
    (tmp_path / "empty.csv").touch()
    df = read_with_declared_types(spark, f"{tmp_path}/*.csv", HOME_RULES)
    assert_same_rows(df.collect(), [(4, 2.0, None)] * 200 + [(4, 2.0, 7.0)])
    assert df.rdd.getNumPartitions() > 3


def test_csv_parses_multiline_fields_empty_quoted_fields_and_short_records(
    spark, tmp_path
):
    path = tmp_path / "sales.csv"
    path.write_text('age,notes,bedrooms\n"","two\nlines, ""quoted""",3\n5,"a\nb"\n6\n')
    expected = [
        (None, 'two\nlines, "quoted"', 3),
        (5.0, "a\nb", None),
        (6.0, None, None),
    ]
    assert_same_rows(
        read_with_declared_types(spark, str(path), HOME_RULES).collect(), expected
    )


@pytest.mark.parametrize("record", ["1,2,3", "1,2,,4", '1,"a\nb",3'])
def test_extra_csv_fields_raise_despite_column_pruning(spark, tmp_path, record):
    path = tmp_path / "sales.csv"
    path.write_text(f"age,notes\n7,fine\n{record}\n")
    with pytest.raises(
        SparkRuntimeException, match="sales.csv has a broken record: 1,"
    ):
        read_with_declared_types(spark, str(path), HOME_RULES).select("age").collect()


def test_mismatched_columns_can_keep_inferred_type_for_validation(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("square_feet,bedrooms,age,price\n900.0,2.5,old,250000\n")
    df = read_with_declared_types(spark, str(path), HOME_RULES, keep_misfits=True)
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "double"]


def test_declared_integers_never_silently_lose_precision(spark, table, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("bedrooms\n3.0\nNaN\n9007199254740993\n")
    assert values(
        read_with_declared_types(spark, str(path), HOME_RULES), "bedrooms"
    ) == [3, None, 2**53 + 1]

    path.write_text("bedrooms\n2.5\n")
    with pytest.raises(
        SparkRuntimeException, match="bedrooms is declared int but holds 2.5"
    ):
        read_with_declared_types(spark, str(path), HOME_RULES).collect()

    write_table(table("bedrooms double", [(2.5,)]), str(tmp_path / "filled"))
    assert values(
        read_with_declared_types(spark, str(tmp_path / "filled"), HOME_RULES),
        "bedrooms",
    ) == [2.5]


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    for name, n_lines in (("long", 400), ("short", 3)):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{n + 1}\n" for n in range(n_lines))
        )
    lines = read_file_lines(spark, f"{tmp_path}/*.csv").toPandas()
    assert sorted(lines.file_id.value_counts()) == [3, 400]
    assert (lines.line_no == lines.line_text.astype(int)).all()


def test_checkpoint_dir_uses_session_config(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("""
        rules.columns.rent = { kind = "float", limits = [1, 9] }
        training.candidates.Quick = { kind = "boosting", n_trees = 7 }
        training.grids.forest = { n_trees = [5, 9], max_depth = [4] }
        """)
    settings = Settings.load(str(path))
    assert (settings.rules["rent"].limits, settings.rules.max_null_share) == (
        [1, 9],
        0.05,
    )
    assert (settings.training.candidates, settings.training.folds) == (
        {"Quick": Boosting(7)},
        5,
    )
    assert settings.training.grid("forest") == [Forest(5, 4), Forest(9, 4)]
    assert len(settings.training.grid("boosting")) == 16


@pytest.mark.parametrize(
    "given",
    [
        {"rule": {}},
        {"training": {"fold": 3}},
        {"training": {"candidates": {"Net": {"kind": "neural"}}}},
        {"training": {"grids": {"forest": {"leaves": [3]}}}},
    ],
)
def test_unknown_settings_are_rejected(given):
    with pytest.raises(ValueError, match="rule|fold|neural|leaves"):
        Settings.from_dict(given)
