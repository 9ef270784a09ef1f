"""Read CSV files into a single DataFrame, parsing each file according to its own header."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import collect_list, monotonically_increasing_id, sort_array

from gablemark.functions.csv_cells import raw_cells
from gablemark.functions.sql import literal, aliased_exprs, quoted, with_sql_columns

DIALECT = {"header": "true", "escape": '"'}

_CORRUPT_RECORD_COLUMN = "_misfit_record"
# Matches a line that ends inside a quoted field.
_OPEN_QUOTE = r'\A(?:(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\z'
_WILDCARD = re.compile(r"([\\*?\[\]{}])")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns and union them by name. Empty and ``NA`` fields are null.

    Columns missing from a file or a short record are null. A record with extra fields fails the
    job. An initial scan finds each file's header and detects multiline fields; only files that
    contain them have to be read by a single task.
    """
    dfs = [
        _read_file_group(spark, group.paths, group.spans_lines)
        for group in _group_files_by_layout(spark, path)
    ]
    if not dfs:
        raise ValueError(f"No CSV header found in {path}")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def parse_number_sql(name: str, sql_type: str) -> tuple[str, str]:
    """Return SQL for whether a string column is castable to a numeric type, and for the cast value.

    Spreadsheets and pandas write nullable integers as 3.0, and missing values as NaN or "".
    """
    column = quoted(name)
    number = f"try_cast({column} as double)"
    is_missing = f"({column} is null or trim({column}) = '' or isnan({number}))"
    is_castable = (
        f"({is_missing} or (try_cast({number} as {sql_type}) = {number}) is true)"
    )
    cast_value = (
        f"coalesce(try_cast({column} as {sql_type}), try_cast({number} as {sql_type}))"
    )
    return is_castable, f"if({is_missing}, null, {cast_value})"


def infer_numeric_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each given string column to ``bigint``, or else ``double``, if all values allow it."""
    candidates = [
        (name, *parse_number_sql(name, sql_type))
        for name in columns
        for sql_type in ("double", "bigint")
    ]
    if not candidates:
        return df
    failure_counts = df.selectExpr(
        *(f"count_if(not {is_castable})" for _, is_castable, _ in candidates)
    ).first()
    casts = {
        name: expr
        for (name, _, expr), n in zip(candidates, failure_counts, strict=True)
        if not n
    }
    return with_sql_columns(df, casts)


def _group_files_by_layout(spark: SparkSession, path: str) -> list[Row]:
    lines = spark.read.text(path).where("trim(value) != ''")
    indexed_lines = lines.select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("slot"),
    )
    agg_exprs = aliased_exprs(
        header="min_by(value, struct(file_block_start, slot))",
        spans_lines=f"""any(contains(value, '"') and value rlike {literal(_OPEN_QUOTE)})""",
    )
    files = indexed_lines.groupBy("file_path").agg(*agg_exprs)
    paths = sort_array(collect_list("file_path")).alias("paths")
    return sorted(
        files.groupBy("header", "spans_lines").agg(paths).collect(),
        key=lambda row: row.paths,
    )


def _read_file_group(
    spark: SparkSession, uris: Sequence[str], multiline: bool
) -> DataFrame:
    paths = [_WILDCARD.sub(r"\\\1", unquote(uri)) for uri in uris]
    # Disable column pruning so that the parser detects extra fields.
    options = {
        **DIALECT,
        "nullValue": "NA",
        "multiLine": multiline,
        "columnPruning": False,
    }
    schema = spark.read.options(**options).csv(paths[0]).schema
    n_columns = len(schema)
    records = spark.read.options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    ).csv(paths, schema.add(_CORRUPT_RECORD_COLUMN, "string"))
    error_message = f"_metadata.file_name || ' has a broken record: ' || left({_CORRUPT_RECORD_COLUMN}, 200)"
    is_short = f"size({raw_cells(f'trim(trailing chr(10) || chr(13) from {_CORRUPT_RECORD_COLUMN})')}) < {n_columns}"
    is_valid = f"if({_CORRUPT_RECORD_COLUMN} is null or {is_short}, true, raise_error({error_message}))"
    return records.where(is_valid).drop(_CORRUPT_RECORD_COLUMN)
