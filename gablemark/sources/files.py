"""Read and write individual tables as Parquet, ORC, JSON Lines or CSV with a header."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from gablemark.functions.sql import literal, quoted, with_sql_columns
from gablemark.operators.validation import check_schema
from gablemark.session import run_concurrently
from gablemark.settings import ColumnRule, ValidationRules
from gablemark.sources import storage
from gablemark.sources.csv_files import (
    DIALECT,
    parse_number_sql,
    read_csv,
    infer_numeric_types,
)
from gablemark.sources.workspace import checkpoint_reliably, new_scratch_dir

COLUMNAR_FORMATS = ("parquet", "orc")
FORMATS = (*COLUMNAR_FORMATS, "json", "csv")

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_PARTITION_BYTES = 64 * 2**10

_WRITE_OPTIONS = {
    "csv": {
        **DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}


def infer_format(path: str) -> str:
    """Infer the file format from the path's extension, defaulting to Parquet."""
    extension = path.rstrip("/").removesuffix(".gz").rpartition(".")[2].lower()
    return extension if extension in FORMATS else "parquet"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table, applying ``schema`` if given. Raise an error if the path does not exist.

    Without a schema, CSV and JSON types are inferred, which requires an extra pass over the data.
    """
    if infer_format(path) != "csv":
        return _read_raw(spark, path, schema)
    raw_df = _read_raw(spark, path)
    if schema is None:
        return infer_numeric_types(raw_df, raw_df.columns)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return raw_df.select(
        *(raw_df[quoted(field.name)].cast(field.dataType) for field in fields)
    )


def read_with_declared_types(
    spark: SparkSession, path: str, rules: ValidationRules, keep_misfits: bool = False
) -> DataFrame:
    """Read a table and cast its columns, matched by name, to the types declared in ``rules``.

    Missing columns are not added, so later validation can report them. Values are never silently
    altered: fractional columns are not truncated even if declared as integers, and strings that
    cannot be parsed fail the job. With ``keep_misfits``, a column with a type mismatch keeps its
    original type instead, so that validation can report it.
    """
    df = _read_raw(spark, path)
    if keep_misfits and infer_format(path) == "csv":
        numeric_cols = [name for name in rules.numeric_names if name in df.columns]
        df = infer_numeric_types(df, numeric_cols)
    mismatched = {
        issue.column_name for issue in check_schema(df.schema, rules) if keep_misfits
    }
    fields = [
        field for field in df.schema if field.name in set(rules.names) - mismatched
    ]
    casts = {
        field.name: _cast_to_declared_sql(field, rules[field.name]) for field in fields
    }
    return with_sql_columns(df, casts)


def _read_raw(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    storage.require_path(spark, path)
    if infer_format(path) == "csv":
        return read_csv(spark, path)
    return spark.read.load(path, infer_format(path), schema)


def _cast_to_declared_sql(field: StructField, rule: ColumnRule) -> str:
    column = quoted(field.name)
    if rule.kind == "int" and isinstance(field.dataType, FractionalType):
        return column
    if not (rule.is_numeric and isinstance(field.dataType, StringType)):
        return f"cast({column} as {rule.sql_type})"
    is_valid, parsed = parse_number_sql(field.name, rule.sql_type)
    error_prefix = literal(f"Column {rule.name} is declared {rule.kind} but holds ")
    return f"if({is_valid}, {parsed}, raise_error({error_prefix} || {column}))"


def count_files(df: DataFrame) -> int:
    """Count the input files without fetching each name from the JVM, as ``inputFiles`` would."""
    return len(df._jdf.inputFiles())


def repartition_small_input(
    df: DataFrame, *keys: str, reused: bool = False
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A file smaller than a row group is read by a single task. Inputs with enough files or bytes to
    be read in parallel, including all large inputs, are returned unchanged. If ``reused`` is set,
    the repartitioned result is checkpointed.
    """
    spark, n_files = df.sparkSession, count_files(df)
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < n_files < n_cores / 2:
        return df
    n_bytes = sum(storage.size_in_bytes(spark, unquote(uri)) for uri in df.inputFiles())
    n_partitions = min(n_cores, n_bytes // _MIN_PARTITION_BYTES)
    if n_partitions <= max(n_files, 2 * n_bytes / _ROW_GROUP_BYTES):
        return df
    repartitioned_df = df.repartition(n_partitions, *keys)
    return checkpoint_reliably(repartitioned_df) if reused else repartitioned_df


def staged(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame in shared storage. Unlike a checkpoint, it stays columnar."""
    return write_table(df, new_scratch_dir(df.sparkSession, "staged"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table, creating its directory, and return a DataFrame that reads it back.

    Fails if the table already exists; use ``SnapshotTable`` for tables that get replaced. For CSV,
    array columns are serialized as JSON strings.
    """
    file_format = infer_format(path)
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    if file_format == "csv" and array_cols:
        df = with_sql_columns(
            df, {name: f"to_json({quoted(name)})" for name in array_cols}
        )
    df.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {})).save(
        path
    )
    read_options = {**DIALECT, "multiLine": "true"} if file_format == "csv" else {}
    return df.sparkSession.read.load(path, file_format, df.schema, **read_options)


def write_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``folder/name``."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{folder}/{name}")

    written_dfs = run_concurrently(
        spark, [partial(build_and_write, name) for name in builders]
    )
    return dict(zip(builders, written_dfs, strict=True))
