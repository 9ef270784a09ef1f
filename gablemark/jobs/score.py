"""Batch scoring jobs that write predictions and quarantine unscorable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablemark.jobs.ingest import read_input_files
from gablemark.jobs.previews import log_preview
from gablemark.models.design import filter_unscorable_rows
from gablemark.models.price_model import PriceModel
from gablemark.models.scoring import predict_scorable
from gablemark.operators.file_checks import find_files_missing_columns
from gablemark.settings import HOME_RULES, ValidationRules
from gablemark.sources.files import (
    COLUMNAR_FORMATS,
    FORMATS,
    read_with_declared_types,
    staged,
    write_tables,
)
from gablemark.sources.stored_tables import SnapshotTable


def write_scores(
    model: PriceModel, df: DataFrame, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``output_dir/scored.<format>`` and ``output_dir/quarantine``; return the scored rows.

    The result contains all input columns, derived features and predictions. For text formats, the
    scored rows are staged as Parquet first so that scoring runs only once.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    scored_df = predict_scorable(model, df)
    table_name = f"scored.{file_format}"
    is_columnar = file_format in COLUMNAR_FORMATS
    output_df = scored_df if is_columnar else staged(scored_df)
    tables = {
        table_name: lambda: output_df,
        "quarantine": lambda: filter_unscorable_rows(df, model.spec),
    }
    written_df = write_tables(df.sparkSession, output_dir, tables)[table_name]
    result_df = written_df if is_columnar else output_df
    log_preview(
        "First scored rows",
        result_df.select(*model.spec.required, "predicted_price"),
        5,
    )
    return result_df


def score_table(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_dir: str,
    file_format: str = "csv",
    rules: ValidationRules = HOME_RULES,
) -> DataFrame:
    """Score a stored table with a saved model. Input missing a required column is rejected."""
    model = PriceModel.load(spark, model_path)
    df = read_with_declared_types(
        spark, SnapshotTable(spark, input_path).location(), rules
    )
    return write_scores(model, df, output_dir, file_format)


def score_files(
    spark: SparkSession, input_path: str, model: PriceModel, output_dir: str
) -> DataFrame:
    """Score CSV files, parsing each with its own header, and return ``output_dir/scored.csv``.

    ``refused_files`` lists the required columns missing from each file. Unparseable lines are
    written to ``unreadable_lines`` and unscorable rows to ``quarantine``.
    """
    spec = model.spec
    input_files = read_input_files(spark, input_path)
    column_types = dict.fromkeys(spec.base, "float") | dict.fromkeys(
        spec.categories, "str"
    )
    parsed_df = staged(input_files.typed_rows(column_types, complete_files_only=True))
    scored_df = predict_scorable(model, parsed_df.drop("bad_columns"))
    tables = {
        "scored.csv": lambda: scored_df,
        "quarantine": lambda: filter_unscorable_rows(parsed_df, spec),
        "refused_files": lambda: find_files_missing_columns(input_files, spec.required),
        "unreadable_lines": input_files.skipped_lines,
    }
    return write_tables(spark, output_dir, tables)["scored.csv"]
