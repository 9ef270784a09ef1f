"""Jobs that ingest input files and quarantine data that fails validation."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, size

from gablemark.operators.deliveries import DeliveredFiles
from gablemark.operators.file_checks import file_verdicts
from gablemark.operators.lookups import MaterializedTable, measure
from gablemark.operators.validation import split_by_validity
from gablemark.session import run_concurrently
from gablemark.settings import HOME_RULES, ValidationRules
from gablemark.sources.file_lines import read_file_lines
from gablemark.sources.files import write_table, write_tables
from gablemark.sources.stored_tables import BatchTable

log = logging.getLogger(__name__)


def read_input_files(spark: SparkSession, input_path: str) -> DeliveredFiles:
    """Read input files from a stored table of lines or a glob such as ``inbox/*.csv``."""
    return DeliveredFiles.of(read_file_lines(spark, input_path))


def validate_files(
    spark: SparkSession, input_path: str, rules: ValidationRules = HOME_RULES
) -> DataFrame:
    """Validate each input file, listing all its errors and warning about extra columns."""
    return _validate_files(read_input_files(spark, input_path), rules).frame


def _validate_files(
    input_files: DeliveredFiles, rules: ValidationRules
) -> MaterializedTable:
    results = measure(
        file_verdicts(input_files, rules),
        invalid=count_if(~col("is_valid")),
        with_extras=count_if(size("extra_columns") > 0),
        example=F.max(get("extra_columns", 0)),
    )
    metrics = results.figures
    log.info("%d of %d files are invalid", metrics["invalid"], results.n_rows)
    if metrics["with_extras"]:
        log.warning(
            "%(with_extras)d files have extra columns, such as %(example)r", metrics
        )
    return results


def ingest_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rules: ValidationRules = HOME_RULES,
) -> DataFrame:
    """Load each valid file into ``output_dir/sales`` exactly once and return the full table.

    Invalid files are listed in ``rejected_files`` with their errors, and their raw lines are
    written to ``rejected_lines``. Each run first records its validation results in ``files``, then
    loads any pending batches. A rerun therefore resumes an interrupted run and validates only new
    files.
    """
    input_files = read_input_files(spark, input_path)
    manifest, sales, rejected_files, rejected_lines = (
        BatchTable(spark, f"{output_dir}/{name}")
        for name in ("files", "sales", "rejected_files", "rejected_lines")
    )

    is_first_run = not manifest.numbers()
    new_results = _validate_files(
        input_files if is_first_run else input_files.without(manifest.read()), rules
    )
    if new_results.n_rows or is_first_run:
        manifest.append(manifest.next_number(), new_results.frame)

    def parse_valid_files(results_df: DataFrame) -> DataFrame:
        valid_files = input_files.only(results_df.filter("is_valid"))
        return valid_files.typed_rows(_get_column_types(rules)).drop("bad_columns")

    transforms = {
        sales: parse_valid_files,
        rejected_files: lambda results_df: results_df.filter("not is_valid").drop(
            "is_valid"
        ),
        rejected_lines: lambda results_df: input_files.only(
            results_df.filter("not is_valid")
        ).lines,
    }

    def load_pending_batches(table: BatchTable) -> None:
        for batch_id in sorted(set(manifest.numbers()) - set(table.numbers())):
            table.append(batch_id, transforms[table](manifest.read([batch_id])))

    run_concurrently(
        spark, [partial(load_pending_batches, table) for table in transforms]
    )
    return sales.read()


def load_rows(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    rules: ValidationRules = HOME_RULES,
) -> DataFrame:
    """Return typed rows from all files, valid or not, and quarantine unparseable lines."""
    input_files = read_input_files(spark, input_path)
    write_table(input_files.skipped_lines(), quarantine_path)
    return input_files.typed_rows(_get_column_types(rules))


def _get_column_types(rules: ValidationRules) -> dict[str, str]:
    return {rule.name: rule.kind for rule in rules.columns}


def quarantine_rows(
    df: DataFrame, output_dir: str, rules: ValidationRules = HOME_RULES
) -> DataFrame:
    """Write valid rows to ``output_dir/good``, the rest to ``quarantine``; return the latter."""
    valid_df, invalid_df = split_by_validity(df, rules)
    tables = {"good": lambda: valid_df, "quarantine": lambda: invalid_df}
    return write_tables(df.sparkSession, output_dir, tables)["quarantine"]
