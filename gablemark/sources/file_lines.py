"""Read incoming CSV files into a DataFrame with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from gablemark.operators.lookups import join_lookup
from gablemark.sources import storage
from gablemark.sources.files import infer_format, read_table, staged
from gablemark.sources.tables import SCHEMAS


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table of lines, or raw CSV files for a path such as ``inbox/*.csv``."""
    if infer_format(path) == "csv":
        return _read_with_line_numbers(spark, path)
    return read_table(spark, path, SCHEMAS["home_file_lines"])


def _read_with_line_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of text files without sorting them, even if a file is split across tasks.

    ``file_id`` hashes the path and modification time, so an overwritten file is treated as new.
    """
    storage.require_path(spark, path)
    modified_at = col("_metadata.file_modification_time")
    lines = staged(
        spark.read.text(path).select(
            xxhash64("_metadata.file_path", modified_at).alias("file_id"),
            col("value").alias("line_text"),
            col("_metadata.file_path").alias("file_name"),
            modified_at.cast("timestamp_ntz").alias("received_at"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("slot"),
        )
    )
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets = lines.groupBy("file_id", "block").agg(
        (running_count - F.max("slot")).alias("shift")
    )
    line_no = (col("slot") + col("shift")).alias("line_no")
    return join_lookup(lines, offsets, ["file_id", "block"]).select(
        "file_id", line_no, "line_text", "file_name", "received_at"
    )
