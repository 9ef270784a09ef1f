"""File-based streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from gablemark.sources import storage
from gablemark.sources.tables import SCHEMAS, load_table, table_path

_FILE_BYTES = 128 * 2**20


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a directory using the table's declared schema."""
    storage.require_path(spark, source_dir)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    min_batches: int = 3,
    batch_bytes: int = 2**36,
) -> DataFrame:
    """Replay a stored table as a stream in ``received_at`` order, to backfill a job.

    Rows are copied unchanged to files under ``work_dir``, range-partitioned by arrival time. They
    are read in ``min_batches`` micro-batches, or more to limit each to about ``batch_bytes``.
    """
    df = load_table(spark, data_dir, table)
    replay_dir = f"{work_dir}/{table}_by_arrival"
    n_bytes = storage.size_in_bytes(spark, table_path(data_dir, table))
    n_batches = max(min_batches, math.ceil(n_bytes / batch_bytes))
    files_per_batch = max(1, math.ceil(n_bytes / n_batches / _FILE_BYTES))
    if not storage.exists(spark, replay_dir):
        with storage.committed_folder(spark, replay_dir) as staging_dir:
            # Also partition by the ID column to avoid skew when many rows share a timestamp.
            partitioned_df = df.repartitionByRange(
                n_batches * files_per_batch, "received_at", df[0]
            )
            partitioned_df.write.parquet(staging_dir)
            # The file source processes files in order of modification time.
            storage.set_mtimes_in_name_order(spark, staging_dir)
    return read_stream(spark, replay_dir, table, files_per_batch)
