"""The working directory shared by all executors, used for checkpoints and default output paths."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gablemark.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.gablemark.output.dir"
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

log = logging.getLogger(__name__)
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up beneath ``spark.checkpoint.dir`` on first use.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir:
            if not current_dir.startswith(storage.qualify_path(spark, configured_dir)):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="gablemark-"))
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for an intermediate result."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_output_root(spark: SparkSession) -> str:
    """Return ``spark.gablemark.output.dir`` if set, otherwise the checkpoint directory."""
    return spark.conf.get(OUTPUT_SETTING, None) or get_checkpoint_dir(spark)


def new_run_dir(spark: SparkSession, job_name: str, parent: str | None = None) -> str:
    """Return a unique output path for a run under ``parent`` (default: ``get_output_root``)."""
    parent = parent or get_output_root(spark)
    run_dir = f"{parent}/{job_name}_{datetime.now(UTC):{TIMESTAMP_FORMAT}}_{uuid.uuid4().hex[:8]}"
    log.info("Outputs of %s go to %s", job_name, run_dir)
    return run_dir
