"""Spark session setup and utilities."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries. These options cut the per-query overhead of call-site tracking,
    # verbose plan descriptions and recompiling generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None,
    options: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the ``spark-submit`` setting applies.

    ``memory`` sets the driver heap size, but only if this call launches the JVM.
    """
    builder = SparkSession.builder.appName("gablemark")
    if master:
        builder = builder.master(master)
    if memory and "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config("spark.driver.memory", memory)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too. On
    failure, actions that have not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes, since a model must fit in both."""
    sc = spark.sparkContext
    driver_heap = sc._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if sc._jsc.isLocal():
        return driver_heap
    return min(
        driver_heap,
        sc._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") * 2**20,
    )


def task_heap_bytes(spark: SparkSession) -> int:
    """Return the executor heap size per task. May underestimate if executor cores are not set."""
    sc = spark.sparkContext
    if sc._jsc.isLocal():
        return heap_bytes(spark) // sc.defaultParallelism
    conf = sc._jsc.getConf()
    cores = conf.getInt("spark.executor.cores", sc.defaultParallelism)
    return conf.getSizeAsMb("spark.executor.memory", "1g") * 2**20 // cores


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
