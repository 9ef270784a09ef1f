"""Start streaming jobs whose micro-batches are committed idempotently by batch ID.

On restart, Spark replays any in-flight batch with the same ID and the same rows. The stored tables
skip batch IDs that they have already committed, so no rows are lost or duplicated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its stored output."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes each batch's new or updated rows to ``process_batch``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it
    terminates after processing all available data. ``state_partitions`` caps the partition count
    of aggregation state, since the session's shuffle setting, tuned for full tables, is too high.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    if state_partitions:
        stream_df = _cap_shuffle_partitions(stream_df, state_partitions)
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def _cap_shuffle_partitions(stream_df: DataFrame, n_partitions: int) -> DataFrame:
    """Cap the stream's shuffle partitions in an isolated session, leaving other queries as is."""
    spark = stream_df.sparkSession
    isolated = spark.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - isolated.conf.getAll.items():
        # A session may list SparkContext settings, which already apply and cannot be set.
        with suppress(AnalysisException):
            isolated.conf.set(key, value)
    isolated.conf.set(
        _SHUFFLE_PARTITIONS, min(n_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    )
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
