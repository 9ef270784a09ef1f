"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
)

from gablemark.functions.sql import quoted
from gablemark.llm.arrays import slice_by_size
from gablemark.operators.lookups import join_lookup, measure
from gablemark.operators.ranking import with_rank

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2_000_000


def column(name: str) -> Column:
    """Return a column reference, quoting the name so that it can contain dots or spaces."""
    return col(quoted(name))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the size limit for Arrow batches sent to Python, unless the session already sets one.

    Spark builds each batch twice off-heap, so at the 64 MiB default a few tasks processing long
    texts can exhaust an executor's memory overhead. The limit does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def apply_text_udf(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = 2**21,
) -> Column:
    """Apply an Arrow function to a text column in size-bounded batches, without splitting values.

    Invalid UTF-8 bytes are replaced with U+FFFD before the function is called.
    """
    limit_arrow_batches(df.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch).fill_null(0))
            for chunk in slice_by_size(sizes, batch_bytes):
                yield func(batch[chunk])
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    # Marked nondeterministic so Catalyst does not inline the UDF into filters and evaluate it twice.
    text_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return text_udf(make_valid_utf8(column(text_col).cast("string")))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add every field of a struct as a column, replacing any column of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_expr)
    field_cols = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_col)


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Column | str
) -> DataFrame:
    """Add ``place``, the zero-based row number within each group, using a distributed sort."""
    # A unique tiebreaker lets the sort spread even identical rows across partitions.
    table = measure(df.withColumn("_serial", monotonically_increasing_id()))
    ranked_df = with_rank(table, [group_col, order_by, "_serial"]).frame
    group_offsets_df = ranked_df.groupBy(group_col).agg(
        F.min("rank_no").alias("_start")
    )
    numbered_df = join_lookup(ranked_df, group_offsets_df, [group_col]).withColumn(
        "place", expr("rank_no - _start")
    )
    return numbered_df.select(*df.columns, "place")
