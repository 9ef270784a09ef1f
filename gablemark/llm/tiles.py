"""All-pairs comparison of two arbitrarily large sets of rows in bounded-size tiles."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from gablemark.operators.lookups import join_lookup


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_load: int,
) -> DataFrame:
    """Compare each probe-target pair within a group in exactly one task.

    ``df`` must have the columns ``group``, ``id``, ``load``, ``is_probe`` and ``is_target``, plus
    any that ``compare(probes, targets)`` needs. Each side of a group is hashed into buckets with a
    total load of about ``tile_load``, and each pair of buckets is one tile. This spreads a skewed
    group across many tasks without materializing the cross join. ``df`` is read twice.
    """

    def count_buckets(side_col: str):
        return ceil(F.sum(when(col(side_col), col("load"))) / tile_load)

    grid_sizes = df.groupBy("group").agg(
        count_buckets("is_probe").alias("height"),
        count_buckets("is_target").alias("width"),
    )
    # Salting with the partition id spreads even duplicate rows and is stable across task retries.
    salted = df.withColumn("draw", xxhash64("id", spark_partition_id()))
    bucketed = join_lookup(
        salted, grid_sizes.filter("height * width > 0"), ["group"]
    ).withColumns({"y": pmod("draw", "height"), "x": pmod("draw", "width")})
    tile_ids = expr(
        "array_union(if(is_probe, sequence(y * width, y * width + width - 1), array()),"
        " if(is_target, sequence(x, (height - 1) * width + x, width), array()))"
    )
    side_flags = {
        "is_probe": expr("is_probe and tile div width = y"),
        "is_target": expr("is_target and tile % width = x"),
    }
    replicated = bucketed.withColumn("tile", explode(tile_ids)).withColumns(side_flags)

    def compare_tile(tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["is_probe"])
        targets = tile.filter(tile["is_target"])
        return (
            compare(probes, targets) if len(probes) and len(targets) else pa.table({})
        )

    by_tile = replicated.select(*df.columns, "tile").groupBy("group", "tile")
    return by_tile.applyInArrow(compare_tile, schema)
