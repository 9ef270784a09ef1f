"""Mix sources to target weights using full epochs plus a weighted sample for the remainder."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    try_divide,
    when,
)

from gablemark.functions.hashing import uniform_draw
from gablemark.llm.frames import column, with_group_row_number
from gablemark.operators.lookups import (
    MaterializedTable,
    join_lookup,
    null_safe_join,
    measure,
)
from gablemark.operators.ranking import with_rank
from gablemark.settings import SEED
from gablemark.sources.files import staged

MIN_QUALITY = 1e-9
_ADDED_COLUMNS = ("source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def prose_ratio(text: Column) -> Column:
    """Return the fraction of bytes in letters and whitespace, as a heuristic quality weight."""
    non_prose = regexp_replace(text, r"[\p{L}\s]+", "")
    return 1 - try_divide(octet_length(non_prose), octet_length(text))


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources = measure(docs.select(column(source_col).alias("source")).distinct())
    ranked = with_rank(sources, [asc_nulls_last("source")]).frame
    weight_idx = ((col("rank_no") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    quality_col: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and each row's number of ``copies`` in the mix.

    A budget of ``total_share`` times the corpus size is allocated by ``weights(source, weight)``.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources. Every document is included once per full epoch. The remainder is filled by
    Efraimidis-Spirakis sampling: documents are ordered by an exponential variate divided by their
    quality, and selected while that brings the total closer to the target. Each source is therefore
    within half a document of its target, and results are deterministic regardless of partitioning.

    To avoid sorting an entire source, sizes are summed per narrow key range, and only the range in
    which the budget is exhausted is sorted. The documents themselves are not shuffled.

    Null is treated as a regular source, and sources without a positive weight get no copies. A null
    or negative size counts as 0. A quality that is not a finite positive number counts as
    ``MIN_QUALITY``. Duplicate rows and rows with null ids are treated as separate documents.
    Existing columns with the output names are replaced, other columns are preserved, and empty
    input returns no rows.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("total_share and max_epochs must not be negative")
    rows = _with_sampling_keys(docs, id_col, source_col, size_col, quality_col, seed)
    sampling_keys = staged(rows.select("source", "size", "key"))
    sources = _compute_source_totals(sampling_keys, weights)
    # Trades off the number of ranges against documents per range; does not affect the result.
    ranges_per_unit = max(16, math.isqrt(sources.figures["most_docs"] or 0) // 4)
    key_range = floor(col("key") * ranges_per_unit)
    sampling_keys = sampling_keys.withColumn("range", key_range)
    plans = _with_cutoff_keys(
        _build_sampling_plans(
            _compute_targets(sources, total_share, max_epochs), sampling_keys
        ),
        sampling_keys,
    )

    with_plans = join_lookup(rows.withColumn("range", key_range), plans, ["source"])
    within_cutoff = (
        "range < last_range or key < last.key or (key = last.key and size <= last.size)"
    )
    flagged_rows = with_plans.withColumn("drawn", expr(within_cutoff))
    if plans.figures["n_tied"]:
        # The cutoff falls among duplicate rows with identical keys, so break ties by row number.
        is_tied = expr("last.is_split is true and key = last.key and size = last.size")
        tied_rows = with_group_row_number(
            with_plans.filter(is_tied), "source", expr("xxhash64(string(row))")
        )
        tied_rows = tied_rows.withColumn("drawn", expr("place < last.n_drawn")).drop(
            "place"
        )
        flagged_rows = flagged_rows.filter(~is_tied).unionByName(tied_rows)
    copies = col("epochs") + when(col("drawn"), 1).otherwise(0)
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return flagged_rows.withColumn("copies", copies).select(
        *input_cols, *_ADDED_COLUMNS
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each ``mix_sources`` row ``copies`` times, adding a zero-based ``epoch`` column."""
    selected = mixed.filter("copies > 0")
    return selected.withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))


def _with_sampling_keys(
    docs: DataFrame,
    id_col: str,
    source_col: str,
    size_col: str,
    quality_col: str | None,
    seed: int,
) -> DataFrame:
    """Pack each document into a ``row`` struct and add the logarithm of its sampling key.

    The log key has a density of at most 1/e for any quality distribution, which avoids range skew.
    """
    quality = column(quality_col).cast("double") if quality_col else lit(1.0)
    is_valid = (quality > MIN_QUALITY) & (quality < math.inf)
    rows = docs.select(
        struct("*").alias("row"),
        column(id_col).alias("id"),
        column(source_col).alias("source"),
        greatest(column(size_col).cast("long"), lit(0)).alias("size"),
        when(is_valid, quality).otherwise(MIN_QUALITY).alias("quality"),
    )
    uniform = greatest(uniform_draw(["id", "quality"], seed, "mix"), lit(2.0**-54))
    return rows.withColumn("key", log(-log(uniform)) - log("quality"))


def _compute_source_totals(
    sampling_keys: DataFrame, weights: DataFrame
) -> MaterializedTable:
    totals = sampling_keys.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    return measure(
        null_safe_join(totals, source_weights, ["source"], "left"),
        size=F.sum("source_size"),
        most_docs=F.max("n_docs"),
    )


def _compute_targets(
    sources: MaterializedTable, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate by water-filling: raise the target per unit weight until no new source is capped."""
    budget = total_share * (sources.figures["size"] or 0)
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_size, uncapped_weight = sources.frame.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_size or 0)) / uncapped_weight) <= level
        ):
            break
        level = next_level
    target = least(cap, coalesce(weight * level, lit(0.0)))
    return sources.frame.select("source", "source_size", target.alias("target"))


def _build_sampling_plans(targets: DataFrame, sampling_keys: DataFrame) -> DataFrame:
    """Return each source's full epoch count, cutoff range and remaining budget for that range."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    budgets = targets.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    ranges = sampling_keys.groupBy("source", "range").agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("size")
    remaining_budget = col("rest") - col("before")
    is_cutoff_range = (remaining_budget > 0) & (remaining_budget <= col("size"))
    return (
        null_safe_join(ranges.withColumn("before", preceding_size), budgets, ["source"])
        .groupBy("source", "source_size", "target", "epochs")
        .agg(
            F.max(when(is_cutoff_range, col("range"))).alias("last_range"),
            F.max(when(is_cutoff_range, remaining_budget)).alias("last_budget"),
        )
    )


def _with_cutoff_keys(plans: DataFrame, sampling_keys: DataFrame) -> MaterializedTable:
    """Add ``last``: each source's cutoff key and size, and the number of rows sampled there.

    A document is sampled if more than half of it fits the remaining budget. Rows with the same key
    and size are aggregated first, so duplicates cannot overload the task that sorts their range.
    """
    plans = measure(plans)
    cutoff_range_keys = join_lookup(sampling_keys, plans, ["source"]).filter(
        "range = last_range"
    )
    size, n_rows = col("size"), col("count")
    cumulative_size = F.sum(size * n_rows).over(
        Window.partitionBy("source").orderBy("key", "size")
    )
    remaining_budget = col("last_budget") - (cumulative_size - size * n_rows)
    n_sampled = least(n_rows, ceil(try_divide(remaining_budget, size) - 0.5))
    cutoff = struct(
        "key", "size", "n_drawn", (col("n_drawn") < n_rows).alias("is_split")
    )
    source_cutoffs = (
        cutoff_range_keys.groupBy("source", "last_budget", "key", "size")
        .count()
        .withColumn("n_drawn", when(remaining_budget > 0, n_sampled))
        .filter("n_drawn > 0")
        .groupBy("source")
        .agg(F.max(cutoff).alias("last"))
    )
    with_cutoffs = null_safe_join(plans.frame, source_cutoffs, ["source"], "left")
    return measure(with_cutoffs, n_tied=count_if("last.is_split"))
