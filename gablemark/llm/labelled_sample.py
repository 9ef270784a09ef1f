"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from gablemark.operators.lookups import measure
from gablemark.operators.ranking import sample_per_group
from gablemark.sources.workspace import checkpoint_reliably


def sample_labelled_texts(
    docs_df: DataFrame,
    rows_per_label: int,
    max_bytes: int,
    labels_df: DataFrame | None = None,
) -> DataFrame:
    """Return a deterministic ``(label, draw, text)`` sample of distinct, non-empty texts.

    ``docs_df`` has ``text`` and either ``label`` or an ``id`` to join to ``labels_df(id, label)``.
    Each label gets at most ``rows_per_label`` texts and an equal share of ``max_bytes``. Texts are
    never truncated. Sampling uses the text hash (``draw``), so only sampled texts are shuffled and
    duplicates count once. Null labels are ignored.
    """
    hashed_df = docs_df.withColumns(
        {"draw": xxhash64("text"), "n_bytes": octet_length("text")}
    )
    index_df = (
        hashed_df.drop("text")
        if labels_df is None
        else hashed_df.drop("text").join(labels_df, "id")
    )
    valid_df = index_df.filter(
        col("label").isNotNull() & col("n_bytes").between(1, max_bytes)
    )
    distinct_df = checkpoint_reliably(
        valid_df.select("label", "draw", "n_bytes").distinct()
    )
    label_window = Window.partitionBy("label").orderBy("draw")
    candidates_df = sample_per_group(distinct_df, ["label"], "draw", rows_per_label)
    measured_candidates = measure(
        candidates_df.withColumn("place", row_number().over(label_window)),
        n_labels=count_if(col("place") == 1),
    )
    bytes_per_label = max_bytes // max(measured_candidates.figures["n_labels"], 1)
    sampled_keys = measured_candidates.derive(
        lambda df: df.filter(col("n_bytes") <= bytes_per_label)
        .withColumn("bytes_through", F.sum("n_bytes").over(label_window))
        .filter(col("bytes_through") <= bytes_per_label)
    )
    sampled_df = hashed_df.select("draw", "n_bytes", "text").join(
        sampled_keys.hinted, ["draw", "n_bytes"]
    )
    return sampled_df.select(
        "label", "draw", make_valid_utf8("text").alias("text")
    ).distinct()
