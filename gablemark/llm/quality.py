"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from gablemark.llm.frames import column, apply_text_udf
from gablemark.llm.labelled_sample import sample_labelled_texts
from gablemark.llm.quality_network import QualityNetwork, train
from gablemark.settings import SEED


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 2000,
    max_sample_bytes: int = 2**24,
    steps: int = 1200,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    seed: int = SEED,
) -> QualityNetwork:
    """Fit the byte-level network on the documents labelled 0 or 1 in ``labels``.

    The training sample has at most ``rows_per_label`` distinct, untruncated texts per label and
    ``max_sample_bytes`` in total. It is class-balanced, so the prior log odds of the full label set
    are added to the output bias afterwards. Other labels, null ids and empty texts are ignored; a
    text with both labels counts for both. If either class has no texts, the network predicts the
    smoothed proportion of label 1 for every text.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("id is not null and label in (0, 1)")
    texts = docs.select(
        column(id_col).alias("id"), column(text_col).cast("string").alias("text")
    )
    sample = sample_labelled_texts(
        texts, rows_per_label, max_sample_bytes, valid_labels
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    network = train(
        sample["text"].combine_chunks(), np.asarray(sample["label"]), steps, seed
    )
    n_positive, n_negative = valid_labels.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    return network._replace(
        output_bias=network.output_bias + math.log((n_positive + 1) / (n_negative + 1))
    )


def score_quality(
    docs: DataFrame, network: QualityNetwork, text_col: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, without a shuffle.

    Texts are never truncated. A null or empty text scores 0. Duplicate rows are each scored, and an
    existing ``quality_score`` column is replaced.
    """
    score = apply_text_udf(docs, text_col, network.probabilities, "double")
    return docs.withColumn("quality_score", score)
