"""Build a tokenized training mix from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage is checkpointed to
Parquet and read back by the next, so a failure loses at most one stage and every intermediate
result can be inspected. All stages except the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from gablemark.llm.bpe import BpeTokenizer, encode_documents
from gablemark.llm.language_id import fit_language_model, identify_languages
from gablemark.llm.minhash_dedup import MinHash, drop_near_duplicates
from gablemark.llm.quality import fit_quality_classifier, score_quality
from gablemark.llm.queries import (
    MAX_EPOCHS,
    MIN_QUALITY,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    read_table,
)
from gablemark.llm.source_mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_ratio,
    explode_copies,
    word_count,
)
from gablemark.session import build_session
from gablemark.sources import storage
from gablemark.sources.workspace import new_run_dir

MIN_LANGUAGE_SCORE = 0.5
MIN_SIMILARITY = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that contain letters and match a language labelled in the ``lang`` column.

    Rows with null or empty text are dropped, but a null ``lang`` is allowed. If no document has a
    ``lang`` label to train on, every document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.trees:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_rows(docs, "text"), model)
    return scored_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents using a classifier trained on the labelled subset."""
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_quality(_pack_rows(docs, "text"), classifier)
    return scored_df.filter(col("quality_score") >= MIN_QUALITY).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the lowest id) per near-duplicate cluster, and all texts with no words."""
    return drop_near_duplicates(docs, MinHash(threshold=MIN_SIMILARITY))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    text = col("text")
    stats_df = _pack_rows(docs, "doc_id", "source", "text").withColumns(
        {"size": word_count(text), "quality": prose_ratio(text)}
    )
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    mixed_df = mix_sources(
        stats_df.drop("text"), weights, MIX_SHARE, MAX_EPOCHS, quality_col="quality"
    )
    return explode_copies(mixed_df).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = encode_documents(docs, BpeTokenizer.load(TOKENIZER_FILE))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all pipeline stages and return the output of the final stage.

    Stage outputs are written under ``output``, which defaults to a new run directory. Pass the
    ``output`` of an interrupted run to resume it, skipping completed stages.
    """
    output = output or new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{output}/{stage_number}_{name}"
        if not storage.exists(spark, path):
            with storage.committed_folder(spark, path) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(path)
    return docs


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Pack each row into a struct to avoid name collisions with columns added by an operator."""
    return docs.select(struct("*").alias("document"), *input_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
