"""Queries that apply the operators to a directory of tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, length, sha2, size

from gablemark.llm.bpe import BpeTokenizer, encode_documents
from gablemark.llm.embedding_dedup import PigeonholeJoin, cluster_embeddings
from gablemark.llm.html_extraction import extract_main_text
from gablemark.llm.language_id import fit_language_model, identify_languages
from gablemark.llm.minhash_dedup import MinHash, cluster_near_duplicates
from gablemark.llm.quality import fit_quality_classifier, score_quality
from gablemark.llm.source_mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_ratio,
    word_count,
)
from gablemark.llm.top_k_search import quantize_to_sparse, top_k_search
from gablemark.llm.warc_reader import read_warc, resolve_revisits
from gablemark.llm.warc_writer import PAGE_FIELD, write_warc
from gablemark.sources import storage
from gablemark.sources.files import staged
from gablemark.sources.tables import table_path
from gablemark.sources.workspace import new_run_dir

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    storage.require_path(spark, path, f"Table {name}")
    return spark.read.parquet(path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th vector, ranked by integer inner product."""
    corpus = quantize_to_sparse(read_table(spark, data_dir, "embeddings"), scale=1024)
    hits = top_k_search(corpus.filter("id % 100 = 0"), corpus, k=10)
    return hits.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix sized at 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    text = col("text")
    doc_stats = staged(
        docs.select(
            "doc_id",
            "source",
            word_count(text).alias("size"),
            prose_ratio(text).alias("quality"),
        )
    )
    weights = assign_round_robin_weights(doc_stats, SOURCE_WEIGHTS)
    mixed = mix_sources(
        doc_stats, weights, MIX_SHARE, MAX_EPOCHS, quality_col="quality"
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _in_fold(1, of=3))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("not held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and cluster at a cosine similarity of at least 0.9."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), PigeonholeJoin(0.9)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of every document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, BpeTokenizer.load(TOKENIZER_FILE), and_decode=True)
    ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    network = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = col("quality_score")
    return score_quality(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    archive_dir = new_run_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    records = read_warc(spark, archive_dir, streamed=True).select(
        col("fields")[PAGE_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_id",
        "record_type",
        "refers_to",
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(staged(records), ["page_id", *payload_cols]).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given fold; false if its id is null."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
