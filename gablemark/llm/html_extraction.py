"""Extract the main text of web pages by classifying each block with a decision tree.

Follows Kohlschütter et al. (2010): the word count and link density of a block and its two
neighbours distinguish body text from boilerplate. The tree also uses features of the enclosing
markup, which lets it keep short article paragraphs and drop long notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from gablemark.llm.frames import apply_text_udf
from gablemark.llm.html_blocks import compute_block_features, extract_blocks
from gablemark.llm.html_examples import generate_example_pages
from gablemark.session import create_small_dataframe
from gablemark.settings import SEED

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BlockTree:
    """Decision tree node: either a threshold split on one feature or a leaf with a prediction."""

    is_main: bool = False
    feature: int | None = None
    limit: float = 0.0
    up_to: BlockTree | None = None
    above: BlockTree | None = None

    def keeps(self, features: Sequence[float]) -> bool:
        node = self
        while node.feature is not None:
            node = node.up_to if features[node.feature] <= node.limit else node.above
        return node.is_main

    def main_text(self, page: str | None) -> str:
        blocks = extract_blocks(page)
        blocks_with_features = zip(blocks, compute_block_features(blocks))
        return " ".join(
            block.text
            for block, features in blocks_with_features
            if self.keeps(features)
        )


def labelled_examples(spark: SparkSession) -> DataFrame:
    """Return the built-in training set as a DataFrame of ``(html, main_text)``."""
    return create_small_dataframe(
        spark, generate_example_pages(), "html string, main_text string"
    ).coalesce(1)


def fit_block_tree(
    labelled_df: DataFrame, max_depth: int = 8, min_leaf_blocks: int = 5
) -> BlockTree:
    """Fit a tree that identifies main-text blocks from labelled ``(html, main_text)`` pages.

    A block is labelled positive if its words appear contiguously in ``main_text``. Rows with a
    null are ignored. Raises ``ValueError`` if the pages contain no text blocks.
    """
    blocks_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .mapInArrow(_label_blocks, "features array<double>, label double")
        .withColumn("features", array_to_vector("features"))
        .persist()
    )
    try:
        if not blocks_df.count():
            raise ValueError("The labelled pages hold no text to learn from")
        classifier = DecisionTreeClassifier(
            impurity="entropy",
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_blocks,
            seed=SEED,
        )
        return _parse_tree(
            _NODE_PATTERN.finditer(classifier.fit(blocks_df).toDebugString)
        )
    finally:
        blocks_df.unpersist()


def extract_main_text(
    pages_df: DataFrame, tree: BlockTree | None = None, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the main blocks of each full page, space-joined in order.

    Character references are decoded and whitespace within a block is collapsed. The default tree
    is fitted on ``labelled_examples``. Pages are not shuffled.

    Pages that are null, empty or have no main text yield an empty string. Malformed HTML is parsed
    on a best-effort basis. Duplicate rows are kept, and an existing ``text`` column is overwritten.
    """
    tree = tree or fit_block_tree(labelled_examples(pages_df.sparkSession))

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(tree.main_text, batch.to_pylist()), pa.string())

    return pages_df.withColumn(
        "text", apply_text_udf(pages_df, html_col, extract_batch, "string")
    )


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels = [], []
        for page, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            blocks, padded_main_text = (
                extract_blocks(page),
                f" {' '.join(main_text.split())} ",
            )
            features += [
                list(map(float, row)) for row in compute_block_features(blocks)
            ]
            labels += [float(f" {block.text} " in padded_main_text) for block in blocks]
        columns = pa.array(features, pa.list_(pa.float64())), pa.array(
            labels, pa.float64()
        )
        yield pa.record_batch(list(columns), ["features", "label"])


def _parse_tree(nodes: Iterator[re.Match]) -> BlockTree:
    """Rebuild a tree from Spark ML's ``toDebugString`` output, which lists nodes in preorder."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return BlockTree(is_main=float(prediction) == 1)
    return BlockTree(
        False, int(feature), float(threshold), _parse_tree(nodes), _parse_tree(nodes)
    )
