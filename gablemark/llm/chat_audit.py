"""Round-trip validation: parse formatted conversations to verify that they match the input."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gablemark.llm.chat_format import ChatTemplate
from gablemark.llm.frames import column

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_ROWS = 1024


def compute_conversation_digests(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return counts and digests per conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss mask. Only multi-part
    conversations are shuffled, and their parts are hashed incrementally.
    """
    parts_df = formatted_df.select(
        column(id_col).alias("id"), "part", "n_parts", "text", "loss_spans"
    )
    schema = StructType(
        [
            StructField("id", parts_df.schema["id"].dataType),
            *StructType.fromDDL(_DIGEST_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"id": conv_id, **_compute_digest(parts, template)}
            for conv_id, parts in groupby(rows, itemgetter("id"))
        )
        for chunk in batched(digests, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    multipart_df = (
        parts_df.where("n_parts > 1")
        .repartition("id")
        .sortWithinPartitions("id", "part")
    )
    colocated_df = parts_df.where("n_parts = 1").union(multipart_df)
    return colocated_df.mapInArrow(digest_partition, schema).withColumnRenamed(
        "id", id_col
    )


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["stop"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
