"""Vectorized formatting of conversations into training texts with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    when,
)

from gablemark.llm.arrays import (
    to_list_array,
    to_string_array,
    to_struct_array,
    flatten_strings,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from gablemark.llm.frames import (
    column,
    with_group_row_number,
    limit_arrow_batches,
    with_struct_fields,
)
from gablemark.operators.lookups import join_lookup, measure

_BATCH_BYTES = 2**22
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker: ``</turn>`` becomes ``<\/turn>``. This prevents text from injecting a
    turn, even if the parser does not handle escapes.
    """

    turn_start: str = "<turn>"
    role_end: str = "<says>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        non_leading_chars = (
            "".join(marker[1:] for marker in self.markers) + self.separator
        )
        if any(
            len(marker) < 2 or "\\" in marker or marker[0] in non_leading_chars
            for marker in self.markers
        ) or any(
            marker.startswith(other) for marker, other in permutations(self.markers, 2)
        ):
            raise ValueError(
                "Markers need two characters or more and no backslash, must not begin with each "
                "other, and their first characters must occur nowhere else in the template"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for marker in self.markers:
            texts = pc.replace_substring(texts, marker, f"{marker[0]}\\{marker[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Return ``(role, text)`` per turn. Raise ``ValueError`` on text outside a complete turn."""
        turn_start, role_end, turn_end = map(re.escape, self.markers)
        parts = re.split(
            f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}{re.escape(self.separator)}",
            formatted,
        )
        if any(parts[::3]):
            raise ValueError("The text does not consist of whole turns")
        return list(
            zip(map(self.unescape, parts[1::3]), map(self.unescape, parts[2::3]))
        )

    def assemble(self, conversations: pa.Array) -> pa.Array:
        """Build the formatted text and loss spans for each list of turns.

        Each turn has five segments, whose lengths determine their offsets in a single buffer for
        the batch. Each segment type is then scattered into the buffer for all turns at once.
        """
        turns = conversations.flatten()
        turn_offsets = lengths_to_offsets(
            np.asarray(pc.list_value_length(conversations))
        )
        segments = [
            _constant_segments(self.turn_start, len(turns)),
            _text_segments(self.escape(turns.field("role"))),
            _constant_segments(self.role_end, len(turns)),
            _text_segments(self.escape(turns.field("text"))),
            _constant_segments(self.turn_end + self.separator, len(turns)),
        ]
        byte_offsets = lengths_to_offsets(
            np.column_stack([s.n_bytes for s in segments]).ravel()
        )
        buffer = pa.allocate_buffer(byte_offsets[-1])
        for index, segment in enumerate(segments):
            segment.copy_into(np.frombuffer(buffer, np.uint8), byte_offsets[index:-1:5])

        char_offsets = lengths_to_offsets(
            np.column_stack([s.n_chars for s in segments]).ravel()
        )
        is_loss_turn = np.asarray(
            pc.is_in(turns.field("role"), pa.array(self.loss_roles, pa.string()))
        )
        base_offsets = np.repeat(
            char_offsets[5 * turn_offsets[:-1]], np.diff(turn_offsets)
        )
        starts = char_offsets[3::5] - base_offsets
        stops = char_offsets[4::5] - base_offsets
        loss_spans = to_struct_array(
            start=starts[is_loss_turn], stop=stops[is_loss_turn]
        )
        return to_struct_array(
            text=to_string_array(buffer, byte_offsets[5 * turn_offsets]),
            loss_spans=to_list_array(
                loss_spans, np.diff(lengths_to_offsets(is_loss_turn)[turn_offsets])
            ),
        )


@dataclass(frozen=True)
class _Segments:
    """Offsets into ``data`` and lengths for one segment type across all turns."""

    data: np.ndarray
    starts: np.ndarray
    n_bytes: np.ndarray
    n_chars: np.ndarray

    def copy_into(self, output: np.ndarray, positions: np.ndarray) -> None:
        for chunk in slice_by_size(self.n_bytes, _BATCH_BYTES):
            lengths = self.n_bytes[chunk]
            output[concat_ranges(positions[chunk], lengths)] = self.data[
                concat_ranges(self.starts[chunk], lengths)
            ]


def _constant_segments(text: str, n_turns: int) -> _Segments:
    data = np.frombuffer(text.encode(), np.uint8)
    return _Segments(
        data, *(np.full(n_turns, value) for value in (0, len(data), len(text)))
    )


def _text_segments(texts: pa.Array) -> _Segments:
    data, offsets = flatten_strings(texts)
    return _Segments(
        data, offsets[:-1], np.diff(offsets), np.asarray(pc.utf8_length(texts))
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    bytes_per_part: int = 2**23,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format conversation turns into ``(id, part, n_parts, text, loss_spans)`` rows.

    ``loss_spans`` are zero-based, half-open code point ranges in ``text`` that cover the escaped
    texts of the template's loss roles. A conversation produces one row unless it exceeds
    ``turns_per_part`` turns or ``bytes_per_part`` bytes of text. Larger conversations are split
    into parts formatted by different tasks; concatenating them in ``part`` order gives the full
    text. A single turn is never split, regardless of its length.

    Null roles and texts become empty strings, and null ids form one conversation. Null turn numbers
    sort last. Turns with duplicate numbers are all kept, ordered by role and text. Other columns
    are ignored, and empty input returns no rows.
    """
    if min(turns_per_part, bytes_per_part) < 1:
        raise ValueError("turns_per_part and bytes_per_part must be at least 1")

    def sanitize_text(col_name: str):
        return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))

    def assemble(conversations: pa.Array) -> pa.Array:
        return template.assemble(conversations)

    limit_arrow_batches(turns_df.sparkSession)
    turn_number = column(turn_col).cast("long")
    normalized_df = turns_df.select(
        column(id_col).alias("id"),
        struct(
            turn_number.isNull().alias("lacks_number"),
            turn_number.alias("number"),
            sanitize_text(role_col).alias("role"),
            sanitize_text(text_col).alias("text"),
        ).alias("turn"),
    )
    parts_df = (
        _assign_parts(normalized_df, turns_per_part, bytes_per_part)
        .groupBy("id", "part", "n_parts")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    return with_struct_fields(
        parts_df, arrow_udf(assemble, _FORMATTED_SCHEMA)("turns")
    ).select(col("id").alias(id_col), "part", "n_parts", "text", "loss_spans")


def _assign_parts(df: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns to ``(id, turn)`` rows.

    Turn numbers may be duplicated or missing, so they cannot bound the size of a part. The turns
    of oversized conversations are renumbered instead.
    """
    n_bytes = octet_length("turn.text")
    turns_within_byte_limit = when(
        F.sum(n_bytes) > max_bytes, floor(max_bytes / F.max(n_bytes))
    )
    turns_per_part = greatest(least(turns_within_byte_limit, lit(max_turns)), lit(1))
    sizes_df = df.groupBy("id").agg(
        count("*").alias("n_turns"), turns_per_part.alias("per_part")
    )
    oversized = measure(sizes_df.filter("n_turns > per_part"))
    single_part_cols = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if not oversized.n_rows:
        return df.withColumns(single_part_cols)

    joined_df = join_lookup(df, oversized, ["id"], "left")
    part_exprs = "place div per_part as part", "ceil(n_turns / per_part) as n_parts"
    multipart_df = with_group_row_number(
        joined_df.filter("n_turns > 0"), "id", "turn"
    ).selectExpr("id", "turn", *part_exprs)
    return (
        joined_df.filter("n_turns is null")
        .select("id", "turn")
        .withColumns(single_part_cols)
        .union(multipart_df)
    )
