"""Parse many CSV files at once, each according to its own header.

The input is a DataFrame of lines: ``file_id``, one-based ``line_no`` and ``line_text``. Headers are
joined to the lines without grouping by file, so one huge file parallelizes as well as a million
small ones. A line is skipped if it is empty, has malformed quoting or has more fields than its
header. Missing trailing fields are null.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gablemark.functions import csv_cells
from gablemark.functions.logic import all_of_sql, evaluate_once, matching_names_sql
from gablemark.functions.sql import literal, quoted
from gablemark.operators.lookups import MaterializedTable, join_lookup, measure
from gablemark.sources.files import repartition_small_input

HEADER_LINE = 1

_LINE_KEY = ("file_id", "line_no")


def header_names_sql(line: str) -> str:
    """Return SQL for a header's column names; the array is empty if it is missing or malformed."""
    names = (
        f"transform({csv_cells.raw_cells(line)}, cell -> {csv_cells.unquote('cell')})"
    )
    return f"coalesce({names}, array())"


def header_index_sql(name: str) -> str:
    """Return SQL for the zero-based index of the first match in the header's ``names``, or -1."""
    return f"int(array_position(names, {name})) - 1"


@dataclass(frozen=True)
class DeliveredFiles:
    """The lines of delivered files, and the column ``names`` in each file's header."""

    lines: DataFrame
    headers: MaterializedTable

    @classmethod
    def of(cls, lines: DataFrame) -> DeliveredFiles:
        header_lines = lines.filter(f"line_no = {HEADER_LINE}")
        headers = header_lines.selectExpr(
            "file_id", f"{header_names_sql('line_text')} as names"
        )
        return cls(lines, measure(headers))

    def only(self, files: DataFrame) -> DeliveredFiles:
        """Keep only the files listed in ``files``, which must be unique by ``file_id``."""
        return self._matched(files, "left_semi")

    def without(self, files: DataFrame) -> DeliveredFiles:
        return self._matched(files, "left_anti")

    def _matched(self, files: DataFrame, how: str) -> DeliveredFiles:
        return replace(
            self,
            lines=join_lookup(self.lines, files.select("file_id"), ["file_id"], how),
        )

    def with_names(self, files: DataFrame) -> DataFrame:
        """Add the header's ``names`` to a DataFrame that has one row per file."""
        joined_df = files.join(self.headers.hinted, "file_id", "left")
        return joined_df.withColumn("names", expr("coalesce(names, array())"))

    def split(self, *header_exprs: str) -> DataFrame:
        """Split lines into raw ``cells``, adding header ``width`` and an ``is_row`` validity flag.

        ``header_exprs`` are extra SQL expressions over ``names``, evaluated once per file.
        """
        headers = self.headers.derive(
            lambda df: df.selectExpr(
                "file_id", "array_size(names) as width", *header_exprs
            )
        )
        lines = repartition_small_input(
            self.lines.select(*_LINE_KEY, "line_text"), *_LINE_KEY
        )
        return (
            join_lookup(lines, headers, ["file_id"], "left")
            .withColumn("cells", evaluate_once(expr(csv_cells.raw_cells("line_text"))))
            .selectExpr(
                "*",
                f"line_no > {HEADER_LINE} and (array_size(cells) <= width) is true as is_row",
            )
        )

    def typed_rows(
        self, column_types: Mapping[str, str], complete_files_only: bool = False
    ) -> DataFrame:
        """Parse valid data lines into the given ``name: type`` columns, matched by header name.

        A value that fails to parse becomes null and its column is listed in ``bad_columns``. A
        column missing from a file is null, unless ``complete_files_only`` excludes such files.
        """
        index_exprs = []
        text_exprs = []
        value_exprs = []
        invalid_conditions = {}
        for index, (name, column_type) in enumerate(column_types.items()):
            index_exprs.append(f"{header_index_sql(literal(name))} as _place_{index}")
            text_exprs.append(
                f"{csv_cells.cell_text(f'get(cells, _place_{index})')} as _text_{index}"
            )
            value_exprs.append(
                f"{csv_cells.typed_value(f'_text_{index}', column_type)} as {quoted(name)}"
            )
            invalid_conditions[name] = (
                f"{quoted(name)} is null and _text_{index} is not null"
            )

        valid_df = self.split(*index_exprs).filter("is_row")
        if complete_files_only:
            valid_df = valid_df.filter(
                all_of_sql(f"_place_{index} >= 0" for index in range(len(column_types)))
            )
        return (
            valid_df.selectExpr(*_LINE_KEY, *text_exprs)
            .selectExpr("*", *value_exprs)
            .selectExpr(
                *_LINE_KEY,
                *map(quoted, column_types),
                f"{matching_names_sql(invalid_conditions)} bad_columns",
            )
        )

    def skipped_lines(self) -> DataFrame:
        """Return the non-empty data lines that cannot be parsed, each with its ``reason``."""
        reason_sql = """case
            when coalesce(width, 0) = 0 then 'no readable header'
            when cells is null then 'wrongly quoted'
            else 'surplus cells' end as reason"""
        skipped_df = self.split().filter(
            f"line_no > {HEADER_LINE} and line_text <> '' and not is_row"
        )
        return skipped_df.selectExpr(*_LINE_KEY, "line_text", reason_sql)
