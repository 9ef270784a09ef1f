"""Test the queries on the sample tables against brute-force SQL."""

import re
from pathlib import Path

import duckdb
import pytest

from gablemark.llm import queries, queries_sql
from tests.llm.support import sort_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "text_duplicates", "vector_duplicates"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{view}.parquet").create_view(view)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        columns = expected.columns
        rows = expected.fetchall()
    result_df = getattr(queries, name)(spark, medium_dir)
    assert result_df.columns == columns
    assert collect_sorted_tuples(result_df) == sort_rows(rows)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Table pages"):
        queries.page_texts(spark, str(tmp_path))


def test_readme_example_runs(spark, small_dir, capsys):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    tables = {
        name: queries.read_table(spark, small_dir, name)
        for name in ("pages", "documents")
    }
    exec(example, tables)
    assert "only showing top 20 rows" in capsys.readouterr().out
