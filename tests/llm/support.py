"""Shared helpers and naive reference implementations for the corpus tests."""

from collections import defaultdict

from pyspark.sql.functions import count_if

from gablemark.llm.tiles import compare_in_tiles


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(map(tuple, rows))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def find_connected_components(edges):
    """Map each node ID in ``edges`` to the smallest ID in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


def count_compared_pairs(module, monkeypatch):
    """Spy on the module's ``compare_in_tiles``; return a list recording each call's pair count."""
    pair_counts = []

    def compare_spy(df, *args):
        counts_df = df.groupBy("group").agg(count_if("is_probe"), count_if("is_target"))
        pair_counts.append(
            sum(probes * targets for _, probes, targets in counts_df.collect())
        )
        return compare_in_tiles(df, *args)

    monkeypatch.setattr(module, "compare_in_tiles", compare_spy)
    return pair_counts


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
