"""Test connected components and the tiled pairwise comparison used to find edges."""

import random
from itertools import pairwise, product

import pyarrow as pa

from gablemark.llm.components import EDGE_SCHEMA, connected_components
from gablemark.llm.tiles import compare_in_tiles
from tests.llm.support import find_connected_components, collect_sorted_tuples


def test_distributed_components_match_reference_on_chain_star_and_random_edges(
    table, as_if_huge
):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(1000, 1300), 300)))
    star_edges = [(leaf, 5000) for leaf in range(4000, 4400)]
    random_edges = [
        (rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:20]
    expected = {
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    assert collect_sorted_tuples(
        connected_components(table(EDGE_SCHEMA, edges))
    ) == sorted(expected)


def test_ignores_self_loops_and_null_endpoints(table):
    assert (
        collect_sorted_tuples(
            connected_components(table(EDGE_SCHEMA, [(1, 1), (None, 2), (3, None)]))
        )
        == []
    )


def test_compares_each_probe_target_pair_once_per_group_in_bounded_tiles(table):
    def list_pairs(probes, targets):
        pairs = list(product(probes["id"].to_pylist(), targets["id"].to_pylist()))
        rows = [{"probe": a, "target": b, "n": len(pairs)} for a, b in pairs]
        return pa.Table.from_pylist(rows)

    rows = [
        ("hot" if n < 120 else None, n, 1, n % 2 == 0, n % 3 > 0) for n in range(130)
    ]
    rows.append(("no targets", 500, 1, True, False))
    schema = "group string, id long, load long, is_probe boolean, is_target boolean"
    actual = collect_sorted_tuples(
        compare_in_tiles(
            table(schema, rows), list_pairs, "probe long, target long, n long", 10
        )
    )
    expected = [
        (a[1], b[1]) for a, b in product(rows, rows) if a[0] == b[0] and a[3] and b[4]
    ]
    assert [pair[:2] for pair in actual] == expected
    assert max(pair[2] for pair in actual) < 400
