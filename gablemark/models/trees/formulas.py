"""Convert small gradient-boosted tree models to a single SQL expression.

Spark ML follows pointers through every tree for every row. Spark SQL compiles the same splits into
plain comparisons, which take a fraction of that time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.regression import GBTRegressionModel

from gablemark.functions.sql import literal

# Larger models take longer to compile than most tables take to score.
MAX_NODES = 2**12
MAX_DEPTH = 7

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def prediction_sql(model: GBTRegressionModel, features: Sequence[str]) -> str:
    """Build the prediction SQL over one double column per feature. NaN goes to the right child."""
    tree_exprs = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        lines = map(str.strip, tree.toDebugString.splitlines()[1:])
        tree_exprs.append(_node_sql(lines, features, weight))
    # The aggregate is always 0. Its lambda keeps the expression out of whole-stage codegen, where
    # it would become a single method too long for the JVM to compile.
    return f"{_balanced_sum_sql(tree_exprs)} + aggregate(array({features[0]}), 0d, (_zero, _term) -> _zero)"


def _node_sql(lines: Iterator[str], features: Sequence[str], weight: float) -> str:
    line = next(lines)
    if not (split := _SPLIT.fullmatch(line)):
        return literal(weight * float(line.removeprefix("Predict: ")))
    left = _node_sql(lines, features, weight)
    _ = next(lines)
    right = _node_sql(lines, features, weight)
    return (
        f"if({features[int(split[1])]} <= {literal(float(split[2]))}, {left}, {right})"
    )


def _balanced_sum_sql(exprs: Sequence[str]) -> str:
    """Sum the expressions as a balanced tree, since a linear chain would nest too deeply."""
    mid = len(exprs) // 2
    return (
        f"({_balanced_sum_sql(exprs[:mid])} + {_balanced_sum_sql(exprs[mid:])})"
        if mid
        else exprs[0]
    )
