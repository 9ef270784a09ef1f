"""Binning of numeric values into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gablemark.functions.sql import literal, quoted


@dataclass(frozen=True)
class Bands:
    """Contiguous bins defined by ``edges``, each inclusive of either its upper or lower edge.

    Unlike ``Bucketizer``, every bin is half-open, including the outermost ones.
    """

    edges: Sequence[float]
    labels: Sequence[str]
    upper_inclusive: bool = True

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("Bands need exactly one more edge than labels")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("Band edges must increase")

    def label_sql(self, col_name: str) -> str:
        operator = "<=" if self.upper_inclusive else "<"
        cases = (
            f"when {quoted(col_name)} {operator} {literal(edge)} then {literal(label)}"
            for edge, label in zip(self.edges, [None, *self.labels], strict=True)
        )
        return f"case {' '.join(cases)} end"

    def label(self, col_name: str) -> Column:
        """Return each value's bin label, or null for out-of-range, null and NaN values."""
        return expr(self.label_sql(col_name))


# Bins for grouping homes by size (square feet), age (years) and price (dollars).
SIZE_CATEGORIES = Bands(
    (0, 1500, 2500, 3500, 5000),
    ("Small", "Medium", "Large", "XL"),
    upper_inclusive=False,
)
AGE_CATEGORIES = Bands(
    (0, 10, 20, 30, 40, 50), ("New", "Recent", "Mature", "Old", "VeryOld")
)
AGE_BANDS = Bands((0, 10, 20, 30, 40, 50), ("0-10", "11-20", "21-30", "31-40", "41-50"))
PRICE_RANGES = Bands(
    (0, 250_000, 400_000, 550_000, 900_000),
    ("<$250K", "$250-400K", "$400-550K", ">$550K"),
)
