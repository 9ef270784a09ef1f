"""Derive the current state of listings from their revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from gablemark.operators.duplicates import get_latest_per_key
from gablemark.operators.ranking import top_per_group

LISTING_KEY = ("listing_id",)

# The latest revision by these columns is the current one, regardless of arrival order.
REVISION_ORDER = ("updated_at", "revision_id")


def get_current_listings(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each listing, excluding withdrawn listings."""
    return get_latest_per_key(revisions, LISTING_KEY, REVISION_ORDER).filter(
        ~col("withdrawn")
    )


def get_top_discounts(predictions: DataFrame, segment: str, k: int = 100) -> DataFrame:
    """Return the ``k`` listings per segment priced furthest below their predicted price."""
    discounts = predictions.withColumn(
        "discount", col("predicted_price") - col("price")
    )
    order_by = [desc("discount"), *LISTING_KEY]
    return top_per_group(discounts.filter(col("discount") > 0), [segment], order_by, k)
