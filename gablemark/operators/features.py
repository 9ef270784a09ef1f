"""Row-level features derived from a home's size, rooms and age."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from gablemark.functions.bands import AGE_CATEGORIES, SIZE_CATEGORIES
from gablemark.functions.numeric import finite_sql
from gablemark.functions.sql import with_sql_columns

SOURCE_COLUMNS = ("square_feet", "bedrooms", "bathrooms", "age")

# Homes up to this many years old sell at a premium.
NEW_UP_TO_AGE = 10

_SIZE, _BEDROOMS, _BATHROOMS, _AGE = map(finite_sql, SOURCE_COLUMNS)

# A missing input or a zero divisor gives null, except that is_new is 0 when the age is unknown.
FORMULAS = {
    "sqft_per_room": f"try_divide({_SIZE}, double({_BEDROOMS}) + {_BATHROOMS})",
    "total_rooms": f"double({_BEDROOMS}) + {_BATHROOMS}",
    "bed_bath_ratio": f"try_divide({_BEDROOMS}, {_BATHROOMS})",
    "is_new": f"if({_AGE} <= {NEW_UP_TO_AGE}, 1, 0)",
    "size_category": SIZE_CATEGORIES.label_sql("square_feet"),
    "age_category": AGE_CATEGORIES.label_sql("age"),
}


def add_price_per_sqft(homes: DataFrame) -> DataFrame:
    """Add ``price_per_sqft`` for analysis only. Training on it would cause target leakage."""
    return with_sql_columns(
        homes, {"price_per_sqft": f"try_divide({finite_sql('price')}, {_SIZE})"}
    )


def add_features(homes: DataFrame) -> DataFrame:
    """Add all derived features, plus ``price_per_sqft`` if there is a ``price`` column."""
    return with_sql_columns(
        add_price_per_sqft(homes) if "price" in homes.columns else homes, FORMULAS
    )


def feature_stage(names: Iterable[str] = FORMULAS) -> SQLTransformer:
    """Build a stage that adds the named features in a custom Spark ML ``Pipeline``."""
    feature_sql = "".join(f", {FORMULAS[name]} as {name}" for name in names)
    return SQLTransformer(statement=f"select *{feature_sql} from __THIS__")
