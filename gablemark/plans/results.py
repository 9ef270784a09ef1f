"""Shaping the result of a query that depends on a model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gablemark.models.catalog import EmptyCatalog
from gablemark.models.design import NotEnoughRows
from gablemark.operators.validation import ValidationError
from gablemark.plans import Query
from gablemark.session import create_small_dataframe

log = logging.getLogger(__name__)

QueryResult = DataFrame | Iterable[Sequence]


def model_query(
    schema: str,
) -> Callable[[Callable[[SparkSession, str], QueryResult]], Query]:
    """Make a query return exactly the columns of ``schema``, from a DataFrame or from tuples.

    If there can be no model, because the input is invalid or too small or none was saved, the
    reason is logged and the result has no rows.
    """

    def decorate(compute: Callable[[SparkSession, str], QueryResult]) -> Query:
        @wraps(compute)
        def query(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                outcome = compute(spark, data_dir)
            except (EmptyCatalog, NotEnoughRows, ValidationError) as reason:
                log.error("%s has no result: %s", compute.__name__, reason)
                outcome = []
            if isinstance(outcome, DataFrame):
                return outcome.select(*StructType.fromDDL(schema).names)
            return create_small_dataframe(spark, outcome, schema)

        return query

    return decorate
