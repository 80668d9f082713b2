"""Small helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it.

    Spark does not eliminate common subexpressions inside array lambdas or conditional branches.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: list | dict, schema: str) -> Column:
    """Build an array or map literal of any size. ``lit`` would need one JVM call and one expression per element."""
    return from_json(lit(json.dumps(value)), schema)
