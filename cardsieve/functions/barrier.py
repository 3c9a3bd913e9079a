"""Optimizer barriers that prevent expensive expressions from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in an optimizer barrier. Use it as a top-level column of ``select`` or ``withColumn``.

    The optimizer inlines a column's expression into the filters and lambdas that reference it, which can
    mean parsing a document a dozen times. It never inlines through a generator, even a single-row one.
    """
    return explode(array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)`` as one expression, evaluating ``expr`` once however often ``func`` references it."""
    return transform(array(expr), lambda x: func(x))[0]
