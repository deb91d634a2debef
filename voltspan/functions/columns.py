"""Helpers for writing Spark SQL column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as ``name="expression"``."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def prefix_scan(array: str, combine_expr: str) -> str:
    """Compute the inclusive prefix scan of a non-empty array column.

    ``combine_expr`` is an associative expression of ``earlier`` and ``later``. The scan takes log n
    passes, doubling the stride each time, because appending one element at a time would be quadratic.
    """
    shifted_expr = "transform(folded, (element, place) -> get(folded, place - shiftleft(1, level)))"
    step_expr = f"zip_with({shifted_expr}, folded, (earlier, later) -> IF(earlier IS NULL, later, {combine_expr}))"
    return f"aggregate(sequence(0, INT(log2(size({array})))), {array}, (folded, level) -> {step_expr})"


def clamp(value: str, low: str | float, high: str | float) -> str:
    """Clamp a non-null value to the inclusive range from ``low`` to ``high``."""
    return f"least(greatest({value}, {low}), {high})"
