"""Exact medians computed without collecting a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltspan.functions.columns import aliased_columns
from voltspan.functions.scans import running_sum, total
from voltspan.operators.timeline import Timeline
from voltspan.workspace import stage


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, **aggregates: str
) -> DataFrame:
    """Build a histogram per key, with each value's frequency in ``copies`` and any extra ``aggregates``.

    ``last_rank`` is the cumulative frequency and ``population`` is the key's total count. Both exclude nulls.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(
        *aliased_columns(copies="count(*)", **aggregates)
    )
    weight = f"IF({value_col} IS NULL, 0, copies)"
    by_value = Timeline.of(
        stage(histogram_df, "histogram"), order=[value_col], keys=keys
    )
    return by_value.scan(last_rank=running_sum(weight), population=total(weight)).rows


def median_expr(value_col: str) -> str:
    """Return a median aggregate over :func:`build_ranked_histogram`. Even counts average the two middle values."""
    contains_median = (
        "2 * last_rank >= population AND 2 * (last_rank - copies) <= population"
    )
    return f"avg({value_col}) FILTER (WHERE {contains_median})"
