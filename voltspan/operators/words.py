"""Word frequencies of text lines. Matching is exact: case, punctuation and Unicode form are not normalized."""

import math

from pyspark.sql import DataFrame

from voltspan.functions.columns import aliased_columns

# The error of a frequent-items sketch with m slots is at most this factor times tokens / m.
_SKETCH_ERROR_FACTOR = 3.5

# Merge sketches in two stages so that no single task receives a sketch from every input partition.
_MERGE_GROUPS = 256


def tokenize(lines: DataFrame) -> DataFrame:
    """Split lines on each space into one row per ``word``, with its position in the line as ``token_no``.

    Leading and interior empty tokens are kept; trailing ones are dropped. An empty line yields one
    empty token, and a line of only spaces yields none.
    """
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    return (
        lines.where("line_text = '' OR rtrim(line_text) <> ''")
        .selectExpr(
            *passthrough_columns,
            "posexplode(split(rtrim(line_text), ' ')) AS (index, word)",
        )
        .selectExpr(*passthrough_columns, "index + 1 AS token_no", "word")
    )


def word_counts(lines: DataFrame) -> DataFrame:
    """Return each distinct token with its occurrence count ``n``."""
    return tokenize(lines).groupBy("word").agg(*aliased_columns(n="count(*)"))


def find_frequent_words(
    lines: DataFrame, min_share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find words that make up at least ``min_share`` of the non-empty tokens, in one pass and fixed memory.

    ``n`` never undercounts and overcounts by at most ``error * total_tokens``, so no frequent word is
    missed. Only sketches are shuffled, never the vocabulary.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must lie between 0 and the minimum share")
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / error)
    max_candidates = min(math.ceil(1 / (min_share - error)), sketch_size)
    partial_sketches = (
        tokenize(lines)
        .where("word <> ''")
        .select(
            "word",
            *aliased_columns(merge_group=f"spark_partition_id() % {_MERGE_GROUPS}"),
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate(word, {sketch_size})",
                tokens="count(*)",
            )
        )
    )
    # Grouping by a constant returns no rows for empty input, whereas a global aggregate would fail.
    merged_sketch = partial_sketches.groupBy(*aliased_columns(scope="'all'")).agg(
        *aliased_columns(
            sketch=f"approx_top_k_combine(sketch, {sketch_size})",
            total_tokens="sum(tokens)",
        )
    )
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (word, n)",
        "total_tokens",
    ).where(f"n >= {min_share} * total_tokens")
