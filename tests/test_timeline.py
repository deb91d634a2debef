"""Tests that splitting hot keys preserves window function results and keeps block sizes bounded."""

import random
from collections import Counter
from itertools import accumulate
from statistics import median

import pytest

from tests.compare import to_sorted_tuples
from tests.fleet import frame
from voltspan.functions.scans import (
    lead_value,
    last_non_null,
    lag_value,
    running_count,
    running_max,
    running_sum,
    total,
    next_non_null,
)
from voltspan.operators.quantiles import median_expr, build_ranked_histogram
from voltspan.operators.timeline import (
    BLOCK_COLUMN,
    DEFAULT_MIN_HOT_ROWS,
    MIN_HOT_ROWS_SETTING,
    Timeline,
)

SCHEMA = "key STRING, place INT, value INT"


def histories() -> dict[str | None, list[int | None]]:
    """Return values by key, including two hot keys (one null) with runs of nulls longer than a block."""
    rng = random.Random(3)
    values = [rng.choice([None, rng.randrange(-50, 50)]) for _ in range(150)]
    return {
        "hot": values[:40] + [None] * 30 + values[40:],
        None: [None] * 20 + values[:30],
        "one": [4],
    }


def build_timeline(spark, values_by_key: dict) -> Timeline:
    rows = [
        (key, position, value)
        for key, values in values_by_key.items()
        for position, value in enumerate(values)
    ]
    return Timeline.of(frame(spark, rows[::-1], SCHEMA), order=["place"], keys=["key"])


def test_scans_match_python_reference(spark, either_way):
    values_by_key = histories()
    timeline = build_timeline(spark, values_by_key).scan(
        pos=running_count(),
        running=running_sum("coalesce(value, 0)"),
        highest=running_max("value"),
        highest_before=running_max("value", before=True),
        last=last_non_null("value"),
        last_before=last_non_null("value", before=True),
        before=lag_value("value"),
        after=lead_value("value"),
        overall=total("value"),
        coming=next_non_null("value"),
    )
    rows = timeline.rows.collect()
    assert len(rows) == sum(map(len, values_by_key.values()))
    for row in rows:
        values = values_by_key[row.key]
        exclusive_prefix = [value for value in values[: row.place] if value is not None]
        inclusive_prefix = [
            value for value in values[: row.place + 1] if value is not None
        ]
        assert (row.pos, row.running) == (row.place + 1, sum(inclusive_prefix))
        assert (row.highest, row.highest_before) == (
            max(inclusive_prefix, default=None),
            max(exclusive_prefix, default=None),
        )
        assert (row.last, row.last_before) == (
            [None, *inclusive_prefix][-1],
            [None, *exclusive_prefix][-1],
        )
        assert (row.before, row.after) == (
            [None, *values][row.place],
            [*values, None][row.place + 1],
        )
        assert row.overall == sum(filter(None, values))
        assert row.coming == next(
            (value for value in values[row.place + 1 :] if value is not None), None
        )


def test_recent_values_window_spans_multiple_blocks(spark, either_way):
    values = list(range(100, 190))
    recent_df = (
        build_timeline(spark, {"hot": values}).recent("values", "value", 10).rows
    )
    assert to_sorted_tuples(recent_df, "place", "values") == [
        (i, values[: i + 1][-10:]) for i in range(len(values))
    ]


@pytest.mark.parametrize("rows_left, stays_split", [(5, False), (150, True)])
def test_filtered_hot_key_is_merged_back_only_below_threshold(
    spark, hot_keys_split, rows_left, stays_split
):
    spark.conf.set(MIN_HOT_ROWS_SETTING, "100")
    timeline = build_timeline(spark, {"hot": list(range(300)), "cold": [0, 0]})
    assert timeline.split is not None
    step = 300 // rows_left
    filtered_timeline = timeline.where(f"value % {step} = 0").scan(
        running=running_sum("value")
    )
    assert (filtered_timeline.split is not None) == stays_split
    expected = [
        ("hot", running_total) for running_total in accumulate(range(0, 300, step))
    ]
    assert to_sorted_tuples(filtered_timeline.rows, "key", "running") == [
        ("cold", 0),
        ("cold", 0),
        *expected,
    ]


def test_duplicate_rows_keep_order_when_hot_key_is_merged_back(spark, hot_keys_split):
    spark.conf.set(MIN_HOT_ROWS_SETTING, "100")
    rows = [("hot", position, None) for position in range(300)] + [("cold", 0, 1)] * 90
    numbered_timeline = Timeline.of(
        frame(spark, rows, SCHEMA), ["place"], ["key"]
    ).scan(first=running_count())
    repartitioned_timeline = numbered_timeline.where("value = 1").transform(
        lambda df: df.repartition(7)
    )
    renumbered_df = repartitioned_timeline.scan(second=running_count()).rows
    assert to_sorted_tuples(renumbered_df, "first", "second") == [
        (n, n) for n in range(1, 91)
    ]


@pytest.mark.parametrize(
    "place", ["id", "id % 2", "0"], ids=["spread", "stuck", "copies"]
)
def test_hot_key_is_split_into_bounded_blocks(spark, hot_keys_split, place):
    ids_df = spark.range(0, 30_000, 1, 20)
    skewed_df = ids_df.selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", f"{place} AS place"
    )
    timeline = Timeline.of(skewed_df, order=["place"], keys=["key"])
    block_sizes = Counter(
        block for (block,) in timeline.split.select(BLOCK_COLUMN).collect()
    )
    assert block_sizes.total() == 10_000
    assert max(block_sizes.values()) <= 40
    numbered_df = timeline.scan(pos=running_count()).rows.selectExpr(
        "*", "spark_partition_id() AS task"
    )
    hot_key_rows = numbered_df.where("key = -1").collect()
    assert sorted(row.pos for row in hot_key_rows) == list(range(1, 10_001))
    assert max(Counter(row.task for row in hot_key_rows).values()) <= 2_000


def test_hot_key_is_detected_in_highly_compressed_input(spark, tmp_path):
    spark.range(DEFAULT_MIN_HOT_ROWS).selectExpr(
        "'stuck' AS key", "0 AS place"
    ).write.parquet(f"{tmp_path}/rows")
    assert sum(file.stat().st_size for file in tmp_path.glob("rows/*")) < 100_000
    assert (
        Timeline.of(spark.read.parquet(f"{tmp_path}/rows"), ["place"], ["key"]).split
        is not None
    )


def test_uniformly_distributed_keys_are_not_split(spark, hot_keys_split):
    df = spark.range(4_000).selectExpr("id % 40 AS key", "id AS place")
    assert Timeline.of(df, order=["place"], keys=["key"]).split is None


def test_medians_are_exact(spark, either_way):
    values_by_key = histories() | {
        "even": [1, 2, 7, 9],
        "tied": [5, 5, 5, 8],
        "nothing": [None],
    }
    df = frame(
        spark,
        [(key, 0, value) for key, values in values_by_key.items() for value in values],
        SCHEMA,
    )
    histogram_df = build_ranked_histogram(df, ["key"], "value")
    medians_df = spark.sql(
        f"SELECT key, {median_expr('value')} FROM {{ranked}} GROUP BY key",
        ranked=histogram_df,
    )
    non_null_by_key = {
        key: [value for value in values if value is not None]
        for key, values in values_by_key.items()
    }
    assert dict(medians_df.collect()) == {
        key: median(v) if v else None for key, v in non_null_by_key.items()
    }
