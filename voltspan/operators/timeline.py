"""Ordered per-key window functions that tolerate heavy data skew.

A plain ``Window.partitionBy(key)`` sorts each key in one task. A :class:`Timeline` does that only
for non-skewed keys. Hot keys are range-partitioned, sorted and split into *blocks* of
consecutive rows, and each window over them runs as a prefix scan (Blelloch, "Prefix Sums and Their
Applications", 1990):

1. aggregate every block to one summary row;
2. run the window over the summaries to get each block's carry-in value;
3. run the window inside each block and merge the result with the carry-in value.

Blocks are sized by row count, not time range, so skew from a stuck clock or duplicates is split too.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import Scan, last_values, window_spec
from voltspan.operators.task_sizes import estimate_num_partitions, spread
from voltspan.workspace import stage_bucketed

# Below this row count, sorting a key in one task is faster than splitting it.
MIN_HOT_ROWS_SETTING = "spark.voltspan.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 1_000_000

# These limits bound every summary table, and therefore everything a timeline collects or broadcasts.
# A key outside the largest MAX_HOT_KEYS has too small a share of the rows to cause a straggler task.
MAX_HOT_KEYS = 10_000
MAX_BLOCKS = 50_000

# Blocks are hash-partitioned, so the load is balanced only if each task gets many of them.
_BLOCKS_PER_TASK = 32

# Maximum number of tasks for a key at the hot-key threshold, regardless of cluster size.
_TASKS_PER_MIN_HOT_KEY = 16

# Hot keys stay split until their row count drops below this fraction of the hot-key threshold. The
# remaining rows often represent entire runs of readings and cost more to process.
_REJOIN_FRACTION = 0.25

BLOCK_COLUMN = "_block"
_TIE_BREAK_COLUMN = "_tie_break"


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` within each key.

    ``whole`` holds the keys that each fit in one task. ``split`` holds the hot keys, with the same
    columns plus a block number; it is ``None`` if there are none, and is otherwise processed by
    ``tasks`` tasks. Within a block, the last ``order`` column alone determines row order. ``is_staged``
    indicates that ``split`` is cheap and safe to recompute. ``input_rows`` is the initial row count.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    split: DataFrame | None = None
    tasks: int = 0
    is_staged: bool = False
    input_rows: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str], keys: Sequence[str] = ("vehicle_id",)
    ) -> Timeline:
        """Build a timeline, splitting hot keys and sizing partitions. Rows tied on ``order`` must be duplicates.

        ``df`` is evaluated eagerly and again later, so stage input that is expensive to compute.
        """
        keys, order = tuple(keys), tuple(order)
        min_rows = _get_min_hot_rows(df)
        total_rows, hot_key_counts = _find_hot_keys(df, keys, min_rows)
        if not hot_key_counts:
            return cls(keys, order, spread(df, keys, total_rows), input_rows=total_rows)
        is_hot = _key_is_in(keys, list(hot_key_counts))
        num_hot_rows = sum(hot_key_counts.values())
        num_partitions = estimate_num_partitions(df.sparkSession, num_hot_rows)
        num_tasks = min(
            num_partitions,
            math.ceil(_TASKS_PER_MIN_HOT_KEY * num_hot_rows / min_rows),
            MAX_BLOCKS,
        )
        rows_per_block = math.ceil(
            num_hot_rows / min(num_tasks * _BLOCKS_PER_TASK, MAX_BLOCKS)
        )
        split = _split_into_blocks(
            df.where(is_hot), (*keys, *order), num_tasks, rows_per_block
        )
        whole = spread(
            _with_tie_break(df.where(~is_hot)), keys, total_rows - num_hot_rows
        )
        return cls(
            keys,
            (*order, _TIE_BREAK_COLUMN),
            whole,
            split,
            num_tasks,
            input_rows=total_rows,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows as one unordered DataFrame."""
        df = (
            self.whole
            if self.split is None
            else self.whole.unionByName(self.split.drop(BLOCK_COLUMN))
        )
        return df.drop(BLOCK_COLUMN, _TIE_BREAK_COLUMN)

    @property
    def columns(self) -> list[str]:
        return self.whole.columns

    @property
    def block_keys(self) -> tuple[str, ...]:
        return (*self.keys, BLOCK_COLUMN)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation, which must preserve the key, order and block columns."""
        return self.transform_blocks(lambda df, _: func(df))

    def transform_blocks(
        self, func: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> Timeline:
        """Apply ``func(df, partition_keys)``, where each partition is an entire key or one of its blocks."""
        split = None if self.split is None else func(self.split, self.block_keys)
        return replace(self, whole=func(self.whole, self.keys), split=split)

    def where(self, condition: str) -> Timeline:
        """Filter the rows. The next scan stages the remaining hot-key rows."""
        return replace(self.transform(lambda df: df.where(condition)), is_staged=False)

    def derive(self, **expressions: str) -> Timeline:
        return self.transform(lambda df: derive(df, **expressions))

    def select(self, *names: str) -> Timeline:
        """Select ``names`` plus the key and order columns, pruning the rest before hot keys are staged."""
        non_key_columns = [
            name
            for name in dict.fromkeys((*self.order, *names))
            if name not in self.keys
        ]
        return self.transform_blocks(
            lambda df, partition_keys: df.select(*partition_keys, *non_key_columns)
        )

    def ordered_by(self, position_column: str) -> Timeline:
        """Switch the sort key to ``position_column``, which must number each block's rows in their current order."""
        return replace(self, order=(position_column,))

    def fan_out(self, name: str, values: Sequence[int]) -> Timeline:
        """Replicate the rows once per parameter value and add the parameter column ``name`` to the key."""
        exploded = self.derive(
            **{name: f"explode(array({', '.join(map(str, values))}))"}
        )
        return replace(exploded, keys=(*self.keys, name))

    def scan(self, **scans: Scan) -> Timeline:
        """Add window columns, computed exactly over each key's entire history."""
        if self.split is None:
            return self.scan_blocks(**scans)
        if self.is_staged:
            return self._scan_across_blocks(scans)
        timeline = self.staged()
        min_split_rows = math.ceil(_REJOIN_FRACTION * _get_min_hot_rows(self.split))
        # An Observation would avoid this bounded count, but leaves the session unable to serialize MLlib models.
        if timeline.split.coalesce(1).limit(min_split_rows).count() < min_split_rows:
            return timeline._rejoined().scan_blocks(**scans)
        return timeline._scan_across_blocks(scans)

    def scan_blocks(self, **scans: Scan) -> Timeline:
        """Add window columns that reset at each block boundary, which avoids an extra pass."""
        whole = _with_windows(self.whole, window_spec(self.keys, self.order), scans)
        split = (
            None
            if self.split is None
            else _with_windows(self._by_block(), self._block_window, scans)
        )
        return replace(self, whole=whole, split=split)

    def recent(self, name: str, value: str, window_size: int) -> Timeline:
        """Add an array of the last ``window_size`` values, including the current row. Values must not be null."""
        block_local = self.scan_blocks(
            **{name: last_values(value, window_size)}
        ).staged()
        if block_local.split is None:
            return block_local

        def slice_tail(array_expr: str) -> str:
            return f"reverse(slice(reverse({array_expr}), 1, {window_size}))"

        carry_window = f"{window_spec(self.keys, [BLOCK_COLUMN])} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING"
        block_tails = block_local.summarize_blocks(
            _carry=f"max_by({name}, {self.order[-1]})"
        )
        carry_values = derive(
            block_tails,
            _carry=slice_tail(f"flatten(collect_list(_carry) OVER ({carry_window}))"),
        )
        split = derive(
            block_local.join_blocks(carry_values),
            **{name: slice_tail(f"_carry || {name}")},
        )
        return replace(block_local, split=split.drop("_carry"))

    def collapse(self, run_column: str, **aggregates: str) -> Timeline:
        """Aggregate each run of consecutive rows to one row. ``run_column`` must number the runs in order."""
        agg_columns = aliased_columns(**aggregates)
        whole = self.whole.groupBy(*self.keys, run_column).agg(*agg_columns)
        if self.split is None:
            return replace(self, order=(run_column,), whole=whole)
        split = self.split.groupBy(*self.keys, run_column).agg(
            *agg_columns, F.min(BLOCK_COLUMN).alias(BLOCK_COLUMN)
        )
        return replace(
            self, order=(run_column,), whole=whole, split=split, is_staged=False
        )

    def staged(self) -> Timeline:
        """Materialize the hot-key rows. Required before :meth:`summarize_blocks`.

        Block boundaries come from sampling, so recomputing the same rows may produce different blocks.
        The output is bucketed by block, which avoids shuffles in later scans.
        """
        if self.split is None:
            return self
        return replace(
            self,
            split=stage_bucketed(self.split, "blocks", BLOCK_COLUMN, self.tasks),
            is_staged=True,
        )

    def summarize_blocks(self, **aggregates: str) -> DataFrame:
        """Aggregate to one row per hot key and block.

        For any input, the result has at most ``2 * MAX_BLOCKS + MAX_HOT_KEYS`` rows per fan-out value:
        the full blocks, plus a partial block at the end of each range partition or key.
        """
        return self.split.groupBy(*self.block_keys).agg(*aliased_columns(**aggregates))

    def join_blocks(self, summaries: DataFrame) -> DataFrame:
        """Broadcast-join the block summaries onto the hot-key rows."""
        key_aliases = {key: f"_of_{key}" for key in self.block_keys}
        join_condition = " AND ".join(
            f"{key} <=> {alias}" for key, alias in key_aliases.items()
        )
        broadcast_summaries = F.broadcast(summaries.withColumnsRenamed(key_aliases))
        return (
            self._by_block()
            .join(broadcast_summaries, F.expr(join_condition), "left")
            .drop(*key_aliases.values())
        )

    def _by_block(self) -> DataFrame:
        """Repartition the hot-key rows by block with an explicit partition count.

        These rows compress so well that adaptive query execution (AQE) would coalesce them into one
        partition. AQE respects an explicit count, and Spark skips the shuffle if it is not needed.
        """
        return self.split.repartition(self.tasks, BLOCK_COLUMN)

    @property
    def _block_window(self) -> str:
        return window_spec(self.block_keys, self.order[-1:])

    def _scan_across_blocks(self, scans: Mapping[str, Scan]) -> Timeline:
        summary_exprs = {}
        carry_exprs = {}
        merge_exprs = {}
        for name, scan in scans.items():
            carry_column = f"_carry_{name}"
            summary_exprs[carry_column] = scan.summarized(self.order[-1])
            carry_exprs[carry_column] = scan.carried(
                carry_column, window_spec(self.keys, [BLOCK_COLUMN])
            )
            merge_exprs[name] = scan.merged(carry_column, self._block_window)
        joined = self.join_blocks(
            derive(self.summarize_blocks(**summary_exprs), **carry_exprs)
        )
        whole = _with_windows(self.whole, window_spec(self.keys, self.order), scans)
        return replace(
            self, whole=whole, split=derive(joined, **merge_exprs).drop(*carry_exprs)
        )

    def _rejoined(self) -> Timeline:
        """Merge the hot keys back into ``whole``.

        Partitions are sized by the initial row count, since the remaining rows may represent the entire input.
        """
        df = derive(self.whole, **{BLOCK_COLUMN: "0L"}).unionByName(self.split)
        whole = spread(df, self.keys, self.input_rows)
        return Timeline(
            self.keys, (BLOCK_COLUMN, *self.order), whole, input_rows=self.input_rows
        )


def _with_windows(df: DataFrame, window: str, scans: Mapping[str, Scan]) -> DataFrame:
    return derive(df, **{name: scan.over(window) for name, scan in scans.items()})


def _get_min_hot_rows(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))),
        1,
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> tuple[int, dict[object, int]]:
    """Return the total row count and the row count of each hot key, indexed by :func:`_key_label`.

    A key is hot if it has at least ``min_rows`` rows and would fill more than half a partition.
    """
    key_counts = df.groupBy(_key_label(keys).alias("label")).count()
    top_keys = (
        key_counts.where(f"count >= {min_rows}")
        .orderBy("count", ascending=False)
        .limit(MAX_HOT_KEYS)
    )
    rows = top_keys.unionByName(
        key_counts.agg(*aliased_columns(total="sum(count)")), allowMissingColumns=True
    ).collect()
    total_rows = max(total or 0 for _, _, total in rows)
    num_partitions = estimate_num_partitions(df.sparkSession, total_rows)
    return total_rows, {
        label: count
        for label, count, _ in rows
        if count and count * 2 * num_partitions > total_rows
    }


def _key_label(keys: Sequence[str]) -> Column:
    """Return a hash for a composite key, or the column itself for a single key to allow predicate pushdown."""
    return F.col(*keys) if len(keys) == 1 else F.xxhash64(*keys)


def _key_is_in(keys: Sequence[str], labels: list[object]) -> Column:
    """Build a membership predicate that is never null, so its negation selects all other rows."""
    is_listed = _key_label(keys).isNotNull() & _key_label(keys).isin(
        [label for label in labels if label is not None]
    )
    return is_listed | _key_label(keys).isNull() if None in labels else is_listed


def _with_tie_break(df: DataFrame) -> DataFrame:
    """Add a unique tie-breaker so that duplicate rows keep a stable order across later shuffles."""
    return df.withColumn(_TIE_BREAK_COLUMN, F.monotonically_increasing_id())


def _split_into_blocks(
    df: DataFrame, sort_keys: Sequence[str], num_tasks: int, rows_per_block: int
) -> DataFrame:
    """Range-partition and sort the rows, then assign them to blocks of at most ``rows_per_block``.

    Duplicates are salted with their input partition ID, which is stable across task retries.
    """
    sorted_df = (
        df.withColumn(_TIE_BREAK_COLUMN, F.spark_partition_id())
        .repartitionByRange(num_tasks, *sort_keys, _TIE_BREAK_COLUMN)
        .sortWithinPartitions(*sort_keys)
    )
    return derive(
        _with_tie_break(sorted_df),
        **{BLOCK_COLUMN: f"{_TIE_BREAK_COLUMN} DIV {rows_per_block}"},
    )
