"""Rainflow counting of SOC cycles with the four-point rule (Amzallag et al., 1994).

Closing a cycle needs only four consecutive turning points, so the blocks of a hot vehicle can be counted
independently. Each leaves a *residue* of unclosed points; the residues are then concatenated and counted.
Every point is pushed on a stack once and popped at most once.
"""

from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from voltspan.functions.battery import soc_in_range
from voltspan.functions.columns import aliased_columns
from voltspan.functions.scans import lead_value, lag_value, running_count
from voltspan.operators.sweep import map_sorted_groups
from voltspan.operators.timeline import BLOCK_COLUMN, Timeline
from voltspan.workspace import stage

_CYCLES_SCHEMA = "depth_band INT, full_cycles BIGINT, half_cycles BIGINT"


def count_rainflow_cycles(readings: Timeline) -> DataFrame:
    """Count full and half cycles per vehicle, binned by depth into bands of 10 SOC points."""
    points = _find_turning_points(readings)
    cycles_df = map_sorted_groups(
        points.whole,
        points.keys,
        ["place"],
        ["soc"],
        _count_history_cycles,
        _CYCLES_SCHEMA,
    )
    if points.split is None:
        return cycles_df
    block_output = f"{_CYCLES_SCHEMA}, place BIGINT, soc DOUBLE"
    block_output = stage(
        map_sorted_groups(
            points.split,
            points.block_keys,
            ["place"],
            ["soc"],
            _count_block_cycles,
            block_output,
        ),
        "residues",
    )
    residue_cycles_df = map_sorted_groups(
        block_output.where("soc IS NOT NULL"),
        points.keys,
        [BLOCK_COLUMN, "place"],
        ["soc"],
        _count_history_cycles,
        _CYCLES_SCHEMA,
    )
    hot_key_groups = residue_cycles_df.union(
        block_output.where("soc IS NULL").select(residue_cycles_df.columns)
    ).groupBy(*points.keys, "depth_band")
    return cycles_df.union(
        hot_key_groups.agg(
            *aliased_columns(
                full_cycles="sum(full_cycles)", half_cycles="sum(half_cycles)"
            )
        )
    )


def _find_turning_points(readings: Timeline) -> Timeline:
    """Return each vehicle's first and last SOC and every reversal in between, with an increasing ``place`` index."""
    return (
        readings.select("soc")
        .where(soc_in_range("soc"))
        .scan(soc_before=lag_value("soc"))
        .where("NOT soc <=> soc_before")
        .scan(soc_after=lead_value("soc"))
        .scan_blocks(place=running_count())
        .where("((soc > soc_before) = (soc > soc_after)) IS NOT FALSE")
    )


def _depth_band(a: float, b: float) -> int:
    return min(int(abs(a - b) // 10), 9) * 10


def _extract_full_cycles(points: Iterator[tuple[float]]) -> tuple[Counter[int], array]:
    """Return full cycle counts per band and the residue. A cycle closes if its range exceeds neither adjacent range."""
    full_cycles, stack = Counter(), array("d")
    for (point,) in points:
        while len(stack) >= 3 and abs(stack[-3] - stack[-2]) >= abs(
            stack[-2] - stack[-1]
        ) <= abs(stack[-1] - point):
            full_cycles[_depth_band(stack.pop(), stack.pop())] += 1
        stack.append(point)
    return full_cycles, stack


def _count_history_cycles(points: Iterator[tuple[float]]) -> list[tuple]:
    full_cycles, residue = _extract_full_cycles(points)
    half_cycles = Counter(_depth_band(a, b) for a, b in pairwise(residue))
    return [
        (band, full_cycles[band], half_cycles[band])
        for band in full_cycles | half_cycles
    ]


def _count_block_cycles(points: Iterator[tuple[float]]) -> Iterator[tuple]:
    full_cycles, residue = _extract_full_cycles(points)
    yield from ((band, count, 0, None, None) for band, count in full_cycles.items())
    yield from (
        (None, None, None, position, soc) for position, soc in enumerate(residue)
    )
