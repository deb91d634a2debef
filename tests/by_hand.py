"""Brute-force reference implementations of the sequential rules, for one vehicle's ordered readings."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, groupby, pairwise

from tests.fleet import Reading


def debounce_counters(signs: Sequence[int], bound: int) -> list[int]:
    """Return the initial debounce counter followed by its value after each reading."""
    return list(
        accumulate(
            signs, lambda acc, sign: max(-bound, min(bound, acc + sign)), initial=0
        )
    )


def closed_sessions(readings: Sequence[Reading], bound: int, gap_s: int) -> list[tuple]:
    """Return each closed session's number, type, timestamps, SOCs, cause, temperatures and closing seq."""
    signs = [-1 if reading.current_a < 0 else 1 for reading in readings]
    prev_counters = debounce_counters(signs, bound)
    boundaries, mode = [], None
    for i, (reading, sign) in enumerate(zip(readings, signs, strict=True)):
        if prev_counters[i] == sign * bound and sign != mode:
            mode = sign
            run_start = next((j + 1 for j in range(i, -1, -1) if signs[j] != sign), 0)
            boundaries.append(
                ("transition", i, readings[run_start], readings[run_start].ts)
            )
        if mode == sign == 1:
            last_drive = next(
                readings[j] for j in range(i - 1, -1, -1) if signs[j] == 1
            )
            if (reading.ts - last_drive.ts).total_seconds() >= gap_s:
                boundaries.append(("parking", i, reading, last_drive.ts))
    sessions = []
    for number, ((_, open_idx, start, _), (cause, close_idx, end, end_ts)) in enumerate(
        pairwise(boundaries), 1
    ):
        session_readings = [
            start,
            *readings[0 if number == 1 else open_idx + 1 : close_idx + 1],
        ]
        temp_max = max(
            (r.temp_max for r in session_readings if r.temp_max is not None),
            default=None,
        )
        temp_min = min(
            (r.temp_min for r in session_readings if r.temp_min is not None),
            default=None,
        )
        session_type = "charge" if start.current_a < 0 else "discharge"
        closed_seq = readings[close_idx].seq
        sessions.append(
            (
                number,
                session_type,
                start.ts,
                end_ts,
                start.soc,
                end.soc,
                cause,
                temp_max,
                temp_min,
                closed_seq,
            )
        )
    return sessions


def rainflow(socs: Sequence[float]) -> dict[int, tuple[int, int]]:
    """Count full and half cycles per depth band, always extracting the earliest closed cycle first."""
    levels = [soc for soc, _ in groupby(soc for soc in socs if 0 <= soc <= 100)]
    turning_points = [
        level
        for i, level in enumerate(levels)
        if i in (0, len(levels) - 1)
        or (level - levels[i - 1]) * (levels[i + 1] - level) < 0
    ]
    full_depths = []
    while True:
        ranges = [abs(b - a) for a, b in pairwise(turning_points)]
        cycle_idx = next(
            (
                i
                for i in range(1, len(ranges) - 1)
                if ranges[i - 1] >= ranges[i] <= ranges[i + 1]
            ),
            0,
        )
        if not cycle_idx:
            break
        full_depths.append(ranges[cycle_idx])
        del turning_points[cycle_idx : cycle_idx + 2]
    full_counts, half_counts = (
        Counter(min(int(depth // 10), 9) * 10 for depth in depths)
        for depths in (full_depths, ranges)
    )
    return {
        band: (full_counts[band], half_counts[band])
        for band in full_counts | half_counts
    }
