"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) in whole seconds.

``date_trunc``, ``date_format`` and ``timestampdiff`` use the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

HOUR_S = 3_600
DAY_S = 86_400


def time_literal(value: date | datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as the start of that day."""
    return f"TIMESTAMP_NTZ '{value}'"


EPOCH = time_literal(date(1970, 1, 1))


def seconds_between(start: str, end: str) -> str:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"CAST(({end}) - ({start}) AS BIGINT)"


def minutes_between(start: str, end: str) -> str:
    """Return whole minutes from ``start`` to ``end``, truncated toward zero."""
    return f"({seconds_between(start, end)} DIV 60)"


def epoch_seconds(ts: str) -> str:
    """Return seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(EPOCH, ts)


def add_seconds(ts: str, seconds: str | int) -> str:
    """Add ``seconds`` to a timestamp."""
    return f"({ts} + ({seconds}) * INTERVAL '1' SECOND)"


def floor_time(ts: str, step_s: int) -> str:
    """Round ``ts`` down to a multiple of ``step_s`` seconds."""
    return add_seconds(ts, f"-pmod({epoch_seconds(ts)}, {step_s})")


def date_of(ts: str) -> str:
    """Extract the calendar date from a timestamp."""
    return f"CAST({ts} AS DATE)"


def format_time(ts: str) -> str:
    """Format a timestamp as ``yyyy/MM/dd HH:mm:ss``, zero-padded so that the strings sort chronologically."""
    return f"replace(left(CAST({ts} AS STRING), 19), '-', '/')"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar days from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}"
            )

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.first.toordinal(), self.last.toordinal() + 1)
        )

    def starts_after(self, ts: str) -> str:
        return f"{ts} < {time_literal(self.first)}"

    def ends_before(self, ts: str) -> str:
        return f"{ts} >= {time_literal(self.last + timedelta(days=1))}"

    def contains(self, ts: str) -> str:
        """Return whether ``ts`` is in the range, comparing the column directly to allow predicate pushdown."""
        return f"NOT ({self.starts_after(ts)} OR {self.ends_before(ts)})"
