"""Window functions that can carry state across blocks of rows (see ``timeline``)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build the window specification for an ``OVER`` clause, without a frame."""
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"


@dataclass(frozen=True)
class Scan:
    """A window ``function`` applied to a ``value`` expression.

    ``summary`` computes the per-block aggregate that other blocks need, and ``merge`` combines the
    block-local window result with the carry-in value. A scan without them only works within one block.
    """

    value: str
    function: str
    frame: str = ""
    summary: str | None = None
    merge: str | None = None

    def over(self, window: str) -> str:
        return f"{self.function.format(value=self.value)} OVER ({window} {self.frame})"

    def summarized(self, order_by: str) -> str:
        if self.summary is None:
            raise ValueError(f"{self.function} cannot be continued across blocks")
        return self.summary.format(value=self.value, order=order_by)

    def carried(self, summary_col: str, window: str) -> str:
        """Compute a block's carry-in value with a window over ``summary_col`` for blocks with the same key."""
        frame = (
            _FRAME_BEFORE_CURRENT_ROW
            if self.frame == _FRAME_THROUGH_CURRENT_ROW
            else self.frame
        )
        return replace(self, value=summary_col, frame=frame).over(window)

    def merged(self, carry: str, window: str) -> str:
        return self.merge.format(
            local=self.over(window), carry=carry, value=self.value, window=window
        )


def running_sum(value: str) -> Scan:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return Scan(
        value,
        "sum({value})",
        _FRAME_THROUGH_CURRENT_ROW,
        "sum({value})",
        "{local} + coalesce({carry}, 0)",
    )


def running_count(condition: str = "true") -> Scan:
    """Count the rows matching ``condition`` up to and including the current row."""
    return running_sum(f"IF({condition}, 1, 0)")


def running_max(value: str, before: bool = False) -> Scan:
    """Compute the cumulative maximum, excluding the current row if ``before`` is set."""
    frame = _FRAME_BEFORE_CURRENT_ROW if before else _FRAME_THROUGH_CURRENT_ROW
    return Scan(
        value, "max({value})", frame, "max({value})", "greatest({local}, {carry})"
    )


def last_non_null(value: str, before: bool = False) -> Scan:
    """Forward-fill the last non-null value, excluding the current row if ``before`` is set."""
    frame = _FRAME_BEFORE_CURRENT_ROW if before else _FRAME_THROUGH_CURRENT_ROW
    summary = "max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return Scan(
        value, "last({value}, true)", frame, summary, "coalesce({local}, {carry})"
    )


def lag_value(value: str) -> Scan:
    """Return the value from the previous row."""
    merge = "lag({value}, 1, {carry}) OVER ({window})"
    return Scan(value, "lag({value})", summary="max_by({value}, {order})", merge=merge)


def lead_value(value: str) -> Scan:
    """Return the value from the next row."""
    merge = "lead({value}, 1, {carry}) OVER ({window})"
    return Scan(value, "lead({value})", summary="min_by({value}, {order})", merge=merge)


def next_non_null(value: str) -> Scan:
    """Return the first non-null value after the current row."""
    summary = "min_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)"
    return Scan(
        value,
        "lead({value}) IGNORE NULLS",
        summary=summary,
        merge="coalesce({local}, {carry})",
    )


def total(value: str) -> Scan:
    """Sum the value over all rows with the same key."""
    return Scan(value, "sum({value})", _FRAME_ALL_ROWS, "sum({value})", "{carry}")


def lead_in_block(value: str, offset: int) -> Scan:
    """Return the value ``offset`` rows after the current row, within the block."""
    return Scan(value, f"lead({{value}}, {offset})")


def last_values(value: str, window_size: int) -> Scan:
    """Collect an array of values from the last ``window_size`` rows up to and including this one, within the block."""
    return Scan(
        value,
        "collect_list({value})",
        f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW",
    )
