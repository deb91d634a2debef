"""Debounce changes of current direction with a saturating counter to filter out braking pulses.

The counter starts at 0, moves by one per reading and is clamped to [-bound, bound]. A reading that
would exceed the bound *confirms* its direction. Clamping makes the counter path-dependent, so it is
not a running sum, but it can still be computed without a loop.

Let ``level`` be the unclamped running sum and ``slack = level - counter``. The slack changes only on
confirming readings: from g to g + 1 when the level rises to g + bound + 1, and back when the level
falls to g - bound. Each reading therefore sets exactly one relay g (the ``_gate`` column) to its own
direction, and confirms if and only if that relay was in the opposite state. This is a ``lag``
partitioned by relay. (This is the decomposition of a play operator into relays; see Krasnosel'skii
and Pokrovskii, "Systems with Hysteresis", 1989.)
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from voltspan.functions.columns import clamp, derive, aliased_columns, prefix_scan
from voltspan.functions.scans import (
    last_non_null,
    running_count,
    running_sum,
    window_spec,
)
from voltspan.operators.timeline import BLOCK_COLUMN, Timeline

_WORKING_COLUMNS = ("_steps", "_level", "_unit", "_gate", "_gate_was", "_entry")


def debounce(timeline: Timeline, bound: int | str, steps: str = "sign") -> Timeline:
    """Add ``counter`` (its value after each row) and the ``confirmed`` direction (-1, 1 or null).

    ``steps`` is the signed number of readings a row represents, so a row can be a whole run;
    ``lead_in`` is the number needed to saturate the counter. ``bound`` is a number or a key column.
    """
    # This many steps saturate the counter and confirm the direction from any initial value.
    max_steps = f"(2 * {bound} + 1)"
    crossings = (
        timeline.derive(_steps=f"INT({clamp(steps, f'-{max_steps}', max_steps)})")
        .scan_blocks(_row=running_count(), _level=running_sum("_steps"))
        .ordered_by("_row")
        .transform_blocks(
            lambda df, partition_keys: _with_level_crossings(df, partition_keys, bound)
        )
        .staged()
    )
    unsplit = _with_debounce_state(crossings.whole, crossings.keys, bound, entry="0")
    if crossings.split is None:
        return replace(crossings, whole=unsplit)
    with_entry_counters = crossings.join_blocks(
        _compute_entry_counters(crossings, bound)
    )
    return replace(
        crossings,
        whole=unsplit,
        split=_with_debounce_state(
            with_entry_counters, crossings.block_keys, bound, entry="_entry"
        ),
    )


def _with_level_crossings(
    df: DataFrame, partition_keys: Sequence[str], bound: int | str
) -> DataFrame:
    """Explode each row into unit steps and keep the last, which determines whether the row confirms.

    ``_gate_was`` is the direction of the previous step on the same relay. Rows with zero steps
    have a null ``_gate``.
    """
    unit_steps = derive(
        df,
        _unit=clamp("_steps", -1, 1),
        _unit_no="explode(sequence(1, greatest(abs(_steps), 1)))",
    )
    relay = f"_level - _steps + _unit * (_unit_no - {bound}) - CASE _unit WHEN 1 THEN 1 WHEN -1 THEN 0 END"
    relay_window = window_spec([*partition_keys, "_gate"], ["_row"])
    with_previous = derive(
        derive(unit_steps, _gate=relay), _gate_was=f"lag(_unit) OVER ({relay_window})"
    )
    return with_previous.where("_unit_no >= abs(_steps)").drop("_unit_no")


def _is_confirmed_expr(entry: str) -> str:
    """Build the confirmation predicate. With counter ``entry`` at level 0, relays below ``-entry`` start at +1."""
    return f"(_unit * coalesce(_gate_was, IF(_gate + {entry} < 0, 1, -1)) = -1)"


def _new_slack_expr(bound: int | str, entry: str) -> str:
    """Build an expression for the slack after a confirming row, or null for other rows."""
    return f"IF({_is_confirmed_expr(entry)}, _level - _unit * {bound}, NULL)"


def _with_debounce_state(
    df: DataFrame, partition_keys: Sequence[str], bound: int | str, entry: str
) -> DataFrame:
    previous_slack = last_non_null(_new_slack_expr(bound, entry), before=True).over(
        window_spec(partition_keys, ["_row"])
    )
    slack = f"coalesce({previous_slack}, -{entry})"
    return derive(
        df,
        confirmed=f"IF({_is_confirmed_expr(entry)}, _unit, NULL)",
        counter=f"INT({clamp(f'_level - {slack}', f'-{bound}', bound)})",
        lead_in=f"INT({bound} - _unit * (_level - _steps - {slack}))",
    ).drop(*_WORKING_COLUMNS)


def _compute_entry_counters(crossings: Timeline, bound: int | str) -> DataFrame:
    """Compute the initial counter value for each block of the hot keys.

    A block maps counter c to ``clamp(c + net, low, high)``, where low and high are its outputs for
    ``-bound`` and ``bound``. The prefix scan runs over one such triple per block, never over readings.
    """

    def exit_counter_expr(entry: str) -> str:
        final_slack = f"max_by({_new_slack_expr(bound, entry)}, _row) FILTER (WHERE {_is_confirmed_expr(entry)})"
        return f"sum(_steps) - coalesce({final_slack}, -{entry})"

    effects = crossings.summarize_blocks(
        net="sum(_steps)",
        low=exit_counter_expr(f"(-{bound})"),
        high=exit_counter_expr(str(bound)),
    )
    return prefix_scan_block_effects(effects, crossings.keys)


def prefix_scan_block_effects(effects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each block's ``_entry`` counter with a prefix scan that composes ``(net, low, high)`` triples."""

    def apply_effect(counter: str, effect: str) -> str:
        return clamp(f"{counter} + {effect}.net", f"{effect}.low", f"{effect}.high")

    compose_expr = f"""struct(later.{BLOCK_COLUMN}, earlier.net + later.net AS net,
        {apply_effect("earlier.low", "later")} AS low, {apply_effect("earlier.high", "later")} AS high)"""
    effects_by_key = effects.groupBy(*keys).agg(
        *aliased_columns(
            chain=f"sort_array(collect_list(struct({BLOCK_COLUMN}, net, low, high)))"
        )
    )
    cumulative_effects = effects_by_key.select(
        *keys,
        *aliased_columns(through=f"explode({prefix_scan('chain', compose_expr)})"),
    )
    entry = f"lag({apply_effect('0', 'through')}, 1, 0L) OVER ({window_spec(keys, [f'through.{BLOCK_COLUMN}'])})"
    return cumulative_effects.select(
        *keys, f"through.{BLOCK_COLUMN}", *aliased_columns(_entry=entry)
    )
