"""Group readings into runs by current direction, and classify readings and runs as charge or discharge."""

from pyspark.sql import DataFrame

from voltspan.functions.battery import direction, mode_name
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lead_value, last_non_null, lag_value, running_count
from voltspan.operators.debounce import debounce
from voltspan.operators.readings import held_seconds
from voltspan.operators.timeline import Timeline


def sign_runs(readings: Timeline) -> Timeline:
    """Collapse consecutive readings with the same direction into runs, numbered by ``run_no``.

    The *anchor* is a run's first reading. ``until_ts`` and ``until_soc`` come from the next run's
    anchor, or from the vehicle's last reading. Spark prunes any aggregates the caller does not use.
    """
    with_sign = readings.select("current_a", "soc").derive(sign=direction())
    with_adjacent = with_sign.scan(
        sign_before=lag_value("sign"),
        sign_after=lead_value("sign"),
        next_ts=lead_value("ts"),
        next_soc=lead_value("soc"),
    )
    return (
        with_adjacent.derive(
            opens="NOT sign <=> sign_before",
            closes="NOT sign <=> sign_after",
            held_s=held_seconds("next_ts"),
        )
        .scan(run_no=running_count("opens"))
        .collapse(
            "run_no",
            sign="max(sign)",
            run_length="count(*)",
            anchor_seq="max(seq) FILTER (WHERE opens)",
            anchor_ts="min(ts)",
            anchor_soc="max(soc) FILTER (WHERE opens)",
            last_ts="max(ts)",
            until_ts="max(coalesce(next_ts, ts))",
            until_soc="max(coalesce(next_soc, soc)) FILTER (WHERE closes)",
            lowest_a="min(current_a)",
            held_s="sum(held_s)",
            amp_seconds="sum(abs(current_a) * held_s)",
        )
    )


def assign_sessions(runs: Timeline, bound: int | str) -> DataFrame:
    """Assign a ``session_no`` and ``session_type`` to each run, dropping runs before the first session.

    A session starts at the anchor of the run that confirms it, so it consists of whole runs.
    """
    numbered = (
        debounce(runs, bound, steps="sign * run_length")
        .scan(
            mode=last_non_null("confirmed"),
            mode_before=last_non_null("confirmed", before=True),
        )
        .scan(session_no=running_count("NOT mode <=> mode_before"))
    )
    return derive(numbered.rows.where("session_no > 0"), session_type=mode_name("mode"))


def charge_state(readings: Timeline, bound: int) -> DataFrame:
    """Return each reading with the updated debounce counter and the most recently confirmed mode."""
    numbered = (
        readings.derive(sign=direction()).select("sign").scan(pos=running_count())
    )
    debounced = debounce(numbered, bound).scan(mode=last_non_null("confirmed"))
    return debounced.rows.select(
        "vehicle_id",
        "pos",
        "seq",
        "ts",
        "sign",
        "counter",
        *aliased_columns(mode=f"coalesce({mode_name('mode')}, 'unknown')"),
    )
