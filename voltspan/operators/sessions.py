"""Resumable detection of charge and discharge sessions, shared by batch, incremental and streaming runs.

Two kinds of *split* divide a vehicle's readings into sessions.

* A **transition** is triggered by a reading that confirms a new direction (see ``debounce``). It is
  backdated to the *anchor*, the first reading of the current same-direction run.
* A **parking** split is triggered during discharge by a non-negative reading that comes long after the
  previous non-negative one. The trip ends at the earlier timestamp but with the later reading's SOC.

One reading can trigger both, in this order. A session's temperatures cover its first reading and all
readings after the one that triggered its opening split, up to and including the one that triggers its
closing split. The first session also covers all earlier readings.

The detector outputs *spans*: every closed session, plus one open span per vehicle that ends at its
last reading and holds the state needed to resume. Until a direction is confirmed, the open
span has no ``opening`` and is not a session.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltspan.functions.battery import DISCHARGE, direction, mode_name, row_key
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import (
    lead_in_block,
    lead_value,
    last_non_null,
    lag_value,
    running_count,
    running_sum,
)
from voltspan.functions.times import minutes_between, seconds_between
from voltspan.operators.debounce import debounce
from voltspan.operators.timeline import Timeline
from voltspan.schemas import TEMPERATURE_COLUMNS


@dataclass(frozen=True)
class SessionRule:
    """Configuration for splitting readings into sessions.

    Confirming the initial direction takes a net ``bound + 1`` readings, and a reversal a net
    ``2 * bound + 1``. Without ``parking_gap_s``, stops do not split a discharge session. The two flags
    enable columns that cost extra to compute and are otherwise null: the min and max temperatures,
    and the ``seq`` of the reading that triggered the closing split.
    """

    bound: int
    parking_gap_s: int | None = None
    temperatures: bool = False
    closed_seq: bool = False

    def __post_init__(self) -> None:
        if self.bound < 1:
            raise ValueError(f"The debounce bound must be at least 1, not {self.bound}")
        if self.parking_gap_s is not None and self.parking_gap_s < 1:
            raise ValueError(
                f"The parking gap must be positive, not {self.parking_gap_s}"
            )


# Rules for the fleet's batch and streaming session jobs.
BATCH_RULE = SessionRule(bound=4)
STREAM_RULE = SessionRule(bound=5, parking_gap_s=30 * 60, temperatures=True)

_READING_STRUCT = "struct(ts, seq, current_a, soc, temp_max, temp_min)"
_READING_TYPE = (
    "STRUCT<ts: TIMESTAMP_NTZ, seq: BIGINT, current_a: DOUBLE, soc: DOUBLE, "
    "temp_max: INT, temp_min: INT>"
)

# Per-vehicle state persisted between batches: session and reading counts, the open session's first
# reading, the debounce counter, the current run's anchor and the last non-negative reading.
SAVED_STATE_TYPE = (
    f"STRUCT<sessions: BIGINT, opening: {_READING_TYPE}, readings: BIGINT, counter: INT, "
    f"anchor: {_READING_TYPE}, drive: STRUCT<ts: TIMESTAMP_NTZ, soc: DOUBLE>>"
)

# Optional input columns, which default to null when missing.
_OPTIONAL_COLUMN_TYPES = {
    "seq": "BIGINT",
    "temp_max": "INT",
    "temp_min": "INT",
    "saved": SAVED_STATE_TYPE,
}

# The drive reading from saved state, or else the segment's last reading if its current is non-negative.
_ROW_DRIVE_READING = f"""coalesce(saved.drive,
    IF(sign = {DISCHARGE}, struct(coalesce(last_ts, ts) AS ts, coalesce(last_soc, soc) AS soc), NULL))"""

IS_OPEN = "ended_by IS NULL"


def compress_readings(readings: Timeline, rule: SessionRule) -> Timeline:
    """Run-length encode readings into *segments*: consecutive readings that are equivalent under ``rule``.

    A segment has the columns of its first reading, a ``length``, the ``last_ts`` and ``last_soc`` (null
    for a final single reading) and the ``seqs`` of the readings that could be first to confirm a direction.
    This is the only pass over all readings, and each block is processed independently. The first and
    last rows are separate segments, since they may be a saved state and the final reading.
    """
    lag_cols = [
        "current_a",
        "ts",
        "soc",
        *(TEMPERATURE_COLUMNS if rule.temperatures else ()),
    ]
    boundary_conditions = [
        "place <= 2",
        "next_ts IS NULL",
        f"{direction()} <> {direction('current_a_before')}",
    ]
    if rule.temperatures:
        boundary_conditions += [
            f"NOT {name} <=> {name}_before" for name in TEMPERATURE_COLUMNS
        ]
    if rule.parking_gap_s is not None:
        boundary_conditions.append(
            f"{seconds_between('ts_before', 'ts')} >= {rule.parking_gap_s}"
        )
    seq_leads = {
        f"seq_{offset}": lead_in_block("seq", offset)
        for offset in range(2 * rule.bound + 1)
        if rule.closed_seq
    }
    return (
        readings.scan_blocks(
            place=running_count(),
            next_ts=lead_value("ts"),
            **{f"{name}_before": lag_value(name) for name in lag_cols},
            **seq_leads,
        )
        .where(" OR ".join(boundary_conditions))
        .scan_blocks(
            next_place=lead_value("place"),
            last_ts=lead_value("ts_before"),
            last_soc=lead_value("soc_before"),
        )
        .derive(
            sign=direction(),
            length="coalesce(next_place - place, 1)",
            seqs=f"CAST(array({', '.join(seq_leads)}) AS ARRAY<BIGINT>)",
        )
        .ordered_by("place")
        .select(*readings.columns, "sign", "length", "last_ts", "last_soc", "seqs")
    )


def mark_session_splits(readings: Timeline, rule: SessionRule) -> Timeline:
    """Flag the segments that trigger a transition (``turns``) or a parking split (``parks``).

    A transition triggers ``lead_in`` readings into its segment, and a parking split at the start. Each
    segment also gets its run's ``anchor`` and ``drive``, the previous non-negative reading.
    """
    input_cols = set(readings.columns).difference(
        () if rule.temperatures else TEMPERATURE_COLUMNS
    )
    null_defaults = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in _OPTIONAL_COLUMN_TYPES.items()
        if name not in input_cols
    }
    # Staging keeps hot vehicles split across tasks even with few segments, since debouncing expands those again.
    segments = (
        compress_readings(readings, rule)
        .derive(**null_defaults)
        .staged()
        .scan(sign_before=lag_value("sign"), next_ts=lead_value("ts"))
    )
    confirmed_direction = (
        f"IF(saved.opening IS NULL, confirmed, {direction('saved.opening.current_a')})"
    )
    is_discharging = f"IF(lead_in = 0, mode, mode_before) <=> {DISCHARGE}"
    is_after_gap = (
        "false"
        if rule.parking_gap_s is None
        else follows_parking_gap(rule.parking_gap_s)
    )
    return (
        debounce(segments, rule.bound, steps="coalesce(saved.counter, sign * length)")
        .scan(
            mode=last_non_null(confirmed_direction),
            mode_before=last_non_null(confirmed_direction, before=True),
            anchor=last_non_null(
                f"coalesce(saved.anchor, IF(sign = sign_before, NULL, {_READING_STRUCT}))"
            ),
            drive=last_non_null(_ROW_DRIVE_READING, before=True),
            readings=running_sum("coalesce(saved.readings, length)"),
        )
        .derive(
            turns="saved IS NULL AND NOT mode <=> mode_before",
            parks=f"{is_after_gap} AND {is_discharging}",
            is_last="next_ts IS NULL",
        )
    )


def follows_parking_gap(gap_s: int | str) -> str:
    """Return a SQL predicate for a non-negative reading at least ``gap_s`` after the previous such reading."""
    elapsed_s = seconds_between("drive.ts", "ts")
    return f"(sign = {DISCHARGE} AND coalesce({elapsed_s} >= {gap_s}, false))"


def assemble_spans(
    segments: Timeline, temperatures: bool, per_vehicle: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of :func:`mark_session_splits` into spans, passing ``per_vehicle`` columns through.

    A segment that triggers n splits is exploded into n + 1 parts, one per span: it closes the first span and
    opens the last. Its temperatures apply to the first, and also to the last if it continues past the split.
    Each span endpoint comes from exactly one part, so ``max`` just selects the only non-null value.
    """
    if not temperatures:
        segments = segments.where("turns OR parks OR is_last OR saved IS NOT NULL")
    numbered = segments.derive(cuts="INT(turns) + INT(parks)")
    numbered = numbered.scan(opened=running_sum("coalesce(saved.sessions, cuts)"))
    parts_df = derive(
        derive(numbered.rows, part="explode(sequence(0, cuts))"),
        session_no="greatest(opened - cuts + part, 1)",
        opening=f"""CASE WHEN part = 0 THEN saved.opening
                         WHEN part = 1 AND turns THEN anchor
                         ELSE {_READING_STRUCT} END""",
        ended_by="""CASE WHEN part = cuts OR opened - cuts + part = 0 THEN NULL
                         WHEN part = 0 AND turns THEN 'transition'
                         ELSE 'parking' END""",
        is_tail="is_last AND part = cuts",
    )
    contributes_temps = "part = 0 OR (part = cuts AND lead_in + 1 < length)"
    return parts_df.groupBy(*segments.keys, "session_no").agg(
        *aliased_columns(
            opening="max(opening)",
            closing=f"""max(CASE WHEN ended_by = 'transition' THEN anchor
                                 WHEN ended_by = 'parking'
                                 THEN struct(drive.ts, seq, current_a, soc, temp_max, temp_min)
                                 WHEN is_tail THEN {_READING_STRUCT} END)""",
            ended_by="max(ended_by)",
            closed_seq="""max(CASE ended_by WHEN 'transition' THEN get(seqs, lead_in)
                                            WHEN 'parking' THEN get(seqs, 0) END)""",
            temp_max=f"max(greatest(IF({contributes_temps}, temp_max, NULL), opening.temp_max))",
            temp_min=f"min(least(IF({contributes_temps}, temp_min, NULL), opening.temp_min))",
            progress=f"""max(struct(readings, counter, anchor, coalesce({_ROW_DRIVE_READING}, drive) AS drive))
                         FILTER (WHERE is_tail)""",
            **{name: f"max({name})" for name in per_vehicle},
        )
    )


def detect_spans(
    readings: Timeline, rule: SessionRule, per_vehicle: Sequence[str] = ()
) -> DataFrame:
    """Detect spans in the readings, which may be preceded by state rows from :func:`build_resume_points`."""
    return assemble_spans(
        mark_session_splits(readings, rule), rule.temperatures, per_vehicle
    )


def build_resume_points(spans: DataFrame, per_vehicle: Sequence[str] = ()) -> DataFrame:
    """Build one state row per vehicle that summarizes the readings processed so far.

    The row copies the last reading, with the open session's min and max temperatures and the rest of
    the state in ``saved``. The detector resumes from it when it is sorted before newer readings.
    """
    return spans.where(IS_OPEN).selectExpr(
        "vehicle_id",
        "closing.seq",
        "closing.ts",
        "closing.current_a",
        "closing.soc",
        "temp_max",
        "temp_min",
        "struct(IF(opening IS NULL, 0, session_no) AS sessions, opening, progress.*) AS saved",
        *per_vehicle,
    )


def with_session_measures(sessions: DataFrame) -> DataFrame:
    """Add each session's row key, duration in whole minutes and SOC delta."""
    return derive(
        sessions,
        row_key=row_key(),
        duration_min=minutes_between("start_ts", "end_ts"),
        soc_delta="end_soc - start_soc",
    )


def get_all_sessions(spans: DataFrame) -> DataFrame:
    """Return both closed and open sessions. An open session ends at its vehicle's last reading."""
    sessions = derive(
        spans.where("opening IS NOT NULL").drop("progress"),
        session_type=mode_name(direction("opening.current_a")),
        start_ts="opening.ts",
        end_ts="closing.ts",
        start_soc="opening.soc",
        end_soc="closing.soc",
    )
    return with_session_measures(sessions)


def get_closed_sessions(spans: DataFrame) -> DataFrame:
    """Return the sessions closed by a split. Later readings cannot change them."""
    return get_all_sessions(spans.where(f"NOT {IS_OPEN}"))


def parking_gaps(readings: Timeline, rule: SessionRule = STREAM_RULE) -> DataFrame:
    """Return the parking gaps at which ``rule`` splits trips, with the SOC before and after each gap."""
    segments = mark_session_splits(
        readings, SessionRule(rule.bound, rule.parking_gap_s)
    )
    return segments.rows.where("parks").select(
        "vehicle_id",
        *aliased_columns(
            gap_start_ts="drive.ts",
            gap_end_ts="ts",
            gap_min=minutes_between("drive.ts", "ts"),
            soc_before="drive.soc",
            soc_after="soc",
        ),
    )
