"""Extract and pair session boundaries, and label readings with their sessions."""

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import last_non_null, running_count
from voltspan.functions.times import seconds_between
from voltspan.operators.joins import lookup_join
from voltspan.operators.readings import TIME_ORDER, filter_usable_readings
from voltspan.operators.timeline import Timeline
from voltspan.workspace import stage


def extract_session_boundaries(
    sessions: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return a ``start`` and an ``end`` reading per session, numbered by ``n`` per vehicle and type.

    Session types must alternate, as they do under a rule that does not split sessions on parking.
    """
    boundaries = sessions.selectExpr(
        "vehicle_id",
        "session_type",
        "(session_no + 1) DIV 2 AS n",
        "stack(2, 'start', opening, 'end', closing) AS (edge, reading)",
        *passthrough_columns,
    )
    return boundaries.select(
        "vehicle_id",
        "session_type",
        "n",
        "edge",
        "reading.seq",
        "reading.ts",
        "reading.current_a",
        "reading.soc",
        *passthrough_columns,
    )


def boundary_lines(sessions: DataFrame, lines: DataFrame) -> DataFrame:
    """Join the boundaries of sessions detected in file readings to their raw ``line_text``.

    Ties between lines with equal values are broken by text: a session starts at the first line, and a
    vehicle's final session ends at the last. This avoids carrying the raw text through session detection.
    """
    join_key = "struct(vehicle_id, ts, current_a + 0D AS current_a, soc + 0D AS soc)"
    boundaries = derive(
        extract_session_boundaries(sessions, "row_key", "ended_by"), reading=join_key
    )
    keyed_lines = lines.select(
        "source_file", "line_text", *aliased_columns(reading=join_key)
    )
    selected_line = (
        "IF(edge = 'end' AND max(ended_by) IS NULL, max(line_text), min(line_text))"
    )
    matched = lookup_join(
        keyed_lines, boundaries, "reading", spread_by=["source_file", "line_text"]
    )
    return matched.groupBy(
        "vehicle_id", "session_type", "n", "edge", "row_key", "ts"
    ).agg(*aliased_columns(line_text=selected_line))


def pair_boundaries(boundaries: DataFrame) -> DataFrame:
    """Pair the n-th start with the n-th end per vehicle and type, dropping unmatched boundaries."""
    aggregations = {
        f"{edge}_{name}": f"max({name}) FILTER (WHERE edge = '{edge}')"
        for name in ("ts", "soc")
        for edge in ("start", "end")
    }
    paired = boundaries.groupBy("vehicle_id", "session_type", "n").agg(
        *aliased_columns(**aggregations)
    )
    return paired.where("start_ts IS NOT NULL AND end_ts IS NOT NULL")


def union_session_types(charges: DataFrame, discharges: DataFrame) -> DataFrame:
    """Union charge and discharge intervals, tagging each with its ``session_type``."""
    return derive(charges, session_type="'charge'").unionByName(
        derive(discharges, session_type="'discharge'")
    )


def label_readings(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Label each usable reading with the latest session that started at or before it.

    This is an as-of join: session starts are unioned with the readings, sorted and forward-filled.
    """
    session_starts = sessions.selectExpr(
        "vehicle_id",
        "opening.ts",
        "opening.seq",
        "struct(session_no, session_type, start_ts, start_soc) AS starting",
    )
    usable_readings = filter_usable_readings(readings).select(
        "vehicle_id", "ts", "seq", "soc"
    )
    events = derive(
        usable_readings.unionByName(
            stage(session_starts, "session-starts"), allowMissingColumns=True
        ),
        is_reading="starting IS NULL",
    )
    filled = Timeline.of(events, (*TIME_ORDER, "is_reading")).scan(
        pos=running_count("is_reading"), owner=last_non_null("starting")
    )
    return filled.rows.where("is_reading").select(
        "vehicle_id",
        "pos",
        "seq",
        "ts",
        "soc",
        "owner.session_no",
        "owner.session_type",
        *aliased_columns(
            elapsed_s=seconds_between("owner.start_ts", "ts"),
            soc_since_start="soc - owner.start_soc",
        ),
    )
