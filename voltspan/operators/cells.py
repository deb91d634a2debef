"""Conversions between typed sessions and the text cells of a wide-column session table."""

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.parsing import DECIMAL, parse_double, parse_int, parse_time
from voltspan.functions.times import format_time
from voltspan.operators.session_log import filter_valid_writes
from voltspan.operators.sessions import with_session_measures
from voltspan.schemas import STORED_SESSION_COLUMNS

# Table schema: the column family, and a mapping from each qualifier to its pivoted text column
# and the session expression that is written to it.
COLUMN_FAMILY = "data"
QUALIFIERS = {
    "ID": ("id_text", "vehicle_id"),
    "TYPE": ("type_text", "session_type"),
    "STARTTIME": ("start_time", format_time("start_ts")),
    "ENDTIME": ("end_time", format_time("end_ts")),
    "DURATION": ("duration_text", "duration_min"),
    "STARTSOC": ("start_soc", "start_soc"),
    "ENDSOC": ("end_soc", "end_soc"),
    "DIFFERENCESOC": ("difference_soc", "soc_delta"),
    "MAXTEMPERATURE": ("max_temperature", "temp_max"),
    "MINTEMPERATURE": ("min_temperature", "temp_min"),
}


def session_cells(writes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot valid writes into one cell per non-null value, with ``passthrough_columns`` first."""
    stack_args = ", ".join(
        f"'{name}', STRING({value})" for name, (_, value) in QUALIFIERS.items()
    )
    cells = with_session_measures(filter_valid_writes(writes)).selectExpr(
        *passthrough_columns,
        "row_key",
        f"stack({len(QUALIFIERS)}, {stack_args}) AS (qualifier, cell_value)",
    )
    return cells.where("cell_value IS NOT NULL").selectExpr(
        *passthrough_columns,
        "qualifier",
        "row_key",
        f"'{COLUMN_FAMILY}' AS family",
        "cell_value",
    )


def pivot_cells(cells: DataFrame, **aggregations: str) -> DataFrame:
    """Pivot session cells into one row of raw text per row key. Expects one version of each cell."""
    known_qualifiers = ", ".join(f"'{name}'" for name in QUALIFIERS)
    entries = f"collect_list(IF(qualifier IN ({known_qualifiers}), struct(qualifier, cell_value), NULL))"
    columns = {column: f"cells['{name}']" for name, (column, _) in QUALIFIERS.items()}
    return (
        cells.where(f"family = '{COLUMN_FAMILY}'")
        .groupBy("row_key")
        .agg(*aliased_columns(cells=f"map_from_entries({entries})", **aggregations))
        .select("row_key", *aliased_columns(**columns), *aggregations)
    )


def get_latest_rows(versioned_cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell, pivoted into one row per row key."""
    latest_cells = versioned_cells.groupBy("row_key", "family", "qualifier").agg(
        *aliased_columns(
            cell_value="max_by(cell_value, written_at)",
            written_at="max(written_at)",
            superseded="count(*) - 1",
        )
    )
    return pivot_cells(
        latest_cells,
        last_written_at="max(written_at)",
        superseded_cells="sum(superseded)",
    )


def parse_rows(rows: DataFrame, soc_pattern: str = DECIMAL) -> DataFrame:
    """Parse each text row into a typed ``session``, with ``reason`` naming the first invalid required cell.

    The stored duration and SOC change are ignored because legacy writers used inconsistent signs.
    """
    session = f"""struct(
        nullif(id_text, '') AS vehicle_id,
        IF(type_text IN ('charge', 'discharge'), type_text, NULL) AS session_type,
        {parse_time("start_time")} AS start_ts,
        {parse_time("end_time")} AS end_ts,
        {parse_double("start_soc", soc_pattern)} AS start_soc,
        {parse_double("end_soc", soc_pattern)} AS end_soc,
        {parse_int("max_temperature")} AS temp_max,
        {parse_int("min_temperature")} AS temp_min)"""
    return derive(
        derive(rows, session=session),
        reason="""CASE WHEN session.vehicle_id IS NULL THEN 'ID'
                       WHEN session.session_type IS NULL THEN 'TYPE'
                       WHEN session.start_ts IS NULL THEN 'STARTTIME'
                       WHEN session.end_ts IS NULL THEN 'ENDTIME'
                       WHEN session.start_soc IS NULL THEN 'STARTSOC'
                       WHEN session.end_soc IS NULL THEN 'ENDSOC' END""",
    )


def rekey_sessions(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid rows that store the same session under differently formatted row keys.

    Keeps the most recently written row and fills its missing temperatures from the duplicates.
    """
    recency = "struct(last_written_at, row_key)"
    merged = (
        parsed.where("reason IS NULL")
        .select("row_key", "last_written_at", "session.*")
        .groupBy("vehicle_id", "start_ts")
        .agg(
            *aliased_columns(
                winner=f"max_by(struct(session_type, end_ts, start_soc, end_soc), {recency})",
                temp_max=f"max_by(temp_max, {recency}) FILTER (WHERE temp_max IS NOT NULL)",
                temp_min=f"max_by(temp_min, {recency}) FILTER (WHERE temp_min IS NOT NULL)",
                old_rows="count(*)",
            )
        )
    )
    sessions = with_session_measures(merged.select("*", "winner.*"))
    return sessions.select(*STORED_SESSION_COLUMNS, "old_rows")
