"""Parse raw telemetry lines into typed readings. Malformed lines never raise an error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltspan.functions.battery import is_finite
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.parsing import (
    event_time_text,
    parse_double,
    parse_int,
    parse_time,
)
from voltspan.functions.scans import window_spec
from voltspan.functions.times import seconds_between
from voltspan.schemas import SENSOR_COLUMNS

# Line format: at least MIN_FIELDS comma-separated fields, with no header or quoting.
# FIELD_POSITIONS maps each known field to its zero-based index.
MIN_FIELDS = 25
FIELD_POSITIONS = {
    "id_text": 0,
    "current_text": 2,
    "soc_text": 3,
    "temp_max_text": 12,
    "temp_min_text": 15,
    "stamp_text": 20,
    "year_text": 22,
    "month_text": 23,
    "day_text": 24,
}

TYPED_COLUMNS = ("vehicle_id", "ts", *SENSOR_COLUMNS)

# Lines have no sequence number, so sensor values break ties between readings in the same second.
LINE_ORDER = ("ts", "current_a", "soc")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the known fields as raw string columns. Fields missing from a short line are null."""
    with_fields = derive(lines, fields=f"split(line_text, ',', {MIN_FIELDS + 1})")
    field_exprs = {
        name: f"get(fields, {position})" for name, position in FIELD_POSITIONS.items()
    }
    return derive(
        with_fields, **field_exprs, has_all_fields=f"size(fields) >= {MIN_FIELDS}"
    ).drop("fields")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed columns and ``reason``, the first failed validation check (null for valid lines).

    An unparseable temperature becomes null and does not fail validation.
    """
    time_text = event_time_text("year_text", "month_text", "day_text", "stamp_text")
    # The generator blocks predicate pushdown. Without it, each filter would split and parse the line again.
    required_fields_expr = f"""inline(array(struct(
        id_text AS vehicle_id,
        {parse_time("time_text")} AS ts,
        {parse_double("current_text")} AS current_a,
        {parse_double("soc_text")} AS soc,
        has_all_fields AS is_complete)))"""
    typed = derive(
        derive(split_fields(lines), time_text=time_text).selectExpr(
            "*", required_fields_expr
        ),
        temp_max=parse_int("temp_max_text"),
        temp_min=parse_int("temp_min_text"),
        reason=f"""CASE WHEN NOT is_complete THEN 'fields'
                        WHEN vehicle_id = '' THEN 'id'
                        WHEN ts IS NULL THEN 'time'
                        WHEN {is_finite("current_a")} IS NOT TRUE THEN 'current'
                        WHEN {is_finite("soc")} IS NOT TRUE THEN 'soc' END""",
    )
    return typed.select(*lines.columns, *TYPED_COLUMNS, "reason")


def get_accepted_readings(parsed: DataFrame) -> DataFrame:
    """Return the readings from the parsed lines that passed validation."""
    return parsed.where("reason IS NULL").drop("line_text", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reason."""
    return parsed.where("reason IS NOT NULL").drop(*TYPED_COLUMNS)


def preview(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` archived lines with their raw, unvalidated vehicle ID."""
    first_lines = lines.orderBy("file_id", "line_no").limit(count)
    ordered = first_lines.agg(
        *aliased_columns(
            lines="sort_array(collect_list(struct(file_id, line_no, line_text)))"
        )
    )
    return ordered.selectExpr(
        "posexplode(lines.line_text) AS (index, line_text)"
    ).select(
        *aliased_columns(
            pos="index + 1", vehicle_id="substring_index(line_text, ',', 1)"
        ),
        "line_text",
    )


def preview_files(
    lines: DataFrame, order: Sequence[str], count: int = 10, file: str = "source_file"
) -> DataFrame:
    """Return each file's first lines by ``order``, valid or not, with vehicle ID and any rejection reason.

    Each task emits at most ``count`` lines per file, and parsing runs only after the limit is applied.
    """
    ranked = derive(
        lines, pos=f"row_number() OVER ({window_spec([file], order)})"
    ).where(f"pos <= {count}")
    return parse_lines(ranked.select(file, "pos", "line_text")).select(
        file, "pos", "vehicle_id", "line_text", "reason"
    )


def audit_file_quality(lines: DataFrame) -> DataFrame:
    """Report accepted, rejected and duplicate line counts and the maximum arrival delay per archived file.

    Each distinct line is attributed to the first file that contains it, so counting duplicates takes
    only one ``min(file_id)`` per line, no matter how often the line was resent.
    """
    parsed = parse_lines(lines).selectExpr(
        "file_id",
        "arrived_at",
        *(
            f"IF(reason IS NULL, {name}, NULL) AS {name}"
            for name in ("vehicle_id", "ts", "line_text")
        ),
    )
    # Compute both grouping sets in one pass, since parsing dominates the cost. Rejected lines group under null.
    grouping_sets = [["file_id", "vehicle_id"], ["line_text"]]
    group_stats = parsed.groupingSets(
        grouping_sets, "file_id", "vehicle_id", "line_text"
    ).agg(
        *aliased_columns(
            first_file="min(file_id)",
            lines="IF(grouping(line_text) = 1, count(*), 0)",
            first_ts="min(ts)",
            last_ts="max(ts)",
            max_delay_s=f"max({seconds_between('ts', 'arrived_at')})",
        )
    )
    accepted_count_expr = "sum(IF(vehicle_id IS NULL, 0, lines))"
    return group_stats.groupBy(*aliased_columns(file_id="first_file")).agg(
        *aliased_columns(
            line_count="sum(lines)",
            accepted=accepted_count_expr,
            rejected=f"sum(lines) - {accepted_count_expr}",
            repeated=f"{accepted_count_expr} - count(line_text)",
            vehicles="count(vehicle_id)",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            max_delay_s="max(max_delay_s) FILTER (WHERE lines > 0)",
        )
    )
