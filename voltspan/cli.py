"""Run jobs and predefined queries. The master and resource settings come from the Spark configuration."""

import argparse
import inspect
import uuid
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.battery import SAMPLES_PER_DAY
from voltspan.functions.times import DateRange
from voltspan.jobs.clocks import repair_clocks
from voltspan.jobs.corrections import CorrectableTelemetry
from voltspan.jobs.incremental import IncrementalSessions
from voltspan.jobs.store import migrate_store
from voltspan.jobs.telemetry import (
    ingest_files,
    preview_feed,
    report_completeness,
    run_batch_job,
)
from voltspan.jobs.words import count_words
from voltspan.operators.boundaries import union_session_types
from voltspan.operators.readings import hourly_rollup, within
from voltspan.operators.sessions import BATCH_RULE, STREAM_RULE, SessionRule
from voltspan.plans.catalog import QUERIES
from voltspan.schemas import (
    LINE_CORRECTIONS_SCHEMA,
    READINGS_SCHEMA,
    SESSION_LOG_SCHEMA,
    SESSION_STORE_SCHEMA,
    TELEMETRY_LINES_SCHEMA,
)
from voltspan.settings import session_builder
from voltspan.sinks.connector import hbase_sink
from voltspan.sinks.readings import HourlyTable, Quarantine
from voltspan.sinks.sessions import (
    BoundaryLines,
    CellTable,
    SessionFeed,
    SessionSink,
    SessionTable,
)
from voltspan.sources.files import stream_table
from voltspan.streaming import alerts, ingest, sessions, totals
from voltspan.streaming.reports import DeliveryReport, LateReadings
from voltspan.streaming.runner import TRIGGER_INTERVAL_S, TRIGGER_AVAILABLE_NOW

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_LAYOUTS = {"typed": SessionTable, "cells": CellTable}

# Tables maintained from a Parquet file stream, as (table class, stream start function, input schema).
_LIVE_TABLES = {
    table_cls.kind: (table_cls, start_stream, schema)
    for table_cls, start_stream, schema in (
        (SessionFeed, sessions.start_session_stream, READINGS_SCHEMA),
        (
            sessions.VehicleStateTable,
            sessions.start_vehicle_state_stream,
            READINGS_SCHEMA,
        ),
        (totals.HourlyCompleteness, totals.start_hourly_completeness, READINGS_SCHEMA),
        (alerts.OverheatAlerts, alerts.start_overheat_alerts, READINGS_SCHEMA),
        (alerts.SilenceAlerts, alerts.start_silence_alerts, READINGS_SCHEMA),
        (SessionTable, sessions.start_session_sink, SESSION_LOG_SCHEMA),
        (totals.DailyTotals, totals.start_daily_totals, SESSION_LOG_SCHEMA),
    )
}
_TABLES = {kind: table_cls for kind, (table_cls, _, _) in _LIVE_TABLES.items()} | {
    table_cls.kind: table_cls
    for table_cls in (
        CellTable,
        Quarantine,
        HourlyTable,
        IncrementalSessions,
        BoundaryLines,
        DeliveryReport,
        LateReadings,
        totals.SessionContributions,
    )
}


def _create_session_sink(spark: SparkSession, args: Arguments) -> SessionSink:
    return (
        hbase_sink(args.table)
        if args.hbase
        else _LAYOUTS[args.layout](spark, args.table)
    )


def _get_date_range(args: Arguments) -> DateRange:
    return DateRange(args.first, args.last)


def _load_readings_in_range(spark: SparkSession, args: Arguments) -> DataFrame:
    return within(
        spark.read.schema(READINGS_SCHEMA).parquet(args.input), _get_date_range(args)
    )


def _run_batch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report completeness and upsert sessions from telemetry files for a date range."""
    sink = _create_session_sink(spark, args)
    rule = SessionRule(args.bound)
    date_range = _get_date_range(args)
    boundary_table = args.boundary_lines and BoundaryLines(spark, args.boundary_lines)
    run = run_batch_job(
        spark,
        args.input,
        date_range,
        sink,
        args.reports,
        rule,
        args.samples_per_day,
        boundary_table,
    )
    return run.completeness.select("report")


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Watch a directory of telemetry files and upsert sessions as they close."""
    sink = _create_session_sink(spark, args)
    quarantine = Quarantine(spark, args.quarantine)
    rule = SessionRule(args.bound, args.parking_minutes * 60, temperatures=True)
    report_paths = {
        DeliveryReport: args.delivery_report,
        LateReadings: args.late_readings,
    }
    reports = [
        report_cls(spark, path) for report_cls, path in report_paths.items() if path
    ]
    sessions.start_stream_job(
        spark,
        args.input,
        args.checkpoint,
        sink,
        quarantine,
        rule,
        args.trigger_s,
        reports,
    ).awaitTermination()


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the first lines of each raw file, with any rejection reasons."""
    return preview_feed(spark, args.input, args.lines).orderBy("source_file", "pos")


def _repair_clocks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write archived lines as readings with reset and stuck clocks repaired, and list the faults."""
    lines_df = spark.read.schema(TELEMETRY_LINES_SCHEMA).parquet(args.input)
    return repair_clocks(lines_df, args.target, args.quarantine).faults


def _apply_corrections(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load archived lines once, apply a Parquet table of corrections, and list the changed sessions."""
    telemetry = CorrectableTelemetry(spark, args.table)
    telemetry.load(spark.read.schema(TELEMETRY_LINES_SCHEMA).parquet(args.input))
    return telemetry.replay(
        spark.read.schema(LINE_CORRECTIONS_SCHEMA).parquet(args.corrections),
        uuid.uuid4().hex,
    )


def _combine_sessions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Union Parquet tables of charge and discharge sessions, tagging each row with its type."""
    return union_session_types(
        spark.read.parquet(args.charges), spark.read.parquet(args.discharges)
    )


def _report_completeness(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the percentage of expected readings received from each vehicle."""
    return report_completeness(
        spark, args.input, _get_date_range(args), args.samples_per_day
    )


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest telemetry files into a typed table and quarantine rejected lines."""
    return (
        ingest_files(spark, args.input, args.target)
        .quarantine.groupBy("reason")
        .count()
    )


def _stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Watch a directory of telemetry files and ingest each one once."""
    ingest.start_ingest(
        spark, args.input, args.checkpoint, args.target, args.trigger_s
    ).awaitTermination()


def _count_words(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count word occurrences in text files."""
    return count_words(spark, args.input)


def _stream_live_table(spark: SparkSession, args: Arguments) -> None:
    """Maintain a live table from a Parquet file stream of readings or session writes."""
    table_cls, start_stream, schema = _LIVE_TABLES[args.kind]
    stream_df = stream_table(spark, args.input, schema)
    start_stream(
        stream_df,
        args.checkpoint,
        table_cls(spark, args.table),
        trigger_s=args.trigger_s,
    ).awaitTermination()


def _extend_sessions(spark: SparkSession, args: Arguments) -> None:
    """Extend the incremental sessions with the next date range from a Parquet table of readings."""
    IncrementalSessions(spark, args.table).extend(
        _load_readings_in_range(spark, args), args.run_no
    )


def _roll_up(spark: SparkSession, args: Arguments) -> None:
    """Write or overwrite the hourly rollup for a date range from a Parquet table of readings."""
    hourly_df = hourly_rollup(_load_readings_in_range(spark, args))
    HourlyTable(spark, args.table).replace_dates(
        hourly_df, uuid.uuid4().hex, _get_date_range(args)
    )


def _import_cells(spark: SparkSession, args: Arguments) -> None:
    """Initialize a session table in the cell layout from a Parquet export of versioned cells."""
    CellTable(spark, args.table).import_cells(
        spark.read.schema(SESSION_STORE_SCHEMA).parquet(args.input)
    )


def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Migrate a Parquet export of versioned cells to a typed session table."""
    migrate_store(
        spark.read.schema(SESSION_STORE_SCHEMA).parquet(args.input),
        args.target,
        args.quarantine,
    )


def _read_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a table maintained by one of the jobs."""
    return _TABLES[args.kind](spark, args.table).read()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table into one directory and print the directories it no longer uses."""
    table = _TABLES[args.kind](spark, args.table)
    table.compact()
    print(*table.unused_paths(), sep="\n")


def _read_vehicle_state(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read each vehicle's mode, open session and late readings from a session stream's checkpoint."""
    return sessions.read_vehicle_states(spark, args.checkpoint)


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on an archive directory."""
    return QUERIES[args.name](spark, args.archive)


# argparse options by argument name. Arguments not listed here are plain paths.
_ARGUMENTS = {
    "name": {"choices": QUERIES, "metavar": "name"},
    "run_no": {
        "type": int,
        "help": "numbers the runs; repeating the latest changes nothing",
    },
    "--first": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day, as 2015-05-05",
    },
    "--last": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last day, included",
    },
    "--samples-per-day": {"type": int, "default": SAMPLES_PER_DAY},
    "--bound": {"type": int, "help": "debounce bound"},
    "--parking-minutes": {"type": int, "default": STREAM_RULE.parking_gap_s // 60},
    "--boundary-lines": {
        "help": "a table for the raw lines at which sessions start and end"
    },
    "--delivery-report": {"help": "a table for each vehicle's readings per delivery"},
    "--late-readings": {"help": "a table for the readings dropped as late"},
    "--lines": {"type": int, "default": 10, "help": "lines per file"},
    "--layout": {"choices": _LAYOUTS, "default": "typed"},
    "--hbase": {"action": "store_true", "help": "the table is an HBase table's name"},
    "--trigger-s": {
        "type": int,
        "default": TRIGGER_INTERVAL_S,
        "help": "seconds between looks at the folder",
    },
    "--until-caught-up": {
        "dest": "trigger_s",
        "action": "store_const",
        "const": TRIGGER_AVAILABLE_NOW,
    },
    "--output": {
        "help": "write all rows to this new Parquet table instead of showing the first"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltspan", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, arguments: str, kinds: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        if kinds:
            subparser.add_argument("kind", choices=kinds)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
        subparser.set_defaults(run=handler, output=None)
        return subparser

    date_args = "--first --last"
    trigger_args = "--trigger-s --until-caught-up"
    sink_args = "--layout --hbase"
    batch_parser = add_command(
        "batch",
        _run_batch,
        f"input table reports {date_args} --samples-per-day --bound --boundary-lines {sink_args}",
    )
    batch_parser.set_defaults(bound=BATCH_RULE.bound)
    stream_args = f"--bound --parking-minutes --delivery-report --late-readings {sink_args} {trigger_args}"
    stream_parser = add_command(
        "stream", _run_stream, f"input checkpoint table quarantine {stream_args}"
    )
    stream_parser.set_defaults(bound=STREAM_RULE.bound)
    add_command(
        "completeness",
        _report_completeness,
        f"input {date_args} --samples-per-day --output",
    )
    add_command("preview", _preview, "input --lines --output")
    add_command("ingest", _ingest, "input target")
    add_command(
        "stream-ingest", _stream_ingest, f"input checkpoint target {trigger_args}"
    )
    add_command("word-count", _count_words, "input --output")
    add_command(
        "watch",
        _stream_live_table,
        f"input checkpoint table {trigger_args}",
        kinds=list(_LIVE_TABLES),
    )
    add_command("extend", _extend_sessions, f"input table run_no {date_args}")
    add_command("roll-up", _roll_up, f"input table {date_args}")
    add_command("import-cells", _import_cells, "input table")
    add_command("migrate", _migrate, "input target quarantine")
    add_command("repair-clocks", _repair_clocks, "input target quarantine --output")
    add_command("correct", _apply_corrections, "input corrections table --output")
    add_command("combine", _combine_sessions, "charges discharges --output")
    add_command("compact", _compact, "table", kinds=list(_TABLES))
    add_command("read", _read_table, "table --output", kinds=list(_TABLES))
    add_command("vehicles", _read_vehicle_state, "checkpoint --output")
    query_parser = add_command("query", _run_query, "name archive --output")
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn)}" for name, query_fn in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result or write it to Parquet."""
    args = _build_parser().parse_args(argv)
    result_df = args.run(session_builder().getOrCreate(), args)
    if args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=False)
