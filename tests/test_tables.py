"""Tests for table upserts, idempotent retries, compaction and failure recovery."""

import math
import random
import shutil
import tempfile
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.compare import to_sorted_tuples
from tests.fleet import Reading, Write, timestamp_at, drive, frame
from voltspan import schemas, workspace
from voltspan.functions.times import DAY_S, DateRange
from voltspan.operators.readings import hourly_rollup, build_vehicle_history
from voltspan.sinks import keyed
from voltspan.sinks.connector import ConnectorSink, hbase_sink
from voltspan.sinks.keyed import SUM, KeyedTable, BatchContext, VehicleState
from voltspan.sinks.readings import HourlyTable, read_history, write_histories
from voltspan.sinks.sessions import CellTable, SessionTable
from voltspan.sinks.tables import AppendOnlyTable


class ValueTable(KeyedTable):
    kind = "values"
    schema = "key INT, value BIGINT"
    keys = ("key",)


class SumTable(ValueTable):
    rules = {"value": SUM}


class JournalTable(AppendOnlyTable):
    kind = "journal"
    schema = ValueTable.schema


@pytest.mark.parametrize("layout", [SessionTable, CellTable])
def test_upsert_keeps_latest_write_and_preserves_omitted_values(
    spark, tmp_path, layout
):
    table = layout(spark, str(tmp_path))
    first_batch = [
        Write(1, "later"),
        Write(2, "streamed", temp_max=35, temp_min=27),
        Write(3, "kept"),
    ]
    second_batch = [
        Write(7, "later", end_ts=timestamp_at(1019)),
        Write(8, "streamed", "charge", temp_min=20),
        Write(9, "kept", end_soc=math.nan),
        Write(5, "twice", end_ts=timestamp_at(-119)),
        Write(4, "twice", temp_max=9),
        Write(6, "broken", start_ts=None),
    ]
    for write_id, writes in [
        ("one", first_batch),
        ("two", second_batch),
        ("one", first_batch),
    ]:
        table.upsert(
            frame(spark, writes, schemas.SESSION_LOG_SCHEMA),
            write_id,
            order="put_id",
            writer="batch",
        )
    sessions_df = layout(spark, str(tmp_path)).sessions()
    columns = (
        "row_key",
        "session_type",
        "duration_min",
        "soc_delta",
        "temp_max",
        "temp_min",
    )
    assert to_sorted_tuples(sessions_df, *columns) == [
        ("kept 2015/05/06 07:00:00", "discharge", 10, -10.0, None, None),
        ("later 2015/05/06 07:00:00", "discharge", 16, -10.0, None, None),
        ("streamed 2015/05/06 07:00:00", "charge", 10, -10.0, 35, 20),
        ("twice 2015/05/06 07:00:00", "discharge", -1, -10.0, 9, None),
    ]


def delete_unused_paths(table) -> None:
    for path in table.unused_paths():
        shutil.rmtree(path)


def test_compaction_preserves_data_and_merges_write_directories(spark, tmp_path):
    rng = random.Random(5)
    value_table = ValueTable(spark, str(tmp_path / "values"))
    sum_table = SumTable(spark, str(tmp_path / "sums"))
    journal_table = JournalTable(spark, str(tmp_path / "journal"))
    latest_values, totals, appended_rows = {}, {}, []
    for batch_id in range(11):
        rows = [(key, rng.randrange(-3, 7)) for key in rng.sample(range(30), 8)]
        batch_df = frame(spark, rows, ValueTable.schema).coalesce(1)
        value_table.write(batch_df, f"write-{batch_id}", delete="value < 0")
        sum_table.write(batch_df, f"write-{batch_id}")
        journal_table.append(batch_df, f"write-{batch_id}")
        appended_rows += rows
        latest_values |= dict(rows)
        totals |= {key: totals.get(key, 0) + value for key, value in rows}
        for table in (
            (value_table, sum_table, journal_table) if batch_id in (3, 8) else ()
        ):
            table.compact()
            delete_unused_paths(table)
    sum_table.write(batch_df, "write-8")
    assert dict(value_table.read().collect()) == {
        key: value for key, value in latest_values.items() if value >= 0
    }
    assert dict(sum_table.read().collect()) == totals
    assert to_sorted_tuples(journal_table.read()) == sorted(appended_rows)
    assert len(list((tmp_path / "sums").glob("*/write=*"))) == 3


def test_late_and_replayed_writes_do_not_overwrite_newer_values(spark, tmp_path):
    def upsert_session(put_id: int, write_id: str, temp_max: int | None = None) -> None:
        df = frame(
            spark,
            [Write(put_id, end_soc=float(put_id), temp_max=temp_max)],
            schemas.SESSION_LOG_SCHEMA,
        )
        table.upsert(df, write_id, order="put_id", writer="batch")

    table = SessionTable(spark, str(tmp_path))
    for put_id in [*range(1, 10), *range(11, 22)]:
        upsert_session(put_id, f"write-{put_id}", 31 if put_id == 1 else None)
    table.compact()
    delete_unused_paths(table)
    upsert_session(10, "delayed", 40)
    upsert_session(1, "write-1", 31)
    upsert_session(1, "under-another-id", 31)
    assert to_sorted_tuples(table.read(), "last_put_id", "end_soc", "temp_max") == [
        (21, 21.0, 40)
    ]


def test_concurrent_writes_and_compactions_apply_each_write_exactly_once(
    spark, tmp_path, monkeypatch
):
    df = frame(spark, [(1, 1)], ValueTable.schema)
    slow_writer = SumTable(spark, str(tmp_path))
    fast_writer = SumTable(spark, str(tmp_path))

    def inject_concurrent_write(write_id: str) -> None:
        def patched_rename(folder, name, new_name):
            monkeypatch.undo()
            fast_writer.write(df, write_id)
            fast_writer.compact()
            folder.rename(name, new_name)

        monkeypatch.setattr(workspace.Folder, "rename", patched_rename)

    inject_concurrent_write("two")
    slow_writer.write(df, "one")
    inject_concurrent_write("three")
    slow_writer.compact()
    slow_writer.write(df, "one")
    assert to_sorted_tuples(fast_writer.read()) == [(1, 3)]


def test_existing_snapshot_remains_readable_after_compaction(spark, tmp_path):
    table = JournalTable(spark, str(tmp_path))
    df = frame(spark, [(1, 1)], ValueTable.schema)
    table.append(df, "first")
    snapshot_df = table.read()
    table.append(df, "second")
    table.compact()
    assert (snapshot_df.count(), table.read().count()) == (1, 2)


@pytest.mark.parametrize("layout", [SessionTable, CellTable])
def test_reading_one_day_prunes_other_partitions(spark, tmp_path, layout):
    table = layout(spark, str(tmp_path))
    writes = [Write(day, start_ts=timestamp_at(day * DAY_S)) for day in (-1, 0, 1)]
    table.upsert(
        frame(spark, writes, schemas.SESSION_LOG_SCHEMA),
        "write",
        order="put_id",
        writer="batch",
    )
    other_day_files = list(tmp_path.glob("*/*/day=2015-05-0[57]/*.parquet"))
    for file in other_day_files:
        file.write_text("deliberately made unreadable")
    day_df = table.sessions([timestamp_at(0).date()])
    assert len(other_day_files) == 2 and to_sorted_tuples(day_df, "start_ts") == [
        (timestamp_at(0),)
    ]
    assert (
        "PartitionFilters: [isnotnull(day"
        in day_df._jdf.queryExecution().executedPlan().toString()
    )


def test_connector_sink_writes_one_row_of_strings_per_key(spark, tmp_path):
    writes = [
        Write(2, end_ts=timestamp_at(992), end_soc=58.0),
        Write(1, temp_max=35),
        Write(3, end_ts=None),
    ]
    sink = ConnectorSink("parquet", {"path": str(tmp_path)})
    sink.upsert(
        frame(spark, writes, schemas.SESSION_LOG_SCHEMA),
        "write",
        order="put_id",
        writer="stream",
    )
    output_df = spark.read.parquet(str(tmp_path))
    start = "2015/05/06 07:00:00"
    end = "2015/05/06 07:16:32"
    assert to_sorted_tuples(output_df) == [
        (
            f"v {start}",
            "v",
            "discharge",
            start,
            end,
            "16",
            "60.0",
            "58.0",
            "-2.0",
            "35",
            None,
        )
    ]
    mapping = hbase_sink("sessions").options["hbase.columns.mapping"]
    assert [entry.split()[0] for entry in mapping.split(", ")] == output_df.columns


def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = SumTable(spark, str(tmp_path))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "id AS key", "IF(id = 3, raise_error('lost'), 1) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, "attempt")
    assert table.read().count() == 0
    table.write(spark.range(2).selectExpr("id AS key", "1 AS value"), "attempt")
    assert to_sorted_tuples(table.read()) == [(0, 1), (1, 1)]


def test_invalid_writes_are_rejected(spark, tmp_path):
    df = frame(spark, [(1, 1)], ValueTable.schema)
    with pytest.raises(ValueError, match="write id"):
        ValueTable(spark, str(tmp_path)).write(df, "../escape")
    with pytest.raises(ValueError, match="deleted"):
        SumTable(spark, str(tmp_path)).write(df, "fine", delete="true")
    JournalTable(spark, str(tmp_path)).append(df, "fine")
    with pytest.raises(ValueError, match="another kind"):
        ValueTable(spark, str(tmp_path)).write(df, "other")


def test_state_skips_committed_batches_and_deletes_only_its_own_directories(
    spark, tmp_path, monkeypatch
):
    class StepCountState(VehicleState):
        kind = "steps"
        schema = "vehicle_id STRING, steps BIGINT"

    def increment_steps(state_df):
        return state_df.selectExpr(
            "'v' AS vehicle_id", "coalesce(max(steps), 0) + 1 AS steps"
        )

    monkeypatch.setattr(keyed, "STEPS_PER_COMPACTION", 3)
    readings_df = frame(spark, drive("P1"))
    StepCountState(spark, str(tmp_path)).advance(
        readings_df, BatchContext(0, "0"), increment_steps
    )
    restarted_state = StepCountState(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 2, 3):
        restarted_state.advance(
            readings_df, BatchContext(batch_id, str(batch_id)), increment_steps
        )
    assert to_sorted_tuples(restarted_state.read()) == [("v", 4)]
    assert {path.name for path in (tmp_path / "steps.writes").iterdir()} == {
        "write=0",
        "write=3",
    }
    assert restarted_state.unused_paths() == [
        str(tmp_path / "steps.writes" / "write=0")
    ]


def test_rerunning_a_date_replaces_only_that_date(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path))
    readings = [
        Reading(1, "v", timestamp_at(0)),
        Reading(2, "v", timestamp_at(86_400)),
        Reading(3, "gone", timestamp_at(86_400)),
    ]
    table.replace_dates(hourly_rollup(frame(spark, readings)), "first")
    table.replace_dates(hourly_rollup(frame(spark, [readings[1]] * 2)), "rerun")
    stored_rows = to_sorted_tuples(
        table.read(), "vehicle_id", "hour_start", "reading_count"
    )
    assert stored_rows == [("v", timestamp_at(0), 1), ("v", timestamp_at(86_400), 2)]

    table.replace_dates(
        hourly_rollup(frame(spark, [])),
        "empty",
        DateRange(timestamp_at(0).date(), timestamp_at(0).date()),
    )
    assert to_sorted_tuples(table.read(), "hour_start") == [(timestamp_at(86_400),)]
    table.compact()
    assert to_sorted_tuples(table.read(), "hour_start") == [(timestamp_at(86_400),)]


def test_read_history_returns_ordered_readings_for_one_vehicle(
    spark, tmp_path, either_way
):
    history = drive("P40 N30")
    readings_df = frame(spark, [*history[::-1], *drive("P3", "other")])
    write_histories(build_vehicle_history(readings_df), str(tmp_path / "histories"))
    history_df = read_history(spark, str(tmp_path / "histories"), "v").select(
        *Reading._fields
    )
    assert list(map(tuple, history_df.collect())) == history


def test_scratch_tables_are_written_to_shared_directory(spark):
    (file,) = workspace.stage(spark.range(0, 1, 1, 1), "probe").inputFiles()
    assert spark.conf.get(workspace.SCRATCH_SETTING, tempfile.gettempdir()) in file


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    def stage_file() -> Path:
        (file,) = workspace.stage(spark.range(0, 1, 1, 1), "probe").inputFiles()
        return Path(urlparse(file).path)

    unscoped_file = stage_file()
    with workspace.scratch_scope(spark):
        scoped_file = stage_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SCRATCH_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="executors share"):
        workspace.scratch_path(spark, "probe")
