"""Tests that task count scales with input size, keeping partitions bounded and results unchanged."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_matches_sql, to_sorted_tuples
from voltspan.functions.columns import derive
from voltspan.functions.scans import running_count
from voltspan.models.temperature import temperature_examples
from voltspan.operators.readings import dedupe_readings
from voltspan.operators.resume import DETECTOR_STATE_SCHEMA, resume_timeline
from voltspan.operators.sessions import STREAM_RULE, mark_session_splits
from voltspan.operators.task_sizes import spread
from voltspan.operators.timeline import MIN_HOT_ROWS_SETTING, Timeline
from voltspan.plans import readings_sql, streams_sql
from voltspan.plans.catalog import QUERIES
from voltspan.workspace import create_empty_df

ROWS_PER_TASK = 500
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def create_underpartitioned_session(
    spark: SparkSession, rows_per_task: int
) -> SparkSession:
    """Create a Spark session with far too few shuffle partitions for its input."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.voltspan.rowsPerTask", str(rows_per_task))
    return session


@pytest.fixture
def sized(spark) -> SparkSession:
    return create_underpartitioned_session(spark, ROWS_PER_TASK)


def generate_readings(
    spark: SparkSession,
    num_rows: int,
    vehicle: str = "id DIV 25",
    step: str = "id % 25",
) -> DataFrame:
    """Generate synthetic readings with timestamps offset by 30 seconds per ``step``."""
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS seq",
        f"STRING({vehicle}) AS vehicle_id",
        f"TIMESTAMP_NTZ '2015-05-05 12:00:00' + INTERVAL 30 SECONDS * ({step}) AS ts",
        "10D AS current_a",
        "50D AS soc",
        "30 AS temp_max",
        "20 AS temp_min",
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        Counter(
            row.task
            for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
        ).values()
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("count", [3_000, 12_000])
def test_deduplication_skips_map_side_aggregation_and_bounds_partition_size(
    sized, capsys, count
):
    deduped_df = dedupe_readings(generate_readings(sized, count))
    _, map_side_plan = get_query_plan(deduped_df, capsys).split("Exchange")
    assert "Aggregate" not in map_side_plan
    assert get_max_partition_rows(deduped_df) <= 2 * ROWS_PER_TASK
    assert deduped_df.count() == count


def test_deduplication_aggregates_hot_key_before_shuffle(sized, capsys):
    readings_df = generate_readings(
        sized,
        9_000,
        vehicle="IF(id % 3 = 0, -1, id DIV 25)",
        step="IF(id % 3 = 0, 0, id % 25)",
    )
    deduped_df = dedupe_readings(readings_df)
    regular_plan, hot_key_plan = (
        part.split("Range")[0]
        for part in get_query_plan(deduped_df, capsys).split("Exchange")[1:]
    )
    assert "Aggregate" not in regular_plan and "Aggregate" in hot_key_plan
    assert to_sorted_tuples(deduped_df, "seq", "copies") == sorted(
        [(8_997, 3_000), *((seq, 1) for seq in range(9_000) if seq % 3)]
    )


def test_repartitioned_deduplication_matches_reference_sql(spark, awkward_archive):
    result_df = QUERIES["dedupe_readings"](
        create_underpartitioned_session(spark, 100), awkward_archive
    )
    assert result_df.rdd.getNumPartitions() > 2
    assert_matches_sql(result_df, readings_sql.DEDUPE_READINGS, awkward_archive)


def build_micro_batch_timeline(readings_df: DataFrame) -> Timeline:
    return resume_timeline(
        create_empty_df(readings_df.sparkSession, DETECTOR_STATE_SCHEMA),
        readings_df,
        ["seq"],
    )


@pytest.mark.parametrize("count", [3_000, 12_000])
def test_partition_size_stays_bounded_as_micro_batch_grows(sized, count):
    df = build_micro_batch_timeline(generate_readings(sized, count)).rows
    assert get_max_partition_rows(df) <= 2 * ROWS_PER_TASK
    assert df.count() == count


def test_partition_size_stays_bounded_when_hot_key_is_split_and_merged_back(sized):
    sized.conf.set(MIN_HOT_ROWS_SETTING, "1000")
    timeline = build_micro_batch_timeline(
        generate_readings(
            sized, 6_000, vehicle="IF(id % 2 = 0, -1, id DIV 50)", step="id"
        )
    )
    assert get_max_partition_rows(timeline.split) <= 2 * ROWS_PER_TASK
    merged_timeline = timeline.where("vehicle_id <> '-1' OR seq = 0").scan(
        pos=running_count()
    )
    assert merged_timeline.split is None
    assert get_max_partition_rows(merged_timeline.rows) <= 2 * ROWS_PER_TASK


def test_hot_key_with_few_segments_is_debounced_in_blocks(sized):
    sized.conf.set(MIN_HOT_ROWS_SETTING, "1000")
    timeline = Timeline.of(
        generate_readings(sized, 1_000, vehicle="0", step="id"), ["seq"]
    )
    assert mark_session_splits(timeline, STREAM_RULE).split is not None


def test_repartitioned_session_stream_matches_reference_sql(spark, awkward_archive):
    result_df = QUERIES["stream_sessions"](
        create_underpartitioned_session(spark, 200), awkward_archive
    )
    files_per_micro_batch = Counter(
        file.rpartition("/")[0] for file in result_df.inputFiles()
    )
    assert max(files_per_micro_batch.values()) > 2
    assert_matches_sql(result_df, streams_sql.STREAM_SESSIONS, awkward_archive)


@pytest.mark.parametrize("count", [3_000, 12_000])
def test_temperature_examples_have_bounded_partition_size(sized, count):
    """Only the first five of each vehicle's 25 readings have a target reading ten minutes later."""
    examples_df = temperature_examples(generate_readings(sized, count))
    assert get_max_partition_rows(examples_df) <= 2 * ROWS_PER_TASK / 5
    assert examples_df.count() == count / 5


@pytest.mark.parametrize(
    ("operator", "current", "share"),
    [(temperature_examples, "amps", 1 / 5), (dedupe_readings, "current_a", 1)],
)
def test_large_shuffle_uses_small_input_splits(
    spark, tmp_path, operator, current, share
):
    """Store the input partition ID in the current column to trace each output row to its split."""
    session = create_underpartitioned_session(spark, 100)
    path = str(tmp_path / "readings")
    generate_readings(session, 21_000).write.option("maxRecordsPerFile", 200).parquet(
        path
    )
    readings_df = derive(
        session.read.parquet(path), current_a="DOUBLE(spark_partition_id())"
    )
    rows_per_split = Counter(row[current] for row in operator(readings_df).collect())
    assert max(rows_per_split.values()) <= 600 * share
    assert rows_per_split.total() == 21_000 * share


def test_min_split_count_is_unchanged_for_small_shuffles_and_never_lowered(sized):
    readings_df = generate_readings(sized, 10)
    spread(readings_df, ["vehicle_id"], 200 * ROWS_PER_TASK)
    assert sized.conf.get(MIN_SPLITS_SETTING, None) is None
    sized.conf.set(MIN_SPLITS_SETTING, "5000")
    spread(readings_df, ["vehicle_id"], 1_000 * ROWS_PER_TASK)
    assert sized.conf.get(MIN_SPLITS_SETTING) == "5000"
