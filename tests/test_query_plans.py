"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from voltspan.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, small_archive, capsys):
    def explain(name: str) -> str:
        result_df = QUERIES[name](spark, small_archive)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "sessions_batch",
        "sessions_gap_split",
        "session_temperature_extremes",
        "session_amp_hours",
        "charge_state",
        "parking_gaps",
        "frozen_sensor_runs",
        "daily_completeness",
        "charge_cycles",
        "overlapping_sessions",
    ],
)
def test_window_queries_use_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Python|Pandas|Arrow|Join|SinglePartition", plan)


def test_hot_key_splitting_pushes_down_filter_and_avoids_single_partition(
    spark, plan_of, hot_keys_split
):
    plan = plan_of("sessions_gap_split")
    assert re.search(r"PushedFilters: .*Not\((In|EqualTo)\(vehicle_id", plan)
    assert "BroadcastHashJoin" in plan and "_block" in plan
    assert not re.search("Python|Arrow|SortMergeJoin|NestedLoop|SinglePartition", plan)


def test_date_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of("sessions_batch")
    assert (
        "GreaterThanOrEqual(ts,2015-05-05" in plan and "LessThan(ts,2015-05-08" in plan
    )
    assert "temp_max" not in re.search("ReadSchema: .*", plan).group()


@pytest.mark.parametrize(
    "name", ["completeness_by_period", "concurrent_charging", "approx_active_vehicles"]
)
def test_range_queries_avoid_nested_loop_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan_of(name))


def test_filters_do_not_duplicate_split_expression(plan_of):
    assert plan_of("data_completeness").count("split(value") == 1


def test_top_sessions_apply_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("hottest_sessions"))
