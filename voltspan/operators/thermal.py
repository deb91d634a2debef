"""Battery temperature metrics: overheating, uneven cooling and heat exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.functions.battery import (
    PROBE_MAX_TEMP,
    is_valid_temperature,
    soc_band,
    soc_in_range,
)
from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import lead_value, lag_value, running_count
from voltspan.functions.times import date_of, seconds_between
from voltspan.operators.readings import (
    MAX_HOLD_S,
    held_seconds,
    build_reading_timeline,
    filter_usable_readings,
)
from voltspan.operators.timeline import Timeline
from voltspan.workspace import stage

OVERHEAT_THRESHOLD = 45
OVERHEAT_CLEAR_THRESHOLD = 40


def overheat_episodes(
    readings: DataFrame,
    threshold: int = OVERHEAT_THRESHOLD,
    max_gap_s: int = MAX_HOLD_S,
) -> DataFrame:
    """Group consecutive readings at or above ``threshold`` into episodes, ignoring faulty probe readings."""
    valid_readings = build_reading_timeline(
        readings.where(f"temp_max <= {PROBE_MAX_TEMP}")
    )
    with_prev_hot_ts = valid_readings.scan(
        hot_before=lag_value(f"IF(temp_max >= {threshold}, ts, NULL)")
    )
    continues_episode = f"{seconds_between('hot_before', 'ts')} <= {max_gap_s}"
    return (
        with_prev_hot_ts.where(f"temp_max >= {threshold}")
        .scan(episode_no=running_count(f"({continues_episode}) IS NOT TRUE"))
        .rows.groupBy("vehicle_id", "episode_no")
        .agg(
            *aliased_columns(
                start_ts="min(ts)",
                end_ts="max(ts)",
                peak_temp="max(temp_max)",
                reading_count="count(*)",
                negative_rows="count_if(current_a < 0)",
            )
        )
    )


def rank_by_temperature_spread(readings: DataFrame) -> DataFrame:
    """Rank packs by the 95th percentile of the difference between hottest and coldest probe.

    Valid temperatures allow only 140 distinct integer spreads. This bounds each vehicle's histogram
    and the broadcast rank table, and avoids a global sort of readings or vehicles.
    """
    histogram = (
        filter_usable_readings(readings)
        .where(
            f"{is_valid_temperature('temp_max')} AND {is_valid_temperature('temp_min')} AND temp_max >= temp_min"
        )
        .groupBy("vehicle_id", *aliased_columns(spread="temp_max - temp_min"))
        .count()
    )
    cumulative = derive(
        histogram,
        last_rank="sum(count) OVER (PARTITION BY vehicle_id ORDER BY spread)",
        population="sum(count) OVER (PARTITION BY vehicle_id)",
    )
    agg_columns = aliased_columns(
        reading_count="sum(count)",
        mean_spread="sum(spread * count) / sum(count)",
        p95_spread="min(spread) FILTER (WHERE 100 * last_rank >= 95 * population)",
    )
    pack_stats = stage(cumulative.groupBy("vehicle_id").agg(*agg_columns), "spreads")
    ranks = (
        pack_stats.groupBy("p95_spread")
        .count()
        .select(
            "p95_spread",
            *aliased_columns(
                rank_no="1 + sum(count) OVER (ORDER BY p95_spread DESC) - count"
            ),
        )
    )
    return pack_stats.join(F.broadcast(ranks), "p95_spread").select(
        *pack_stats.columns, "rank_no"
    )


def soc_temperature_exposure(readings: Timeline) -> DataFrame:
    """Aggregate reading counts and seconds by vehicle, ten-point SOC band and five-degree temperature band."""
    return (
        readings.select("soc", "temp_max")
        .scan(next_ts=lead_value("ts"))
        .rows.where(f"{soc_in_range('soc')} AND {is_valid_temperature('temp_max')}")
        .groupBy(
            "vehicle_id",
            *aliased_columns(
                soc_band=soc_band("soc"), temp_band="temp_max - pmod(temp_max, 5)"
            ),
        )
        .agg(
            *aliased_columns(
                reading_count="count(*)", held_s=f"sum({held_seconds('next_ts')})"
            )
        )
    )


def hottest_sessions(sessions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` hottest sessions per day and type. Spark also applies the limit before the shuffle."""
    valid_sessions = derive(
        sessions.where(f"temp_max <= {PROBE_MAX_TEMP}"), start_date=date_of("start_ts")
    )
    ranked = derive(
        valid_sessions,
        rank_no="""row_number() OVER (PARTITION BY start_date, session_type
                                      ORDER BY temp_max DESC, start_ts, vehicle_id)""",
    )
    return ranked.where(f"rank_no <= {top_n}").select(
        "start_date",
        "session_type",
        "rank_no",
        "vehicle_id",
        "start_ts",
        "end_ts",
        "temp_max",
    )
