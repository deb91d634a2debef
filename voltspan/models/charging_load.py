"""Forecast the number of charging sessions the fleet will start in each hour of the coming week."""

from datetime import date

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import HOUR_S, add_seconds, seconds_between, time_literal
from voltspan.workspace import stage

HOURS_PER_WEEK = 7 * 24

# At about this many charges, an hour-of-week mean has the same weight as the hour-of-day prior.
_SHRINKAGE_PRIOR_CHARGES = 30


def forecast_charging_load(sessions: DataFrame, start_date: date) -> DataFrame:
    """Return actual and predicted charge counts for each hour of the week beginning on ``start_date``.

    The forecast is that hour's mean over all earlier days of the same weekday on which any session
    started. Small counts are mostly noise, so they are shrunk toward that hour's mean across all days.
    """
    origin = time_literal(start_date)
    counts = (
        sessions.groupBy(
            *aliased_columns(
                hour=f"floor({seconds_between(origin, 'start_ts')} / {HOUR_S})"
            )
        )
        .agg(*aliased_columns(count="count_if(session_type = 'charge')"))
        .where(f"hour < {HOURS_PER_WEEK}")
    )
    hourly_counts = stage(counts, "hourly-charges")
    history_days = (
        hourly_counts.where("hour < 0")
        .select(*aliased_columns(day="floor(hour / 24)"))
        .distinct()
    )
    weekday_counts = history_days.selectExpr(
        *(f"count_if(pmod(day, 7) = {weekday})" for weekday in range(7))
    ).first()
    hour_spine = sessions.sparkSession.range(0, HOURS_PER_WEEK, 1, 1).selectExpr(
        "id AS hour", "0L AS count"
    )
    slot_counts = (
        hourly_counts.union(hour_spine)
        .groupBy(*aliased_columns(slot=f"pmod(hour, {HOURS_PER_WEEK})"))
        .agg(
            *aliased_columns(
                past="sum(IF(hour < 0, count, 0))",
                actual_charges="sum(IF(hour < 0, 0, count))",
            )
        )
    )
    hour_of_day_window = "OVER (PARTITION BY slot % 24)"
    slot_means = derive(
        derive(slot_counts, weeks=f"array{tuple(weekday_counts)}[INT(slot DIV 24)]"),
        daily_mean=f"coalesce(try_divide(sum(past) {hour_of_day_window}, sum(weeks) {hour_of_day_window}), 0)",
    )
    smoothed_mean = f"daily_mean * (past + {_SHRINKAGE_PRIOR_CHARGES}) / (daily_mean * weeks + {_SHRINKAGE_PRIOR_CHARGES})"
    return slot_means.select(
        *aliased_columns(
            hour_start=add_seconds(origin, f"slot * {HOUR_S}"),
            actual_charges="actual_charges",
            predicted_charges=smoothed_mean,
        )
    )
