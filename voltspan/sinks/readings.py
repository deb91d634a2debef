"""Storage for readings: the landing table, quarantine, vehicle histories and hourly rollups."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.times import DateRange, date_of, time_literal
from voltspan.operators.telemetry import TYPED_COLUMNS, rejected
from voltspan.sinks.tables import AppendOnlyTable, Table, current_timestamp_version

LANDING_PARTITION_COLUMNS = ("status", "reading_date")
LANDING_SCHEMA = """source_file STRING, arrived_at TIMESTAMP_LTZ, line_text STRING, vehicle_id STRING,
    ts TIMESTAMP_NTZ, current_a DOUBLE, soc DOUBLE, temp_max INT, temp_min INT, reason STRING,
    status STRING, reading_date DATE"""

HISTORY_BUCKETS = 64


def drop_accepted_line_text(parsed_lines: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines, keeping it only for rejected ones."""
    return derive(parsed_lines, line_text="IF(reason IS NULL, NULL, line_text)")


def prepare_for_landing(parsed_lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Prepare parsed lines for a write partitioned by ``LANDING_PARTITION_COLUMNS``.

    A single write populates both the typed table and the quarantine, so each line is parsed only once.
    """
    return derive(
        parsed_lines if keep_text else drop_accepted_line_text(parsed_lines),
        status="IF(reason IS NULL, 'accepted', 'quarantined')",
        reading_date=f"IF(reason IS NULL, {date_of('ts')}, NULL)",
    )


@dataclass(frozen=True)
class LandedTelemetry:
    """Ingested telemetry, split into accepted readings and quarantined lines."""

    readings: DataFrame
    quarantine: DataFrame


def read_landed(spark: SparkSession, path: str) -> LandedTelemetry:
    """Read the landing table written from :func:`prepare_for_landing`.

    Partition pruning applies to each returned DataFrame and to filters on ``reading_date``.

    Lines have no sequence number, so ``seq`` is a hash of the reading. It is a tiebreaker for
    operators that sort by event time and does not reflect arrival order; use ``arrived_at`` for that.
    """
    lines = spark.read.schema(LANDING_SCHEMA).parquet(path)
    readings = lines.where("status = 'accepted'").drop("status", "reason")
    return LandedTelemetry(
        readings=readings.withColumn("seq", F.xxhash64(*TYPED_COLUMNS)),
        quarantine=rejected(lines.where("status = 'quarantined'")).drop(
            *LANDING_PARTITION_COLUMNS
        ),
    )


class Quarantine(AppendOnlyTable):
    """Lines rejected by the streaming job, retained for correction and redelivery."""

    kind = "quarantine"
    schema = (
        "source_file STRING, arrived_at TIMESTAMP_LTZ, line_text STRING, reason STRING"
    )


def write_histories(histories: DataFrame, path: str) -> DataFrame:
    """Write flattened histories partitioned by vehicle hash, sorted for Parquet data skipping by vehicle."""
    bucketed_df = histories.withColumn("bucket", _vehicle_bucket(F.col("vehicle_id")))
    sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "vehicle_id", "pos"
    )
    sorted_df.write.parquet(path, partitionBy="bucket")
    return (
        histories.sparkSession.read.schema(bucketed_df.schema)
        .parquet(path)
        .drop("bucket")
    )


def read_history(spark: SparkSession, path: str, vehicle_id: str) -> DataFrame:
    """Read one vehicle's history, ordered by ``pos``."""
    bucket_df = (
        spark.read.parquet(path)
        .where(F.col("bucket") == _vehicle_bucket(F.lit(vehicle_id)))
        .drop("bucket")
    )
    return bucket_df.where(F.col("vehicle_id") == vehicle_id).orderBy("pos")


def _vehicle_bucket(vehicle_id: Column) -> Column:
    return F.pmod(F.xxhash64(vehicle_id), F.lit(HISTORY_BUCKETS))


class HourlyTable(Table):
    """Hourly rollups. Each date is read from the latest write that covered it."""

    kind = "hourly_rollup"
    schema = """vehicle_id STRING, hour_start TIMESTAMP_NTZ, reading_count BIGINT,
        min_current_a DOUBLE, max_current_a DOUBLE, mean_abs_current_a DOUBLE, first_soc DOUBLE,
        last_soc DOUBLE, temp_max INT, temp_min INT, version BIGINT"""
    day = date_of("hour_start")

    def replace_dates(
        self, rollups: DataFrame, write_id: str, days: DateRange | None = None
    ) -> None:
        """Replace every date present in ``rollups``, plus all ``days``, including those with no rows."""
        if days:
            # A placeholder row with a null vehicle_id marks its date as covered by this write.
            placeholder_expr = f"explode(sequence({time_literal(days.first)}, {time_literal(days.last)})) AS hour_start"
            rollups = rollups.unionByName(
                self._spark.range(1).selectExpr(placeholder_expr),
                allowMissingColumns=True,
            )
        self._add(derive(rollups, version=f"{current_timestamp_version()}L"), write_id)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return (
            self._condensed(self._rows(days))
            .where("vehicle_id IS NOT NULL")
            .drop("version")
        )

    def _condensed(self, df: DataFrame) -> DataFrame:
        """Keep the latest version of each date. The broadcast stays small, at one row per date."""
        dated_df = derive(df, date=self.day)
        latest_versions = dated_df.groupBy("date").agg(
            *aliased_columns(version="max(version)")
        )
        return dated_df.join(
            F.broadcast(latest_versions), ["date", "version"], "left_semi"
        ).select(df.columns)
