"""Incremental batch sessionization that does not split sessions at each run's date boundaries."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.columns import derive
from voltspan.functions.times import date_of
from voltspan.operators.readings import TIME_ORDER, filter_usable_readings
from voltspan.operators.resume import resume_span_detection, extract_detector_states
from voltspan.operators.sessions import BATCH_RULE, SessionRule, get_all_sessions
from voltspan.sinks.keyed import EARLIEST, KeyedTable, BatchContext
from voltspan.sinks.sessions import DetectorState
from voltspan.workspace import scratch_scope, stage


class IncrementalSessions(KeyedTable):
    """A session table stored alongside each vehicle's detector state.

    The result of any number of incremental runs matches a single run over all their readings.
    """

    kind = "incremental_sessions"
    schema = """vehicle_id STRING, session_no BIGINT, session_type STRING, start_ts TIMESTAMP_NTZ,
        end_ts TIMESTAMP_NTZ, start_soc DOUBLE, end_soc DOUBLE, first_run INT"""
    keys = ("vehicle_id", "session_no")
    rules = {"first_run": EARLIEST}
    day = date_of("start_ts")

    def __init__(
        self, spark: SparkSession, path: str, rule: SessionRule = BATCH_RULE
    ) -> None:
        super().__init__(spark, f"{path}/sessions")
        self._state = DetectorState(spark, f"{path}/state")
        self._rule = rule

    def extend(self, readings_df: DataFrame, run_no: int) -> None:
        """Process the readings for the next date range, extending open sessions in place.

        ``run_no`` must increase with each run, and repeating a run is a no-op. Readings older than
        their vehicle's last processed reading are dropped as late.
        """
        readings_df, batch_context = filter_usable_readings(readings_df), BatchContext(
            run_no, f"run-{run_no}"
        )

        def process_batch(state_df: DataFrame) -> DataFrame:
            spans_df = stage(
                resume_span_detection(state_df, readings_df, TIME_ORDER, self._rule),
                "spans",
            )
            self.write(
                derive(get_all_sessions(spans_df), first_run=str(run_no)),
                batch_context.write_id,
                version=str(run_no),
            )
            return extract_detector_states(spans_df)

        with scratch_scope(self._spark):
            self._state.advance(readings_df, batch_context, process_batch)
