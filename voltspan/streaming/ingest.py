"""Streaming ingestion of telemetry files into a typed table."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltspan.operators.telemetry import parse_lines
from voltspan.sinks.readings import LANDING_PARTITION_COLUMNS, prepare_for_landing
from voltspan.sources.files import stream_lines
from voltspan.streaming.runner import TRIGGER_INTERVAL_S, start


def start_ingest(
    spark: SparkSession,
    input_path: str,
    checkpoint: str,
    output_path: str,
    trigger_s: int | None = TRIGGER_INTERVAL_S,
) -> StreamingQuery:
    """Append each file's readings and quarantined lines to ``output_path``, exactly once.

    Read them back with ``sinks.readings.read_landed``.
    """
    lines = prepare_for_landing(parse_lines(stream_lines(spark, input_path)))
    writer = (
        lines.writeStream.format("parquet")
        .partitionBy(*LANDING_PARTITION_COLUMNS)
        .option("path", output_path)
    )
    return start(writer, checkpoint, trigger_s)
