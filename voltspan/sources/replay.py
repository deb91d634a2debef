"""Replay archived tables as files, so that the file-based jobs can reprocess historical data.

No rows are added, modified or dropped. The ``replay_*`` generators yield after each batch of files,
so the caller can let a stream catch up.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive
from voltspan.functions.times import epoch_seconds
from voltspan.sources.files import extract_partition_number
from voltspan.workspace import scratch_path

DEFAULT_WAVES = 2

# Longer files are split into parts and written by multiple tasks.
MAX_FILE_LINES = 1_000_000

# SQL expression for the archive file ID of a line's source file.
FILE_ID = extract_partition_number("source_file", "file_id")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_text_files(
    lines: DataFrame, output_path: str, number_parts: bool = False
) -> None:
    """Append archived lines to ``output_path`` as ``[arrived=<epoch seconds>/]file_id=<id>/[part=<n>/]*.txt``."""
    lines = derive(lines, part=f"(line_no - 1) DIV {MAX_FILE_LINES}")
    partition_columns = ["file_id", "part"] if number_parts else ["file_id"]
    if "arrived_at" in lines.columns:
        lines = derive(lines, arrived=epoch_seconds("arrived_at"))
        partition_columns.insert(0, "arrived")
    # Readers strip one byte order mark at the start of a file, so prepend another to preserve the line's own.
    text_expr = f"""IF(line_no % {MAX_FILE_LINES} = 1 AND startswith(line_text, '{_BYTE_ORDER_MARK}'),
                  '{_BYTE_ORDER_MARK}' || line_text, line_text) AS line_text"""
    (
        lines.repartition("file_id", "part")
        .sortWithinPartitions(*partition_columns, "line_no")
        .selectExpr(*partition_columns, text_expr)
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_FILE_LINES)
        .partitionBy(*partition_columns)
        .text(output_path)
    )


def restore_files(lines: DataFrame, number_parts: bool = False) -> str:
    """Write all archived lines as text files to a scratch directory, and return its path."""
    output_path = scratch_path(lines.sparkSession, "files")
    write_text_files(lines, output_path, number_parts)
    return output_path


def split_by_range(df: DataFrame, position: str, parts: int) -> list[DataFrame]:
    """Split rows into equal-width ranges of the non-null integer ``position``; equal values stay together."""
    low, high = df.selectExpr(f"min({position})", f"max({position})").first()
    if low is None:
        return [df]
    boundaries = sorted(
        {low + (high + 1 - low) * part // parts for part in range(parts + 1)}
    )
    return [
        df.where(f"{position} BETWEEN {start} AND {end - 1}")
        for start, end in pairwise(boundaries)
    ]


def replay_text_files(
    lines: DataFrame, output_path: str, num_batches: int = DEFAULT_WAVES
) -> Iterator[None]:
    """Replay archived telemetry files in arrival order, never splitting a delivery across batches."""
    for batch_df in split_by_range(lines, epoch_seconds("arrived_at"), num_batches):
        write_text_files(batch_df, output_path)
        yield


def replay_rows(
    df: DataFrame, position: str, output_path: str, num_batches: int = DEFAULT_WAVES
) -> Iterator[None]:
    """Replay a table as batches of Parquet files in ``position`` order."""
    for batch_df in split_by_range(df, position, num_batches):
        batch_df.write.mode("append").parquet(output_path)
        yield
