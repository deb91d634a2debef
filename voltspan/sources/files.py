"""Batch and streaming readers for text and Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.columns import aliased_columns

FILE_ORDER_COLUMNS = ("split_start", "read_no")

_READ_OPTIONS = {"recursiveFileLookup": "true"}

# By default a stream ignores files over a week older than its newest file, such as restored ones.
# Raising maxFileAge includes them, at the cost of tracking the name of every processed file.
_STREAM_OPTIONS = {**_READ_OPTIONS, "maxFileAge": "36500d"}


def extract_partition_number(path_expr: str, partition_key: str) -> str:
    """Return a SQL expression for the value of a path's ``<partition_key>=<number>`` directory, null if absent."""
    value_expr = f"substring_index(substring_index({path_expr}, '/{partition_key}=', -1), '/', 1)"
    return f"IF(contains({path_expr}, '/{partition_key}='), try_cast({value_expr} AS BIGINT), NULL)"


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    arrival_from_path = f"timestamp_seconds({extract_partition_number('_metadata.file_path', 'arrived')})"
    return text_df.select(
        *aliased_columns(
            source_file="_metadata.file_path",
            arrived_at=f"coalesce({arrival_from_path}, _metadata.file_modification_time)",
            line_text="value",
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``, including empty ones, as ``source_file, arrived_at, line_text``.

    The arrival time is the file's modification time, unless an ``arrived=<epoch seconds>`` directory
    overrides it. Files in such a directory count as one delivery.
    """
    return _select_line_columns(spark.read.options(**_READ_OPTIONS).text(path))


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` as ``source_file, line_text``, with ``FILE_ORDER_COLUMNS`` as per-file sort keys."""
    order_columns = aliased_columns(
        split_start="_metadata.file_block_start",
        read_no="monotonically_increasing_id()",
    )
    text_df = spark.read.options(**_READ_OPTIONS).text(path)
    return text_df.select(
        *aliased_columns(source_file="_metadata.file_path", line_text="value"),
        *order_columns,
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from existing and new files under ``path``, with the same columns as :func:`read_lines`."""
    return _select_line_columns(spark.readStream.options(**_STREAM_OPTIONS).text(path))


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream rows from existing and new Parquet files under ``path``."""
    return spark.readStream.options(**_STREAM_OPTIONS).schema(schema).parquet(path)
