"""Size shuffles by row count, so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes and caps their number at ``spark.sql.shuffle.partitions``.
But a reading that takes a few bytes on disk takes hundreds in a task's hash tables and sort buffers.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan.functions.columns import aliased_columns

ROWS_PER_TASK_SETTING = "spark.voltspan.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Count rows per hash bucket rather than per key, to limit memory use and the result collected to the driver.
_HASH_BUCKETS = 4_096

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

# A row takes far less memory when buffered for a shuffle than during aggregation.
_TASKS_PER_SPLIT = 4


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the configured shuffle partition count, increased if needed to meet the rows-per-task target."""
    return max(
        _get_shuffle_partitions(spark), math.ceil(row_count / _get_rows_per_task(spark))
    )


def spread(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, replacing the shuffle of a later window or aggregation.

    Inputs that need at most one task per core are left to adaptive query execution. A wide shuffle holds each
    input split in memory, so this also raises the session's ``spark.sql.files.minPartitionNum`` in that case.
    """
    spark = df.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, _get_shuffle_partitions(spark)
    )
    if row_count <= parallelism * _get_rows_per_task(spark):
        return df
    num_partitions = estimate_num_partitions(spark, row_count)
    if num_partitions > _get_bypass_merge_threshold(spark):
        _increase_min_splits(spark, row_count)
    return df.repartition(num_partitions, *keys)


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Run ``df.groupBy(*keys).agg(...)`` on high-cardinality keys. Reads ``df`` eagerly and again on execution.

    Map-side partial aggregation would copy each input split into a hash table, so rows are shuffled first.
    Skewed hash buckets still use partial aggregation, or all rows of a hot key would end up in one task.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aliased_columns(**aggregates))

    if df.isStreaming:
        return aggregate(df)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    skew_threshold = row_count / _HASH_BUCKETS + _get_rows_per_task(df.sparkSession)
    skewed_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > skew_threshold
    }
    if not skewed_buckets:
        return aggregate(spread(df, keys, row_count))
    is_skewed = bucket.isin(list(skewed_buckets))
    non_skewed_df = spread(
        df.where(~is_skewed), keys, row_count - sum(skewed_buckets.values())
    )
    return aggregate(non_skewed_df).unionByName(aggregate(df.where(is_skewed)))


def _increase_min_splits(spark: SparkSession, row_count: int) -> None:
    """Raise the minimum input split count to fit ``row_count``. It stays set, as splits are planned at query time."""
    num_splits = math.ceil(row_count / (_TASKS_PER_SPLIT * _get_rows_per_task(spark)))
    if num_splits > _get_min_splits(spark):
        spark.conf.set(_MIN_SPLITS_SETTING, num_splits)


def _get_min_splits(spark: SparkSession) -> int:
    default = spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism",
        str(spark.sparkContext.defaultParallelism),
    )
    return int(spark.conf.get(_MIN_SPLITS_SETTING, default))


def _get_bypass_merge_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def _get_rows_per_task(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))), 1
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
