"""Spark performance tuning settings. None of them affect query results."""

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Session detection generates more classes than the default 100-entry codegen cache holds,
    # so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let ingestion write the date and quarantine partitions concurrently instead of sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # Window functions cost far more per shuffled byte than scans, so preserve parallelism for small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def session_builder() -> SparkSession.Builder:
    """Return a SparkSession builder with the recommended settings. The caller sets master and resources."""
    return SparkSession.builder.appName("voltspan").config(map=RECOMMENDED_SPARK_CONF)
