"""The word count job."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.operators.words import word_counts
from voltspan.sources.files import read_lines


def count_words(spark: SparkSession, input_path: str) -> DataFrame:
    """Count the occurrences of each word in the text files under ``input_path``."""
    return word_counts(read_lines(spark, input_path))
