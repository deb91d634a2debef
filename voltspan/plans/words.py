"""Queries over the workshop notes."""

from pyspark.sql import DataFrame, SparkSession

from voltspan.jobs.words import count_words
from voltspan.operators import words
from voltspan.sources.archive import load
from voltspan.sources.replay import restore_files


def word_count(spark: SparkSession, archive: str) -> DataFrame:
    """Run the word count job on the notes' text files."""
    return count_words(spark, restore_files(load(spark, archive, "note_lines")))


def tokenize(spark: SparkSession, archive: str) -> DataFrame:
    """Return every token in the notes with its file, line number and position in the line."""
    return words.tokenize(load(spark, archive, "note_lines"))


def approx_frequent_words(spark: SparkSession, archive: str) -> DataFrame:
    """Find words that make up at least 0.1% of the notes without building a full word count table."""
    return words.find_frequent_words(load(spark, archive, "note_lines"))
