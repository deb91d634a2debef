"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltspan.llm.documents import TABLE_SCHEMAS

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "slab",
    "carried",
    "line",
    "term",
    "position",
    "words",
    "host",
    "node",
    "_salt",
    "a.b",
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(
    spark: SparkSession, rows: list[tuple], source: str | None = "site"
) -> DataFrame:
    """Build a DataFrame with the full ``documents`` schema from ``(doc_id, text)`` pairs."""
    doc_rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text in rows
    ]
    return table(spark, doc_rows, TABLE_SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate a string of random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioklmnst")
    return " ".join(
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, a null ID, a duplicate row and a duplicate ID."""
    duplicate_row = (904, generate_text(904, 30))
    conflicting_row = (905, "a " + generate_text(905, 30))
    text_rows = [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, generate_text(903, long_text_words)),
    ]
    return [
        *text_rows,
        (None, generate_text(0, 30)),
        duplicate_row,
        duplicate_row,
        conflicting_row,
        (905, "z " + generate_text(906, 30)),
    ]


def get_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null ID to its text, in ID order. For duplicate IDs, keep the text that sorts last."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
