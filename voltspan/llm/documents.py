"""Corpus table schemas and loading, plus the null and duplicate handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan.functions.columns import aliased_columns
from voltspan.workspace import Folder, stage

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

PASSTHROUGH_COLUMN = "carried"

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def load(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read ``<corpus>/<table>.parquet``, selecting only the columns in its declared schema.

    Text processing is expensive per byte, so tables too small to be split across all cores are repartitioned.
    """
    path = f"{corpus}/{table}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = select_schema_columns(spark.read.parquet(path), table)
    is_small = (
        len(df.inputFiles()) < cores
        and Folder(spark, path).size() < cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(cores) if is_small else df


def select_schema_columns(df: DataFrame, table: str) -> DataFrame:
    return df.select(*(field.split()[0] for field in TABLE_SCHEMAS[table].split(",")))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``.

    Rows with a null id are dropped because no result could reference them. Among rows with the same id,
    the one with the greatest ``content_column`` value is kept. Duplicate detection reads only the id column.
    """
    df = df.where(f"{key} IS NOT NULL")
    duplicate_ids = df.groupBy(key).count().where("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = stage(duplicate_ids, "repeated-ids")
    row_struct = F.struct(*map(_quoted_column, df.columns))
    max_row = F.max_by(
        row_struct, F.struct(content_column, row_struct.cast("string"))
    ).alias("greatest")
    deduplicated = (
        df.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("greatest.*")
    )
    return df.join(duplicate_ids, key, "left_anti").unionByName(deduplicated)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and deduplicating by id."""
    return deduplicate_by_id(
        docs.select("doc_id", *aliased_columns(text="coalesce(text, '')"))
    )


def pack_passthrough_columns(docs: DataFrame, /, **expressions: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the expressions, packing all columns but ``text`` into a struct."""
    passthrough = F.struct(
        *(_quoted_column(name) for name in docs.columns if name != "text")
    ).alias(PASSTHROUGH_COLUMN)
    return docs.select(
        "doc_id",
        *aliased_columns(text="coalesce(text, '')", **expressions),
        passthrough,
    )


def unpack_passthrough_columns(df: DataFrame) -> DataFrame:
    """Unpack the struct from :func:`pack_passthrough_columns`. Result columns replace inputs of the same name."""
    result_columns = [name for name in df.columns if name != PASSTHROUGH_COLUMN]
    input_columns = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *result_columns,
        *(F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in input_columns),
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
