"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full
output of the previous stage. All but the last return the ``documents`` schema, with ``n_chars`` kept in
sync with the text; extra columns are dropped. Null text is treated as empty, null and duplicate IDs are
handled as in ``deduplicate_by_id``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.columns import derive
from voltspan.llm.decontamination import contamination
from voltspan.llm.documents import select_schema_columns, load, deduplicate_by_id
from voltspan.llm.line_dedup import remove_shared_lines
from voltspan.llm.quality import apply_quality_rules
from voltspan.llm.queries import build_token_report_with_ids
from voltspan.llm.simhash import near_duplicate_groups
from voltspan.operators.joins import broadcast_if_small
from voltspan.workspace import save, scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are too short, repetitive or boilerplate-heavy."""
    return _refresh_n_chars(
        apply_quality_rules(select_schema_columns(docs, "documents")).where("kept")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the last document."""
    docs = select_schema_columns(docs, "documents")
    return _refresh_n_chars(
        remove_shared_lines(docs, min_chars=40, min_documents=5, keep="last")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return _exclude_rejected(docs, groups.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in ``sf_dir``."""
    return _exclude_rejected(
        docs,
        contamination(docs, load(spark, sf_dir, "benchmark")).where("contaminated"),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, with digests of the IDs and of the decoded text."""
    return build_token_report_with_ids(deduplicate_by_id(docs.select("doc_id", "text")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_path = scratch_path(spark, stage_name)
        with scratch_scope(spark):
            docs = save(stage_fn(spark, docs, sf_dir), output_path)
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return select_schema_columns(
        derive(docs, n_chars="bigint(length(text))"), "documents"
    )


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids = broadcast_if_small(rejected_df.select("doc_id"))
    return deduplicate_by_id(select_schema_columns(docs, "documents")).join(
        rejected_ids, "doc_id", "left_anti"
    )
