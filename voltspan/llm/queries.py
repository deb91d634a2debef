"""Reports that run each operator over a corpus directory and return one row of digests per document.

The digests allow two runs or implementations to be compared without transferring the full text.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from voltspan.functions.columns import aliased_columns
from voltspan.llm import bpe, chat
from voltspan.llm.decontamination import contamination
from voltspan.llm.documents import load
from voltspan.llm.expressions import words
from voltspan.llm.line_dedup import remove_shared_lines
from voltspan.llm.pii import find_personal_data
from voltspan.llm.quality import apply_quality_rules
from voltspan.llm.simhash import near_duplicate_groups
from voltspan.llm.site_style import extract_main_text
from voltspan.llm.substring_dedup import remove_repeated_passages
from voltspan.llm.toxicity import ToxicityModel

RANK_FILE = "byte_bpe_50k.tiktoken"
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
COUNTED_KINDS = ("email", "ip", "card", "phone")


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    report = contamination(
        load(spark, corpus_dir, "documents"), load(spark, corpus_dir, "benchmark")
    )
    item_ids = "array_join(sort_array(cast(item_ids AS array<string>)), ',')"
    digests = aliased_columns(
        n_items="bigint(size(item_ids))", items_sha256=_sha256(item_ids)
    )
    return report.select("doc_id", "n_words", "n_hit", *digests, "contaminated")


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the resulting windows, and hash each conversation's turns and targets.

    SHA-256 does not support partial aggregation, so unlike formatting, this collects a conversation into one row.
    """
    transcript = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    window_struct = f"struct(first_turn, {transcript} AS transcript, array_join(targets, '') AS targets)"
    totals = aliased_columns(
        n_turns="sum(size(turns))",
        formatted_chars="sum(length(text))",
        n_windows="count(*)",
    )
    digests = aliased_columns(
        turns_sha256=_sha256("array_join(parts.transcript, '')"),
        loss_chars="bigint(length(array_join(parts.targets, '')))",
        loss_sha256=_sha256("array_join(parts.targets, '')"),
    )
    return (
        chat.parse_windows(chat.format_conversations(turns))
        .groupBy("conv_id")
        .agg(
            *totals,
            *aliased_columns(parts=f"sort_array(collect_list({window_struct}))"),
        )
        .select("conv_id", "n_turns", *digests, "formatted_chars", "n_windows")
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles and its cluster at a maximum Hamming distance of 2."""
    clusters = near_duplicate_groups(
        load(spark, corpus_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.select(
        "doc_id",
        *aliased_columns(fingerprint="lpad(lower(hex(fingerprint)), 16, '0')"),
        "component_id",
    )


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report word counts and a digest after removing 13-word windows that appear in an earlier document."""
    deduplicated = remove_repeated_passages(
        _load_texts(spark, corpus_dir), window_words=13
    )
    normalized_text = f"array_join({words('text')}, ' ')"
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_columns(kept_sha256=_sha256(normalized_text)),
    )


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's metrics and flags under the default quality rules, using ``source`` as the host."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    report = apply_quality_rules(load(spark, corpus_dir, "documents"))
    return report.select(
        "doc_id", *metric_columns, "base_failed", "kept", "n_removed_words", "depleted"
    )


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the four most common kinds."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in COUNTED_KINDS
    }
    counted_spans = serialize_spans(
        f"filter(spans, span -> span.kind IN {COUNTED_KINDS})"
    )
    digests = aliased_columns(
        **counts, base_sha256=_sha256(counted_spans), spans=serialize_spans("spans")
    )
    return find_personal_data(_load_texts(spark, corpus_dir)).select("doc_id", *digests)


def shared_line_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report line deduplication results, keeping long lines shared by five or more documents only in the last one."""
    deduplicated = remove_shared_lines(
        _load_texts(spark, corpus_dir), min_chars=40, min_documents=5, keep="last"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", *aliased_columns(kept_sha256=_sha256("text"))
    )


def toxicity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% holdout set."""
    docs = _load_texts(spark, corpus_dir)
    model = ToxicityModel.fit(
        docs, load(spark, corpus_dir, "labels").where(f"NOT ({HELD_OUT})")
    )
    return model.score(docs).select(
        "doc_id",
        *aliased_columns(
            held_out=HELD_OUT, score="score", predicted="int(score >= 0.5)"
        ),
    )


def main_text_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the main text of each web page and its length."""
    return extract_main_text(load(spark, corpus_dir, "pages")).select(
        "*", *aliased_columns(n_chars="bigint(length(text))")
    )


def token_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return build_token_report_with_ids(_load_texts(spark, corpus_dir)).drop("token_ids")


def build_token_report_with_ids(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the token report for ``docs``, including token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    digests = aliased_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256=_sha256("packed_ids"),
        decoded_sha256=_sha256("decoded"),
    )
    return bpe.encode_and_decode(docs, bpe.Vocabulary.from_rank_file(path)).select(
        "doc_id", *digests, "token_ids"
    )


def _load_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return load(spark, corpus_dir, "documents").select("doc_id", "text")


def _sha256(value: str) -> str:
    return f"sha2({value}, 256)"
