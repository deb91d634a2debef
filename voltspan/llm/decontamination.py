"""Detect benchmark contamination in training documents by n-gram overlap."""

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.llm.expressions import shingles
from voltspan.llm.inverted_index import PositionalIndex, extract_terms
from voltspan.operators.joins import salted_join
from voltspan.workspace import save, scratch_path, scratch_scope, stage

_COVERED_WORDS = """aggregate(
    hit_spans,
    named_struct('words', 0L, 'reach', 0),
    (done, span) -> named_struct(
        'words', done.words + greatest(span.end - greatest(span.start, done.reach), 0),
        'reach', greatest(done.reach, span.end))).words"""


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, hit_spans, item_ids, contaminated)`` for each document.

    Each n-gram of ``window_words`` terms in a benchmark item ``(item_id, text)``, or the whole item if shorter,
    is searched as a phrase. ``n_hit`` counts the words covered by a match. A document is contaminated if
    ``n_hit`` is nonzero and at least ``min_percent`` percent of its words. Pass a prebuilt ``index`` of ``docs``
    to reuse it across benchmarks; otherwise a temporary index is built and then deleted.

    Null and empty texts have no words in either input. Duplicate items count once, and items with a null id
    produce matches but are omitted from ``item_ids``. Null and duplicate document ids are handled as in
    ``deduplicate_by_id``, and other columns are ignored. An empty benchmark flags no documents.
    """
    spark = docs.sparkSession
    output_path = scratch_path(spark, "contamination")
    with scratch_scope(spark):
        index = index or PositionalIndex.build(docs, scratch_path(spark, "index"))
        hits = _find_benchmark_matches(index, benchmark, window_words)
        doc_ids = docs.select("doc_id").dropna().distinct()
        report = derive(
            doc_ids.join(index.lengths(), "doc_id", "left").join(
                hits, "doc_id", "left"
            ),
            n_words="coalesce(n_words, 0L)",
            n_hit=f"coalesce({_COVERED_WORDS}, 0L)",
            hit_spans="coalesce(hit_spans, array())",
            item_ids="coalesce(item_ids, array())",
        )
        flag_columns = aliased_columns(
            contaminated=f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
        )
        return save(
            report.select(
                "doc_id", "n_words", "n_hit", "hit_spans", "item_ids", *flag_columns
            ),
            output_path,
        )


def _find_benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``(doc_id, hit_spans, item_ids)`` for documents that contain a benchmark n-gram.

    Items are joined once per document and phrase to avoid a row explosion: a short answer may be shared by
    thousands of items and occur thousands of times in one document.
    """
    ngrams_expr = shingles(extract_terms("coalesce(text, '')"), window_words)
    item_ngrams = benchmark.select(
        "item_id", *aliased_columns(phrase=f"explode({ngrams_expr})")
    ).distinct()
    phrases = derive(
        item_ngrams.select("phrase").distinct(),
        query_id="monotonically_increasing_id()",
    )
    phrases = stage(phrases, "phrases")
    matches = index.phrase_matches(
        phrases.select("query_id", *aliased_columns(terms="split(phrase, ' ')"))
    )
    aggregations = aliased_columns(
        hit_spans="sort_array(collect_list(struct(start, end)))",
        quoted="collect_set(query_id)",
    )
    hits = stage(matches.groupBy("doc_id").agg(*aggregations), "hits")
    phrase_items = stage(
        item_ngrams.join(phrases, "phrase").select("query_id", "item_id"),
        "phrase-items",
    )
    item_matches = salted_join(
        hits.select("doc_id", *aliased_columns(query_id="explode(quoted)")),
        phrase_items,
        "query_id",
        ["doc_id"],
    )
    items_by_doc = item_matches.groupBy("doc_id").agg(
        *aliased_columns(item_ids="sort_array(collect_set(item_id))")
    )
    return hits.drop("quoted").join(items_by_doc, "doc_id")
