import re

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from voltspan.llm.decontamination import contamination
from voltspan.llm.inverted_index import PositionalIndex

ITEMS_SCHEMA = "item_id bigint, text string"
QUERIES_SCHEMA = "query_id bigint, terms array<string>"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def reference_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    report = []
    for doc_id, text in get_texts_by_id(rows).items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return report


def test_contamination_matches_reference(spark, as_at_scale):
    question = generate_text(1, 30).split()
    excerpt = " ".join(question[5:18])
    items = [
        (2, " ".join(question)),
        (10, excerpt),
        (10, excerpt),
        (3, "Café Über"),
        (4, None),
        (5, "?!"),
    ]
    items += [(None, "orphan words"), (6, "la " * 20), (7, "solo")]
    rows = [
        (1, f"{generate_text(2, 247)} {excerpt.upper().replace(' ', ', ')}"),
        (2, f"{generate_text(3, 248)} {excerpt}"),
        (3, " ".join(question[5:17] + ["other"] + question[18:29])),
        (4, " ".join(reversed(question))),
        (5, "CAFé-Über, CAFÉ über; orphan\nwords solo"),
        (6, "la " * 500),
        *((doc_id, " ".join(question)) for doc_id in range(100, 250)),
        *make_edge_case_rows(),
    ]
    report = contamination(
        with_conflicting_columns(table(spark, rows)),
        with_conflicting_columns(table(spark, items, ITEMS_SCHEMA)),
    )
    actual = to_sorted_tuples(
        report, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == reference_contamination(rows, items)
    assert [row[-1] for row in actual[:6]] == [True, False, False, False, True, True]


def test_contamination_handles_term_skewed_in_both_documents_and_benchmark(spark):
    docs = table(spark, [(1, "yes " * 50_000), (2, "no")])
    items = table(spark, [(item_id, "Yes.") for item_id in range(20_000)], ITEMS_SCHEMA)
    actual = to_sorted_tuples(contamination(docs, items), "doc_id", "n_hit", "item_ids")
    assert actual == [(1, 50_000, list(range(20_000))), (2, 0, [])]


def test_contamination_handles_empty_input(spark):
    docs = table(spark, [(1, "some words")])
    items = table(spark, [(1, "some words")], ITEMS_SCHEMA)
    assert to_sorted_tuples(
        contamination(docs, items.limit(0)), "n_words", "n_hit", "contaminated"
    ) == [(2, 0, False)]
    assert contamination(docs.limit(0), items).count() == 0


def test_persisted_index_finds_phrases_and_minimal_spans(spark, tmp_path):
    words_by_id = {
        doc_id: generate_text(doc_id, 80, vocabulary=7).split() for doc_id in range(6)
    }
    PositionalIndex.build(
        table(
            spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
        ),
        f"{tmp_path}/i",
    )
    index = PositionalIndex.load(spark, f"{tmp_path}/i")
    queries = list(
        enumerate(
            [
                ["wa", "we", "wi"],
                ["wo", "wo"],
                ["wk"],
                ["wa", "absent"],
                ["wl", "wa", "wl"],
            ]
        )
    )
    candidate_spans = [
        (query_id, doc_id, start, end, terms, words[start:end])
        for query_id, terms in queries
        for doc_id, words in words_by_id.items()
        for start in range(80)
        for end in range(start + 1, min(start + 5, 80) + 1)
    ]
    queries_df = table(spark, [*queries, (8, []), (9, None)], QUERIES_SCHEMA)
    assert to_sorted_tuples(index.phrase_matches(queries_df)) == [
        tuple(span)
        for *span, terms, span_words in candidate_spans
        if span_words == terms
    ]
    assert to_sorted_tuples(index.proximity_matches(queries_df, within=5)) == [
        tuple(span)
        for *span, terms, span_words in candidate_spans
        if [
            set(terms) <= set(window)
            for window in (span_words, span_words[1:], span_words[:-1])
        ]
        == [True, False, False]
    ]
