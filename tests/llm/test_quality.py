from collections import Counter

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from voltspan.llm.quality import apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str) -> tuple:
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(start, start + 8)
    }
    word_chars, n_symbols = len(b"".join(words).decode()), sum(
        map(text.count, "#*$%&|<>")
    )
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference(spark):
    repeated_text = generate_text(1, 15)
    rows = [
        (doc_id, generate_text(doc_id, 3 * doc_id, vocabulary=2))
        for doc_id in range(30)
    ]
    rows += [
        (40, f"{repeated_text} {generate_text(2, 70)} {repeated_text}"),
        (41, f"{repeated_text} {generate_text(2, 69)} {repeated_text}"),
    ]
    rows += [
        (42, "a #$\n\n \na #$\n \na #$ \n😀< é>"),
        (43, generate_text(3, 19)),
        (44, generate_text(3, 20)),
    ]
    rows += [(45, "echo " * 60_000), *make_edge_case_rows()]
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words", "version")
    )
    expected = [
        (doc_id, *reference_metrics(text), "theirs")
        for doc_id, text in get_texts_by_id(rows).items()
    ]
    assert to_sorted_tuples(result, "doc_id", *METRIC_COLUMNS, "words") == expected


def test_strips_per_host_boilerplate_and_rejects_boilerplate_heavy_documents(
    spark, as_at_scale
):
    boilerplate = generate_text(1, 70)

    def make_page(doc_id: int, n_content_words: int) -> tuple:
        return (
            doc_id,
            f"{generate_text(doc_id + 10, n_content_words)}\n\n{boilerplate.upper() if doc_id % 2 else boilerplate}  {doc_id}",
        )

    templated_df = documents(
        spark,
        [
            make_page(0, 19),
            make_page(1, 23),
            *(make_page(doc_id, 24) for doc_id in range(2, 200)),
        ],
        None,
    )
    at_threshold_df = documents(
        spark, [make_page(doc_id, 5) for doc_id in range(200, 210)], "few"
    )
    duplicates_df = documents(
        spark, [(doc_id, boilerplate) for doc_id in range(300, 350)], "mirror"
    )
    unique_rows = [
        (doc_id, generate_text(doc_id, 20)) for doc_id in range(1_011, 2_100)
    ]
    low_frequency_df = documents(
        spark,
        [*(make_page(doc_id, 5) for doc_id in range(1_000, 1_011)), *unique_rows],
        "large",
    )
    docs = (
        templated_df.union(at_threshold_df).union(duplicates_df).union(low_frequency_df)
    )
    rows_by_id = {row.doc_id: row for row in apply_quality_rules(docs).collect()}
    assert {doc_id for doc_id, row in rows_by_id.items() if row.removed_lines} == set(
        range(200)
    )
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {0, 1}
    assert (
        rows_by_id[2].text,
        rows_by_id[2].removed_lines,
        rows_by_id[2].n_removed_words,
    ) == (f"{generate_text(12, 24)}\n", [2], 71)


def test_quality_rules_handle_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
