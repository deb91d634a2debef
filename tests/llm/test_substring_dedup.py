import random

import pytest

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from voltspan.llm.substring_dedup import longest_repeats, remove_repeated_passages


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen_ngrams, results = set(), []
    for doc_id, text in get_texts_by_id(rows).items():
        words = text.encode().split()
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for pos in range(start, start + window)
        }
        seen_ngrams.update(ngrams)
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return results


@pytest.mark.parametrize("window", [3, 13])
def test_substring_dedup_matches_brute_force(spark, as_at_scale, window):
    passage = generate_text(1, 60)
    rows = [(doc_id, generate_text(doc_id, 90, vocabulary=2)) for doc_id in range(40)]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, 9)}\n{passage}\t {generate_text(-doc_id - 500, 9)}",
        )
        for doc_id in range(50, 90)
    ]
    rows += [
        (-1, passage.upper()),
        (95, " ".join(passage.split()[:12])),
        (96, f"{generate_text(7, 20)} " * 3),
    ]
    rows += [
        (97, "é ü " * 20),
        (98, "é ü\x0b" * 14),
        *make_edge_case_rows(),
        (999, generate_text(903, 60_000)),
    ]
    random.Random(0).shuffle(rows)
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows), "n_words", "start"), window
    )
    actual = to_sorted_tuples(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text", "slab"
    )
    assert [
        (*row[:3], row[3].encode().split()) for row in actual
    ] == reference_substring_dedup(rows, window)
    assert {row[4] for row in actual} == {"theirs"}


def test_preserves_whitespace_around_retained_words(spark):
    deduplicated_df = remove_repeated_passages(
        table(spark, [(1, "a b c"), (2, " x\n\ny  a\tb c d\n")]), 3, seed_words=3
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "removed_spans") == [
        (1, "a b c", []),
        (2, " x\n\ny  d\n", [(2, 5)]),
    ]


def test_longest_repeats_doubles_window_until_no_candidates_remain(spark):
    passage = generate_text(1, 40).split()
    rows = [
        (size, f"{generate_text(size, 5)} {' '.join(passage[:size])}")
        for size in (7, 8, 15, 16, 31, 40)
    ]
    expected = [(7, 0), (8, 8), (15, 8), (16, 16), (31, 16), (40, 16), (50, 0)]
    assert (
        to_sorted_tuples(
            longest_repeats(table(spark, [*rows, (50, None)]), seed_words=8)
        )
        == expected
    )


def test_handles_empty_input_and_null_or_short_text(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0
    assert to_sorted_tuples(
        remove_repeated_passages(table(spark, [(1, None), (2, "a")])), "n_words"
    ) == [(0,), (1,)]
