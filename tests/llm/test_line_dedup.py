import random
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from voltspan.llm.line_dedup import remove_shared_lines, seen_twice


def reference_line_dedup(rows: list[tuple], choose) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs = {doc_id: text.split("\n") for doc_id, text in get_texts_by_id(rows).items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in docs.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: choose(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    retained_lines = {
        doc_id: [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in docs.items()
    }
    return [
        (
            doc_id,
            "\n".join(retained_lines[doc_id]),
            len(lines),
            len(lines) - len(retained_lines[doc_id]),
        )
        for doc_id, lines in docs.items()
    ]


@pytest.mark.parametrize("keep, choose", [("first", min), ("last", max)])
def test_line_dedup_matches_reference(spark, as_at_scale, keep, choose):
    rng = random.Random(5)
    line_pool = [generate_text(seed, 10) for seed in range(150)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ] * 5

    def random_line() -> str:
        return rng.choice([str, str.upper, " {}\r".format, " {}".format, str])(
            rng.choice(line_pool)
        )

    rows = [
        (doc_id, "\n".join([random_line(), "h" * 40, random_line(), random_line()]))
        for doc_id in range(300)
    ]
    rows += [(doc_id, f"{'four' * 10}\n{'four' * 10}") for doc_id in range(400, 404)]
    rows += [
        (doc_id, f"{'five' * 10}\n{'five' * 10}") for doc_id in range(410, 415)
    ] + make_edge_case_rows()
    rng.shuffle(rows)
    deduped_df = remove_shared_lines(
        with_conflicting_columns(table(spark, rows), "n_lines", "keeper"), keep=keep
    )
    actual = to_sorted_tuples(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped", "carried"
    )
    assert actual == [(*row, "theirs") for row in reference_line_dedup(rows, choose)]


def test_seen_twice_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    is_candidate = seen_twice(np.concatenate((hashes[:10], hashes, hashes[10:5_000])))
    assert is_candidate[:5_010].all() and is_candidate[100_010:].all()
    assert is_candidate[5_010:100_010].mean() < 0.005


def test_line_dedup_handles_empty_input_and_null_text(spark):
    assert remove_shared_lines(table(spark, [])).count() == 0
    assert to_sorted_tuples(remove_shared_lines(table(spark, [(1, None)]))) == [
        (1, "", 1, 0)
    ]
