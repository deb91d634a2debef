import random

import numpy as np
import pytest
import xxhash

from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from voltspan.llm.simhash import fingerprint_links, near_duplicate_groups


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes: list[int], edges: list[tuple]) -> dict[int, int]:
    components = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_near_duplicate_groups_match_brute_force(spark, as_at_scale):
    base_words = generate_text(1, 400).split()
    edited_rows = [
        (
            doc_id,
            " ".join(
                base_words[: doc_id * 5] + ["edit"] + base_words[doc_id * 5 + 1 :]
            ),
        )
        for doc_id in range(60)
    ]
    duplicate_rows = [(doc_id, generate_text(2, 50)) for doc_id in range(100, 300)]
    short_rows = [
        (400, "One"),
        (401, "one\n"),
        (402, "É two"),
        (403, "é two"),
        (404, "a b a b"),
    ]
    rows = [*edited_rows, *duplicate_rows, *short_rows, *make_edge_case_rows()]
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    components = reference_components(
        list(fingerprints), find_near_duplicate_pairs(fingerprints, 2)
    )
    groups_df = near_duplicate_groups(
        with_conflicting_columns(table(spark, rows), "fingerprint", "hash")
    )
    assert to_sorted_tuples(groups_df) == [
        (doc_id, to_signed_int64(bits), components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert (
        components[902] == 900
        and len(
            {
                fingerprints[doc_id]
                for doc_id in range(60)
                if components[doc_id] != doc_id
            }
        )
        > 5
    )


@pytest.mark.parametrize(
    "distance, max_bucket", [(1, 32), (2, 1_000), (2, 3), (3, 3), (4, 1_000)]
)
def test_links_are_within_distance_and_preserve_components_for_any_bucket_limit(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(12)]
    bit_positions = [0, 1, 20, 21, 31, 32, 42, 43, 62, 63]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(6)))
        for centre in centres * 12
    }
    fingerprints = dict(enumerate(values))
    fingerprints_df = table(
        spark,
        [(node, to_signed_int64(bits)) for node, bits in fingerprints.items()],
        "node bigint, fingerprint bigint",
    )
    links = to_sorted_tuples(fingerprint_links(fingerprints_df, distance, max_bucket))
    expected_pairs = find_near_duplicate_pairs(fingerprints, distance)
    assert {tuple(sorted(link)) for link in links} <= set(expected_pairs)
    assert reference_components(list(fingerprints), links) == reference_components(
        list(fingerprints), expected_pairs
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
