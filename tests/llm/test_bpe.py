import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import tiktoken

from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns
from voltspan.llm.bpe import (
    SPLIT_PATTERN,
    MergeReplay,
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
)
from voltspan.llm.documents import load
from voltspan.llm.queries import RANK_FILE


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def build_tiktoken_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, small_archive):
    rng = random.Random(4)
    alphabet = [
        *"aab  \n\t'sdl019.=-",
        "\x00",
        "\x1c",
        "\x85",
        " ",
        " ",
        "é",
        "é",
        "語",
        "😀",
        "²",
        "ß",
    ]
    rows = [(-i, "".join(rng.choices(alphabet, k=200))) for i in range(1, 200)]
    rows += [
        (-500, "a" * 100_001),
        (-501, "<|endoftext|>"),
        (-502, "=" * 999 + " " * 999),
        *make_edge_case_rows(),
    ]
    rows += to_sorted_tuples(load(spark, small_archive, "documents"), "doc_id", "text")
    reference_encode = build_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    actual = encode_and_decode(
        with_conflicting_columns(table(spark, rows), "token_ids"), vocabulary
    ).collect()
    assert [(row.doc_id, row.token_ids, row.decoded) for row in actual] == expected
    assert all(
        row.packed_ids == struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)
        for row in actual
    )


def test_encoding_matches_tiktoken_for_every_code_point(spark, vocabulary):
    # After a letter or digit, 's is one token; other symbols are grouped with the apostrophe instead.
    samples = [
        f"{code_point:c}'s" for code_point in (*range(0xD800), *range(0xE000, 0x110000))
    ]
    rows = [
        (start, "".join(samples[start : start + 4096]))
        for start in range(0, len(samples), 4096)
    ]
    reference_encode = build_tiktoken_encoder(vocabulary)
    actual = (
        encode(table(spark, rows), vocabulary).toArrow().sort_by("doc_id")["token_ids"]
    )
    for (start, text), token_ids in zip(rows, actual, strict=True):
        assert token_ids.values.equals(
            pa.array(reference_encode(text), pa.int32())
        ), start


@pytest.mark.parametrize("seed", range(20))
def test_merge_replay_matches_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    shuffled_vocab = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    words = ["".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(200)]
    actual = MergeReplay(pa.array(words).cast(pa.binary()), shuffled_vocab).run()
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoder(shuffled_vocab), words)
    )


def test_decode_handles_valid_invalid_and_empty_input(spark, vocabulary):
    docs = table(spark, [(1, "Grüße, world"), (2, None)])
    assert to_sorted_tuples(decode(encode(docs, vocabulary), vocabulary)) == [
        (1, "Grüße, world".encode()),
        (2, b""),
    ]
    invalid_df = table(
        spark,
        [(1, None), (2, [64, None, -1, 99_999])],
        "doc_id bigint, token_ids array<int>",
    )
    assert to_sorted_tuples(decode(invalid_df, vocabulary)) == [
        (1, b""),
        (2, "a���".encode()),
    ]
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).count() == 0
