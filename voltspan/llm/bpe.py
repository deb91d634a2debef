"""Byte-level BPE encoding and decoding with a given vocabulary, using merges vectorized across many texts.

Each task collects the distinct words in a multi-megabyte batch of text and indexes their adjacent token pairs.
Each merge is then applied once, in rank order, at all matching positions, and only the neighbouring pairs
are reindexed. Words are tokenized independently, so no shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from voltspan.functions.columns import aliased_columns
from voltspan.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    pack_blocks,
    limit_arrow_batch_size,
    concat_ranges,
    rebatch_by_bytes,
    release_memory,
    unpack_blocks,
)

# Pre-tokenization pattern used by common byte-level vocabularies to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bound task memory by limiting the input text per merge replay and per output batch.
REPLAY_BYTES = 8 << 20
_RESULT_BYTES = 1 << 20

_NONE = -1

# A private-use character, which is not a letter, digit or whitespace in any Unicode version.
_PLACEHOLDER_CHAR = "\ue000"


class Vocabulary:
    """A mapping between token bytes and ids. A token's id is also the rank of the merge that produces it."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.pattern = pattern
        self._too_new = _build_unsupported_char_class()
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = (line.split() for line in rank_file if line.strip())
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def split(self, texts: pa.ChunkedArray) -> pa.ListArray:
        """Split each text into words, treating characters newer than Arrow's Unicode version as unassigned."""
        pattern = regex.compile(self.pattern)

        def split_words(text: bytes, masked: bytes) -> list[str]:
            decoded = text.decode(errors="replace")
            if masked == text:
                return pattern.findall(decoded)
            return [
                decoded[match.start() : match.end()]
                for match in pattern.finditer(masked.decode(errors="replace"))
            ]

        masked = pc.replace_substring_regex(texts, self._too_new, _PLACEHOLDER_CHAR)
        return pa.array(
            map(split_words, as_bytes(texts), as_bytes(masked)),
            pa.list_(pa.string()),
            size=len(texts),
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)

    def spell(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = token_ids.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(is_in_range, ids, None)).fill_null(
            "\N{REPLACEMENT CHARACTER}".encode()
        )
        data, token_offsets = unpack_blocks(tokens, np.uint8)
        return pack_blocks(
            data,
            token_offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize every row into ``(doc_id, token_ids)``, including rows with null or duplicate ids.

    Special tokens are encoded as ordinary text. Null and empty texts produce no tokens. Other columns are ignored.
    """
    return _encode(docs, vocabulary, with_decoded=False)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize like :func:`encode`, adding ``packed_ids`` and the round-trip ``decoded`` bytes in the same pass.

    ``packed_ids`` holds the ids as little-endian 32-bit integers, the layout of a training shard.
    """
    return _encode(docs, vocabulary, with_decoded=True)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``(doc_id, decoded)``.

    The result is binary because a token sequence may end mid-character. A null list decodes to empty bytes,
    and a null or unknown id decodes to the replacement character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": vocabulary.spell(batch["token_ids"]),
                }
            )

    df = encoded.select(*aliased_columns(doc_id="bigint(doc_id)"), "token_ids")
    return df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")


def _encode(docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in rebatch_by_bytes(batches, "text", REPLAY_BYTES):
            for doc_ids, token_ids in _encode_texts(texts, vocabulary):
                columns = {"doc_id": doc_ids, "token_ids": token_ids}
                if with_decoded:
                    ids = token_ids.values.to_numpy().astype("<u4")
                    offsets = token_ids.offsets.to_numpy()
                    columns |= {
                        "packed_ids": pack_blocks(ids, offsets),
                        "decoded": vocabulary.spell(token_ids),
                    }
                yield pa.record_batch(columns)
            release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    schema = (
        "doc_id bigint, token_ids array<int>"
        + ", packed_ids binary, decoded binary" * with_decoded
    )
    return docs.select(
        *aliased_columns(doc_id="bigint(doc_id)", text="coalesce(text, '')")
    ).mapInArrow(encode_batches, schema)


def _encode_texts(
    docs: pa.Table, vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Tokenize the documents and yield ``(doc_ids, token_ids)`` in small batches."""
    batches, words = [], []
    for batch in rebatch_by_bytes(docs.to_batches(), "text", _RESULT_BYTES):
        batch_words = vocabulary.split(batch["text"])
        batches.append(
            (batch["doc_id"].combine_chunks(), batch_words.offsets.to_numpy())
        )
        words.append(batch_words.values)
    words = pa.concat_arrays(words).dictionary_encode()
    tokens_by_word = MergeReplay(words.dictionary.cast(pa.binary()), vocabulary).run()
    batch_start = 0
    for doc_ids, word_offsets in batches:
        tokens = tokens_by_word.take(words.indices.slice(batch_start, word_offsets[-1]))
        batch_start += int(word_offsets[-1])
        yield doc_ids, pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets), tokens.values
        )


def _build_unsupported_char_class() -> str:
    """Build a character class of the letters and digits recognized by ``regex`` but not by Arrow.

    Arrow follows Unicode 16, as tiktoken does, while ``regex`` adopts each new version immediately.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    code_points = set(
        map(
            ord,
            alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist(),
        )
    )
    starts = sorted(code for code in code_points if code - 1 not in code_points)
    ends = sorted(code for code in code_points if code + 1 not in code_points)
    return (
        "["
        + _PLACEHOLDER_CHAR
        + "".join(f"{start:c}-{end:c}" for start, end in zip(starts, ends))
        + "]"
    )


class MergeReplay:
    """Apply BPE merges to non-empty words stored as linked lists of tokens.

    An inverted index maps each merge to its positions, where a position is the offset of a token's first byte.
    A single sentinel position, whose token never merges, precedes and follows every word. Index entries are
    invalidated lazily: an entry is valid only while ``due`` still holds that merge's rank at the position.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        data, self.offsets = unpack_blocks(words, np.uint8)
        sentinel = len(data)
        self.token = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after[self.offsets[1:] - 1] = self.before[self.offsets[:-1]] = self.after[
            sentinel
        ] = sentinel
        self.due = np.full(sentinel + 1, _NONE, np.int32)
        self.places: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self._settle_whole_tokens(words)
        for start in range(0, sentinel, _RESULT_BYTES):
            self._index(
                np.arange(start, min(start + _RESULT_BYTES, sentinel), dtype=np.int32)
            )

    def run(self) -> pa.ListArray:
        """Apply all merges and return each word's tokens."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.places.pop(rank))
            positions = np.sort(positions[self.due[positions] == rank])
            if len(positions):
                self._merge(
                    rank, self._safe_together(rank, self._without_overlaps(positions))
                )
        remaining = np.flatnonzero(self.token != _NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, self.offsets).astype(np.int32),
            self.token[remaining],
        )

    def _settle_whole_tokens(self, words: pa.Array) -> None:
        """Encode each in-vocabulary word as a single token, even if no merge sequence produces it."""
        ids = pc.index_in(words, self.vocabulary.tokens).fill_null(_NONE).to_numpy()
        starts = self.offsets[:-1][ids != _NONE]
        self.token[concat_ranges(starts, np.diff(self.offsets)[ids != _NONE])] = _NONE
        self.token[starts] = ids[ids != _NONE]

    def _index(self, positions: np.ndarray) -> None:
        """Index each position by the merge rank of the pair starting there. Positions must be distinct."""
        self.due[positions] = ranks = self.vocabulary.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        group_starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, start, end in zip(
            ranks[group_starts].tolist(),
            group_starts,
            [*group_starts[1:], len(positions)],
        ):
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.ranks, rank)
            self.places[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaa``, by keeping every other pair starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _safe_together(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that can be merged in one step without violating rank order.

        If this merge enables a lower-rank one, return only the first position in each word and requeue the rest.
        Trained vocabularies never need this fallback.
        """
        word_ids = np.searchsorted(self.offsets, positions, side="right")
        is_repeat_in_word = np.append(False, word_ids[1:] == word_ids[:-1])
        if not is_repeat_in_word.any():
            return positions
        new_ids = np.full(len(positions), rank)
        left = self.token[self.before[positions]]
        right = self.token[self.after[self.after[positions]]]
        next_ranks = self.vocabulary.merged(
            np.concatenate((left, new_ids, new_ids[:1])),
            np.concatenate((new_ids, right, new_ids[:1])),
        )
        if not ((next_ranks != _NONE) & (next_ranks < rank)).any():
            return positions
        first_positions = positions[~is_repeat_in_word]
        self._index(
            np.setdiff1d(np.flatnonzero(self.due == rank), first_positions).astype(
                np.int32
            )
        )
        return first_positions

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        self.token[positions] = rank
        self.token[right_positions] = self.due[right_positions] = _NONE
        self.after[positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = positions
        prev_positions = self.before[positions]
        is_duplicate = np.append(False, prev_positions[1:] == positions[:-1])
        self._index(np.concatenate((positions, prev_positions[~is_duplicate])))
