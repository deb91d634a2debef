"""Find and remove word sequences duplicated across documents by iteratively doubling the window length.

A window of words can occur in two documents only if every shorter window inside it does. Each level
therefore keeps only the *passages* made up of shared windows, and the next searches just those passages
for windows of twice the length. Most text is pruned at the first level, which shuffles four bytes per
distinct window.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from voltspan.functions.columns import aliased_columns
from voltspan.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from voltspan.llm.documents import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    select_id_and_text,
    deduplicate_by_id,
    unpack_passthrough_columns,
)
from voltspan.llm.slabs import Slabs

# Short-key collisions pass a few false positives to the next level. Long keys confirm a match.
_SHORT_KEY = np.dtype([("short", "<u4")])
_LONG_KEY = np.dtype([("short", "<u4"), ("long", "<u8")])
_OCCURRENCE_RECORD = np.dtype([("short", "<u4"), ("long", "<u8"), ("first_doc", "<i8")])

_SLABS_PER_SHARD = 2
_PASSAGE_SCHEMA = "doc_id bigint, start bigint, text string"
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_WORD_AND_SPACE = re.compile(rb"\s*\S+\s*")

# The odd multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, seed_words: int = 4
) -> DataFrame:
    """Remove passages that duplicate an earlier document, adding ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word positions, end exclusive).

    A word is removed if it lies in a window of ``window_words`` words that also occurs in a document with
    a smaller ID. Windows double from ``seed_words`` until none is shared or they reach that length. Longer
    duplicates consist of such windows, so they are removed in full. Windows are compared using at least
    96 hash bits.

    Words are split on ASCII whitespace and compared without normalization, and retained words keep their
    spacing. Repeats within a single document are kept. Null text is treated as empty. IDs are handled as
    in ``deduplicate_by_id``. Other columns pass through unless an output column has the same name.
    """
    if min(window_words, seed_words) < 1:
        raise ValueError("windows need at least one word")
    slabs = Slabs.cut(pack_passthrough_columns(deduplicate_by_id(docs)), "text")
    passages = _documents_to_passages(slabs)
    length = seed_words
    while length < window_words and passages.count:
        passages = _find_shared_passages(passages, length, window_words, _SHORT_KEY)
        length *= 2
    build_requests = partial(_build_lookup_requests, window_words, _OCCURRENCE_RECORD)
    find_spans = partial(_find_duplicate_spans, window_words)
    spans = "doc_id bigint, start bigint, end bigint"
    spans = passages.consult(
        build_requests,
        _has_earlier_occurrence,
        find_spans,
        spans,
        _OCCURRENCE_RECORD,
        _SLABS_PER_SHARD,
    )
    result_ddl = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start bigint, end bigint>>"
    schema = StructType(
        [
            slabs.rows.schema["doc_id"],
            *StructType.fromDDL(result_ddl),
            slabs.rows.schema[PASSTHROUGH_COLUMN],
        ]
    )
    return unpack_passthrough_columns(
        slabs.map_with(spans, _remove_spans, schema).drop("slab")
    )


def longest_repeats(docs: DataFrame, seed_words: int = 4) -> DataFrame:
    """Return ``(doc_id, repeat_words)``: the length of the longest window shared with another document, or 0.
    Window lengths start at ``seed_words`` and double until no candidates remain.
    """
    slabs = Slabs.cut(select_id_and_text(docs), "text")

    def iter_levels() -> Iterator[DataFrame]:
        passages = _documents_to_passages(slabs)
        length = 0
        while passages.count:
            yield passages.rows.select("doc_id", *aliased_columns(reached=f"{length}L"))
            length = max(2 * length, seed_words)
            passages = _find_shared_passages(passages, length, length, _LONG_KEY)

    empty_df = slabs.rows.select("doc_id", *aliased_columns(reached="0L")).limit(0)
    return (
        reduce(DataFrame.union, iter_levels(), empty_df)
        .groupBy("doc_id")
        .agg(*aliased_columns(repeat_words="max(reached)"))
    )


def _documents_to_passages(slabs: Slabs) -> Slabs:
    return slabs.select("bigint(doc_id) AS doc_id", "0L AS start", "text")


def _find_shared_passages(
    passages: Slabs, length: int, min_words: int, key_dtype: np.dtype
) -> Slabs:
    """Run one level, keeping passages of at least ``min_words`` words whose windows all occur in other documents."""
    build_requests = partial(_build_lookup_requests, length, key_dtype)
    filter_passages = partial(_filter_shared_passages, length, min_words)
    return Slabs.store(
        passages.consult(
            build_requests,
            _has_duplicate_key,
            filter_passages,
            _PASSAGE_SCHEMA,
            key_dtype,
            _SLABS_PER_SHARD,
        )
    )


class _Windows:
    """Fixed-length word windows in a slab's passages, grouped by content in ascending hash order."""

    def __init__(self, passages: pa.Table, length: int) -> None:
        self.length = length
        self.words, self.row = split_words(passages["text"])
        self.doc_ids = passages["doc_id"].to_numpy()
        passage_offsets = np.searchsorted(self.row, np.arange(passages.num_rows))
        self.shift = passages["start"].to_numpy() - passage_offsets
        starts = np.flatnonzero(
            self.row[: max(len(self.row) - length + 1, 0)] == self.row[length - 1 :]
        )
        hashes, check_hashes = _hash_windows(self.words, length)
        self.starts = starts[np.argsort(hashes[starts])]
        hashes = hashes[self.starts]
        check_hashes = check_hashes[self.starts]
        self.groups = _find_group_starts(hashes, check_hashes)
        self.hashes, self.checks = hashes[self.groups], check_hashes[self.groups]
        self.docs = self.doc_ids[self.row[self.starts]]
        self.first_docs = np.minimum.reduceat(self.docs, self.groups)

    def each(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for every window in that group."""
        return np.repeat(group_values, np.diff(self.groups, append=len(self.starts)))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and word count of each run of consecutive windows selected by ``mask``."""
        starts = np.sort(self.starts[mask])
        run_starts = _find_group_starts(
            starts - np.arange(len(starts)), self.row[starts]
        )
        return (
            starts[run_starts],
            np.diff(run_starts, append=len(starts)) + self.length - 1,
        )

    def locate(self, word_indices: np.ndarray) -> dict[str, np.ndarray]:
        """Map word indices in the slab to document IDs and positions within those documents."""
        return {
            "doc_id": self.doc_ids[self.row[word_indices]],
            "start": word_indices + self.shift[self.row[word_indices]],
        }


def _hash_windows(words: pa.Array, length: int) -> np.ndarray:
    """Compute two independent 64-bit hashes of the window at each word by combining the hashes of its halves."""
    encoded = words.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, as_bytes(encoded.dictionary)))
    hashes = (
        np.frombuffer(digests, np.uint64)
        .reshape(-1, 2)
        .T.take(encoded.indices.to_numpy(), axis=1)
    )
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        mixed = hashes[:, :-step] * _HASH_MULTIPLIERS[0]
        mixed += hashes[:, step:]
        hashes = mixed
        hashes ^= hashes >> 31
        hashes *= _HASH_MULTIPLIERS[1]
        hashes ^= hashes >> 29
        hashed_length += step
    return hashes


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_first = np.ones(len(columns[0]), np.bool_)
    is_first[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_first)


def _build_lookup_requests(
    length: int, record_dtype: np.dtype, passages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    windows = _Windows(passages, length)
    fields = {
        "short": windows.hashes.astype(np.uint32),
        "long": windows.checks,
        "first_doc": windows.first_docs,
    }
    return windows.hashes, np.rec.fromarrays(
        [fields[name] for name in record_dtype.names], dtype=record_dtype
    )


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort records by key, and each group's start and size in that order."""
    keys = [records[name] for name in _LONG_KEY.names if name in records.dtype.names]
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    group_starts = _find_group_starts(*(key[order] for key in keys))
    return order, group_starts, np.diff(group_starts, append=len(order))


def _has_duplicate_key(records: np.ndarray) -> np.ndarray:
    """Flag records whose key occurs more than once.

    A slab holds whole documents and emits one request per distinct window, so two requests for the same
    window come from different documents.
    """
    order, _, group_sizes = _group_by_key(records)
    is_duplicate = np.empty(len(order), np.bool_)
    is_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)
    return is_duplicate


def _has_earlier_occurrence(records: np.ndarray) -> np.ndarray:
    order, group_starts, group_sizes = _group_by_key(records)
    doc_ids = records["first_doc"][order]
    has_earlier = np.empty(len(order), np.bool_)
    has_earlier[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )
    return has_earlier


def _filter_shared_passages(
    length: int, min_words: int, passages: pa.Table, in_other_slab: np.ndarray
) -> pa.Table:
    windows = _Windows(passages, length)
    is_shared = in_other_slab | (
        np.maximum.reduceat(windows.docs, windows.groups) > windows.first_docs
    )
    starts, counts = windows.runs(windows.each(is_shared))
    starts = starts[counts >= min_words]
    counts = counts[counts >= min_words]
    words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(counts), windows.words.take(concat_ranges(starts, counts))
    )
    return pa.table({**windows.locate(starts), "text": pc.binary_join(words, " ")})


def _find_duplicate_spans(
    length: int, passages: pa.Table, earlier_in_other_slab: np.ndarray
) -> pa.Table:
    windows = _Windows(passages, length)
    starts, counts = windows.runs(
        windows.each(earlier_in_other_slab)
        | (windows.docs > windows.each(windows.first_docs))
    )
    locations = windows.locate(starts)
    return pa.table({**locations, "end": locations["start"] + counts})


def _remove_spans(slab: pa.Table, spans: pa.Table) -> pa.Table:
    merged_by_doc = defaultdict(list)
    for span in spans.sort_by("start").to_pylist():
        doc_spans = merged_by_doc[span["doc_id"]]
        if doc_spans and span["start"] <= doc_spans[-1][1]:
            doc_spans[-1] = (doc_spans[-1][0], max(doc_spans[-1][1], span["end"]))
        else:
            doc_spans.append((span["start"], span["end"]))
    removed_spans = [merged_by_doc[doc_id] for doc_id in slab["doc_id"].to_pylist()]
    texts = as_bytes(slab["text"])
    result_columns = {
        "text": pa.array(map(_remove_words, texts, removed_spans), pa.binary()).view(
            pa.string()
        ),
        "n_words": [len(text.split()) for text in texts],
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in removed_spans
        ],
        "removed_spans": pa.array(removed_spans, pa.list_(_SPAN)),
    }
    return pa.table(
        {
            "doc_id": slab["doc_id"],
            **result_columns,
            PASSTHROUGH_COLUMN: slab[PASSTHROUGH_COLUMN],
        }
    )


def _remove_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    words = _WORD_AND_SPACE.findall(text)
    for start, end in spans:
        words[start:end] = [b""] * (end - start)
    return b"".join(words)
