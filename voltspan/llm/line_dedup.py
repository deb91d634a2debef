"""Deduplicate lines shared by many documents, using Bloom filters to keep unique lines out of the shuffle."""

from collections import defaultdict
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from voltspan.functions.columns import aliased_columns
from voltspan.llm.batches import as_bytes
from voltspan.llm.documents import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    deduplicate_by_id,
    unpack_passthrough_columns,
)
from voltspan.llm.slabs import Slabs
from voltspan.operators.joins import salted_join
from voltspan.workspace import stage

# Gives a false positive rate of about 1 in 400 unique lines.
BITS_PER_LINE = 16
BLOOM_NUM_HASHES = 4

_SLABS_PER_SHARD = 16
_HASHES_PER_STEP = 1 << 14
_KEEP_AGGREGATES = {"first": "min(doc_id)", "last": "max(doc_id)"}


def remove_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5, keep: str = "first"
) -> DataFrame:
    """Remove shared lines from each document, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after stripping ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` code points that appears in at least ``min_documents`` documents is kept in only one of them:
    the ``"first"`` or ``"last"`` by id, according to ``keep``.

    Line hashes pass through a pair of Bloom filters, which are sharded by hash because their total size
    grows with the corpus. Only candidate duplicates are shuffled, then counted exactly by their text.

    Null text is treated as empty, and empty text counts as one empty line. A line repeated within a document
    counts once for that document. Null and duplicate ids are handled by ``deduplicate_by_id``. Other columns
    pass through unless a result column has the same name.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be one of {', '.join(_KEEP_AGGREGATES)}")
    slabs = Slabs.cut(pack_passthrough_columns(deduplicate_by_id(docs)), "text")
    candidates = stage(
        suspected_lines(slabs.select("doc_id", "text"), min_chars), "suspected-lines"
    )
    line_counts = candidates.groupBy("line").agg(
        *aliased_columns(count="count(*)", keeper=_KEEP_AGGREGATES[keep])
    )
    shared_lines = stage(line_counts.where(f"count >= {min_documents}"), "shared-lines")
    duplicates = salted_join(
        candidates, shared_lines, "line", ["doc_id"], sizes=shared_lines
    ).where("doc_id != keeper")
    schema = StructType.fromDDL("text string, n_lines bigint, n_dropped bigint")
    schema = StructType(
        [slabs.rows.schema["doc_id"], *schema, slabs.rows.schema[PASSTHROUGH_COLUMN]]
    )
    return unpack_passthrough_columns(
        slabs.map_with(
            duplicates.select("slab", "doc_id", "line_nos"), _drop_lines, schema
        ).drop("slab")
    )


def suspected_lines(slabs: Slabs, min_chars: int) -> DataFrame:
    """Return ``(doc_id, line, line_nos, slab)`` for all lines in multiple documents, plus a few false positives."""

    def build_requests(slab: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.array([line[0] for line in _hash_lines(slab, min_chars)], np.uint64)
        return hashes, hashes

    schema = "doc_id bigint, line binary, line_nos array<int>"
    select_candidates = partial(_get_candidate_lines, min_chars)
    return slabs.consult(
        build_requests,
        seen_twice,
        select_candidates,
        schema,
        np.dtype(np.uint64),
        _SLABS_PER_SHARD,
    )


class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    def __init__(self, capacity: int) -> None:
        self.bits = np.zeros(max(capacity * BITS_PER_LINE // 8, 8), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.bits, *self._probes(hashes))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, masks = self._probes(hashes)
        return (self.bits[byte_indices] & masks).all(axis=0)

    def _probes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_bits = 8 * len(self.bits)
        offsets = np.arange(BLOOM_NUM_HASHES, dtype=np.uint64)[:, None] * (
            hashes // n_bits | 1
        )
        bit_indices = ((hashes % n_bits + offsets) % n_bits).astype(np.int64)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)


def seen_twice(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of possible duplicates, using one Bloom filter for seen hashes and another for repeats."""
    seen = BloomFilter(len(hashes))
    duplicates = BloomFilter(len(hashes) // 2)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        batch_hashes, counts = np.unique(
            hashes[start : start + _HASHES_PER_STEP], return_counts=True
        )
        duplicates.add(batch_hashes[seen.holds(batch_hashes) | (counts > 1)])
        seen.add(batch_hashes)
    batches = np.array_split(hashes, len(hashes) // _HASHES_PER_STEP + 1)
    return np.concatenate([duplicates.holds(batch) for batch in batches])


def _hash_lines(
    slab: pa.Table, min_chars: int
) -> list[tuple[int, int, bytes, list[int]]]:
    """Return ``(hash, doc_id, normalized_line, line_nos)`` for each document's distinct lines, sorted by hash.

    Lines shorter than ``min_chars`` after normalization are skipped.
    """
    hashed_lines = []
    for doc_id, text in zip(slab["doc_id"].to_pylist(), as_bytes(slab["text"])):
        occurrences = defaultdict(list)
        for line_no, line in enumerate(text.lower().split(b"\n")):
            occurrences[line.strip()].append(line_no)
        hashed_lines += [
            (xxhash.xxh3_64_intdigest(line), doc_id, line, line_nos)
            for line, line_nos in occurrences.items()
            if len(line.decode(errors="replace")) >= min_chars
        ]
    return sorted(hashed_lines, key=itemgetter(0))


def _get_candidate_lines(
    min_chars: int, slab: pa.Table, answers: np.ndarray
) -> pa.Table:
    lines = [
        line
        for line, is_candidate in zip(
            _hash_lines(slab, min_chars), answers, strict=True
        )
        if is_candidate
    ]
    column_types = {
        "doc_id": pa.int64(),
        "line": pa.binary(),
        "line_nos": pa.list_(pa.int32()),
    }
    columns = enumerate(column_types.items(), 1)
    return pa.table(
        {
            name: pa.array([line[i] for line in lines], dtype)
            for i, (name, dtype) in columns
        }
    )


def _drop_lines(slab: pa.Table, duplicates: pa.Table) -> pa.Table:
    dropped_by_doc = defaultdict(set)
    for doc_id, line_nos in zip(
        duplicates["doc_id"].to_pylist(), duplicates["line_nos"].to_pylist()
    ):
        dropped_by_doc[doc_id].update(line_nos)
    texts, n_lines, n_dropped = [], [], []
    for doc_id, text in zip(slab["doc_id"].to_pylist(), as_bytes(slab["text"])):
        lines, dropped_line_nos = text.split(b"\n"), dropped_by_doc[doc_id]
        texts.append(
            b"\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in dropped_line_nos
            )
        )
        n_lines.append(len(lines))
        n_dropped.append(len(dropped_line_nos))
    results = {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_lines": n_lines,
        "n_dropped": n_dropped,
    }
    return pa.table(
        {
            "doc_id": slab["doc_id"],
            **results,
            PASSTHROUGH_COLUMN: slab[PASSTHROUGH_COLUMN],
        }
    )
