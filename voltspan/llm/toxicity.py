"""A toxicity classifier over bags of subwords (Joulin et al., "Bag of Tricks", 2016).

A text is represented by the mean embedding of its words' character n-grams, and a linear softmax layer
predicts the label from that mean. The embeddings and softmax layer are trained jointly. A misspelled word
shares most n-grams with the original, so it scores similarly even if it never appeared in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.functions.columns import aliased_columns
from voltspan.llm.batches import (
    lengths_to_offsets,
    pack_blocks,
    concat_ranges,
    rebatch_by_bytes,
    split_words,
    unpack_blocks,
)
from voltspan.llm.documents import select_id_and_text
from voltspan.workspace import stage

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22

_BATCH_BYTES = 1 << 19
_EDGE_PUNCTUATION = "!\"#$%&'()*,.:;<>?[]{}|"

# Converts the two logits to the log-odds of the toxic class.
_CLASSES = np.array([-1.0, 1.0])

# The 64-bit golden-ratio multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_examples`` labelled texts, sampled by a hash of their IDs.

    Only the ``max_ngrams`` n-grams most associated with the label get an embedding; the others count as
    zero in the mean. These two limits bound the matrix collected to the driver for training.
    ``sparsity`` weights the penalty that shrinks uninformative embeddings to zero, relative to one example's loss.
    """

    max_examples: int = 20_000
    max_ngrams: int = 2_048
    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.05
    sparsity: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: one ``embeddings`` row per hash bucket in ``ngrams``, plus the softmax ``weights`` and ``bias``."""

    ngrams: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the texts in ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

        Null and other labels are ignored, and conflicting labels resolve to toxic. Identical texts are
        deduplicated. With no labels every text scores 0.5; with a single class all texts get the same score.
        """
        examples = _build_training_examples(docs, labels, config.max_examples)
        ngrams, chi_squared = _select_informative_ngrams(examples, config.max_ngrams)
        return cls(
            ngrams,
            *_fit_with_adam(
                _NgramFrequencyMatrix.collect(examples, ngrams), chi_squared, config
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)``, where ``score`` is the probability that the whole text is toxic.

        Every row is scored regardless of its ID. Null and empty texts map to the zero vector. Other
        columns are ignored.
        """
        # Mean pooling and the linear layer commute, so each n-gram has a fixed log-odds contribution.
        ngrams = self.ngrams
        contributions = self.embeddings @ self.weights @ _CLASSES
        bias = self.bias @ _CLASSES

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
            log_odds[ngrams] = contributions
            for batch in rebatch_by_bytes(batches, "text", 2 * _BATCH_BYTES):
                scores = _sigmoid(_NgramBags(batch["text"]).average(log_odds) + bias)
                yield from pa.table(
                    {"doc_id": batch["doc_id"], "score": scores}
                ).to_batches()

        input_df = docs.select(
            *aliased_columns(
                doc_id="bigint(doc_id)", text="make_valid_utf8(coalesce(text, ''))"
            )
        )
        return input_df.mapInArrow(score_batches, "doc_id bigint, score double")


class _NgramBags:
    """Hashed character n-grams for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        self.size = len(texts)
        words, self.row = split_words(pc.utf8_lower(texts))
        encoded = pc.ascii_trim(words, _EDGE_PUNCTUATION).dictionary_encode()
        self.word = encoded.indices.to_numpy()
        vocab_text = "".join(
            f"<{word}>" for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(
            (vocab_text + " " * NGRAM_LENGTHS[-1]).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(encoded.dictionary).to_numpy() + 2
        remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
            len(vocab_text)
        )
        hashes = np.zeros(len(vocab_text), np.uint64)
        buckets = []
        for length in range(1, NGRAM_LENGTHS.stop):
            hashes = (
                hashes ^ hashes >> 29 ^ code_points[length - 1 :][: len(vocab_text)]
            ) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                buckets.append((hashes >> 64 - BUCKET_BITS).astype(np.int32))
        self.ngrams = np.stack(buckets, axis=1)[
            remaining_chars[:, None] >= np.array(NGRAM_LENGTHS)
        ]
        self.counts = sum(
            np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS
        )
        self.starts = lengths_to_offsets(self.counts)[:-1]
        self.totals = np.maximum(
            np.bincount(self.row, self.counts[self.word], self.size), 1
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's n-grams."""
        word_sums = np.add.reduceat(
            bucket_values[self.ngrams], self.starts, dtype=np.float64
        )
        return np.bincount(self.row, word_sums[self.word], self.size) / self.totals

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's n-gram counts as sparse (row, bucket, count) arrays, sorted by row."""
        pairs, word_counts = np.unique(self.row << 32 | self.word, return_counts=True)
        rows = pairs >> 32
        word_ids = pairs & (1 << 32) - 1
        ngram_counts = self.counts[word_ids]
        keys = (
            np.repeat(rows << BUCKET_BITS, ngram_counts)
            | self.ngrams[concat_ranges(self.starts[word_ids], ngram_counts)]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        return (
            keys >> BUCKET_BITS,
            keys & (1 << BUCKET_BITS) - 1,
            np.bincount(inverse, np.repeat(word_counts, ngram_counts)),
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(int(toxic))"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    texts = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return stage(
        texts.groupBy(*aliased_columns(text="make_valid_utf8(text)")).agg(
            *aliased_columns(label="max(label)")
        ),
        "examples",
    )


def _select_informative_ngrams(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose presence is most associated with the label, and their chi-squared statistics."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(2 << BUCKET_BITS, np.int32)
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            rows, buckets, _ = _NgramBags(batch["text"]).cells()
            np.add.at(
                doc_counts, 2 * buckets + batch["label"].to_numpy()[rows], np.int32(1)
            )
        used_buckets = np.flatnonzero(doc_counts[::2] | doc_counts[1::2])
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "clean": doc_counts[2 * used_buckets],
                "toxic": doc_counts[2 * used_buckets + 1],
            }
        )

    num_clean, num_toxic = examples.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if not (num_clean and num_toxic):
        return np.empty(0, np.int64), np.empty(0)
    total = num_clean + num_toxic
    denominator = (
        f"{num_clean}D * {num_toxic} * (clean + toxic) * ({total} - clean - toxic)"
    )
    chi_squared = f"try_divide({total} * pow(toxic * {num_clean} - clean * {num_toxic}, 2), {denominator})"
    top_buckets = (
        examples.mapInArrow(
            count_document_frequencies, "bucket bigint, clean int, toxic int"
        )
        .groupBy("bucket")
        .agg(*aliased_columns(clean="sum(clean)", toxic="sum(toxic)"))
        .select("bucket", *aliased_columns(evidence=chi_squared))
        .where("evidence > 0")
        .orderBy(F.desc("evidence"), "bucket")
        .take(limit)
    )
    return np.array([row.bucket for row in top_buckets], np.int64), np.array(
        [row.evidence for row in top_buckets]
    )


@dataclass(frozen=True)
class _NgramFrequencyMatrix:
    """A sparse (COO) matrix of each selected n-gram's relative frequency per example, with the labels."""

    row: np.ndarray
    column: np.ndarray
    share: np.ndarray
    labels: np.ndarray

    @classmethod
    def collect(cls, examples: DataFrame, ngrams: np.ndarray) -> _NgramFrequencyMatrix:
        entry_dtype = np.dtype([("column", "<i4"), ("share", "<f4")])

        def vectorize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket_to_column = np.full(1 << BUCKET_BITS, -1, np.int32)
            bucket_to_column[ngrams] = np.arange(len(ngrams))
            for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
                bags = _NgramBags(batch["text"])
                rows, buckets, counts = bags.cells()
                is_selected = bucket_to_column[buckets] >= 0
                rows = rows[is_selected]
                columns = bucket_to_column[buckets[is_selected]]
                entries = np.rec.fromarrays(
                    [columns, counts[is_selected] / bags.totals[rows]],
                    dtype=entry_dtype,
                )
                packed = pack_blocks(
                    entries, np.searchsorted(rows, np.arange(bags.size + 1))
                )
                yield from pa.table(
                    {"label": batch["label"], "cells": packed}
                ).to_batches()

        table = examples.mapInArrow(
            vectorize_batches, "label int, cells binary"
        ).toArrow()
        table = table.sort_by([("label", "ascending"), ("cells", "ascending")])
        entries, offsets = unpack_blocks(table["cells"], entry_dtype)
        rows = np.repeat(np.arange(table.num_rows), np.diff(offsets))
        return cls(
            rows,
            entries["column"].astype(np.intp),
            entries["share"].copy(),
            table["label"].to_numpy(),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.share * vector[self.column], len(self.labels))

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.column, self.share * vector[self.row], num_columns)


def _fit_with_adam(
    frequencies: _NgramFrequencyMatrix, chi_squared: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy jointly over embeddings, weights and bias with full-batch Adam.

    N-gram relative frequencies are on the order of 1e-4, so embeddings are scaled up to compensate. The
    scale grows with the n-gram's chi-squared statistic, which keeps spurious correlations from being
    learned first.
    """
    rng = np.random.default_rng(config.seed)
    scale = 1e4 * np.sqrt(chi_squared / chi_squared.max(initial=1))[:, None]
    penalty = config.sparsity / max(len(frequencies.labels), 1)
    embeddings = rng.normal(0, 0.01, (len(chi_squared), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.zeros(2)
    parameters = (embeddings, weights, bias)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        log_odds_weights = weights @ _CLASSES
        scores = _sigmoid(
            frequencies.times(scale * embeddings @ log_odds_weights) + bias @ _CLASSES
        )
        errors = (scores - frequencies.labels) / max(len(scores), 1)
        ngram_gradients = (
            scale * frequencies.transposed_times(errors, len(embeddings))[:, None]
        )
        norms = np.sqrt((embeddings**2).sum(axis=1, keepdims=True) + 1e-4)
        gradients = (
            ngram_gradients * log_odds_weights + penalty * embeddings / norms,
            np.outer((ngram_gradients * embeddings).sum(axis=0), _CLASSES)
            + penalty * weights,
            errors.sum() * _CLASSES,
        )
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - step / (config.steps + 1))
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
            )
    return scale * embeddings, weights, bias


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the difference of the logits."""
    return np.exp(-np.logaddexp(0, -log_odds))
