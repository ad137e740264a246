"""Latent semantic analysis using the top singular vectors of a passage-level TF-IDF matrix.

The vectors are computed by randomised subspace iteration (Halko, Martinsson and Tropp, "Finding
Structure with Randomness", 2011). The matrix is never materialized: each task multiplies its own
passages, and only partial sums the size of the basis are exchanged. A single pass over all passages
builds a sketch of the corpus on which the iteration runs (Tropp et al., "Fixed-Rank Approximation
of a Positive-Semidefinite Matrix from Streaming Data", 2017).
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    runs,
)
from creditloom.llm.hashing import Words, split_words
from creditloom.llm.tasks import decoded, rebatch_by_bytes, sum_over_tasks

PASSAGE_WORDS = 32

# Words are hashed into this many term buckets. One extra zero-weight term pads short passages.
_NUM_TERM_BUCKETS = 1 << 20
_FREQUENT_TERMS = 4096
_OVERSAMPLING = 16
_ROWS_PER_GATHER, _PASSAGES_PER_BLOCK = 512, 2048
_ROUNDING_TOLERANCE = 1e-5
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")


def split_normalized_words(texts: Sequence[bytes]) -> Words:
    """Split texts into case-folded alphanumeric words."""
    normalized = [
        (
            text.lower()
            if text.isascii()
            else _OTHER_SEPARATORS.sub(" ", decoded(text).casefold()).encode()
        )
        for text in texts
    ]
    return split_words(normalized, _ASCII_SEPARATORS)


def _to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes % _NUM_TERM_BUCKETS).astype(np.int32)


class Passages(NamedTuple):
    """Ranges of up to ``width`` words, each within one text. Word indices run across all texts."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    width: int

    def blocks(self, size: int) -> list["Passages"]:
        """Split the passages into blocks of at most ``size``."""
        slices = (
            slice(start, start + size) for start in range(0, len(self.texts), size)
        )
        return [
            Passages(*(field[block] for field in self[:3]), self.width)
            for block in slices
        ]


def split_passages(words: Words, width: int) -> Passages:
    """Split texts into passages with 50% overlap, aligning each text's last passage to its end."""
    stride = width // 2
    sizes = words.per_text
    offsets = sizes_to_offsets(words.per_text)
    counts = np.where(sizes > 0, 1 - np.minimum(width - sizes, 0) // stride, 0)
    text_ids = sizes_to_segment_ids(counts)
    ends = np.minimum(
        offsets[text_ids] + concat_ranges(0, counts) * stride + width,
        offsets[text_ids + 1],
    )
    return Passages(text_ids, np.maximum(ends - width, offsets[text_ids]), ends, width)


class TermCounts(NamedTuple):
    """The document frequency of each term, plus total document and word counts."""

    holders: np.ndarray
    n_documents: int
    n_words: int


def count_terms(texts: DataFrame) -> TermCounts:
    """Compute document frequencies and corpus totals from the binary ``text`` column."""

    def add_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for sub_batch in rebatch_by_bytes([batch]):
            words = split_normalized_words(sub_batch["text"].to_pylist())
            doc_terms = np.sort(
                sizes_to_segment_ids(words.per_text) * _NUM_TERM_BUCKETS
                + _to_term_ids(words.hashes)
            )
            np.add.at(counts, doc_terms[runs(doc_terms)[0]] % _NUM_TERM_BUCKETS, 1)
            counts[_NUM_TERM_BUCKETS:] += len(sub_batch), len(doc_terms)

    counts = sum_over_tasks(texts, add_counts, (_NUM_TERM_BUCKETS + 2,), np.int64)
    return TermCounts(counts[:_NUM_TERM_BUCKETS], *counts[_NUM_TERM_BUCKETS:].tolist())


@dataclass(frozen=True)
class TfIdf:
    """Each term's inverse document frequency and column index. Out-of-vocabulary terms use column 0."""

    idf: np.ndarray
    columns: np.ndarray

    def rows(self, words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return L2-normalized passage vectors as a column index and weight per word position.

        A term's weights sum to ``sqrt(count) * idf`` before normalization. Out-of-vocabulary terms
        contribute only to the vector's norm.
        """
        positions = np.arange(passages.width, dtype=np.int32)
        word_indices = passages.starts[:, None] + positions
        terms = _to_term_ids(words.hashes.take(word_indices, mode="clip"))
        terms = np.sort(
            np.where(word_indices < passages.ends[:, None], terms, _NUM_TERM_BUCKETS),
            axis=1,
        )
        is_first = np.diff(terms, prepend=-1) != 0
        prior_counts = positions - np.maximum.accumulate(is_first * positions, axis=1)
        increments = (np.sqrt(positions + 1) - np.sqrt(positions)).astype(np.float32)
        idf = self.idf.take(terms)
        columns = self.columns.take(terms)
        weights = (
            idf
            * increments.take(prior_counts)
            / np.linalg.norm(idf, axis=1, keepdims=True)
        )
        return columns, weights * (columns > 0)

    def times(self, words: Words, passages: Passages, basis: np.ndarray) -> np.ndarray:
        """Return ``A @ basis``, where ``A`` is the passages' TF-IDF matrix."""
        return _weighted_sums(basis, *self.rows(words, passages))

    def add_gram_times(
        self, total: np.ndarray, words: Words, passages: Passages, basis: np.ndarray
    ) -> None:
        """Add ``A.T @ A @ basis`` to ``total``, where ``A`` is the passages' TF-IDF matrix."""
        for block in passages.blocks(_PASSAGES_PER_BLOCK):
            columns, weights = self.rows(words, block)
            _add_transpose_product(
                total, columns, weights, _weighted_sums(basis, columns, weights)
            )


def _weighted_sums(
    matrix: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a weighted sum of ``matrix`` rows for each set of row indices and weights."""
    product = np.empty((len(rows), 1, matrix.shape[1]), np.float32)
    batch_size = max(_ROWS_PER_GATHER // rows.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            weights[batch, None], matrix.take(rows[batch], axis=0), out=product[batch]
        )
    return product[:, 0]


def _add_transpose_product(
    total: np.ndarray, columns: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> None:
    """Add ``A.T @ matrix`` to ``total``, where ``A`` is the sparse matrix from ``TfIdf.rows``.

    ``matrix`` has one row per passage. Columns with similar nonzero counts are padded to the same
    width and multiplied as a batch.
    """
    entries = np.flatnonzero(columns)
    sorted_keys = np.sort(columns.take(entries).astype(np.int64) << 32 | entries)
    column_ids = sorted_keys >> 32
    entries = sorted_keys & 0xFFFFFFFF
    passage_ids = entries // columns.shape[1]
    weights = weights.take(entries)
    starts, sizes = runs(column_ids)
    widths = np.ceil(2 ** (np.ceil(2 * np.log2(sizes)) / 2)).astype(int)
    for width in np.unique(widths):
        in_bucket = widths == width
        positions = np.arange(width)
        indices = starts[in_bucket, None] + positions
        is_entry = positions < sizes[in_bucket, None]
        total[column_ids[starts[in_bucket]]] += _weighted_sums(
            matrix,
            passage_ids.take(indices, mode="clip"),
            weights.take(indices, mode="clip") * is_entry,
        )


def fit_space(
    counts: TermCounts,
    texts: DataFrame,
    queries: Words,
    query_passages: Passages,
    rank: int,
) -> tuple[TfIdf, np.ndarray]:
    """Fit the TF-IDF weights and a latent basis with at most ``rank`` columns.

    The matrix contains the passages of both ``texts`` and the queries, scaled to give both parts
    equal weight, because the space must distinguish the queries even when there are few. The
    vocabulary consists of the query terms and the most frequent corpus terms.
    """
    frequent_terms = np.argsort(-counts.holders, kind="stable")[:_FREQUENT_TERMS]
    vocabulary = np.union1d(
        _to_term_ids(queries.hashes), frequent_terms[counts.holders[frequent_terms] > 0]
    )
    columns = np.zeros(_NUM_TERM_BUCKETS + 1, np.int32)
    columns[vocabulary] = np.arange(1, len(vocabulary) + 1)
    idf = 1 + np.log((1 + counts.n_documents) / (1 + counts.holders))
    tf_idf = TfIdf(np.append(idf, 0).astype(np.float32), columns)

    shape = (len(vocabulary) + 1, min(rank + _OVERSAMPLING, len(vocabulary)))
    sketch = sketch_corpus(texts, tf_idf, shape)

    def apply_gram(basis: np.ndarray) -> np.ndarray:
        total = sketch @ (sketch.T @ basis) * len(query_passages.texts)
        tf_idf.add_gram_times(total, queries, query_passages, basis)
        return total

    return tf_idf, top_singular_vectors(apply_gram, shape, rank)


def sketch_corpus(
    texts: DataFrame, tf_idf: TfIdf, shape: tuple[int, int]
) -> np.ndarray:
    """Return a factor ``L`` such that ``L @ L.T`` approximates the mean Gram matrix of all passages.

    This is the Nyström approximation, which is exact up to the rank allowed by ``shape``.
    """
    test_matrix = np.random.default_rng(1).standard_normal(shape, np.float32)
    test_matrix = np.ascontiguousarray(np.linalg.qr(test_matrix).Q)

    def update_sketch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for sub_batch in rebatch_by_bytes([batch]):
            words = split_normalized_words(sub_batch["text"].to_pylist())
            passages = split_passages(words, PASSAGE_WORDS)
            tf_idf.add_gram_times(total, words, passages, test_matrix)
            total[-1] += len(passages.texts)

    # The extra row holds the passage count.
    total = sum_over_tasks(texts, update_sketch, (shape[0] + 1, shape[1]), np.float32)
    sketch = total[:-1] / max(total[-1, 0], 1)
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > _ROUNDING_TOLERANCE * eigenvalues[-1]
    return sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )


def top_singular_vectors(
    apply_gram: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
    rank: int,
    power_iterations: int = 2,
) -> np.ndarray:
    """Return a matrix's top right singular vectors, given a function that applies its Gram matrix."""
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(power_iterations):
        basis = np.ascontiguousarray(np.linalg.qr(apply_gram(basis)).Q)
    _, eigenvectors = np.linalg.eigh(basis.T @ apply_gram(basis))
    return basis @ eigenvectors[:, ::-1][:, :rank].copy()
