"""Build rows of the document-shingle incidence matrix and count pairwise overlaps as ``A @ A.T``."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    runs,
    iter_batch_slices,
)
from creditloom.llm.hashing import split_words, window_hashes

_CELLS_PER_BLOCK = 1 << 20
# Columns with at least this fraction of nonzero rows are cheaper to multiply as dense vectors.
_DENSITY_THRESHOLD = 1 / 32


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    words = split_words([text.lower() for text in texts])
    padded_sizes = np.where(words.per_text > 0, np.maximum(words.per_text, width), 0)
    offsets = sizes_to_offsets(padded_sizes)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.per_text)] = words.hashes
    shingles = window_hashes(padded_hashes, width).view(np.int64)
    counts = np.maximum(padded_sizes - width + 1, 0)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def count_pairwise_overlaps(shingles: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``shingles``.

    The product is accumulated over column blocks. Single-entry columns only contribute to the
    diagonal and are skipped, so the diagonal values are not meaningful.
    """
    n_rows = len(sizes)
    columns = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
    columns, rows = np.divmod(
        np.sort(columns * n_rows + sizes_to_segment_ids(sizes)), n_rows
    )
    starts, counts = runs(columns)
    is_dense = counts >= max(2, _DENSITY_THRESHOLD * n_rows)
    is_sparse = (counts > 1) & ~is_dense
    overlaps = np.zeros((n_rows, n_rows))
    _add_dense_columns(overlaps, rows, starts[is_dense], counts[is_dense])
    _add_sparse_columns(overlaps, rows, starts[is_sparse], counts[is_sparse])
    return overlaps


def _add_dense_columns(
    overlaps: np.ndarray, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> None:
    for batch in iter_batch_slices(
        np.full(len(counts), len(overlaps)), _CELLS_PER_BLOCK
    ):
        block = np.zeros((len(counts[batch]), len(overlaps)), np.float32)
        block[
            sizes_to_segment_ids(counts[batch]),
            rows[concat_ranges(starts[batch], counts[batch])],
        ] = 1
        overlaps += block.T @ block


def _add_sparse_columns(
    overlaps: np.ndarray, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> None:
    for batch in iter_batch_slices(counts**2, _CELLS_PER_BLOCK):
        batch_starts = starts[batch]
        batch_counts = counts[batch]
        pair_counts = np.repeat(batch_counts, batch_counts)
        left = np.repeat(rows[concat_ranges(batch_starts, batch_counts)], pair_counts)
        right = rows[concat_ranges(np.repeat(batch_starts, batch_counts), pair_counts)]
        cell_counts = np.bincount(left * len(overlaps) + right, minlength=overlaps.size)
        overlaps += cell_counts.reshape(overlaps.shape)
