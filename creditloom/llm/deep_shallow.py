"""Deep-shallow suffix sorting, vectorized over many groups of suffixes.

Multikey quicksort orders suffixes by their first few bytes. Each group that is still tied then goes
into a blind trie, which stores only the bit position of each branch: a suffix follows those bits to
a leaf and is compared only with that leaf's suffix. See Manzini and Ferragina, "Engineering a
Lightweight Suffix Array Construction Algorithm" (2004). Each step processes all groups in a single
array operation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from creditloom.llm.hashing import eight_byte_keys

SHALLOW_DEPTH = 16

_BYTES_PER_COMPARISON = 1 << 18


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    group_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each contiguous group of ``starts`` by the ``depth`` bytes of ``data`` at each offset.

    Returns the suffix array and a boolean mask of the entries that start a group or differ from the
    previous entry.
    """
    suffixes = starts.copy()
    is_run_start = np.zeros(len(starts), bool)
    shallow_depth = min(shallow_depth, depth)
    _multikey_quicksort(data, suffixes, is_run_start, group_sizes, shallow_depth)
    run_starts = np.flatnonzero(is_run_start)
    sizes = np.diff(run_starts, append=len(suffixes))
    if depth > shallow_depth and (is_tied := sizes > 1).any():
        indices = concat_ranges(run_starts[is_tied], sizes[is_tied])
        tail_starts = suffixes[indices] + shallow_depth
        ranks = BlindTries(
            data, tail_starts, sizes[is_tied], depth - shallow_depth
        ).ranks()
        suffixes[indices] = suffixes[indices[np.argsort(ranks, kind="stable")]]
        is_run_start[indices[ranks]] = True
    return suffixes, is_run_start


def _multikey_quicksort(
    data: bytes,
    suffixes: np.ndarray,
    is_run_start: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> None:
    """Sort ranges in place by three-way partitioning, advancing 8 bytes on ties with the pivot."""
    keys = eight_byte_keys(data).astype(np.uint64)
    rng = np.random.default_rng(0)
    range_starts = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    is_run_start[range_starts[sizes > 0]] = True
    while (unsorted := (sizes > 1) & (depths < max_depth)).any():
        range_starts = range_starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        indices = concat_ranges(range_starts, sizes)
        range_ids = sizes_to_segment_ids(sizes)
        active_suffixes = suffixes[indices]
        excess_bits = (8 * np.maximum(depths + 8 - max_depth, 0)).astype(np.uint64)
        key = keys[active_suffixes + depths[range_ids]] >> excess_bits[range_ids]
        pivot = key[
            sizes_to_offsets(sizes)[:-1] + (rng.random() * sizes).astype(np.int64)
        ][range_ids]
        partition_ids = 3 * range_ids + (key >= pivot) + (key > pivot)
        suffixes[indices] = active_suffixes[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids)
        partition_ids = np.flatnonzero(sizes)
        sizes = sizes[partition_ids]
        depths = depths[partition_ids // 3] + 8 * (partition_ids % 3 == 1)
        range_starts = indices[sizes_to_offsets(sizes)[:-1]]
        is_run_start[range_starts] = True


class BlindTries:
    """One binary blind trie for each group of strings, all of which are ``length`` bytes long.

    With n strings, node i < n is the leaf of string i, and node n + i is the internal node created
    by inserting it. ``_edges`` holds the two children of each internal node, then each group's root.
    """

    def __init__(
        self, data: bytes, starts: np.ndarray, group_sizes: np.ndarray, length: int
    ):
        self._bytes = np.frombuffer(data, np.uint8)
        self._starts = starts
        self._length = length
        self._count = count = len(starts)
        self._group_starts = sizes_to_offsets(group_sizes)[:-1]
        self._root_edges = 2 * count + sizes_to_segment_ids(group_sizes)
        self._edges = np.concatenate(
            [np.zeros(2 * count, np.int64), self._group_starts]
        )
        self._branch_bits = np.zeros(count, np.int64)
        self._leaves = np.arange(count)
        # Each round adds as many strings as the trie already holds, to limit conflicts on an edge.
        insert_rounds = np.frexp(concat_ranges(0, group_sizes))[1]
        pending = np.zeros(0, np.int64)
        for round_number in range(1, insert_rounds.max() + 1):
            pending = self._insert(
                np.concatenate([pending, np.flatnonzero(insert_rounds == round_number)])
            )
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank: its group's offset plus the number of smaller group members."""
        levels, nodes = [], (roots := self._edges[2 * self._count :])
        while len(nodes := nodes[nodes >= self._count]):
            left, right = (
                self._edges[2 * (nodes - self._count) + side] for side in (0, 1)
            )
            levels.append((nodes, left, right))
            nodes = np.concatenate([left, right])
        subtree_sizes = np.bincount(self._leaves, minlength=2 * self._count)
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        node_ranks = np.zeros(2 * self._count, np.int64)
        node_ranks[roots] = self._group_starts
        for nodes, left, right in levels:
            node_ranks[left], node_ranks[right] = (
                node_ranks[nodes],
                node_ranks[nodes] + subtree_sizes[left],
            )
        return node_ranks[self._leaves]

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert the strings and return those to retry because another insertion split their edge."""
        bit_lengths = np.full(len(string_ids), 8 * self._length)
        nearest_leaves = self._edges[self._descend(string_ids, bit_lengths)]
        bits = self._first_difference(string_ids, nearest_leaves)
        is_duplicate = bits == bit_lengths
        self._leaves[string_ids[is_duplicate]] = nearest_leaves[is_duplicate]
        string_ids = string_ids[~is_duplicate]
        bits = bits[~is_duplicate]
        edges, first_indices = np.unique(
            self._descend(string_ids, bits), return_index=True
        )
        new_ids = string_ids[first_indices]
        bits = bits[first_indices]
        sides = self._bit(new_ids, bits)
        self._branch_bits[new_ids] = bits
        self._edges[2 * new_ids + sides], self._edges[2 * new_ids + 1 - sides] = (
            new_ids,
            self._edges[edges],
        )
        self._edges[edges] = self._count + new_ids
        return np.delete(string_ids, first_indices)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the first edge on each string's path to a leaf or a branch at or past its bit limit."""
        edges = self._root_edges[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            branch_ids = self._edges[edges[active]] - self._count
            can_descend = (branch_ids >= 0) & (
                self._branch_bits[branch_ids] < bit_limits[active]
            )
            active = active[can_descend]
            branch_ids = branch_ids[can_descend]
            sides = self._bit(string_ids[active], self._branch_bits[branch_ids])
            edges[active] = 2 * branch_ids + sides
        return edges

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._bytes[self._starts[string_ids] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1

    def _first_difference(
        self, string_ids: np.ndarray, other_ids: np.ndarray
    ) -> np.ndarray:
        """Return the first differing bit position for each pair, or the bit length if equal."""
        view = sliding_window_view(self._bytes, self._length)
        bits = np.zeros_like(string_ids)
        batch_size = max(_BYTES_PER_COMPARISON // self._length, 1)
        for offset in range(0, len(string_ids), batch_size):
            batch = slice(offset, offset + batch_size)
            left = self._starts[string_ids[batch]]
            right = self._starts[other_ids[batch]]
            byte_offsets = (view[left] != view[right]).argmax(axis=1)
            diff_mask = (
                self._bytes[left + byte_offsets] ^ self._bytes[right + byte_offsets]
            )
            bits[batch] = np.where(
                diff_mask,
                8 * byte_offsets + 8 - np.frexp(diff_mask)[1],
                8 * self._length,
            )
        return bits
