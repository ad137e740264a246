"""Find duplicate text windows without shuffling every window in the corpus.

A window's *core* is its minimizer: the fixed-length substring with the smallest hash. Identical
windows have the same core, and adjacent windows usually do too, so a text splits into overlapping
*stretches*, one per run of windows with the same core. A stretch with a unique core contains no
repeated window. The rest are grouped by core, and a caller-supplied function compares their text.
Hashes therefore only determine where a window is compared, never whether it is a duplicate.

When a core is a hot key too large for one task, its stretches are recursively split by a longer
core, and finally by the whole window, at which point each group contains only duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    runs,
    iter_batch_slices,
)
from creditloom.llm.hashing import minimisers, split_words, window_hashes
from creditloom.llm.joins import broadcast_or_salted_join, join_to_texts
from creditloom.llm.tasks import (
    Batches,
    content_hash,
    get_group_bounds,
    rebatch_by_bytes,
    map_groups,
)
from creditloom.operators.skew import salted_join
from creditloom.sources.scratch import Stage

_WINDOWS_PER_BATCH = 1 << 15
_WINDOWS_PER_CALL = 1 << 16


class Spans(NamedTuple):
    """Half-open byte ranges, where ``texts`` holds the index of each range's source text."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Stretches(NamedTuple):
    """Each stretch's span, core hash, window count, and whether its core repeats within it."""

    spans: Spans
    cores: np.ndarray
    n_windows: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` bytes or words, compared in groups of at most ``max_group``."""

    length: int
    core_length: int
    of_words: bool
    max_group: int

    def __post_init__(self):
        if not 1 <= self.core_length <= self.length:
            raise ValueError(
                "A window needs a positive length, and its core must fit into it"
            )

    def with_longer_core(self) -> "Windows":
        """Return a copy whose core is 7/8 of the window, or all of it if already that long."""
        target = self.length - self.length // 8
        return replace(
            self, core_length=target if target > self.core_length else self.length
        )

    def cores(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the core position and hash for each window over the given bytes or word hashes."""
        hashes = window_hashes(symbols.astype(np.uint64), self.core_length)
        positions = minimisers(hashes, self.length - self.core_length + 1)
        return positions, hashes.view(np.int64)[positions]

    def stretches(self, texts: Sequence[bytes]) -> Iterator[Stretches]:
        """Yield batches of stretches that together cover every window of the texts exactly once."""
        if self.of_words:
            symbols, word_starts, word_ends, sizes = split_words(texts)
        else:
            symbols = np.frombuffer(b"".join(texts), np.uint8)
            sizes = list(map(len, texts))
        offsets = sizes_to_offsets(sizes)
        boundaries = np.concatenate([offsets, offsets - self.length + 1])
        for base in range(0, len(symbols) - self.length + 1, _WINDOWS_PER_BATCH):
            positions, cores = self.cores(
                symbols[base : base + _WINDOWS_PER_BATCH + self.length - 1]
            )
            starts, counts = self._runs(cores, boundaries - base)
            text_indices = np.searchsorted(offsets, base + starts, "right") - 1
            in_bounds = base + starts + self.length <= offsets[text_indices + 1]
            starts = starts[in_bounds]
            counts = counts[in_bounds]
            text_indices = text_indices[in_bounds]
            first = base + starts
            last = base + starts + counts + self.length - 2
            if self.of_words:
                spans = Spans(text_indices, word_starts[first], word_ends[last])
            else:
                spans = Spans(
                    text_indices,
                    first - offsets[text_indices],
                    last + 1 - offsets[text_indices],
                )
            periodic = positions[starts] != positions[starts + counts - 1]
            yield Stretches(spans, cores[starts], counts, periodic)

    def _runs(
        self, cores: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return runs of equal cores, split at boundaries and length-capped for periodic text."""
        starts = np.union1d(
            runs(cores)[0], boundaries[(boundaries > 0) & (boundaries < len(cores))]
        )
        n_chunks = -(-np.diff(starts, append=len(cores)) // self.length)
        starts = np.repeat(starts, n_chunks) + concat_ranges(0, n_chunks) * self.length
        return starts, np.diff(starts, append=len(cores))


Comparison = Callable[[Windows, list[bytes], np.ndarray, np.ndarray], Spans]
"""Callback that finds repeated windows given core-sorted stretches, their cores and copy counts."""


def find_confirmed_repeats(
    texts: DataFrame, windows: Windows, compare: Comparison, stage: Stage
) -> DataFrame:
    """Find passages covering all repeated windows in rows of binary ``text`` and ``copies``.

    Returns each ``passage``, the content hash of its text as ``source``, and its ``start`` and
    ``end`` offsets. Each passage is fully covered by repeated windows. Passages may overlap.
    """
    stretches = stage(_find_candidate_stretches(texts, windows, stage))
    unique_stretches = stretches.groupBy("core", "stretch", "n_windows", "text").agg(
        F.sum("copies").alias("copies")
    )
    window_counts = (
        stretches.select("core", "stretch", "n_windows").distinct().groupBy("core")
    )
    window_counts = window_counts.agg(F.sum("n_windows").alias("load"))
    hot_cores = stage(
        window_counts.filter(F.col("load") > windows.max_group).select("core")
    )
    if windows.core_length == windows.length or hot_cores.isEmpty():
        repeats = _compare_stretches(unique_stretches, windows, compare)
    else:
        skewed = stage(
            broadcast_or_salted_join(unique_stretches, hot_cores, ["core"], "left_semi")
        )
        skewed_repeats = find_confirmed_repeats(
            skewed, windows.with_longer_core(), compare, stage
        )
        unskewed = broadcast_or_salted_join(
            unique_stretches, hot_cores, ["core"], "left_anti"
        )
        repeats = _compare_stretches(unskewed, windows, compare).union(
            merge_repeat_spans(skewed_repeats)
        )
    start = F.col("start").cast("int")
    end = F.col("end").cast("int")
    return salted_join(
        stretches, stage(repeats), ["stretch"], spread_by=["source"]
    ).select(
        "source",
        (F.col("offset") + start).alias("start"),
        (F.col("offset") + end).alias("end"),
        F.substring("text", start + 1, end - start).alias("passage"),
    )


def merge_repeat_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into rows of ``source``, ``start`` and ``end``."""
    window_spec = Window.partitionBy("source").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.groupBy("source", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("source", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_candidate_stretches(
    texts: DataFrame, windows: Windows, stage: Stage
) -> DataFrame:
    """Count cores in one pass, then extract the stretches with repeated cores in a second."""

    def extract_cores(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            text_hashes, copies = batch["route"].to_numpy(), batch["copies"].to_numpy()
            results = [
                pa.record_batch(
                    {
                        "route": text_hashes[spans.texts],
                        "core": cores,
                        "recurs": periodic | (copies[spans.texts] > 1),
                    }
                )
                for spans, cores, _, periodic in windows.stretches(
                    batch["text"].to_pylist()
                )
            ]
            if results:
                yield pa.concat_batches(results)

    def extract_stretches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            data, repeated_cores, results = (
                batch["text"].to_pylist(),
                batch["cores"].flatten().to_numpy(),
                [],
            )
            for spans, cores, n_windows, _ in windows.stretches(data):
                mask = np.isin(cores, repeated_cores)
                text_indices, starts, ends = (field[mask] for field in spans)
                substrings = [
                    data[i][start:end]
                    for i, start, end in zip(text_indices, starts, ends)
                ]
                columns = {
                    name: batch[name].take(text_indices)
                    for name in ("source", "copies")
                }
                columns |= {
                    "offset": starts,
                    "core": cores[mask],
                    "n_windows": n_windows[mask],
                }
                results.append(
                    pa.record_batch(
                        columns | {"text": pa.array(substrings, pa.binary())}
                    )
                )
            if results:
                yield pa.concat_batches(results)

    # Hash collisions on the join key are harmless: a text just receives extra candidate cores.
    keyed_texts = texts.select(F.xxhash64("text").alias("route"), "text", "copies")
    cores = stage(
        keyed_texts.mapInArrow(extract_cores, "route long, core long, recurs boolean")
    )
    core_flags = cores.groupBy("core").agg(
        (F.bool_or("recurs") | (F.count("*") > 1)).alias("recurs")
    )
    repeated_cores = salted_join(
        cores, core_flags.filter("recurs"), ["core"], "left_semi", spread_by=["route"]
    )
    cores_by_text = stage(
        repeated_cores.groupBy("route").agg(F.collect_set("core").alias("cores"))
    )
    schema = "source binary, copies long, offset long, core long, n_windows long, text binary"
    return (
        join_to_texts(keyed_texts, cores_by_text, "route", "inner")
        .withColumn("source", content_hash("text"))
        .mapInArrow(extract_stretches, schema)
        .withColumn("stretch", content_hash("text"))
    )


def _compare_stretches(
    stretches: DataFrame, windows: Windows, compare: Comparison
) -> DataFrame:
    """Return the ``stretch``, ``start`` and ``end`` of each run of repeated windows."""

    def compare_groups(batch: pa.RecordBatch) -> Batches:
        group_starts, group_sizes = get_group_bounds(batch, ["core"])
        window_counts = np.add.reduceat(batch["n_windows"].to_numpy(), group_starts)
        for groups in iter_batch_slices(window_counts, _WINDOWS_PER_CALL):
            chunk = batch.slice(group_starts[groups.start], group_sizes[groups].sum())
            texts = chunk["text"].to_pylist()
            spans = compare(
                windows, texts, chunk["core"].to_numpy(), chunk["copies"].to_numpy()
            )
            stride = max(map(len, texts)) + 1
            starts, ends = merge_spans(
                *(spans.texts * stride + offsets for offsets in spans[1:])
            )
            stretch_hashes = chunk["stretch"].take(starts // stride)
            yield pa.record_batch(
                {
                    "stretch": stretch_hashes,
                    "start": starts % stride,
                    "end": ends % stride,
                }
            )

    return map_groups(
        stretches, ["core"], compare_groups, "stretch binary, start long, end long"
    )
