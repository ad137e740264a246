"""Remove long repeated byte substrings using suffix arrays.

Suffixes are partitioned so that those with the same prefix go to the same task (see
``recurrence``). Each task runs a deep-shallow suffix sort on its partition, which makes duplicate
substrings adjacent.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    runs,
)
from creditloom.llm.deep_shallow import sort_suffixes
from creditloom.llm.hashing import split_words
from creditloom.llm.joins import join_to_texts
from creditloom.llm.recurrence import (
    Spans,
    Windows,
    find_confirmed_repeats,
    merge_repeat_spans,
)
from creditloom.llm.tasks import content_hash, to_utf8_bytes
from creditloom.sources.scratch import stage_as_parquet, working_tables


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, *, max_suffixes: int = 400_000
) -> DataFrame:
    """Add or replace ``repeats``: the maximal byte spans covered by repeated substrings.

    A substring of ``min_bytes`` is repeated if it also occurs elsewhere in the UTF-8 bytes of any
    ``text``, including overlapping matches in the same text. All occurrences count, including the
    first. Each span has a ``start`` and an exclusive ``end``. ``max_suffixes`` limits the suffixes
    per comparison group and does not affect the result.

    Null, empty or shorter texts have no repeats. Ids are ignored, so a repeated row is a duplicate.
    """
    return _join_runs(
        docs, _find_repeated_runs(docs, "repeats", min_bytes, max_suffixes)
    )


def with_repeated_spans_and_phrases(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int = 51,
    *,
    max_suffixes: int = 400_000,
) -> DataFrame:
    """Like ``with_repeated_spans``, but also add or replace ``phrases``: spans of repeated words.

    These cover every window of ``min_words`` that also occurs elsewhere, from its first word to its
    last, regardless of byte length. Words are split on ASCII whitespace, and whitespace differences
    are ignored. ``phrases`` does not affect ``repeats``.
    """
    repeats = _find_repeated_runs(docs, "repeats", min_bytes, max_suffixes)
    phrases = _find_repeated_runs(
        docs, "phrases", min_words, max_suffixes, of_words=True
    )
    return _join_runs(docs, repeats.join(phrases, "source", "full"))


def _find_repeated_runs(
    docs: DataFrame,
    output_col: str,
    length: int,
    max_suffixes: int,
    *,
    of_words: bool = False,
) -> DataFrame:
    """Return each ``source`` with repeated byte or word windows and its spans in ``output_col``."""
    windows = Windows(
        length, -(-length // 3), of_words=of_words, max_group=max_suffixes
    )
    compare = repeated_word_suffixes if of_words else repeated_suffixes
    texts = docs.select(
        to_utf8_bytes().alias("text"), F.lit(1).cast("long").alias("copies")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
        output_col
    )
    with working_tables(docs.sparkSession) as stage:
        repeats = find_confirmed_repeats(texts, windows, compare, stage)
        return stage_as_parquet(
            merge_repeat_spans(repeats).groupBy("source").agg(sorted_spans)
        )


def _join_runs(docs: DataFrame, spans: DataFrame) -> DataFrame:
    span_col_names = spans.drop("source").columns
    keyed_docs = docs.select(
        F.struct("*").alias("row"), content_hash(to_utf8_bytes()).alias("source")
    )
    doc_cols = (
        F.col("row")[name].alias(name) for name in docs.drop(*span_col_names).columns
    )
    span_cols = (F.coalesce(name, F.array()).alias(name) for name in span_col_names)
    return join_to_texts(keyed_docs, spans, "source", "left").select(
        *doc_cols, *span_cols
    )


def with_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int = 51,
    *,
    match_bytes: int = 200,
) -> DataFrame:
    """Like ``with_repeated_spans``, but a span can qualify by either byte length or word count.

    Fifty words of prose are about 300 bytes, so a byte threshold alone either misses such passages
    or also removes shorter ones. This finds spans of repeated ``match_bytes`` substrings and keeps
    those with at least ``min_bytes`` or ``min_words`` as ``repeats``. Words are split on ASCII
    whitespace, and partially covered words count. No span is shorter than ``match_bytes``.
    """

    def filter_long_spans(data: Column) -> Column:
        def is_long_enough(span: Column) -> Column:
            start = span.start.cast("int")
            size = (span.end - span.start).cast("int")
            n_words = F.regexp_count(
                F.substring(data, start + 1, size).cast("string"), F.lit(r"\S+")
            )
            return (size >= min_bytes) | (n_words >= min_words)

        return F.filter("repeats", is_long_enough)

    annotated = with_repeated_spans(docs, min(match_bytes, min_bytes))
    return annotated.withColumn(
        "repeats", F.transform(F.array(to_utf8_bytes()), filter_long_spans)[0]
    )


def repeated_suffixes(
    windows: Windows, texts: list[bytes], cores: np.ndarray, copies: np.ndarray
) -> Spans:
    """Return windows that match an adjacent suffix array entry or whose text has several copies."""
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    text_indices, starts = _find_repeated_window_starts(
        windows, np.frombuffer(data, np.uint8), sizes, cores, copies
    )
    local_starts = starts - sizes_to_offsets(sizes)[text_indices]
    return Spans(text_indices, local_starts, local_starts + windows.length)


def repeated_word_suffixes(
    windows: Windows, texts: list[bytes], cores: np.ndarray, copies: np.ndarray
) -> Spans:
    """Like ``repeated_suffixes``, but for word windows, sorted by dictionary-encoded word ids."""
    words = split_words(texts)
    word_ids = (
        pa.array(b" ".join(texts).split(), pa.binary()).dictionary_encode().indices
    )
    text_indices, starts = _find_repeated_window_starts(
        windows, word_ids.to_numpy(), words.per_text, cores, copies
    )
    return Spans(
        text_indices, words.starts[starts], words.ends[starts + windows.length - 1]
    )


def _find_repeated_window_starts(
    windows: Windows,
    symbols: np.ndarray,
    sizes: np.ndarray,
    cores: np.ndarray,
    copies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each repeated window's text index and start offset in ``symbols``."""
    text_indices = sizes_to_segment_ids(sizes)
    itemsize = symbols.itemsize
    starts = concat_ranges(sizes_to_offsets(sizes)[:-1], sizes - windows.length + 1)
    # Suffixes can only match if they have the same core at the same relative offset.
    core_offsets = windows.cores(symbols)[0][starts] - starts
    buckets = (
        sizes_to_segment_ids(runs(cores)[1])[text_indices[starts]] * windows.length
        + core_offsets
    )
    buckets, starts = np.divmod(np.sort(buckets * len(symbols) + starts), len(symbols))
    depth = windows.length * itemsize
    order, is_group_start = sort_suffixes(
        symbols.tobytes(), starts * itemsize, runs(buckets)[1], depth
    )
    suffixes = order // itemsize
    group_ids = np.cumsum(is_group_start)
    repeated = suffixes[
        np.bincount(group_ids, copies[text_indices[suffixes]])[group_ids] > 1
    ]
    return text_indices[repeated], repeated


def deduplicated_bytes() -> Column:
    """Return the bytes of ``text`` with ``repeats`` removed. May split multi-byte characters."""
    return _remove_repeats(whole_characters=False).cast("binary")


def kept_text() -> Column:
    """Return ``text`` without any character that overlaps ``repeats``. Nulls are preserved."""
    return _remove_repeats(whole_characters=True)


def _remove_repeats(whole_characters: bool) -> Column:
    def align_to_char_boundary(
        data: Column, position: Column, direction: int
    ) -> Column:
        aligned = position + 3 * direction
        for offset in (position + step * direction for step in (2, 1, 0)):
            is_continuation = F.substring(data, offset + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            aligned = F.when(is_continuation, aligned).otherwise(offset)
        return aligned

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = align_to_char_boundary(data, start, 1)
                end = align_to_char_boundary(data, end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(F.col("repeats.end").cast("array<int>"), 0)
        ends = F.array_append(F.col("repeats.start").cast("array<int>"), F.length(data))
        return F.array_join(F.zip_with(starts, ends, extract_gap), "")

    # Bind the text as a lambda argument so it is converted to bytes once rather than once per gap.
    cleaned = F.transform(F.array(to_utf8_bytes()), concat_gaps)[0]
    original = F.col("text") if whole_characters else F.coalesce("text", F.lit(""))
    return F.when(F.size("repeats") > 0, cleaned).otherwise(original)


def count_span_bytes(spans_col: str) -> Column:
    """Return the total byte length of the spans in a column such as ``repeats`` or ``phrases``."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def build_removal_report(annotated: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return per-row statistics on removing ``repeats`` and a SHA-256 of the remaining bytes."""
    return annotated.select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        count_span_bytes("repeats").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(deduplicated_bytes(), 256).alias("kept_sha256"),
        *extra_cols,
    )
