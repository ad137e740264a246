"""Remove long repeated word sequences using Aho-Corasick matching.

Repeated passages are first confirmed by counting their windows (see ``recurrence``). Documents are
then hash-partitioned into shards. Each shard builds automata from only its own passages, so their
size does not grow with the corpus, and scans all of its documents with them.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    iter_batch_slices,
)
from creditloom.llm.hashing import split_words
from creditloom.llm.recurrence import Spans, Windows, find_confirmed_repeats
from creditloom.llm.tasks import content_hash, to_utf8_bytes
from creditloom.operators.hot_keys import find_hot_keys, get_shuffle_partitions
from creditloom.operators.skew import add_salt_columns
from creditloom.sources.scratch import stage_as_parquet, working_tables

_BYTES_PER_ROW = 64
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text binary"


def remove_repeated_phrases(
    docs: DataFrame,
    min_words: int = 35,
    *,
    shard_bytes: int = 1 << 18,
    max_windows: int = 200_000,
) -> DataFrame:
    """Remove repeated phrases, returning ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a window of ``min_words`` that also occurs elsewhere, including overlapping matches in the
    same text. All occurrences are removed, including the first. The remaining words are joined with
    single spaces, giving one output row per input row.

    ``shard_bytes`` is the approximate size of the text per shard and of the passages per automaton.
    ``max_windows`` limits the windows per comparison group. Neither affects the result. A null text
    has no words. Ids are ignored when matching, so a repeated row counts as a duplicate.
    """
    spark = docs.sparkSession
    windows = Windows(
        min_words, -(-2 * min_words // 5), of_words=True, max_group=max_windows
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    total_bytes = texts.select(F.sum(F.length("text") + _BYTES_PER_ROW)).first()[0] or 0
    shard = F.pmod(F.xxhash64("source"), total_bytes // shard_bytes + 1).alias("shard")
    with working_tables(spark) as stage:
        texts_with_copies = texts.withColumn("copies", F.lit(1).cast("long"))
        repeats = find_confirmed_repeats(
            texts_with_copies, windows, recurring_windows, stage
        )
        passages = stage_as_parquet(
            repeats.select(shard, "passage").distinct().sortWithinPartitions("shard")
        )

    def clean_shard(shard_docs: pa.Table, shard_passages: pa.Table) -> pa.Table:
        cleaned = remove_passages(
            shard_docs["text"].to_pylist(),
            shard_passages["passage"].to_pylist(),
            shard_bytes,
        )
        return cleaned.add_column(0, "doc_id", shard_docs["doc_id"].cast(pa.int64()))

    sharded = texts.withColumn("source", content_hash("text")).select(
        shard, "doc_id", "text"
    )
    hot_keys = find_hot_keys(sharded, ["shard"])
    group_keys = ("shard", "piece")
    grouped_docs, grouped_passages = (
        df.repartition(get_shuffle_partitions(spark), *group_keys).groupBy(*group_keys)
        for df in add_salt_columns(
            sharded, passages, ["shard"], hot_keys, ["doc_id"], "piece"
        )
    )
    cleaned = grouped_docs.cogroup(grouped_passages).applyInArrow(
        clean_shard, _RESULT_SCHEMA
    )
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def recurring_windows(
    windows: Windows, texts: list[bytes], cores: np.ndarray, copies: np.ndarray
) -> Spans:
    """Return the spans of word windows that occur more than once, accounting for ``copies``."""
    words, length = split_words(texts), windows.length
    n_windows = words.per_text - length + 1
    starts = concat_ranges(sizes_to_offsets(words.per_text)[:-1], n_windows)
    text_indices = sizes_to_segment_ids(n_windows)
    normalized = b" ".join(b" ".join(texts).split())
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    bounds = zip(offsets[starts].tolist(), (offsets[starts + length] - 1).tolist())
    phrases = [normalized[start:end] for start, end in bounds]
    phrase_counts = Counter(phrases)
    phrase_counts.update(compress(phrases, (copies[text_indices] > 1).tolist()))
    is_repeated = (
        np.fromiter(map(phrase_counts.get, phrases), np.int64, len(phrases)) > 1
    )
    starts = starts[is_repeated]
    return Spans(
        text_indices[is_repeated], words.starts[starts], words.ends[starts + length - 1]
    )


def remove_passages(
    texts: Sequence[bytes], passages: Sequence[bytes], automaton_bytes: int
) -> pa.Table:
    """Remove the passages and return ``n_words``, ``n_removed`` and ``kept_text`` for each text."""
    padded = [_pad_words(text) for text in texts]
    matches = [[] for _ in texts]
    for automaton in _build_automata(passages, automaton_bytes):
        for text, text_matches in zip(padded, matches):
            text_matches.extend(automaton.iter(text))
    cleaned = [
        _remove_matches(text, text_matches)
        for text, text_matches in zip(padded, matches)
    ]
    n_before, n_after = (
        np.array([text.count(" ") - 1 for text in batch], np.int64)
        for batch in (padded, cleaned)
    )
    kept_text = pa.array(
        [text[1:-1].encode("latin-1") for text in cleaned], pa.binary()
    )
    return pa.table(
        {"n_words": n_before, "n_removed": n_before - n_after, "kept_text": kept_text}
    )


def _pad_words(text: bytes) -> str:
    """Pad words with spaces so only whole words match. Latin-1 keeps one character per byte."""
    return b" ".join([b"", *text.split(), b""]).decode("latin-1")


def _build_automata(
    passages: Sequence[bytes], max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    for batch_slice in iter_batch_slices(
        [len(passage) for passage in passages], max_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in passages[batch_slice]:
            automaton.add_word(_pad_words(passage))
        automaton.make_automaton()
        yield automaton


def _remove_matches(padded: str, matches: list[tuple[int, int]]) -> str:
    """Remove matches, given as (inclusive end index, length) pairs, from the padded text."""
    if not matches:
        return padded
    match_ends, lengths = np.array(matches).T
    starts, ends = merge_spans(match_ends - lengths + 1, match_ends)
    return "".join(
        padded[end:start] for end, start in zip([0, *ends], [*starts, len(padded)])
    )
