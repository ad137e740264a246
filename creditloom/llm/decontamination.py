"""Detect benchmark contamination in a corpus, including paraphrased items.

Every passage of every document is projected into a latent semantic space (see ``latent``) and
compared with the items by cosine similarity. Each candidate is then verified with two checks on the
surrounding text: its longest common subsequence with the item, and whether it contains the answer.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from creditloom.llm.arrays import sizes_to_offsets
from creditloom.llm.hashing import Words
from creditloom.llm.latent import (
    PASSAGE_WORDS,
    TermCounts,
    TfIdf,
    count_terms,
    split_passages,
    fit_space,
    split_normalized_words,
)
from creditloom.llm.tasks import map_text_column, to_utf8_bytes
from creditloom.sources.scratch import stage_as_parquet

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "common_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
_TRAILING_WORDS = 5
_COSINES_PER_BATCH = 1 << 20
_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds and search sizing parameters.

    A passage is a candidate if its cosine similarity to a part of an item is at least ``min_cosine``
    times that of a verbatim copy. It is a leak if the longest common subsequence covers
    ``min_share`` of the item's words, or ``min_share_with_answer`` when the answer is nearby. Either
    way, at least ``min_common_words`` must match, or every word if the item is shorter than that.
    Items with fewer than ``min_item_words`` words could appear in any text and are skipped.

    The latent space has ``rank`` dimensions and is fitted on every passage of every document.
    Each ``block_bytes`` block of the benchmark gets its own space and its own pass over the corpus.
    """

    min_cosine: float = 0.4
    min_share: float = 0.65
    min_share_with_answer: float = 0.5
    min_common_words: int = 8
    min_item_words: int = 5
    rank: int = 256
    block_bytes: int = 1 << 19

    def confirms(self, n_common: int, n_words: int, answer_found: bool) -> bool:
        """Return whether matching ``n_common`` of an item's ``n_words`` words counts as a leak."""
        min_overlap = self.min_share_with_answer if answer_found else self.min_share
        return n_common >= max(
            min_overlap * n_words, min(self.min_common_words, n_words)
        )


class Item(NamedTuple):
    """A benchmark item, with its text and answer stored as word hashes."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index of item parts, each with a unit vector, a cosine threshold and an item index."""

    rule: LeakRule
    tf_idf: TfIdf
    basis: np.ndarray
    items: list[Item]
    vectors: np.ndarray
    min_cosines: np.ndarray
    item_numbers: np.ndarray

    def leaks(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the best match for each leaked item in each text."""
        words = split_normalized_words(texts)
        best_matches = [{} for _ in texts]
        offsets = sizes_to_offsets(words.per_text)
        for text_index, start, item_index, cosine in self.candidates(words):
            item = self.items[item_index]
            text_hashes = words.hashes[offsets[text_index] : offsets[text_index + 1]]
            position = start - offsets[text_index]
            window_start = max(position - len(item.words), 0)
            window_end = position + PASSAGE_WORDS + len(item.words)
            n_common = common_subsequence_length(
                item.words.tolist(), text_hashes[window_start:window_end].tolist()
            )
            answer_window = text_hashes[
                window_start : window_end + PASSAGE_WORDS + len(item.answer)
            ]
            answer_found = item.answer.tobytes() in answer_window.tobytes()
            if self.rule.confirms(n_common, len(item.words), answer_found):
                score = (n_common / len(item.words), answer_found, float(cosine))
                best_matches[text_index][item_index] = max(
                    score, best_matches[text_index].get(item_index, score)
                )
        rows = [
            [
                (
                    self.items[item_index].item_id,
                    round(cosine, 4),
                    overlap,
                    answer_found,
                )
                for item_index, (overlap, answer_found, cosine) in sorted(
                    matches.items()
                )
            ]
            for matches in best_matches
        ]
        return pa.array(rows, pa.list_(_LEAK_TYPE))

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield the text index, word offset, item index and cosine of each candidate passage."""
        batch_size = max(_COSINES_PER_BATCH // max(self.vectors.shape), 1)
        for passages in split_passages(words, PASSAGE_WORDS).blocks(batch_size):
            cosines = self.tf_idf.times(words, passages, self.basis) @ self.vectors.T
            candidate_indices = np.flatnonzero(cosines >= self.min_cosines)
            rows, parts = np.divmod(candidate_indices, len(self.vectors))
            candidates = (
                passages.texts[rows],
                passages.starts[rows],
                self.item_numbers[parts],
            )
            yield from zip(*candidates, cosines.flat[candidate_indices])


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using Hyyro's bit-parallel recurrence."""
    match_masks = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        if matches := unmatched & match_masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and benchmark item leaked into its ``text``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's
    last five words. Matching ignores case and punctuation. The output has ``doc_id``, ``item_id``,
    the best passage's ``cosine``, ``common_share`` (the fraction of the item's words matched) and
    ``answer_found``. Clean documents produce no rows, and null or empty texts on either side never
    match. Benchmark items are deduplicated; duplicate documents and null ids are reported as is.
    """
    leak_dfs = [
        stage_as_parquet(
            docs.select("doc_id", leaks.alias("leaks")).select(
                "doc_id", F.inline("leaks")
            )
        )
        for leaks in _iter_leak_columns(docs, benchmark, rule)
    ]
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving all columns unchanged."""
    clean_df = docs
    for block, leaks in enumerate(_iter_leak_columns(docs, benchmark, rule)):
        clean_df = (stage_as_parquet(clean_df) if block else clean_df).where(
            F.size(leaks) == 0
        )
    return clean_df


def _iter_leak_columns(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing each document's leaks from that block."""
    answer = to_utf8_bytes("answer") if "answer" in benchmark.columns else F.lit(b"")
    items_df = benchmark.select(
        "item_id", to_utf8_bytes().alias("text"), answer.alias("answer")
    ).distinct()
    total_bytes = F.sum(F.length("text") + F.length("answer") + _BYTES_PER_ITEM)
    n_blocks = (items_df.select(total_bytes).first()[0] or 0) // rule.block_bytes + 1
    texts_df = docs.select(to_utf8_bytes().alias("text"))
    term_counts = count_terms(texts_df)
    result_type = from_arrow_type(pa.list_(_LEAK_TYPE))
    for block in range(n_blocks):
        rows = items_df.where(
            F.pmod(F.xxhash64(*items_df.columns), n_blocks) == block
        ).collect()
        if not (block_items := _build_items(rows, rule)):
            yield F.array().cast(result_type)
            continue
        index = _build_benchmark_index(block_items, term_counts, texts_df, rule)
        yield map_text_column(lambda index=index: index.leaks, result_type)


def _build_items(rows: list[Row], rule: LeakRule) -> list[Item]:
    items = []
    for row in sorted(rows, key=lambda row: (row.text, row.answer, row.item_id or 0)):
        words, answer = (
            split_normalized_words([text]).hashes for text in (row.text, row.answer)
        )
        if len(words) >= max(rule.min_item_words, 1):
            answer = answer if len(answer) else words[-_TRAILING_WORDS:]
            items.append(Item(row.item_id, words, answer))
    return items


def _build_benchmark_index(
    items: list[Item], term_counts: TermCounts, texts_df: DataFrame, rule: LeakRule
) -> BenchmarkIndex:
    sizes = np.array([len(item.words) for item in items])
    words = Words(np.concatenate([item.words for item in items]), None, None, sizes)
    # With twice the passage length and 50% overlap, every passage of an item fits within some part.
    parts = split_passages(words, 2 * PASSAGE_WORDS)
    tf_idf, basis = fit_space(term_counts, texts_df, words, parts, rule.rank)
    vectors = tf_idf.times(words, parts, basis)
    norms = np.linalg.norm(vectors, axis=1).clip(1e-9)
    length_ratio = (parts.ends - parts.starts) / PASSAGE_WORDS
    verbatim_cosines = norms * np.sqrt(
        np.minimum(length_ratio, 1 / length_ratio), dtype=np.float32
    )
    vectors = vectors / norms[:, None]
    min_cosines = rule.min_cosine * verbatim_cosines
    return BenchmarkIndex(rule, tf_idf, basis, items, vectors, min_cosines, parts.texts)
