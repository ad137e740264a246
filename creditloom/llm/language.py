"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. An n-gram vector binds (multiplies) its letter
vectors, each permuted by position. A text profile bundles (sums) its n-gram vectors, and a language
prototype bundles its text profiles. See Joshi, Halseth and Kanerva, "Language Geometry Using Random
Indexing" (2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_batch_slices,
)
from creditloom.llm.hashing import mix64, window_hashes
from creditloom.llm.tasks import (
    decoded,
    rebatch_by_bytes,
    map_text_column,
    sum_over_tasks,
    to_utf8_bytes,
)

UNDETERMINED = "und"

_BATCH_BYTES = 1 << 19
_NGRAMS_PER_BLOCK = 512
_SPACE = ord(" ")


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors, lowercasing letters and collapsing non-letter runs to one space."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 64 or not 1 <= self.order <= self.dimensions // 64:
            raise ValueError(
                "The dimensions must be a multiple of 64, and 64 per letter at least"
            )

    def bundle(
        self, texts: Sequence[bytes], group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Return the sum of the text profiles in each group.

        An n-gram's weight in a profile increases by one each time its count doubles, so repeated
        n-grams cannot dominate. Very long texts are split into chunks whose profiles are summed. All
        sums are integer-valued, so the result does not depend on summation order.
        """
        chunks = [
            (text[start : start + _BATCH_BYTES], group_id)
            for text, group_id in zip(map(decoded, texts), group_ids)
            for start in range(0, len(text), _BATCH_BYTES)
        ]
        bundles = np.zeros((n_groups, self.dimensions))
        for batch in iter_batch_slices([len(text) for text, _ in chunks], _BATCH_BYTES):
            batch_texts, batch_group_ids = zip(*chunks[batch])
            bundles += self._bundle(batch_texts, np.array(batch_group_ids), n_groups)
        return bundles

    def _bundle(
        self, texts: Sequence[str], group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        letters, text_ids = self._letters(texts)
        n_windows = max(len(letters) - self.order + 1, 0)
        starts = np.flatnonzero(text_ids[:n_windows] == text_ids[self.order - 1 :])
        encoded = pa.array(
            window_hashes(letters, self.order)[starts]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        ngram_starts = np.zeros(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_ids] = starts
        pairs, counts = np.unique(
            ngram_ids * len(texts) + text_ids[starts], return_counts=True
        )
        ngram_ids, pair_text_ids = np.divmod(pairs, len(texts))
        weights = np.frexp(counts)[1]

        bundles = np.zeros((n_groups, self.dimensions), np.float32)
        for offset in range(0, len(ngram_starts), _NGRAMS_PER_BLOCK):
            vectors = self._bind(
                letters, ngram_starts[offset : offset + _NGRAMS_PER_BLOCK]
            )
            block = slice(*np.searchsorted(ngram_ids, [offset, offset + len(vectors)]))
            flat_indices = (
                group_ids[pair_text_ids[block]] * len(vectors)
                + ngram_ids[block]
                - offset
            )
            group_weights = np.bincount(
                flat_indices, weights[block], n_groups * len(vectors)
            )
            bundles += group_weights.reshape(n_groups, -1).astype(np.float32) @ vectors
        return bundles

    def _letters(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized code points and their text indices, skipping texts with no letters."""
        pad_width = max(self.order - 2, 1)
        padded = [" " * pad_width + text.lower() + " " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        letter_lookup = np.bincount(code_points).astype(bool)
        alphabet = np.flatnonzero(letter_lookup)
        letter_lookup[alphabet] = [chr(code_point).isalpha() for code_point in alphabet]
        is_letter = letter_lookup[code_points]
        sizes = [len(text) for text in padded]
        keep_mask = is_letter | np.roll(is_letter, 1)
        text_starts = sizes_to_offsets(sizes)[:-1]
        keep_mask[
            text_starts[np.logical_or.reduceat(is_letter, text_starts), None]
            + np.arange(pad_width)
        ] = True
        return (
            np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.uint64),
            sizes_to_segment_ids(sizes)[keep_mask],
        )

    def _bind(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the vectors of the n-grams at ``starts``, multiplying bit-packed signs with XOR."""
        word_indices = np.arange(self.dimensions // 64)
        ngram_bits = np.zeros((len(starts), len(word_indices)), np.uint64)
        for position in range(self.order):
            letter_bits = mix64(
                mix64(letters[starts + position], self.seed)[:, None], word_indices
            )
            ngram_bits ^= np.roll(letter_bits, position, axis=1)
        signs = 1 - 2 * np.unpackbits(ngram_bits.view(np.uint8), axis=1).view(np.int8)
        return signs.astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in alphabetical order, with one row of ``prototypes`` per language."""

    encoder: Encoder
    languages: Sequence[str]
    prototypes: np.ndarray

    def nearest(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return each text's nearest language by cosine similarity, along with that similarity."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.encoder.bundle(texts, np.arange(len(texts)), len(texts))
            norms = np.linalg.norm(profiles, axis=1)
            is_nonzero = norms > 0
            norm_products = np.outer(
                norms[is_nonzero], np.linalg.norm(self.prototypes, axis=1)
            )
            similarities = (profiles @ self.prototypes.T)[is_nonzero] / norm_products
            predictions[is_nonzero] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[is_nonzero] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions), pa.array(scores)], ["lang", "cosine"]
        )


def learn_languages(
    examples: DataFrame, encoder: Encoder = Encoder(), max_languages: int = 4096
) -> LanguageProfiles:
    """Fit one prototype per ``lang``, using the full ``text`` of every labelled row.

    Languages whose texts contain no letters are skipped. Every task holds all prototypes in memory,
    so exceeding ``max_languages`` raises a ``ValueError``.
    """
    labelled = examples.filter(F.isnotnull("lang")).select(
        "lang", to_utf8_bytes().alias("text")
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The examples are in more than {max_languages} languages")
    language_to_index = {language: index for index, language in enumerate(languages)}

    def add_profiles(prototypes: np.ndarray, batch: pa.RecordBatch) -> None:
        for sub_batch in rebatch_by_bytes([batch], _BATCH_BYTES):
            labels = [
                language_to_index[language]
                for language in sub_batch["lang"].to_pylist()
            ]
            unique_labels, group_ids = np.unique(labels, return_inverse=True)
            prototypes[unique_labels] += encoder.bundle(
                sub_batch["text"].to_pylist(), group_ids, len(unique_labels)
            )

    shape = (len(languages), encoder.dimensions)
    prototypes = sum_over_tasks(labelled, add_profiles, shape, np.float64)
    nonzero_indices = np.flatnonzero(prototypes.any(axis=1))
    return LanguageProfiles(
        encoder,
        [languages[index] for index in nonzero_indices],
        prototypes[nonzero_indices],
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred`` and its cosine similarity ``score``, using only the full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if no language was
    learned. Negative similarities are clipped to 0, and ties go to the first language alphabetically.
    """
    result_type = "struct<lang: string, cosine: double>"
    prediction = map_text_column(lambda: profiles.nearest, result_type, _BATCH_BYTES)
    return docs.withColumn("lang_pred", prediction).withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.cosine")}
    )
