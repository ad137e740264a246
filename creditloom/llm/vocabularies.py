"""Wrappers for pretrained Hugging Face (``.json``) and SentencePiece (``.model``) tokenizers.

Neither adds special tokens, truncates or pads. Special-token strings in the input follow the
underlying library's default handling.
"""

import json
import os
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers

from creditloom.llm.fragments import (
    TOKEN_ID_DTYPE,
    FragmentEncoder,
    supports_fragment_encoding,
)
from creditloom.llm.tasks import decoded


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the tasks that use it."""

    content: bytes
    suffix: str

    def tokenizer(self) -> "PieceTokenizer | JsonTokenizer":
        """Create a tokenizer for use by a single task."""
        return (PieceTokenizer if self.suffix == ".model" else JsonTokenizer)(
            self.content
        )


def read_vocabulary(file_path: str, base_dir: str | None = None) -> Vocabulary:
    """Read a tokenizer file.

    Relative paths are resolved against ``base_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(file_path)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"Expected a .json or .model file, not {file_path}")
    if not path.is_absolute():
        path = Path(base_dir or os.environ["TOKENIZER_DIR"], file_path)
    return Vocabulary(path.read_bytes(), path.suffix)


class PieceTokenizer:
    """Tokenizer backed by a SentencePiece model."""

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        # Byte-fallback and unknown tokens are never part of a longer piece.
        self._pieces = [
            (
                ""
                if model.is_byte(token_id) or model.is_unknown(token_id)
                else model.id_to_piece(token_id)
            )
            for token_id in range(model.get_piece_size())
        ]
        self._joinable = {
            left + right for piece in self._pieces for left, right in pairwise(piece)
        }
        self.reach = max(map(len, self._pieces))

    def ids(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text into token ids."""
        return [
            self._model.encode_as_numpy(decoded(text)).astype(TOKEN_ID_DTYPE)
            for text in texts
        ]

    def boundaries(
        self, text: str, search_ranges: Sequence[range]
    ) -> tuple[int, list[dict[int, int]]]:
        """Return the token count and, for each range, a map of stable positions to token indices.

        A position is stable if no piece contains the pair of characters around it. No token can
        span such a position in any text, so its two sides are encoded independently.
        """
        encoded = self._model.encode_as_offset_mapping(text)
        ids, offsets = encoded["ids"], encoded["offsets"]

        def is_stable(index: int) -> bool:
            char_pair = self._pieces[ids[index - 1]][-1:] + self._pieces[ids[index]][:1]
            return char_pair not in self._joinable

        return len(ids), [
            {
                pos: index
                for pos, index in _iter_token_starts(offsets, search_range)
                if is_stable(index)
            }
            for search_range in search_ranges
        ]


class JsonTokenizer:
    """Tokenizer backed by the Hugging Face ``tokenizers`` library."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self.reach = max(
            [16, *(len(token["content"]) for token in config["added_tokens"])]
        )
        self._encode = partial(_encode_to_ids, self._tokenizer)
        use_fragments = supports_fragment_encoding(config)
        self._fragments = (
            FragmentEncoder(self._encode, config) if use_fragments else None
        )

    def ids(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text into token ids."""
        if self._fragments:
            return self._fragments.ids([decoded(text).encode() for text in texts])
        return [self._encode(decoded(text)) for text in texts]

    def boundaries(
        self, text: str, search_ranges: Sequence[range]
    ) -> tuple[int, list[dict[int, int]]]:
        """Return the token count and, for each range, a map of stable positions to token indices.

        A position is stable if the pre-tokenizer starts a word there. It scans left to right and
        words are encoded independently, so two scans that share a word start match from there on.
        """
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        offsets = encoded.offsets
        starts_by_range = (
            _iter_token_starts(offsets, search_range) for search_range in search_ranges
        )
        return len(word_ids), [
            {
                pos: index
                for pos, index in starts
                if word_ids[index] != word_ids[index - 1]
            }
            for starts in starts_by_range
        ]


def _encode_to_ids(tokenizer: tokenizers.Tokenizer, text: str) -> np.ndarray:
    [encoded] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoded.ids, TOKEN_ID_DTYPE)


def _iter_token_starts(
    offsets: Sequence[tuple[int, int]], search_range: range
) -> Iterator[tuple[int, int]]:
    """Yield each token start position in the range with the index of the first token there."""
    start, stop = (
        bisect_left(offsets, (bound,))
        for bound in (search_range.start, search_range.stop)
    )
    for index in range(max(start, 1), stop):
        if offsets[index - 1][0] < offsets[index][0]:
            yield offsets[index][0], index
