"""Byte-level tokenization that encodes each distinct word once instead of at every occurrence.

Texts are split into fragments at positions where the byte-level pre-tokenizer always starts a word,
regardless of context. A text's token ids are then the concatenation of its fragments' token ids.
"""

import string
from collections.abc import Callable, Container, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.llm.arrays import sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 100 << 20
_BYTES_PER_ENTRY = 140
_FRAGMENTS_PER_CALL = 64


class FragmentEncoder:
    """Produces the same token ids as ``encode``, using a size-bounded fragment cache."""

    def __init__(self, encode: Callable[[str], np.ndarray], config: dict):
        sizes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_sizes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def ids(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = _fragment_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = _split_at_offsets(data, boundaries).dictionary_encode()
        fragment_tokens = pa.array(
            self._recall(fragments.dictionary), pa.large_binary()
        )
        _, offsets, token_ids = fragment_tokens.take(fragments.indices).buffers()
        token_offsets = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        token_ids = np.frombuffer(token_ids, TOKEN_ID_DTYPE)
        return [token_ids[start:end] for start, end in pairwise(token_offsets)]

    def _recall(self, distinct_fragments: pa.Array) -> np.ndarray:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        fragments = distinct_fragments.to_numpy(zero_copy_only=False)
        token_ids = np.fromiter(map(self._known.get, fragments), object, len(fragments))
        if (is_cache_miss := ~token_ids.astype(bool)).any():
            encoded = self._encode_each(fragments[is_cache_miss].tolist())
            token_ids[is_cache_miss] = encoded.to_numpy(zero_copy_only=False)
            self._known.update(zip(fragments[is_cache_miss], token_ids[is_cache_miss]))
            self._known_bytes += len(encoded) * _BYTES_PER_ENTRY + 2 * encoded.nbytes
        return token_ids

    def _encode_each(self, fragments: list[bytes]) -> pa.Array:
        """Return each fragment's token ids as bytes, batching calls where boundaries are preserved."""
        data = b"".join(fragments)
        offsets = sizes_to_offsets(list(map(len, fragments)))
        is_batch_start = ~_fragment_starts(data)[offsets]
        is_batch_start[::_FRAGMENTS_PER_CALL] = True
        batch_ranges = pairwise(offsets[is_batch_start].tolist())
        token_ids = np.concatenate(
            [self._encode(data[start:end].decode()) for start, end in batch_ranges]
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[token_ids]), offsets
        )
        return _split_at_offsets(
            token_ids.tobytes(), token_offsets * TOKEN_ID_DTYPE.itemsize
        )


def supports_fragment_encoding(config: dict) -> bool:
    """Return whether a tokenizer config is plain byte-level BPE whose tokens never span fragments."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or _fragment_starts(token["content"].encode()).any()
            for token in config["added_tokens"]
        )
    )


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _fragment_starts(data: bytes) -> np.ndarray:
    """Return a boolean mask of fragment starts over all byte offsets, including the end offset.

    A fragment starts at a space or newline after a visible character, or at punctuation after a
    letter.
    """

    def byte_mask(values: Container[int]) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in values for byte in range(256))), bool
        )

    codes = np.frombuffer(data, np.uint8)
    ends_visible_char = (codes > 0x20) & (codes < 0x7F)
    # These are the lead bytes of two-byte characters from U+00C0 up, none of which is whitespace.
    ends_visible_char[1:] |= (codes[:-1] >= 0xC3) & (codes[:-1] < 0xE0)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ends_visible_char[:-1] & byte_mask(b" \n")[1:]
    is_start[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(b".,;:!?")[1:]
    )
    return is_start
