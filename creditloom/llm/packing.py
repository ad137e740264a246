"""Pack tokenized documents into training sequences using Harmonic bin packing.

A piece is in size class k if exactly k pieces of its length fit in a sequence. Each class has one
open sequence, which is closed once it holds k pieces. The shortest pieces share the last class,
whose sequence is closed when the next piece doesn't fit. See Lee and Lee, "A Simple On-Line
Bin-Packing Algorithm" (1985). The algorithm needs no sorting or global state, so each partition is
packed independently without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.fragments import TOKEN_ID_DTYPE
from creditloom.llm.tasks import Batches, rebatch_by_bytes, to_utf8_bytes
from creditloom.llm.vocabularies import Vocabulary

TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 1 << 21
_SEQUENCES_PER_BATCH = 1024
_PLACEMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "input_ids": pa.binary(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PLACEMENT_FIELDS, pa.int64()))),
    }
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at index ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Configuration for Harmonic bin packing.

    A piece in class k gets a slot of ``capacity // k`` tokens. If it would leave more than a
    ``slack`` fraction of that slot empty, it is split to fill the next smaller slot. With a slack
    of 1, only documents longer than a sequence are split, at the cost of more padding.
    """

    capacity: int = 1024
    classes: int = 16
    slack: float = 1 / 16

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1 or not 0 <= self.slack <= 1:
            raise ValueError(
                "Capacity and classes must be positive, and slack from 0 to 1"
            )

    def class_of(self, length: int) -> int:
        """Return the size class for a piece of this length, or 0 if it exceeds the capacity."""
        return min(self.capacity // length, self.classes)

    def cut(self, length: int) -> Iterator[int]:
        """Yield the lengths of the pieces that a document is split into."""
        while length:
            k = self.class_of(length)
            fits = (
                k == self.classes
                or k
                and length >= (1 - self.slack) * (self.capacity // k)
            )
            piece_length = length if fits else self.capacity // (k + 1)
            yield piece_length
            length -= piece_length

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield the pieces of each sequence. Leftovers from all classes are packed first-fit."""
        open_bins = {k: [] for k in range(1, self.classes + 1)}
        last_class_tokens = 0
        for piece in pieces:
            k = self.class_of(piece.length)
            if k == self.classes:
                if last_class_tokens + piece.length > self.capacity:
                    yield open_bins[k]
                    open_bins[k], last_class_tokens = [], 0
                last_class_tokens += piece.length
            open_bins[k].append(piece)
            if len(open_bins[k]) == k < self.classes:
                yield open_bins[k]
                open_bins[k] = []
        yield from self._first_fit(
            piece for sequence in open_bins.values() for piece in sequence
        )

    def _first_fit(self, pieces: Iterable[Piece]) -> list[list[Piece]]:
        sequences = []
        for piece in pieces:
            for sequence in sequences:
                if (
                    sum(packed.length for packed in sequence) + piece.length
                    <= self.capacity
                ):
                    sequence.append(piece)
                    break
            else:
                sequences.append([piece])
        return sequences


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
    *,
    eos_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into rows of ``sequence_id``, ``input_ids``, ``n_tokens`` and ``pieces``.

    Each ``text`` is tokenized and terminated with ``eos_id``, and every token belongs to exactly
    one piece. A piece records its ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``
    and ``offset`` in the sequence. ``input_ids`` holds little-endian uint32 token ids, padded to
    the capacity with ``pad_id`` unless ``n_tokens`` is a power of two.

    A null or empty text produces only the EOS token. Rows with null or duplicate ids are still
    packed. Which pieces share a sequence depends on how ``docs`` is partitioned.
    """
    eos, pad = (
        np.array(token_id, TOKEN_ID_DTYPE).tobytes() for token_id in (eos_id, pad_id)
    )
    itemsize = TOKEN_ID_DTYPE.itemsize

    def iter_pieces(batches: Batches) -> Iterator[Piece]:
        tokenizer = None
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            tokenizer = tokenizer or vocabulary.tokenizer()
            encoded = tokenizer.ids(batch["text"].to_pylist())
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                token_bytes, start = ids.tobytes() + eos, 0
                for length in config.cut(len(ids) + 1):
                    piece_bytes = token_bytes[
                        start * itemsize : (start + length) * itemsize
                    ]
                    yield Piece(doc_id, start, length, len(ids) + 1, piece_bytes)
                    start += length

    def build_row(pieces: list[Piece]) -> dict:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        padding = 0 if n_tokens.bit_count() == 1 else config.capacity - n_tokens
        return {
            "input_ids": b"".join(piece.ids for piece in pieces) + pad * padding,
            "n_tokens": n_tokens,
            "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
        }

    def pack_partition(batches: Batches) -> Batches:
        rows = map(build_row, config.pack(iter_pieces(batches)))
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    sequences = texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ``ids`` read from the sequence and their CRC-32."""
    start, size = (
        F.col(name).cast("int") * TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    ids = F.substring("input_ids", start + 1, size)
    return sequences.select("sequence_id", "input_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )
