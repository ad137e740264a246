"""Test sequence packing by unpacking the output and comparing it with full-text tokenization."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.packing import (
    TOKENIZER,
    HarmonicPackingConfig,
    Piece,
    pack_documents,
)
from creditloom.llm.vocabularies import read_vocabulary
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.llm.tokenizing import load_reference_encoder


def test_fragment_encoding_matches_full_text_encoding():
    fragments = [
        *" \n\t.,!?'sa1é×\xa0\x85 　\x1c日𝄞",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    tokenizer = read_vocabulary(TOKENIZER).tokenizer()
    encode = load_reference_encoder(TOKENIZER)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
        ]
        actual = tokenizer.ids([text.encode() for text in texts])
        assert [ids.tolist() for ids in actual] == list(map(encode, texts))


def test_size_class_determines_pieces_per_sequence():
    config = HarmonicPackingConfig(capacity=100, classes=5, slack=1)
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(2000)]
    assert all(list(config.cut(length)) == [length] for length in lengths)
    packed = config.pack(Piece(0, 0, length, length, b"") for length in lengths)
    sequences = [[piece.length for piece in sequence] for sequence in packed]
    assert (
        sorted(sum(sequences, [])) == sorted(lengths)
        and max(map(sum, sequences)) <= 100
    )
    for sequence in sequences[: -config.classes]:
        (size_class,) = set(map(config.class_of, sequence))
        assert (
            len(sequence) == size_class
            if size_class < config.classes
            else sum(sequence) > 80
        )


@pytest.mark.parametrize(
    "rule",
    [HarmonicPackingConfig(), HarmonicPackingConfig(capacity=50, classes=3, slack=1)],
)
def test_packing_round_trips_edge_cases(spark, rule):
    rows = make_edge_case_rows()
    encode = load_reference_encoder(TOKENIZER)
    sequences_df = pack_documents(
        documents(spark, rows), read_vocabulary(TOKENIZER), rule, pad_id=7
    )
    actual = []
    for sequence in (sequences := sequences_df.collect()):
        ids, n_tokens = (
            np.frombuffer(sequence.input_ids, "<u4").tolist(),
            sequence.n_tokens,
        )
        assert ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else rule.capacity - n_tokens
        )
        offsets = accumulate((piece.length for piece in sequence.pieces), initial=0)
        assert list(offsets) == [*(piece.offset for piece in sequence.pieces), n_tokens]
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            actual += [
                (doc_id, doc_tokens, start + i, ids[offset + i]) for i in range(length)
            ]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    encoded_docs = [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), read_vocabulary(TOKENIZER)).isEmpty()


def test_sample_corpus_is_packed_losslessly_with_little_padding(spark, small_dir):
    encode = load_reference_encoder(TOKENIZER)
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    ids_by_doc = {doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in rows}
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(queries.packed_pieces(spark, small_dir).collect()):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(sequence_lengths.values()) == 1024
        and np.mean(list(sequence_lengths.values())) > 0.98 * 1024
    )
