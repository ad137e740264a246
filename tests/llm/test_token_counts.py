"""Test token counts from merged overlapping chunks against full-text tokenization."""

import random

import pytest

from creditloom.llm import queries
from creditloom.llm.token_counts import count_tokens
from creditloom.llm.vocabularies import read_vocabulary
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.llm.tokenizing import load_reference_encoder

TEXT_FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "'s",
    "the",
    "ing",
    "𝄞",
    "é",
    "İ",
    "12345",
    "<|endoftext|>",
    "<s>",
]


def expected_counts(rows, tokenizer_file):
    encode = load_reference_encoder(tokenizer_file)
    return [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "file", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_handles_edge_cases_and_character_runs_exceeding_overlap(spark, file):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=1500))) for doc_id in range(20)
    ]
    rows += [
        (30, prose(1, 99) + " " * 700 + prose(2, 99)),
        (31, "x" * 300),
        (32, "y" * 301),
    ]
    counts_df = count_tokens(
        documents(spark, rows), read_vocabulary(file), chunk_size=300, overlap=80
    )
    assert to_multiset(counts_df) == to_multiset(expected_counts(rows, file))


def test_empty_table_and_invalid_arguments(spark):
    docs_df = documents(spark, [])
    vocabulary = read_vocabulary("piece_bpe_32k.model")
    assert count_tokens(docs_df, vocabulary).isEmpty()
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(docs_df, vocabulary, overlap=0)
    with pytest.raises(ValueError, match="json or .model"):
        read_vocabulary("byte_bpe_50k.tiktoken")


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (*row, row[-1] > 4096) for row in expected_counts(rows, "piece_bpe_32k.model")
    ]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(expected)
