"""Test language profiles against explicit vector products and on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.hashing import mix64
from creditloom.llm.language import Encoder, learn_languages, with_language
from tests.llm.corpora import documents, make_edge_case_rows, prose, read_table_rows

GREEK_SYLLABLES = ("κα", "λο", "μη", "τρε", "ψυ")


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def test_profile_is_sum_of_products_of_permuted_letter_vectors():
    def encode_letter(letter, position):
        bits = mix64(mix64(np.array([ord(letter)], np.uint64)), np.arange(4))
        return np.roll(
            1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(int), 64 * position
        )

    normalized = " abc abc é aaaaaa "
    trigram_counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    expected = sum(
        count.bit_length()
        * encode_letter(a, 0)
        * encode_letter(b, 1)
        * encode_letter(c, 2)
        for (a, b, c), count in trigram_counts.items()
    )
    texts = [b"other", "ABC, abc... 12 É\naaaaaa".encode(), b"?"]
    profiles = Encoder(dimensions=256).bundle(texts, np.arange(3), 3)
    assert (profiles[1] == expected).all() and not profiles[2].any()


def test_handles_edge_cases_and_tied_scores(spark):
    train_rows = [
        ("la", prose(1, 300)),
        ("el", prose(2, 300, GREEK_SYLLABLES)),
        ("twin", prose(2, 300, GREEK_SYLLABLES)),
    ]
    profiles = learn_languages(
        make_examples_df(spark, [*train_rows, (None, "x"), ("no", None), ("no", "12")])
    )
    assert profiles.languages == ["el", "la", "twin"]
    rows = make_edge_case_rows() + [
        (1, prose(3, 9, GREEK_SYLLABLES).upper()),
        (2, "1 " * 400_000 + prose(4, 9, GREEK_SYLLABLES)),
    ]
    result_df = with_language(documents(spark, rows), profiles).select(
        "doc_id", "lang_pred", "score"
    )
    predictions = {doc_id: prediction for doc_id, *prediction in result_df.collect()}
    assert result_df.count() == len(rows) and all(
        0 <= score <= 1 for _, score in predictions.values()
    )
    assert [predictions[doc_id] for doc_id in (9001, 9002, 9003, 9006)] == [
        ["und", 0]
    ] * 4
    assert [predictions[doc_id][0] for doc_id in (1, 2, 9010, 9011)] == [
        "el",
        "el",
        "la",
        "la",
    ]
    assert predictions[9009][0] in profiles.languages


def test_empty_tables_and_too_many_languages(spark):
    empty_profiles = learn_languages(make_examples_df(spark, []))
    assert (
        with_language(documents(spark, [(1, "word")]), empty_profiles).first().lang_pred
        == "und"
    )
    assert with_language(documents(spark, []), empty_profiles).isEmpty()
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_languages(
            make_examples_df(spark, [("a", "a"), ("b", "b")]), max_languages=1
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    lang_by_doc = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(lang_by_doc)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_doc[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
