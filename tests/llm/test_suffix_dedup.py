"""Test suffix sorting against ``sorted`` and substring deduplication against brute force."""

from string import ascii_letters

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from creditloom.llm import queries
from creditloom.llm.deep_shallow import sort_suffixes
from creditloom.llm.suffix_dedup import (
    count_span_bytes,
    kept_text,
    build_removal_report,
    with_repeated_spans,
    with_repeated_spans_and_phrases,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    documents,
    edited,
    make_edge_case_rows,
    prose,
    read_table_rows,
)

BLOCKS_STRATEGY = some.sampled_from(
    [b"\x00", b"\xff", b"a", b"ab" * 9, b"a" * 40, b"abcdefghij" * 3]
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    some.lists(BLOCKS_STRATEGY, min_size=1, max_size=25),
    some.integers(1, 70),
    some.integers(0, 20),
)
def test_suffixes_are_sorted_within_their_groups(blocks, depth, shallow_depth):
    data = b"".join(blocks) + bytes(depth)
    groups = np.array_split(np.arange(len(data) - depth + 1)[::-1], 2)
    sizes = np.array([len(group) for group in groups])
    order, is_new = sort_suffixes(
        data, np.concatenate(groups), sizes, depth, shallow_depth
    )
    expected = [
        (group_id, prefix)
        for group_id, group in enumerate(groups)
        for prefix in sorted(data[start : start + depth] for start in group)
    ]
    assert sorted(order) == list(range(len(order)))
    assert [data[start : start + depth] for start in order] == [
        prefix for _, prefix in expected
    ]
    assert is_new.tolist() == [
        current != previous for current, previous in zip(expected, [None, *expected])
    ]


def test_handles_edge_cases_and_substrings_near_min_length(spark, as_if_large):
    at_min, below_min = (
        prose(seed, 200, "abcdefgh")[:size] for seed, size in ((1, 400), (2, 399))
    )
    base = prose(3, 900)
    rows = make_edge_case_rows() + [
        (1, f"<{at_min}>"),
        (2, f"[{at_min}]"),
        (3, f"<{below_min}>"),
        (4, f"[{below_min}]"),
        (5, base),
        (6, edited(base, 1, 6)),
        (7, prose(4, 100) + "|" + prose(4, 100)),
        (8, "b" * 400),
        (9, "c" * 401),
    ]
    report = build_removal_report(with_repeated_spans(documents(spark, rows))).collect()
    assert to_multiset(report) == to_multiset(
        brute_force.find_repeated_bytes(rows, 400)
    )
    removed_counts = {row.doc_id: row.n_removed for row in report}
    assert [removed_counts[doc_id] for doc_id in (1, 2, 3, 4, 8, 9)] == [
        400,
        400,
        0,
        0,
        0,
        401,
    ]


def test_splitting_skewed_passage_groups_preserves_results(spark):
    passage = prose("common", 30)
    rows = [
        (n, f"{prose(n, 20)} {passage[: 30 + n]} {prose(-n - 1.5, 20)}")
        for n in range(150)
    ]
    annotated_df = with_repeated_spans(documents(spark, rows), 64, max_suffixes=60)
    assert to_multiset(build_removal_report(annotated_df)) == to_multiset(
        brute_force.find_repeated_bytes(rows, 64)
    )


def test_51_word_repeats_below_byte_threshold_are_reported_but_not_removed(
    spark, as_if_large, tmp_path
):
    at_min, below_min = (
        " ".join(f"{n_words}{n:03}" for n in range(n_words)) for n_words in (51, 50)
    )
    single_letters = " ".join(ascii_letters[:51])
    passages = [
        at_min,
        at_min.replace(" ", "\r\n"),
        below_min,
        below_min,
        single_letters,
        single_letters,
    ]
    rows = make_edge_case_rows() + [
        (n, f"<{n} {passage} {n}>") for n, passage in enumerate(passages)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.repeated_bytes(spark, str(tmp_path)).collect()
    byte_counts = {row.doc_id: (row.n_removed, row.n_phrase_bytes) for row in report}
    assert [byte_counts[n] for n in range(6)] == [
        (0, 305),
        (0, 355),
        (0, 0),
        (0, 0),
        (0, 101),
        (0, 101),
    ]
    assert to_multiset(report) == to_multiset(
        brute_force.find_repeated_bytes_and_phrases(rows, 400, 51)
    )


def test_splitting_skewed_phrase_groups_preserves_results(spark):
    passage = prose("common", 30)
    rows = [
        (n, f"{prose(n, 20)} {passage[: 30 + n]} {prose(-n - 1.5, 20)}")
        for n in range(150)
    ]
    annotated_df = with_repeated_spans_and_phrases(
        documents(spark, rows), 400, 16, max_suffixes=20
    )
    report_df = build_removal_report(annotated_df, count_span_bytes("phrases"))
    assert to_multiset(report_df) == to_multiset(
        brute_force.find_repeated_bytes_and_phrases(rows, 400, 16)
    )


def test_removes_whole_utf8_characters_and_preserves_other_columns(spark):
    # In UTF-8, the letters before the repeat share a last byte and those after share a first byte.
    rows = [
        (1, "aé shared words éb"),
        (2, "cũ shared words èd"),
        (3, None),
        (4, "short"),
    ]
    annotated_df = with_repeated_spans(documents(spark, rows), 10)
    assert set(annotated_df.columns) == {"doc_id", "text", *CONFLICTING_COLUMN_NAMES}
    cleaned_texts = dict(annotated_df.select("doc_id", kept_text()).collect())
    assert cleaned_texts == {1: "a" + "b", 2: "c" + "d", 3: None, 4: "short"}


def test_empty_table_and_invalid_min_length(spark):
    assert build_removal_report(with_repeated_spans(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="positive length"):
        with_repeated_spans(documents(spark, []), 0)


def test_empty_table_has_no_phrases(spark):
    assert with_repeated_spans_and_phrases(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = brute_force.find_repeated_bytes_and_phrases(rows, 400, 51)
    assert to_multiset(queries.repeated_bytes(spark, small_dir)) == to_multiset(
        expected
    )
