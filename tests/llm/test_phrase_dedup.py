"""Test repeated phrase removal against a brute-force count of all word n-grams."""

from creditloom.llm import queries
from creditloom.llm.phrase_dedup import remove_repeated_phrases
from tests.comparing import assert_matches_reference
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    edited,
    make_edge_case_rows,
    prose,
    read_table_rows,
)


def test_handles_edge_cases_and_phrases_near_min_length(spark):
    at_min = prose(1, 35)
    below_min = prose(2, 34)
    base = prose(3, 900)
    rows = make_edge_case_rows() + [
        (1, f"before {at_min} after"),
        (2, "earlier\n" + at_min.replace(" ", " \t\r\n") + "\x0blater"),
        (3, f"before {below_min} after"),
        (4, f"earlier {below_min} later"),
        (5, f"glued{at_min} and {at_min}glued and {at_min.upper()}"),
        (6, base),
        (7, edited(base, 1, 12)),
        (8, "b " * 35),
        (9, "c " * 36),
    ]
    cleaned_rows = remove_repeated_phrases(documents(spark, rows)).collect()
    assert to_multiset(cleaned_rows) == to_multiset(
        brute_force.repeated_phrases(rows, 35)
    )
    removed_counts = {row.doc_id: row.n_removed for row in cleaned_rows}
    assert [removed_counts[doc_id] for doc_id in (1, 2, 3, 4, 5, 8, 9)] == [
        35,
        35,
        0,
        0,
        0,
        0,
        36,
    ]


def test_handles_small_shards_frequent_passage_and_many_duplicates(spark, as_if_large):
    passage = prose("common", 30)
    rows = [
        (n, f"{prose(n, 20)} {passage[: 30 + n]} {prose(-n - 1.5, 20)}")
        for n in range(150)
    ]
    rows += [(1000 + n, prose("copied", 400)) for n in range(80)]
    cleaned_df = remove_repeated_phrases(
        documents(spark, rows), 16, shard_bytes=2000, max_windows=30
    )
    assert to_multiset(cleaned_df) == to_multiset(
        brute_force.repeated_phrases(rows, 16)
    )


def test_empty_table(spark):
    assert remove_repeated_phrases(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (*fields, brute_force.sha256(cleaned_text.encode()))
        for *fields, cleaned_text in brute_force.repeated_phrases(rows, 35)
    ]
    result_df = queries.repeated_phrases(spark, small_dir)
    assert to_multiset(result_df) == to_multiset(expected)
    assert_matches_reference(result_df, "repeated_phrases", small_dir)
