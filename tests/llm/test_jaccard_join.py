"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa

from creditloom.llm import queries
from creditloom.llm.incidence import count_pairwise_overlaps, build_shingle_sets
from creditloom.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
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


def test_pairwise_overlaps_count_sparse_and_dense_columns():
    rng = np.random.default_rng(1)
    matrix = rng.random((200, 900)) < rng.choice([0.003, 0.02, 0.6], 900)
    overlaps = count_pairwise_overlaps(
        pa.array(np.nonzero(matrix)[1]), matrix.sum(axis=1)
    )
    assert (np.triu(overlaps, 1) == np.triu(matrix.astype(int) @ matrix.T, 1)).all()


def test_words_differing_in_one_byte_or_length_yield_distinct_shingles():
    words = {b"a" * size for size in range(1, 40)} | {
        bytes(size) for size in range(1, 40)
    }
    words |= {
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(30)
    }
    assert len(build_shingle_sets([b" ".join(words)], 1)[0]) == len(words)


def test_handles_edge_cases_transitive_matches_and_pairs_at_threshold(
    spark, as_if_large
):
    def make_text(prefix, start, stop):
        return " ".join(f"{prefix}{i}" for i in range(start, stop))

    rows = make_edge_case_rows() + [
        (1, make_text("a", 0, 104)),
        (2, make_text("a", 0, 79)),
        (3, make_text("b", 0, 104)),
        (4, make_text("b", 0, 78)),
        (5, "Two Words"),
        (6, "two\nwords "),
        (7, "ÉTÉ"),
        (8, "été"),
        (9, edited(prose("no id", 90), 1, 1)),
        (10, edited(prose("other text", 100), 1, 1)),
        *(
            (120 - step, make_text("c", 10 * step, 10 * step + 100))
            for step in range(20)
        ),
        *((200 + i, prose("copied", 50)) for i in range(60)),
    ]
    groups = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert to_multiset(groups) == to_multiset(brute_force.cluster_by_jaccard(rows))
    component_by_doc = {row.doc_id: row.component_id for row in groups}
    assert [component_by_doc[doc_id] for doc_id in (2, 4, 6, 8, 120, 9002)] == [
        1,
        4,
        5,
        8,
        101,
        9002,
    ]


def test_finds_all_matches_in_large_candidate_groups(spark):
    rng, rows = random.Random(5), []
    for i in range(160):
        rows.append((i, " ".join(f"w{word}" for word in rng.sample(range(26), 14))))
    rows += [(500 + i, edited(prose("base", 200), i, 4)) for i in range(100)]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), JaccardConfig(words=1, block_entries=200)
    )
    expected = brute_force.cluster_by_jaccard(rows, width=1)
    assert 100 < len({group for *_, group in expected}) < 160
    assert to_multiset(groups_df) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    base, other = prose(1, 200), prose(2, 200)
    expected = [
        (3, edited(base, 1, 2)),
        (7, other),
        (7, prose(3, 50)),
        (8, None),
        (9, ""),
        (None, "x"),
    ]
    docs_df = documents(
        spark, [*expected, (4, base), (5, base), (None, base), (7, other)]
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, small_dir):
    expected = brute_force.cluster_by_jaccard(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    result_df = queries.near_duplicate_documents(spark, small_dir)
    assert to_multiset(result_df) == to_multiset(expected)
    assert_matches_reference(result_df, "near_duplicate_documents", small_dir)
