"""Test decontamination components against reference implementations and injected leaks."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as some

from creditloom.llm import latent, queries
from creditloom.llm.decontamination import (
    LeakRule,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from creditloom.llm.latent import top_singular_vectors
from tests.llm.corpora import (
    to_multiset,
    documents,
    edited,
    make_edge_case_rows,
    prose,
    read_table_rows,
)

WORD_PATTERN = r"\w+"
WORDS_STRATEGY = some.lists(some.integers(0, 4), max_size=80)


def benchmark(spark, rows):
    return spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    ).coalesce(1)


@settings(deadline=None, database=None, derandomize=True)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_common_subsequence_length_matches_dynamic_programming(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = table[i, j] + (left[i] == right[j])
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1], table[i + 1, j])
    assert common_subsequence_length(left, right) == table[-1, -1]


def test_randomized_svd_matches_exact_top_singular_vectors():
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(300, 60)) * 0.8 ** np.arange(60)).astype(np.float32)
    actual = top_singular_vectors(
        lambda basis: matrix.T @ (matrix @ basis), (60, 20), 8
    )
    assert np.allclose(
        np.abs(np.linalg.svd(matrix).Vh[:8] @ actual), np.eye(8), atol=0.01
    )


def test_sketch_reconstructs_gram_matrix_of_all_passages(spark):
    texts = [prose(seed, 3 * seed, ("ta", "ri")).encode() for seed in range(60)]
    texts_df = spark.createDataFrame(
        [(text,) for text in texts], "text binary"
    ).coalesce(3)
    words = latent.split_normalized_words(texts)
    passages = latent.split_passages(words, latent.PASSAGE_WORDS)
    tf_idf, basis = latent.fit_space(
        latent.count_terms(texts_df), texts_df, words, passages, 64
    )
    columns, weights = tf_idf.rows(words, passages)
    matrix = np.zeros((len(columns), len(basis)))
    np.add.at(matrix, (np.arange(len(matrix))[:, None], columns), weights)
    sketch = latent.sketch_corpus(texts_df, tf_idf, (len(basis), len(basis)))
    assert np.allclose(sketch @ sketch.T, matrix.T @ matrix / len(matrix), atol=1e-5)


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark, monkeypatch):
    row_counts = []
    sum_over_tasks = latent.sum_over_tasks

    def spy_sum_over_tasks(df, *args):
        row_counts.append(df.count())
        return sum_over_tasks(df, *args)

    monkeypatch.setattr(latent, "sum_over_tasks", spy_sum_over_tasks)
    item = prose("item", 40)
    filler = prose("filler", 8000)
    rows = [(0, item), *((doc_id, f"{doc_id} {filler}") for doc_id in range(1, 100))]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, [(1, item, None)]))
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset([(0, 1)])
    assert set(row_counts) == {len(rows)}


def test_handles_edge_cases_edited_items_and_answers(spark):
    item = prose("item", 40)
    question = prose("question", 40)
    long_item = prose("long item", 600)
    items = [
        (1, item, None),
        (1, item, None),
        (2, question, "forty two"),
        (None, long_item, None),
    ]
    items += [(3, None, None), (4, "", "one"), (5, "one", None)]
    edited_question = edited(question, 1, 17)
    contaminated_rows = [
        (1, item),
        (2, f"{prose(1, 3000)} “{item.upper().replace(' ', '… ')}”"),
        (3, f"{prose(2, 70)} {edited(item, 1, 10)} {prose(3, 70)}"),
        (4, f"{prose(4, 50)} {edited_question}? Forty-two."),
        (None, f"{prose(5, 50)} {long_item}"),
    ]
    clean_rows = make_edge_case_rows() + [
        (5, f"{prose(6, 50)} {edited_question}"),
        (6, " ".join(item.split()[::-1])),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(spark, items)
    leaks_df = find_leaks(docs_df, benchmark_df).select(
        "doc_id", "item_id", "common_share"
    )
    assert to_multiset(leaks_df) == to_multiset(
        [(1, 1, 1), (2, 1, 1), (3, 1, 0.75), (4, 2, 0.575), (None, None, 1)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, LeakRule(block_bytes=3000))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)


def test_recall_of_edited_items_with_far_more_items_than_dimensions(spark, sample_dir):
    rng = random.Random(1)
    words = " ".join(
        text for (text,) in read_table_rows(sample_dir, "documents", "text")
    ).split()

    def make_text(n_words):
        return " ".join(rng.choices(words, k=n_words))

    items = [(item_id, make_text(rng.randint(15, 90)), None) for item_id in range(1200)]
    rows = [
        (
            item_id,
            f"{make_text(99)} {edited(item, item_id, item.count(' ') // 5)} {make_text(77)}",
        )
        for item_id, item, _ in items[:300]
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, items)).collect()
    assert all(row.doc_id == row.item_id for row in leaks)
    assert len(leaks) >= 0.97 * len(rows)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, prose(1, 40))])
    benchmark_df = benchmark(spark, [(1, prose(1, 40), None)])
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1


def test_sample_corpus_leaks_match_substring_search(spark, sample_dir):
    docs, items = (
        [
            (key, f" {' '.join(re.findall(WORD_PATTERN, text.casefold()))} ")
            for key, text in rows
        ]
        for rows in (
            read_table_rows(sample_dir, "documents", "doc_id", "text"),
            read_table_rows(sample_dir, "benchmark", "item_id", "text"),
        )
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in items
        if item_text in text
    ]
    leaks_df = queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
    assert expected and to_multiset(leaks_df) == to_multiset(expected)
