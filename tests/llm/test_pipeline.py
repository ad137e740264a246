"""Test the corpus pipeline stage by stage on synthetic cases, and end to end."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    edited,
    make_edge_case_rows,
    prose,
    read_table_rows,
)


def test_each_stage_removes_expected_documents(spark, small_dir, sample_dir, tmp_path):
    high_quality_ids = {
        doc_id
        for doc_id, label in read_table_rows(small_dir, "labels", "doc_id", "quality")
        if label
    }
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    words = sorted(
        {
            word
            for doc_id in high_quality_ids
            for word in texts[doc_id].split()
            if word.islower()
        }
    )
    item = read_table_rows(small_dir, "benchmark", "text")[0][0]

    def make_text(seed, n_words):
        return " ".join(prose(seed, n_words, [f"{word} " for word in words]).split())

    # Use a document labeled as low quality from a corpus other than the training corpus.
    label_rows = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    low_quality_id = max(doc_id for doc_id, label in label_rows if not label)
    low_quality_text = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))[
        low_quality_id
    ]
    rows = [
        (1, make_text(1, 80)),
        (2, low_quality_text),
        (3, edited(make_text(1, 80), 1, 2)),
        (4, f"{make_text(4, 80)}\n{make_text(0, 40)}"),
        (5, f"{make_text(0, 40)}\t{make_text(5, 80)}"),
        (6, f"{make_text(6, 80)} {item}"),
        (7, make_text(0, 40)),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes, ids_after_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, small_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_dtypes
        ids_after_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id < 10").collect())
        )
    assert ids_after_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 5, 6],
        [1, 4, 5],
    ]
    expected_texts = [
        make_text(1, 80),
        f"{make_text(4, 80)}\n",
        f"\t{make_text(5, 80)}",
    ]
    expected = [(text, len(text)) for text in expected_texts]
    assert to_multiset(
        docs_df.filter("doc_id < 10").select("text", "n_chars")
    ) == to_multiset(expected)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, small_dir)
    assert to_multiset(pieces_df.filter("start = 0").select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_removes_repeated_passages_of_at_least_51_words_or_400_bytes(spark, small_dir):
    def make_passage(prefix, n_words):
        return " ".join(f"{prefix}{i:03}" for i in range(n_words))

    def make_long_word(seed, n_bytes):
        return prose(seed, n_bytes, "abcdefgh").replace(" ", "")[:n_bytes]

    at_min = [make_passage("é", 51), make_long_word(1, 400)]
    below_min = [make_passage("b", 50), make_long_word(2, 399)]
    assert len(at_min[0].encode()) < 400
    cases = list(zip("ABCDEFGH", 2 * (at_min + below_min)))
    rows = [
        (ord(delimiter), f"{delimiter}{passage}{delimiter}")
        for delimiter, passage in cases
    ]
    expected = [
        (ord(delimiter), delimiter + passage * (passage in below_min) + delimiter)
        for delimiter, passage in cases
    ]
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), small_dir
    )
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(expected)


def test_deduplicated_sample_corpus_has_no_repeated_51_word_passages(spark, sample_dir):
    def find_docs_with_repeats(texts, n_words):
        masks = brute_force.compute_duplicate_masks(
            [tuple(text.split()) for text in texts.values()], n_words
        )
        return {doc_id for doc_id, mask in zip(texts, masks) if mask.any()}

    before = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    cleaned_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, sample_dir)
    after = dict(cleaned_df.select("doc_id", "text").collect())
    assert find_docs_with_repeats(before, 51) and not find_docs_with_repeats(after, 51)
    clean_ids = before.keys() - find_docs_with_repeats(before, 35)
    assert clean_ids and all(after[doc_id] == before[doc_id] for doc_id in clean_ids)


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{small_dir}/{table}").limit(0).write.parquet(
            f"{tmp_path}/{table}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_removes_duplicates_and_leaks_from_sample_corpus(spark, small_dir):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    first_pieces_df = corpus_pipeline.run(spark, small_dir).filter("start = 0")
    retained_texts = [
        texts[row.doc_id] for row in first_pieces_df.select("doc_id").collect()
    ]
    assert (
        0.6 * len(texts)
        < len(retained_texts)
        == len(set(retained_texts))
        < 0.9 * len(texts)
    )
    items = [item for (item,) in read_table_rows(small_dir, "benchmark", "text")]
    assert not any(item in text for item in items for text in retained_texts)


def test_decontamination_fits_on_every_input_document(spark, tmp_path, monkeypatch):
    row_counts = []
    fit_space = corpus_pipeline.decontamination.fit_space

    def spy_fit_space(term_counts, texts_df, *args):
        row_counts.append(texts_df.count())
        return fit_space(term_counts, texts_df, *args)

    monkeypatch.setattr(corpus_pipeline.decontamination, "fit_space", spy_fit_space)
    item = prose("item", 40)
    filler = prose("filler", 8000)
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(0, item), *((doc_id, f"{doc_id} {filler}") for doc_id in range(1, 100))]
    clean_df = corpus_pipeline.drop_contaminated(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert to_multiset(clean_df.select("doc_id")) == to_multiset(
        [row[:1] for row in rows[1:]]
    )
    assert row_counts == [len(rows)]
