"""Test recovery when every materialized step loses shuffle output and only some map tasks rerun.

All texts and conversation turns are synthetic test data.
"""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from creditloom.llm import chat, packing, suffix_dedup
from creditloom.llm.decontamination import find_leaks
from creditloom.llm.embedding_dedup import find_near_duplicate_vectors
from creditloom.llm.jaccard_join import find_near_duplicate_groups
from creditloom.llm.language import learn_languages
from creditloom.llm.phrase_dedup import remove_repeated_phrases
from creditloom.llm.projection_forest import ForestConfig
from creditloom.llm.quality import learn_quality
from creditloom.llm.token_counts import count_tokens
from creditloom.llm.vocabularies import read_vocabulary
from creditloom.sources import scratch
from creditloom.sources.files import write_parquet
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents, edited, prose
from tests.llm.test_chat import expected_digests, turns
from tests.llm.test_decontamination import benchmark
from tests.llm.test_embedding_dedup import make_vectors_at_cosine, embeddings
from tests.llm.test_language import make_examples_df
from tests.llm.test_quality import labels
from tests.llm.test_token_counts import expected_counts
from tests.llm.tokenizing import load_reference_encoder
from tests.test_recovery import unregister_first_map_outputs, get_shuffle_ids

TEXTS = [
    *[prose("copied", 150)] * 40,
    *(edited(prose("edited", 150), seed, 1) for seed in range(30)),
    *(f"{prose(seed, 90)} {prose('quoted', 90)}" for seed in range(30)),
    None,
]
ROWS = list(enumerate(TEXTS))


@pytest.fixture
def lost():
    """Track the IDs of shuffles that have lost map output."""
    return []


@pytest.fixture
def after_a_loss(spark, as_if_large, configure, lost):
    """Return a function that runs a DataFrame's shuffles and drops some map output from each."""
    configure({"spark.sql.shuffle.partitions": "2"})
    tracker = spark._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss(df):
        existing_ids = get_shuffle_ids(spark)
        final_rdd = df._jdf.queryExecution().toRdd()
        completed_ids = list(
            filter(
                tracker.getNumAvailableOutputs, get_shuffle_ids(spark) - existing_ids
            )
        )
        unregister_first_map_outputs(spark, completed_ids)
        lost.extend(completed_ids)
        jdf = spark._jsparkSession.internalCreateDataFrame(
            final_rdd, df._jdf.schema(), False
        )
        return DataFrame(jdf, spark)

    return inject_shuffle_loss


@pytest.fixture
def despite_losses(after_a_loss, lost, monkeypatch):
    """Inject shuffle loss into every scratch write and return a collector that also injects it."""

    def collect_with_shuffle_loss(df):
        rows = to_multiset(after_a_loss(df))
        assert lost
        return rows

    def write_with_shuffle_loss(df, path):
        return write_parquet(after_a_loss(df), path)

    monkeypatch.setattr(scratch, "write_parquet", write_with_shuffle_loss)
    return collect_with_shuffle_loss


@pytest.fixture
def fitted_despite_losses(spark, after_a_loss, lost, monkeypatch):
    """Return a function that fits a model with shuffle loss injected into every ``collect``."""
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def fit_with_shuffle_loss(fit, *tables, **kwargs):
        with monkeypatch.context() as patch:
            patch.setattr(
                dataframe_cls, "collect", lambda df: original_collect(after_a_loss(df))
            )
            model = fit(*tables, **kwargs)
        assert lost
        return model

    return fit_with_shuffle_loss


def test_near_duplicate_documents(spark, despite_losses):
    result_df = find_near_duplicate_groups(documents(spark, ROWS))
    assert despite_losses(result_df) == to_multiset(
        brute_force.cluster_by_jaccard(ROWS)
    )


def test_repeated_bytes(spark, despite_losses):
    result_df = suffix_dedup.build_removal_report(
        suffix_dedup.with_repeated_spans(documents(spark, ROWS))
    )
    assert despite_losses(result_df) == to_multiset(
        brute_force.find_repeated_bytes(ROWS, 400)
    )


def test_repeated_phrases(spark, despite_losses):
    result_df = remove_repeated_phrases(documents(spark, ROWS), shard_bytes=10_000)
    assert despite_losses(result_df) == to_multiset(
        brute_force.repeated_phrases(ROWS, 35)
    )


def test_near_duplicate_vectors(spark, despite_losses):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate(
        [base, make_vectors_at_cosine(base, 0.999, rng), np.tile(base[0], (60, 1))]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), plan=ForestConfig(trees=2, leaf_size=40)
    )
    assert despite_losses(result_df) == to_multiset(brute_force.cluster_by_cosine(rows))


def test_token_counts(spark, despite_losses):
    tokenizer_file = "piece_bpe_32k.model"
    result_df = count_tokens(
        documents(spark, ROWS),
        read_vocabulary(tokenizer_file),
        chunk_size=300,
        overlap=80,
    )
    assert despite_losses(result_df) == to_multiset(
        expected_counts(ROWS, tokenizer_file)
    )


def test_multipart_conversations(spark, despite_losses):
    rows = [
        (min(turn, 9), turn, ("user", "assistant")[turn % 2], text)
        for turn, text in ROWS
    ]
    parts_df = chat.format_conversations(turns(spark, rows), turns_per_part=7)
    result_df = chat.compute_conversation_digests(parts_df).drop("formatted_chars")
    assert despite_losses(result_df) == to_multiset(list(expected_digests(rows)))


def test_language_prototypes(spark, fitted_despite_losses):
    train_df = make_examples_df(
        spark, [("ab"[doc_id % 2], text) for doc_id, text in ROWS]
    )
    profiles = fitted_despite_losses(learn_languages, train_df)
    assert np.array_equal(profiles.prototypes, learn_languages(train_df).prototypes)


def test_quality_classifier(spark, fitted_despite_losses):
    tables = documents(spark, ROWS), labels(
        spark, [(doc_id, doc_id % 2) for doc_id, _ in ROWS]
    )
    network = fitted_despite_losses(learn_quality, *tables, max_examples=50, steps=5)
    assert all(
        map(np.array_equal, network, learn_quality(*tables, max_examples=50, steps=5))
    )


def test_benchmark_leaks(spark, fitted_despite_losses):
    benchmark_df = benchmark(
        spark, [(1, prose("quoted", 90), None), (2, prose("unseen", 90), None)]
    )
    leaks_df = fitted_despite_losses(find_leaks, documents(spark, ROWS), benchmark_df)
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        [(doc_id, 1) for doc_id in range(70, 100)]
    )


def test_packing_shuffled_documents(spark, despite_losses):
    docs_df = documents(spark, ROWS).repartition(2, "doc_id")
    encode = load_reference_encoder(packing.TOKENIZER)
    pieces_df = packing.explode_pieces(
        packing.pack_documents(docs_df, read_vocabulary(packing.TOKENIZER))
    )
    pieces = sorted(
        despite_losses(pieces_df.select("doc_id", "start", "ids")).elements()
    )
    ids = np.frombuffer(b"".join(token_bytes for _, _, token_bytes in pieces), "<u4")
    assert ids.tolist() == [
        token_id for _, text in ROWS for token_id in (*encode(text), 0)
    ]
