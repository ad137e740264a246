"""Test the quality classifier with finite-difference gradient checks and held-out documents."""

import zlib

import numpy as np

from creditloom.llm import convnet, queries
from creditloom.llm.quality import filter_by_quality, learn_quality, with_quality
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def shouted(seed, n_words):
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return prose(seed, n_words).upper().replace(" ", "!! ")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = (param.shape for param in convnet.init_network(rng))
    network = convnet.ByteConvNet(*(rng.normal(0, 0.2, shape) for shape in shapes))
    chunks = rng.integers(0, 255, (4, 1, convnet.CHUNK_BYTES), np.uint8)
    targets = np.array([0, 1, 1, 0])

    def compute_loss(model):
        probabilities = model.probabilities([chunk.tobytes() for chunk in chunks])
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    for name, gradient in zip(network._fields, network.gradients(chunks, targets)):
        weights, delta = getattr(network, name), rng.normal(0, 1e-7, gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: weights + sign * delta}) for sign in (1, -1)
        )
        assert np.isclose(
            (compute_loss(network_plus) - compute_loss(network_minus)) / 2,
            (gradient * delta).sum(),
            1e-4,
            1e-14,
        )


def test_chunks_cover_every_convolution_window():
    for size in (0, 1, 95, 96, 97, 186, 187, 1000):
        _, starts, _ = convnet.index_chunks([bytes(size)])
        max_offset = convnet.CHUNK_BYTES - convnet.FILTER_BYTES
        window_starts = {
            start + offset for start in starts for offset in range(max_offset + 1)
        }
        assert window_starts == set(
            range(max(size - convnet.FILTER_BYTES, max_offset) + 1)
        )


def test_handles_edge_case_rows_and_labels_and_low_quality_suffix(spark):
    train_rows = [
        (doc_id, (shouted, prose)[doc_id % 2](doc_id, 60)) for doc_id in range(40)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (77, 0),
    ]
    low_quality_suffix_row = (50, f"{prose(50, 1000)} {shouted(50, 20_000)}")
    docs_df = documents(
        spark, [*train_rows, low_quality_suffix_row, *make_edge_case_rows()]
    )
    network = learn_quality(
        docs_df, labels(spark, [*label_rows, (9001, 0), (9011, 1)]), steps=60
    )
    rows = (
        with_quality(docs_df, network).select("doc_id", "score", "predicted").collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert (
        np.isclose(scores[9001], scores[9002])
        and scores[50] < 0.1
        and scores[9010] > 0.9
    )
    filtered_df = filter_by_quality(docs_df, network)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(row.doc_id,) for row in rows if row.predicted]
    )


def test_every_label_affects_model_trained_on_multiple_shards(spark):
    docs_df = documents(spark, [(doc_id, prose(doc_id, 30)) for doc_id in range(4)])

    def train_network(flipped_id):
        label_rows = [
            (doc_id, (doc_id + (doc_id == flipped_id)) % 2) for doc_id in range(4)
        ]
        return learn_quality(
            docs_df, labels(spark, label_rows), max_examples=2, steps=2
        )

    baseline = train_network(None)
    assert not any(
        all(map(np.array_equal, baseline, train_network(doc_id))) for doc_id in range(4)
    )


def test_training_uses_every_chunk_and_weights_texts_equally(monkeypatch):
    texts = [b"", *(prose(size, size).encode() for size in (3, 40, 130, 5000))]
    seen_chunks = set()
    total_weights = np.zeros(len(texts))
    gradients = convnet.ByteConvNet.gradients

    def spy_gradients(network, chunks, targets, sample_weights):
        seen_chunks.update(map(bytes, chunks.reshape(-1, convnet.CHUNK_BYTES)))
        np.add.at(total_weights, (4 * targets).astype(int), sample_weights)
        return gradients(network, chunks, targets, sample_weights)

    monkeypatch.setattr(convnet.ByteConvNet, "gradients", spy_gradients)
    convnet.train(
        convnet.init_network(np.random.default_rng(0)), texts, np.arange(5) / 4, seed=0
    )
    view, starts, _ = convnet.index_chunks(texts)
    assert seen_chunks == set(map(bytes, view[starts]))
    assert np.allclose(total_weights, total_weights[0])


def test_model_averaged_across_shards_classifies_unseen_texts(spark):
    rows = [(doc_id, (shouted, prose)[doc_id % 2](doc_id, 60)) for doc_id in range(200)]
    docs_df = documents(spark, rows)
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(150)]
    network = learn_quality(
        docs_df, labels(spark, label_rows), max_examples=40, steps=60
    )
    assert to_multiset(
        filter_by_quality(docs_df, network).select("doc_id", "text")
    ) == to_multiset(rows[1::2])


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "text")])
    network = learn_quality(docs_df, labels(spark, []))
    assert with_quality(docs_df, network).first().score == 0.5
    assert with_quality(docs_df.limit(0), network).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    label_by_doc = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.document_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in label_by_doc]
    assert (
        np.mean([row.predicted == label_by_doc[row.doc_id] for row in held_out_rows])
        >= 0.95
    )
