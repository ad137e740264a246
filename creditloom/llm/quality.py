"""Score document quality with a byte-level convolutional network trained on labelled data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.convnet import ByteConvNet, train, init_network
from creditloom.llm.joins import join_to_texts
from creditloom.llm.tasks import Batches, map_text_column, to_utf8_bytes
from creditloom.sources.scratch import working_tables

QUALITY_THRESHOLD = 0.3

_SHARD_BYTES = 1 << 24
# Weight averaging only works while the networks stay close to their shared initial weights.
_PARALLEL_LR_SCALE = 0.25


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    steps: int = 600,
    seed: int = 0,
) -> ByteConvNet:
    """Train a network to predict ``labels.quality`` (0 or 1) from ``text``, joined on ``doc_id``.

    Training uses the full text of every labelled document. Documents are hash-partitioned by id
    into enough shards to average at most ``max_examples`` documents and 16 MB each. The network is
    first trained from random weights on one shard for at least ``steps`` steps. Each shard then
    trains a copy for a full epoch, and the copies are averaged, weighted by document count.

    Label rows containing nulls are skipped, and multiple labels for an id are averaged. If several
    texts share an id, only one is used. With no training examples, the network scores every text
    as 0.5.
    """
    network = init_network(np.random.default_rng(seed))
    id_hash = F.xxhash64("doc_id", F.lit(seed))
    targets = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("y"))
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    with working_tables(docs.sparkSession) as stage:
        labelled = stage(join_to_texts(texts, targets, "doc_id", "inner"))
        stats = labelled.select(F.count("*"), F.sum(F.length("text")), F.min(id_hash))
        n_texts, n_bytes, min_hash = stats.first()
        if not n_texts:
            return network
        n_shards = max(-(-n_texts // max_examples), -(-n_bytes // _SHARD_BYTES))
        warmup_shard = labelled.filter(F.pmod(id_hash, n_shards) == min_hash % n_shards)
        network = _train_and_average_shards(
            warmup_shard.repartition(1), network, seed, min_steps=steps
        )
        if n_shards == 1:
            return network
        shards = labelled.repartition(n_shards, "doc_id")
        return _train_and_average_shards(shards, network, seed, pace=_PARALLEL_LR_SCALE)


def _train_and_average_shards(
    shards: DataFrame,
    network: ByteConvNet,
    seed: int,
    min_steps: int = 1,
    pace: float = 1.0,
) -> ByteConvNet:
    """Train a copy of the network on each partition, and collect only their weighted mean."""

    def train_partition(batches: Batches) -> Batches:
        texts, labels = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            labels += batch["y"].to_pylist()
        if texts:
            weights = train(
                network, texts, np.array(labels), seed, min_steps, pace
            ).flat()
            indices = np.arange(len(weights))
            n_texts = np.full(len(weights), len(texts))
            yield pa.record_batch(
                {"place": indices, "weight": weights, "n_texts": n_texts}
            )

    examples = shards.groupBy("doc_id", "y").agg(F.min("text").alias("text"))
    schema = "place long, weight float, n_texts long"
    shard_weights = examples.sortWithinPartitions("doc_id").mapInArrow(
        train_partition, schema
    )
    # Sum as decimals so the result does not depend on task completion order.
    total = F.sum(
        (F.col("weight").cast("double") * F.col("n_texts")).cast("decimal(28, 14)")
    )
    means = (
        shard_weights.groupBy("place")
        .agg(total.cast("double") / F.sum("n_texts"))
        .collect()
    )
    return network.with_weights(
        np.array([mean for _, mean in sorted(means)], np.float32)
    )


def quality_score(network: ByteConvNet) -> Column:
    """Return the probability that ``text`` is high quality, computed over the full text.

    A null text is scored like an empty one, as a single chunk of padding.
    """
    return map_text_column(
        lambda: lambda texts: pa.array(network.probabilities(texts)), "double"
    )


def with_quality(
    docs: DataFrame, network: ByteConvNet, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0)."""
    scored = docs.withColumn("score", quality_score(network))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, network: ByteConvNet, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(quality_score(network) >= threshold)
