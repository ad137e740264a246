"""Queries that run each corpus operator with production settings on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import language, packing, quality, suffix_dedup
from creditloom.llm.decontamination import find_leaks
from creditloom.llm.embedding_dedup import find_near_duplicate_vectors
from creditloom.llm.jaccard_join import find_near_duplicate_groups
from creditloom.llm.phrase_dedup import remove_repeated_phrases
from creditloom.llm.tables import in_fold, read
from creditloom.llm.token_counts import count_tokens
from creditloom.llm.vocabularies import read_vocabulary


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    profiles = language.learn_languages(docs.filter(~held_out))
    predicted = language.with_language(docs, profiles)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and supporting evidence."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    network = quality.learn_quality(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    scored = quality.with_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), read_vocabulary(tokenizer)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity 0.98, group and representative flag."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = packing.TOKENIZER
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's placement."""
    docs = read(spark, data_dir, "documents")
    vocabulary = read_vocabulary(tokenizer)
    return packing.explode_pieces(packing.pack_documents(docs, vocabulary)).drop("ids")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing all repeated 400-byte substrings.

    A repeated passage of over 50 words can fall below that threshold, so ``n_phrase_bytes`` counts
    the bytes in all such passages, whether or not they are removed.
    """
    annotated = suffix_dedup.with_repeated_spans_and_phrases(
        read(spark, data_dir, "documents")
    )
    n_phrase_bytes = suffix_dedup.count_span_bytes("phrases").alias("n_phrase_bytes")
    return suffix_dedup.build_removal_report(annotated, n_phrase_bytes)


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing all repeated 35-word windows."""
    cleaned = remove_repeated_phrases(read(spark, data_dir, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.75 over five-word shingles."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))
