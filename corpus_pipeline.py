"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import decontamination, jaccard_join, packing, quality, suffix_dedup
from creditloom.llm.tables import read
from creditloom.llm.vocabularies import read_vocabulary
from creditloom.sources.scratch import stage_as_parquet, working_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    model = quality.learn_quality(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact or near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or more than 50 words.

    Updates ``n_chars`` to match. Documents that become empty are dropped, while those that were
    already null or empty are kept.
    """
    # Nest the other columns in a struct so the operator's output columns cannot overwrite them.
    passthrough = F.struct("*").dropFields("text").alias("own")
    annotated_df = suffix_dedup.with_repeated_passages(docs.select("text", passthrough))
    has_repeats = F.size("repeats") > 0
    deduped_df = annotated_df.withColumn("text", suffix_dedup.kept_text())
    deduped_df = deduped_df.filter(~has_repeats | (F.col("text") != ""))
    columns = {name: F.col("own")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_repeats, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by any item of the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 1024-token sequences and return one row per segment with its position and ``ids``."""
    sequences = packing.pack_documents(docs, read_vocabulary(packing.TOKENIZER))
    return packing.explode_pieces(sequences)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stage_as_parquet(final_stage(spark, docs, sf_dir))
