"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

A chunk tokenizes differently from the full text near its edges, but adjacent chunks realign within
their overlap. They are merged at a shared token boundary that the tokenizer guarantees is stable.
If any overlap has no such boundary, the document is split again with a larger overlap.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.tasks import (
    Batches,
    TextFunction,
    decoded,
    rebatch_by_bytes,
    map_text_column,
    to_utf8_bytes,
)
from creditloom.llm.vocabularies import Vocabulary
from creditloom.operators.hot_keys import get_shuffle_partitions
from creditloom.sources.scratch import stage_as_parquet, working_tables

_OVERLAP_GROWTH_FACTOR = 8
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_SCHEMA = pa.schema(
    {"row": pa.int64(), "start": pa.int64(), "tokens": pa.int64()}
    | {"head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_size: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``.

    Chunks start every ``chunk_size`` characters and overlap by ``overlap`` characters. Texts of up
    to ``chunk_size`` bytes are counted whole, without a shuffle. Neither parameter affects the
    counts. Null text is treated as empty, and null or duplicate ids are passed through unchanged.
    """
    if not 0 < overlap <= chunk_size:
        raise ValueError("The overlap must be positive and no longer than a chunk")

    def make_token_counter() -> TextFunction:
        tokenizer = vocabulary.tokenizer()
        return lambda texts: pa.array(
            [len(ids) for ids in tokenizer.ids(texts)], pa.int64()
        )

    n_bytes = F.length(to_utf8_bytes()).cast("long").alias("n_bytes")
    texts_df = docs_df.select("doc_id", n_bytes, "text")
    is_long = F.col("n_bytes") > chunk_size
    n_tokens = map_text_column(make_token_counter, "long").alias("n_tokens")
    count_dfs = [texts_df.where(~is_long).select("doc_id", "n_bytes", n_tokens)]

    with working_tables(docs_df.sparkSession) as stage:
        pending_df = stage(
            texts_df.where(is_long).withColumn("row", F.monotonically_increasing_id())
        )
        while not pending_df.isEmpty():
            stride = max(chunk_size, overlap)
            encoded_df = _encode_chunks(
                _split_into_chunks(pending_df, stride, overlap),
                vocabulary,
                stride,
                overlap,
            )
            totals_df = stage_as_parquet(
                pending_df.drop("text").join(_merge_chunk_counts(encoded_df), "row")
            )
            count_dfs.append(totals_df.where(F.isnotnull("n_tokens")).drop("row"))
            if (unaligned_df := totals_df.where(F.isnull("n_tokens"))).isEmpty():
                break
            pending_df = stage(pending_df.join(unaligned_df, "row", "left_semi"))
            overlap *= _OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, count_dfs)


def _split_into_chunks(texts_df: DataFrame, stride: int, overlap: int) -> DataFrame:
    def split_texts(batches: Batches) -> Batches:
        for batch in batches:
            for row_id, raw_text in zip(batch["row"].to_pylist(), batch["text"]):
                text = decoded(raw_text.as_py())
                starts = range(0, max(len(text) - overlap, 1), stride)
                chunks = [text[start : start + stride + overlap] for start in starts]
                yield pa.record_batch(
                    {"row": [row_id] * len(starts), "start": starts, "text": chunks}
                )

    return (
        texts_df.select("row", to_utf8_bytes().alias("text"))
        .mapInArrow(split_texts, "row long, start long, text string")
        .repartition(get_shuffle_partitions(texts_df.sparkSession), "row", "start")
    )


def _encode_chunks(
    chunks_df: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Count each chunk's ``tokens`` and find the stable boundaries in its two overlaps.

    ``head`` and ``tail`` map each boundary's position to the chunk's token count before it.
    """

    def encode(batches: Batches) -> Batches:
        tokenizer = None
        for batch in rebatch_by_bytes(batches):
            tokenizer = tokenizer or vocabulary.tokenizer()
            # Skip positions near a chunk edge, where the split may have changed the tokenization.
            margin = tokenizer.reach
            search_ranges = [
                range(pos + margin, pos + overlap - margin) for pos in (0, stride)
            ]
            rows = batch.to_pylist()
            for row in rows:
                row["tokens"], boundary_maps = tokenizer.boundaries(
                    row["text"], search_ranges
                )
                row["head"], row["tail"] = (
                    [(row["start"] + pos, count) for pos, count in boundaries.items()]
                    for boundaries in boundary_maps
                )
            yield pa.RecordBatch.from_pylist(rows, _ENCODED_SCHEMA)

    return chunks_df.mapInArrow(encode, from_arrow_schema(_ENCODED_SCHEMA))


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Compute ``n_tokens`` per text, or null if two adjacent chunks share no stable boundary."""
    next_head = F.lead("head").over(Window.partitionBy("row").orderBy("start"))
    boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("following"))
    )
    token_delta = F.try_element_at("tail", boundary) - F.try_element_at(
        "following", boundary
    )
    return (
        encoded_df.withColumn("following", next_head)
        .withColumn(
            "share",
            F.when(F.isnull("following"), F.col("tokens")).otherwise(token_delta),
        )
        .groupBy("row")
        .agg(F.when(F.every(F.isnotnull("share")), F.sum("share")).alias("n_tokens"))
    )
