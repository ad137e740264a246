"""Join and block-pairing helpers that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.skew import salted_join

TILE_COLUMNS = ("low_block", "high_block")

_MAX_BROADCAST_ROWS = 200_000


def join_to_texts(
    texts: DataFrame, annotations: DataFrame, key: str, how: str
) -> DataFrame:
    """Join ``texts`` to a narrow table with at most one row per text.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    return salted_join(texts, annotations.hint("shuffle_hash"), [key], how)


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a materialized lookup table that holds a few statistics per oversized group.

    Broadcast the table if its row count is small enough; otherwise use a salted join.
    """
    if lookup.count() <= _MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def replicate_to_tiles(df: DataFrame, n_blocks: Column, n_leading: Column) -> DataFrame:
    """Replicate each row to every tile (block pair) that includes its ``block``.

    A group has ``n_blocks`` blocks. Each of the first ``n_leading`` blocks is paired with itself and
    every other block. The remaining blocks are not paired with each other.
    """
    block = F.col("block")
    partner_blocks = F.sequence(
        F.lit(0), F.when(block < n_leading, n_blocks).otherwise(n_leading) - 1
    )
    tile = (F.least(block, "partner"), F.greatest(block, "partner"))
    replicated = df.withColumn("partner", F.explode(partner_blocks))
    return replicated.withColumns(dict(zip(TILE_COLUMNS, tile))).drop("partner")
