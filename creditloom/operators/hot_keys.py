"""Sample-based detection of hot keys, which have too many rows for a single task."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HotKeys = Mapping[int, int]
"""Maps each hot key's hash to its number of salt buckets."""

HotValues = Mapping[int, object]
"""Maps each single-column hot key's hash to the key value."""

NO_HOT_KEYS: HotKeys = MappingProxyType({})

SAMPLE_FRACTION_SETTING = "spark.creditloom.skew.sampleFraction"
MIN_SAMPLED_ROWS = 20
_DEFAULT_SAMPLE_FRACTION = "0.01"
_SALT_BUCKETS_PER_PARTITION = 4


def sample_fraction(spark: SparkSession) -> float:
    """Return the fraction of rows to sample for partitioning decisions."""
    return float(spark.conf.get(SAMPLE_FRACTION_SETTING, _DEFAULT_SAMPLE_FRACTION))


def sample_for_partitioning(df: DataFrame) -> DataFrame:
    """Sample rows for partitioning decisions. The sample never affects query results."""
    return df.sample(fraction=sample_fraction(df.sparkSession), seed=1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def piece_count(spark: SparkSession) -> int:
    """Return the bucket count for a whole table, using several per partition to balance load."""
    return get_shuffle_partitions(spark) * _SALT_BUCKETS_PER_PARTITION


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys estimated to exceed a quarter of an average shuffle partition."""
    return _estimate_salt_counts(df.select(*keys), F.xxhash64(*keys))


def find_hot_values(df: DataFrame, key: str) -> HotValues:
    """Find a column's hot key values. Each repeats in the sample, so it is a known duplicate."""
    return dict(
        _estimate_salt_counts(df.select(key), F.struct(F.xxhash64(key), key)).keys()
    )


def lookup_hot_values(df: DataFrame, key: str, hot_keys: HotKeys) -> HotValues:
    """Look up the values of the hot keys that occur in ``df``."""
    return dict(
        df.filter(is_hot(hot_keys, [key]))
        .select(F.xxhash64(key), key)
        .distinct()
        .collect()
    )


def find_hot_keys_after_join(
    df: DataFrame, key: str, join_key: str, hot_keys: HotKeys
) -> HotKeys:
    """Find the values of ``key`` that become hot through join fan-out.

    ``hot_keys`` describes the skew of ``join_key`` in the other table.
    """
    if not hot_keys:
        return NO_HOT_KEYS
    fanout_df = df.filter(F.isnotnull(join_key) & is_hot(hot_keys, [join_key]))
    salt_count = F.max(F.expr(salt_count_sql(hot_keys, [join_key]))).alias("pieces")
    salt_counts_df = fanout_df.groupBy(F.xxhash64(key)).agg(salt_count)
    return dict(
        salt_counts_df.orderBy(F.desc("pieces")).take(piece_count(df.sparkSession))
    )


def is_hot(hot_keys: HotKeys, keys: Sequence[str]) -> Column:
    """Return a boolean column indicating whether the row's key is hot."""
    return F.expr(_key_hash_in_sql(hot_keys, keys)) if hot_keys else F.lit(False)


def salt_count_sql(hot_keys: HotKeys, keys: Sequence[str]) -> str:
    """Build a SQL expression for the key's salt bucket count, which is 1 unless the key is hot.

    A non-hot key costs one hash set lookup, regardless of the number of hot keys.
    """
    if not hot_keys:
        return "1L"
    hashes_by_count = groupby(
        sorted(hot_keys, key=hot_keys.get, reverse=True), hot_keys.get
    )
    cases = " ".join(
        f"WHEN {_key_hash_in_sql(hashes, keys)} THEN {count}L"
        for count, hashes in hashes_by_count
    )
    return f"if({_key_hash_in_sql(hot_keys, keys)}, CASE {cases} ELSE 1L END, 1L)"


def _key_hash_in_sql(hashes: Iterable[int], keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def _estimate_salt_counts(df: DataFrame, group_expr: Column) -> dict:
    """Estimate from a sample the salt bucket count for each group larger than one bucket."""
    sample_df = sample_for_partitioning(df).select(group_expr.alias("group"))
    counts_df = (
        sample_df.rollup("group").count().filter(F.col("count") > MIN_SAMPLED_ROWS)
    )
    # Fewer than num_buckets groups can exceed one bucket, so this limit captures all of them.
    num_buckets = piece_count(df.sparkSession)
    top_counts = dict(counts_df.orderBy(F.desc("count")).take(num_buckets + 1))
    bucket_size = top_counts.pop(None, 0) / num_buckets
    return {
        key: math.ceil(count / bucket_size)
        for key, count in top_counts.items()
        if count > bucket_size
    }
