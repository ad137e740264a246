"""Skew-aware joins, group aggregations and row expansion that spread hot keys across tasks.

Adaptive Query Execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. Most joins here are lookups against an aggregate and don't qualify, so they are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.text import trim_to_null
from creditloom.operators.hot_keys import (
    HotKeys,
    find_hot_keys,
    lookup_hot_values,
    is_hot,
    salt_count_sql,
    get_shuffle_partitions,
)

_COPIES_PER_CHUNK = 10_000
_BLOOM_FILTER_WORDS = 1 << 19


def salt_hash_sql(spread_by: Sequence[str]) -> str:
    """Return SQL for the hash that distributes a key's rows across salt values.

    The hash combines the input partition ID with the ``spread_by`` columns. This also spreads
    identical rows and, unlike a random salt, is deterministic across task retries.
    """
    column_hash = f"hash({', '.join(spread_by)})" if spread_by else "0"
    return f"bigint({column_hash}) + spark_partition_id()"


def row_salt_sql(hot: HotKeys, keys: Sequence[str], hash_sql: str) -> str:
    """Return SQL for a row's salt: ``hash_sql`` modulo the salt count of its key."""
    salt_count = salt_count_sql(hot, keys)
    return f"if({salt_count} = 1, 0L, pmod({hash_sql}, {salt_count}))"


def explode_salts_sql(hot: HotKeys, keys: Sequence[str]) -> str:
    """Return SQL that explodes a row into one copy per salt value of its key."""
    return f"explode(sequence(0L, {salt_count_sql(hot, keys)} - 1))"


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, how)``, salting hot keys in ``rows``, including null.

    Each row with a hot key gets a salt, and the matching lookup rows are replicated for every salt
    value. Other keys are joined normally. The column order of ``rows`` is preserved. Join keys must
    have the same types on both sides. Pass ``hot`` when ``rows`` is expensive to sample.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated lookup rows")
    if hot is None:
        hot = find_hot_keys(rows, keys)
    if hot:
        salted, replicated = add_salt_columns(
            rows, lookup, keys, hot, spread_by, "_piece"
        )
        joined = salted.join(replicated, [*keys, "_piece"], how).drop("_piece")
    else:
        joined = rows.join(lookup, list(keys), how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def bloom_filter_by_key(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, using a Bloom filter of the keys in ``lookup``.

    All matching rows are kept, along with some false positives, so use this before a selective
    exact join. The filter has a bounded size and is safe to broadcast: more keys only raise the
    false positive rate. Null is treated as a regular key.
    """
    if rows.schema[key].dataType != lookup.schema[key].dataType:
        return rows
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 18), _BLOOM_FILTER_WORDS)
    mask = F.expr(
        " | ".join(
            f"(1L << int((xxhash64({key}) >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    return rows.join(
        F.broadcast(bloom_filter), (word_index == F.col("_word")) & is_set, "left_semi"
    )


def semi_join_on_clean_key(
    rows: DataFrame, lookup: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Semi-join ``rows`` to ``lookup`` on a string ``key``, trimmed on both sides."""
    lookup_keys = lookup.select(trim_to_null(key).alias("_key")).distinct()
    keyed = rows.withColumn("_key", trim_to_null(key))
    matched = salted_join(
        keyed, lookup_keys, ["_key"], "left_semi", hot=hot, spread_by=rows.columns
    )
    return matched.drop("_key")


def two_way_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Inner-join with salting on either side. A key that is hot on both sides gets two salts."""
    left_columns = left.columns
    right_columns = right.columns
    salt_cols = []
    if hot_left:
        left, right = add_salt_columns(
            left, right, keys, hot_left, left_columns, "_left_piece"
        )
        salt_cols.append("_left_piece")
    if hot_right:
        right, left = add_salt_columns(
            right, left, keys, hot_right, right_columns, "_right_piece"
        )
        salt_cols.append("_right_piece")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def add_salt_columns(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed`` row and replicate ``lookup`` rows for every salt value."""
    if any(skewed.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(f"The keys {list(keys)} have different types on the two sides")
    return (
        skewed.withColumn(
            salt_col, F.expr(row_salt_sql(hot, keys, salt_hash_sql(spread_by)))
        ),
        lookup.withColumn(salt_col, F.expr(explode_salts_sql(hot, keys))),
    )


def split_by_key_list(
    rows: DataFrame,
    key_list: DataFrame,
    key: str,
    partitions: int,
    candidates: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(unmatched, matched)`` against a ``key_list`` of any size.

    Unmatched rows are hash-partitioned into ``partitions``, as a bucketed table requires. Hot keys
    are looked up in the list first, so their rows are only filtered and never shuffled. Of the
    remaining rows, only potential matches are shuffled a second time.

    ``candidates`` is a materialized subset of ``rows`` that contains every row whose key is listed
    or may be hot. If given, it is sampled and searched instead of ``rows``.
    """
    search_rows = rows if candidates is None else candidates
    hot = find_hot_keys(search_rows, [key])
    hot_matched = lookup_hot_values(key_list, key, hot)
    hot_unmatched = {
        hot_key: count
        for hot_key, count in hot.items()
        if hot_matched.get(hot_key) is None
    }
    is_hot_matched = F.col(key).isin(*hot_matched.values()).eqNullSafe(True)
    # If every hot key is listed, this is a constant and Spark prunes the scan for unmatched ones.
    is_hot_unmatched = is_hot(hot_unmatched, [key])
    is_cold = ~is_hot_matched & ~is_hot_unmatched
    cold_rows = rows.filter(is_cold)
    prefiltered = (
        bloom_filter_by_key(cold_rows, key_list, key)
        if candidates is None
        else candidates.filter(is_cold)
    )
    cold_unmatched = cold_rows.repartition(partitions, key).join(
        key_list, key, "left_anti"
    )
    return (
        rows.filter(is_hot_unmatched).unionByName(cold_unmatched),
        search_rows.filter(is_hot_matched).unionByName(
            prefiltered.join(key_list, key, "left_semi")
        ),
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregate columns, equivalent to a window partitioned by ``keys``.

    Only cold keys use the window. Rows with hot keys get their aggregates from a broadcast join,
    which avoids shuffling them at the cost of reading ``rows`` more than once.
    """
    window = Window.partitionBy(*keys)
    is_hot_key = is_hot(hot, keys)
    cold_rows = rows.filter(~is_hot_key).withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    if not hot:
        return cold_rows
    hot_rows = rows.filter(is_hot_key).withColumn("_group", F.struct(*keys))
    # Safe to broadcast: there is only one row per hot key.
    hot_aggs = hot_rows.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return cold_rows.unionByName(
        hot_rows.join(F.broadcast(hot_aggs), "_group").drop("_group")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks and shuffled before they are exploded.
    """
    columns = [name for name in rows.columns if name != count_col]
    offsets = F.sequence(
        F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(_COPIES_PER_CHUNK)
    )
    chunks = rows.filter(F.col(count_col) > 0).withColumn("_start", F.explode(offsets))
    chunk_size = F.least(
        F.col(count_col) - F.col("_start"), F.lit(_COPIES_PER_CHUNK)
    ).cast("int")
    # Chunks are small until exploded. An explicit partition count stops AQE from coalescing them.
    return (
        chunks.repartition(
            get_shuffle_partitions(rows.sparkSession), *columns, "_start"
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(*columns)
    )
