"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Pairwise overlaps are the product of the document-shingle incidence matrix and its transpose. Only
the blocks of that product that set-size bounds cannot prune are computed:

1. Prune a document if a first block of columns shows it has too many unique shingles to reach the
   threshold. This removes most documents. Identical remaining sets are deduplicated into one *node*.
2. Apply prefix filtering: matching nodes share one of their rarest shingles, and set size determines
   the prefix length. Nodes sharing such a shingle join the *candidate group* of the smallest node.
3. Multiply each candidate group's rows in one task, or in tiles (block pairs) if the group is large.
   Each tile emits a spanning forest of its edges rather than every matching pair.
4. In a large group, initially multiply each block by the first block only. Then skip the remaining
   tiles whose rows are all already in the group's largest component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import sizes_to_offsets
from creditloom.llm.graphs import connected_components, with_component_id, with_root
from creditloom.llm.incidence import count_pairwise_overlaps, build_shingle_sets
from creditloom.llm.joins import (
    TILE_COLUMNS,
    replicate_to_tiles,
    broadcast_or_salted_join,
    join_to_texts,
)
from creditloom.llm.tasks import (
    Batches,
    content_hash,
    get_group_bounds,
    rebatch_by_bytes,
    map_groups,
    to_utf8_bytes,
)
from creditloom.operators.components import find_connected_components
from creditloom.operators.skew import salted_join
from creditloom.sources.scratch import Stage, stage_as_parquet, working_tables

# Size of the first column block, as a multiple of the fraction of unshared shingles a match allows.
_FIRST_BLOCK_MARGIN = 1.4
_MAX_ROWS_PER_BLOCK = 512


@dataclass(frozen=True)
class JaccardConfig:
    """The Jaccard similarity threshold (``percent``) and shingle size (``words``) for matching.

    ``block_entries`` is the approximate number of shingles per row block. It does not affect results.
    """

    percent: int = 75
    words: int = 5
    block_entries: int = 1 << 18

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "The percentage must be from 1 to 100, and a shingle needs a word"
            )

    def suffices(self, overlap, size, other_size):
        """Return whether the overlap and set sizes meet the threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum id).

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than a
    shingle counts as one shingle; a null text or one without words has none and matches nothing.
    Shingles are compared by 64-bit hash. Every row is included, even if its id is duplicated. The
    minimum ignores null ids, so ``component_id`` is null only if every id in the component is null.
    """
    with working_tables(docs.sparkSession) as stage:
        singletons, members, roots = _build_components(docs, config, stage)
        labelled = with_component_id(members, roots, "doc_id", stage)
        singletons = singletons.withColumn("component_id", F.col("doc_id"))
        return stage_as_parquet(
            singletons.unionByName(labelled.select(*singletons.columns))
        )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by content hash. Rows with the same id and text are deduplicated.
    """
    with working_tables(docs.sparkSession) as stage:
        _, members, roots = _build_components(docs, config, stage)
        first_row_key = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", "row_key")
        ).row_key.alias("row_key")
        canonical_keys = with_root(members, roots).groupBy("root").agg(first_row_key)
        duplicate_keys = stage_as_parquet(
            members.select("row_key")
            .distinct()
            .join(canonical_keys, "row_key", "left_anti")
        )
    row_key_window = Window.partitionBy("row_key").orderBy("row_key")
    return (
        docs.select(F.struct("*").alias("row"), _row_key())
        .withColumn("copy", F.row_number().over(row_key_window))
        .filter(F.col("copy") == 1)
        .join(duplicate_keys, "row_key", "left_anti")
        .select("row.*")
    )


def _row_key() -> Column:
    id_prefix = F.format_string("%s:", "doc_id").cast("binary")
    return content_hash(F.concat(id_prefix, to_utf8_bytes())).alias("row_key")


def _build_components(
    docs: DataFrame, config: JaccardConfig, stage: Stage
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows that cannot match, the remaining rows with their nodes, and the node roots."""
    texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    pruned = stage(_find_prunable_docs(texts, config))
    candidates = join_to_texts(texts, pruned, "doc_id", "left_anti")
    shingle_sets = stage(_with_shingles(candidates.select("*", _row_key()), config))
    is_empty = F.col("n_shingles") == 0
    distinct_sets = (
        shingle_sets.filter(~is_empty)
        .drop("doc_id", "row_key")
        .dropDuplicates(["set_key"])
    )
    nodes = stage(distinct_sets.withColumn("node", F.monotonically_increasing_id()))
    members = salted_join(
        shingle_sets.drop("shingles"), nodes.select("set_key", "node"), ["set_key"]
    )
    singletons = pruned.unionByName(
        shingle_sets.filter(is_empty).select(*pruned.columns)
    )
    return (
        singletons,
        stage(members.drop("set_key")),
        _find_component_roots(nodes, config, stage),
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def _find_prunable_docs(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return the ``doc_id`` and ``n_shingles`` of documents pruned by the first column block."""
    block_fraction = _FIRST_BLOCK_MARGIN * (100 - config.percent) / 100

    def extract_first_block(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"].to_pylist(), config.words)
            block = _to_list_array(
                [
                    shingles[shingles & 0xFFFF < block_fraction * 0x10000]
                    for shingles in shingle_sets
                ]
            )
            sizes = [len(shingles) for shingles in shingle_sets]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "block": block}
            )

    doc_cols = ("doc_id", "n_shingles")
    size = F.col("n_shingles")
    max_overlap = size - F.col("count")
    # Per-id counts are not valid for rows with duplicate or null ids.
    unique_ids = texts.groupBy("doc_id").count().filter(F.col("count") == 1)
    return (
        texts.mapInArrow(
            extract_first_block, "doc_id long, n_shingles long, block array<long>"
        )
        .select(*doc_cols, F.explode("block").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in doc_cols)
        )
        .filter(F.col("holders") == 1)
        .groupBy(*doc_cols)
        .count()
        .filter(~config.suffices(max_overlap, size, max_overlap))
        .join(unique_ids, "doc_id", "left_semi")
        .select(*doc_cols)
    )


def _with_shingles(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    def compute_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            shingle_sets = build_shingle_sets(batch["text"].to_pylist(), config.words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "shingles": _to_list_array(shingle_sets),
                }
            )

    schema = "doc_id long, row_key binary, set_key binary, n_shingles long, shingles array<long>"
    return texts.mapInArrow(compute_shingles, schema)


def _build_candidate_groups(
    nodes: DataFrame, config: JaccardConfig, stage: Stage
) -> DataFrame:
    """Return ``leader``, ``node`` and ``load`` rows such that any two matching nodes share a leader.

    The overlap of two sets is at most the ``rank`` of their rarest shared shingle in either set,
    ordered by descending frequency. For one set, that bound must meet the threshold against a set
    that is no larger; for the other, it must meet the threshold against a set of equal size.
    """
    postings = nodes.select(
        "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    rank, size = F.col("rank"), F.col("n_shingles")
    prefixes = stage(
        salted_join(postings, shared_shingles, ["shingle"], spread_by=["node"])
        .withColumn("rank", F.row_number().over(frequency_window).cast("long"))
        .filter(config.suffices(rank, size, rank))
    )
    leader = F.min(F.when(config.suffices(rank, size, size), F.col("node")))
    leaders = prefixes.groupBy("shingle").agg(
        F.when(F.count("*") > 1, leader).alias("leader")
    )
    candidates = salted_join(
        prefixes, leaders.filter(F.isnotnull("leader")), ["shingle"], spread_by=["node"]
    )
    load = F.greatest(size / config.block_entries, F.lit(1 / _MAX_ROWS_PER_BLOCK))
    return candidates.select(
        "leader", "node", F.least(load, F.lit(1.0)).alias("load")
    ).distinct()


def _find_component_roots(
    nodes: DataFrame, config: JaccardConfig, stage: Stage
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    members = stage(_build_candidate_groups(nodes, config, stage))
    block_counts = members.groupBy("leader").agg(F.ceil(F.sum("load")).alias("blocks"))
    large_groups = stage(block_counts.filter(F.col("blocks") > 1))
    members = broadcast_or_salted_join(
        members, large_groups, ["leader"], "left"
    ).fillna({"blocks": 1})
    block_assignments = members.withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    roots = find_connected_components(
        _find_spanning_links(
            stage(replicate_to_tiles(block_assignments, F.col("blocks"), F.lit(1))),
            nodes,
            config,
        )
    )
    if large_groups.filter(F.col("blocks") > 2).isEmpty():
        return roots

    members_with_root = stage(
        with_root(members.filter(F.col("blocks") > 2).drop("blocks"), roots)
    )
    remaining_tiles = stage(_build_cross_component_tiles(members_with_root, stage))
    if remaining_tiles.isEmpty():
        return roots
    return find_connected_components(
        roots.union(_find_spanning_links(remaining_tiles, nodes, config))
    )


def _build_cross_component_tiles(
    members_with_root: DataFrame, stage: Stage
) -> DataFrame:
    """Build tiles pairing nodes outside a candidate group's largest component with the whole group."""
    components = members_with_root.groupBy("leader", "root").agg(
        F.sum("load").alias("load")
    )
    group_stats = components.groupBy("leader").agg(
        F.max_by("root", "load").alias("largest"),
        F.ceil(F.max("load")).alias("inner_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    inner_blocks = F.col("inner_blocks")
    outer_blocks = F.col("outer_blocks")
    node_hash = F.xxhash64("node")
    members = broadcast_or_salted_join(
        members_with_root,
        stage(group_stats.filter(outer_blocks > 0)),
        ["leader"],
        "inner",
    )
    block = F.when(
        F.col("root") == F.col("largest"),
        outer_blocks + F.pmod(node_hash, inner_blocks),
    )
    block_assignments = members.withColumn(
        "block", block.otherwise(F.pmod(node_hash, outer_blocks))
    )
    return replicate_to_tiles(
        block_assignments, outer_blocks + inner_blocks, outer_blocks
    )


def _find_spanning_links(
    tiles: DataFrame, nodes: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return the edges of a forest that spans each tile's connected components."""
    keys = ["leader", *TILE_COLUMNS]

    def find_tile_edges(batch: pa.RecordBatch) -> Batches:
        node_ids = batch["node"].to_numpy()
        all_sizes = batch["n_shingles"].to_numpy()
        roots = node_ids.copy()
        for start, count in zip(*get_group_bounds(batch, keys)):
            tile = slice(start, start + count)
            sizes = all_sizes[tile]
            overlaps = count_pairwise_overlaps(batch["shingles"][tile].flatten(), sizes)
            is_match = np.triu(config.suffices(overlaps, sizes, sizes[:, None]), 1)
            roots[tile] = connected_components(node_ids[tile], *np.nonzero(is_match))
        yield pa.record_batch(
            {"node": node_ids[node_ids != roots], "other": roots[node_ids != roots]}
        )

    shingle_sets = nodes.select("node", "n_shingles", "shingles")
    tile_rows = salted_join(
        tiles.select(*keys, "node"), shingle_sets, ["node"], spread_by=keys
    )
    return map_groups(tile_rows, keys, find_tile_edges, "node long, other long")
