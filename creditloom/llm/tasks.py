"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from creditloom.llm.arrays import runs, iter_batch_slices
from creditloom.operators.hot_keys import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]
TextFunction = Callable[[list[bytes]], pa.Array]

# Small enough that arrays holding a few values per byte of text still fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 18
_BYTES_PER_ROW = 256
_MIN_CELLS_PER_BLOCK = 4096


def to_utf8_bytes(text: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def content_hash(data: Column | str) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return text.decode(errors="replace")


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes. An oversized text gets its own slice."""
    return iter_batch_slices(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW,
        target_bytes,
    )


def rebatch_by_bytes(batches: Batches, target_bytes: int = MAX_BATCH_BYTES) -> Batches:
    """Split batches so that each holds about ``target_bytes`` bytes in its ``text`` column."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in slice_by_bytes(batch["text"], target_bytes)
    )


def map_text_column(
    func_factory: Callable[[], TextFunction],
    result_type: DataType | str,
    target_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply a function to ``text`` in batches. ``func_factory`` builds it once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            slices = slice_by_bytes(texts, target_bytes)
            yield pa.concat_arrays(
                [func(texts[batch_slice].to_pylist()) for batch_slice in slices]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(to_utf8_bytes())


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their integer ``keys``.

    A single call may receive many small groups. The caller is responsible for bounding group size.
    """

    def process_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        results = list(func(pa.concat_batches(batches))) if batches else []
        return [pa.concat_batches(results)] if results else []

    def apply(batches: Batches) -> Batches:
        buffered, buffered_key = [], None
        for batch in batches:
            last_key = batch.select(keys)[-1:].to_pylist()
            if last_key != buffered_key:
                last_start = int(get_group_bounds(batch, keys)[0][-1])
                yield from process_batches(
                    [*buffered, batch[:last_start]] if last_start else buffered
                )
                buffered = []
                buffered_key = last_key
                batch = batch[last_start:]
            buffered.append(batch)
        yield from process_batches(buffered)

    # These rows are expensive to process for their size, so Spark must not coalesce the partitions.
    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(apply, schema)


def get_group_bounds(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each group in a batch sorted by the integer ``keys``."""
    return runs(*(batch[key].to_numpy() for key in keys))


def sum_over_tasks(
    rows: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Accumulate every batch of ``rows`` into a zero-initialized array using ``add``.

    Each task computes a partial sum. The partial sums are reduced block by block across the
    cluster, and only the final total is collected to the driver.
    """
    num_cells = int(np.prod(shape))
    block_size = max(
        _MIN_CELLS_PER_BLOCK, -(-num_cells // get_shuffle_partitions(rows.sparkSession))
    )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(num_cells, dtype)
        for batch in batches:
            add(total.reshape(shape), batch)
        for start in range(0, num_cells, block_size):
            if (values := total[start : start + block_size]).any():
                yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def sum_blocks(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        blocks = (scalar.as_py() for batch in batches for scalar in batch["values"])
        values = sum(np.frombuffer(block, dtype) for block in blocks)
        yield pa.record_batch({"start": [key[0].as_py()], "values": [values.tobytes()]})

    schema = "start long, values binary"
    total = np.zeros(num_cells, dtype)
    sums_df = (
        rows.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
    )
    for start, values in sums_df.collect():
        total[start : start + block_size] = np.frombuffer(values, dtype)
    return total.reshape(shape)
