"""Arrow and NumPy helpers for processing a task's texts in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
# Fibonacci hashing multiplier (2^64 / golden ratio): odd, with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to Arrow arrays of about ``slice_bytes`` each, without splitting any text."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in chunk_by_size(
                np.diff(to_byte_buffer(batch)[1]), slice_bytes
            ):
                yield func(batch[start:end])

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in a later filter.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(texts)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` across ``columns``. An oversized row gets its own batch."""
    for batch in filter(len, batches):
        for start, end in chunk_by_size(
            sum(np.diff(to_byte_buffer(batch[name])[1]) for name in columns), max_bytes
        ):
            yield batch[start:end]


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker process and caches the result."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["built"]

    return get_or_create


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose sizes sum to at most ``max_size``. An oversized item gets its own range."""
    cumulative_sizes = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        end = int(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[start] - sizes[start] + max_size,
                side="right",
            )
        )
        end = max(end, start + 1)
        yield start, end
        start = end


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that all rows for a key are in the same table."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_run_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*buffered, batch[:last_run_start]])
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its value offsets."""
    _, offsets_buffer, data = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array backed by ``data``. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a zero-padded 8-byte window as a uint64 at every offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    return values


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, from zero to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
