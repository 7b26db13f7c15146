"""Utilities for processing Arrow batches with NumPy in bounded-size chunks."""

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are many times larger than the input text; this size keeps them in CPU cache.
CHUNK_SIZE = 1 << 19


def pieces(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about `chunk_size` bytes or list items, never splitting a single value.

    Structs are sized by their first field.
    """
    sizing_array = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(sizing_array.type)
        else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(sizing_array).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = run_starts(cumulative_sizes // chunk_size).tolist()
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


def release_memory() -> None:
    """Release unused Arrow memory so a reused Python worker does not retain its peak allocation.

    Workers also run garbage collection after every task. Objects alive at the end of the first task
    (mostly imports) are frozen, because rescanning them costs more than running a small task.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `target_bytes` for better pre-aggregation."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)
    release_memory()


def map_chunks(
    column: Column,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Map a column chunk by chunk, using a function that `make_transform` builds once per task."""

    @arrow_udf(from_arrow_type(return_type))
    def transform_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            yield from map(transform, pieces(batch, chunk_size))
        del transform
        release_memory()

    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for each reference.
    return transform_udf.asNondeterministic()(column)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer `values` per segment. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten `lists` into an array of values and an array of list offsets."""
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: bytes) -> pa.BinaryArray:
    """Split `data` at `offsets` into a binary array, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Serialize each segment as one binary value, which Spark transfers faster than an array."""
    return to_binary_array(offsets * values.itemsize, values.tobytes())


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `pack` into values and offsets."""
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
    return values, counts_to_offsets(
        pc.binary_length(packed).to_numpy() // values.itemsize
    )


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row as one binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return to_binary_array(row_bytes * np.arange(len(matrix) + 1), matrix.tobytes())


def unpack_rows(
    packed: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix."""
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), dtype
    ).reshape(-1, width)
