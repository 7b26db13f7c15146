"""Key collision detection for rows that each have many keys, few of which are shared.

Shuffling one row per key would cost several times the key's eight bytes, so each task packs its
keys into shuffle blocks, one per shard of the key space. For a key that is hot within a batch, the
key's shard receives only enough rows to detect that it is hot. The full set of rows is routed by
batch instead, which spreads the key across all tasks.

A key may carry a payload in its low bits, such as its position within the row. Rows with
incompatible payloads are then filtered out in the shard, before any of their other data is fetched.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ballast.llm.batches import (
    flat,
    coalesce_batches,
    offsets_to_segment_ids,
    pack,
    pieces,
    run_starts,
    unpack,
)
from ballast.llm.tables import store, choose_num_partitions
from ballast.llm.words import GOLDEN_RATIO_64, splitmix64
from ballast.operators.skew import get_task_count

# Target number of keys per shard, which a task holds in memory at once.
SHARD_KEYS = 1 << 19

# Once every core is busy, an extra task needs this many keys to justify its startup cost.
TASK_KEYS = 1 << 23

# Hot key threshold: no task retains more than this many rows for one key.
HOT = 64

# Keys are generated from chunks small enough to keep all intermediate arrays in CPU cache.
PIECE_SIZE = 1 << 17
SENT_BYTES = 1 << 20
RECEIVED_BYTES = 8 << 20

NOTE_BITS = 16

# Escape byte marking an id delta that is stored separately at full width.
LEAP = 255

PARCEL = "shard long, keys binary, steps binary, leaps binary"

# Takes two payload arrays and returns a mask of the compatible pairs.
PayloadPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _duplicate_candidate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicate `keys`, with a few false positives."""
    sorted_keys = np.sort(keys)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    bitmap = np.zeros(1 << (32 * len(run_starts(duplicates))).bit_length(), bool)
    bitmap[duplicates & (len(bitmap) - 1)] = True
    return bitmap.take(keys & (len(bitmap) - 1))


def _hot_key_candidate_mask(keys: np.ndarray) -> np.ndarray:
    """Mask all `keys` occurring at least `HOT` times. Shared counters add a few false positives."""
    buckets = keys & ((1 << (8 * len(keys) // HOT).bit_length()) - 1)
    return (np.bincount(buckets) >= HOT).take(buckets)


def _group_by_key(
    keys: np.ndarray, ids: np.ndarray, payload_bits: int
) -> tuple[np.ndarray, ...]:
    """Sort and deduplicate (key, id) pairs, returning the keys, ids and per-key offsets."""
    order = np.lexsort((ids, keys))
    order = order[run_starts(keys[order], ids[order])]
    keys, ids = keys[order], ids[order]
    return keys, ids, np.append(run_starts(keys >> payload_bits), len(keys))


def _cap_pairs_per_key(
    keys: np.ndarray, ids: np.ndarray, payload_bits: int
) -> tuple[np.ndarray, ...]:
    """Return keys and ids capped at `HOT` pairs per key, then all pairs of keys reaching the cap."""
    is_candidate = _hot_key_candidate_mask(keys >> payload_bits)
    candidate_keys, candidate_ids, offsets = _group_by_key(
        keys[is_candidate], ids[is_candidate], payload_bits
    )
    segment_ids = offsets_to_segment_ids(offsets)
    within_cap = np.arange(len(segment_ids)) - offsets[segment_ids] < HOT
    is_hot = np.diff(offsets)[segment_ids] >= HOT
    capped = np.append(keys[~is_candidate], candidate_keys[within_cap]), np.append(
        ids[~is_candidate], candidate_ids[within_cap]
    )
    return *capped, candidate_keys[is_hot], candidate_ids[is_hot]


def _encode_shuffle_blocks(
    keys: np.ndarray, ids: np.ndarray, num_shards: int, payload_bits: int
) -> pa.RecordBatch:
    """Pack keys and ids into one block per shard. Ids are delta-encoded, mostly in one byte each."""
    keys, ids, hot_keys, hot_ids = _cap_pairs_per_key(keys, ids, payload_bits)
    routing_keys = np.append(
        keys >> payload_bits, np.full(len(hot_keys), ids.sum())
    ).view(np.uint64)
    shard_ids = ((routing_keys * GOLDEN_RATIO_64 >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    sorted_shards = shard_ids.take(order)
    keys = np.append(keys, hot_keys).take(order)
    ids = np.append(ids, hot_ids).take(order)
    starts = run_starts(sorted_shards)
    deltas = np.diff(ids, prepend=0)
    deltas[starts] = ids[starts]
    offsets = np.append(starts, len(keys))
    byte_deltas = np.minimum(deltas.view(np.uint64), LEAP)
    overflow_idx = np.flatnonzero(byte_deltas == LEAP)
    return pa.record_batch(
        {
            "shard": sorted_shards[starts].astype(np.int64),
            "keys": pack(offsets, keys),
            "steps": pack(offsets, byte_deltas.astype(np.uint8)),
            "leaps": pack(np.searchsorted(overflow_idx, offsets), deltas[overflow_idx]),
        }
    )


def _decode_ids(blocks: pa.Table) -> np.ndarray:
    byte_deltas, offsets = unpack(blocks["steps"], np.uint8)
    deltas = np.append(0, byte_deltas)
    deltas[1:][byte_deltas == LEAP] = unpack(blocks["leaps"], np.int64)[0]
    prefix_sums = np.cumsum(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _collision_mask(
    keys: np.ndarray,
    ids: np.ndarray,
    offsets: np.ndarray,
    payload_predicate: PayloadPredicate | None,
) -> np.ndarray:
    """Return a mask of rows that share a non-hot key with another id whose payload is compatible."""
    sizes = np.diff(offsets)
    segment_ids = offsets_to_segment_ids(offsets)
    is_shared = ((sizes > 1) & (sizes < HOT))[segment_ids]
    if payload_predicate is None:
        return is_shared
    payloads = keys & (2**NOTE_BITS - 1)
    ends = offsets[1:][segment_ids]
    has_match = np.zeros(len(keys), bool)
    rows = np.flatnonzero(is_shared)
    for distance in range(1, HOT):
        if not len(rows := rows[rows + distance < ends[rows]]):
            break
        matches = (ids[rows] != ids[rows + distance]) & payload_predicate(
            payloads[rows], payloads[rows + distance]
        )
        has_match[rows[matches]] = has_match[rows[matches] + distance] = True
    return has_match


def _group_shard_collisions(
    blocks: Iterator[pa.RecordBatch],
    payload_bits: int,
    payload_predicate: PayloadPredicate | None,
) -> Iterator[pa.RecordBatch]:
    keys = ids = np.zeros(0, np.int64)
    for table in coalesce_batches(blocks, RECEIVED_BYTES):
        if len(keys):
            keys, ids, hot_keys, hot_ids = _cap_pairs_per_key(keys, ids, payload_bits)
            yield pa.record_batch({"group": hot_keys >> payload_bits, "id": hot_ids})
        ids = np.append(ids, _decode_ids(table))
        keys = np.append(keys, unpack(table["keys"], np.int64)[0])
    is_candidate = _duplicate_candidate_mask(keys >> payload_bits)
    keys, ids, offsets = _group_by_key(
        keys[is_candidate], ids[is_candidate], payload_bits
    )
    is_hot = np.diff(offsets)[offsets_to_segment_ids(offsets)] >= HOT
    yield pa.record_batch({"group": keys[is_hot] >> payload_bits, "id": ids[is_hot]})
    has_match = _collision_mask(keys, ids, offsets, payload_predicate)
    ids, starts = ids[has_match], run_starts(keys[has_match] >> payload_bits)
    min_ids, max_ids = (
        ufunc.reduceat(ids, starts).view(np.uint64)
        for ufunc in (np.minimum, np.maximum)
    )
    group_ids = np.repeat(
        (splitmix64(min_ids) + max_ids).view(np.int64), np.diff(starts, append=len(ids))
    )
    yield pa.record_batch({"group": group_ids, "id": ids})


def group_by_shared_keys(
    rows: DataFrame,
    column: str,
    key_fn: Callable[[pa.Array], pa.Array],
    max_keys: int,
    payload_predicate: PayloadPredicate | None = None,
) -> DataFrame:
    """Return (`group`, `id`) rows such that any two ids with a common key share a group.

    `key_fn` maps values of `column` to lists of 64-bit keys and is evaluated once per row; an id may
    have several rows. Similar rows share dozens of keys, so keys with the same minimum and maximum
    id are merged into one group. `max_keys` is an approximate bound on the total number of keys,
    used to size the shards. The result is materialized.

    With `payload_predicate`, the low `NOTE_BITS` bits are a payload rather than part of the key, and
    two ids are only guaranteed to share a group if their payloads on a common key are compatible.
    """
    num_tasks = min(
        choose_num_partitions(rows, max_keys, TASK_KEYS), get_task_count(rows)
    )
    num_shards = max(max_keys // SHARD_KEYS, 4 * num_tasks)
    payload_bits = NOTE_BITS if payload_predicate else 0

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, SENT_BYTES):
            values = table[column].combine_chunks()
            keys, offsets = flat(
                pa.chunked_array(map(key_fn, pieces(values, PIECE_SIZE)))
            )
            ids = np.repeat(table["id"].to_numpy(), np.diff(offsets))
            yield _encode_shuffle_blocks(keys, ids, num_shards, payload_bits)

    def reduce_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _group_shard_collisions(blocks, payload_bits, payload_predicate)

    blocks_df = rows.select("id", column).mapInArrow(encode_partition, PARCEL)
    by_shard = blocks_df.repartition(num_tasks, "shard").groupBy("shard")
    return store(by_shard.applyInArrow(reduce_shard, "group long, id long").distinct())
