"""Find windows with duplicate keys and assign the earliest occurrence of each key as the source.

There are nearly as many windows as words, so they are shuffled as packed arrays instead of rows.
They are grouped twice: first by the key's `bucket`, to drop unique keys and assign sources, and
then by `home`, the batch of texts they originated from, to aggregate the windows of each text.

When a key is hot within a batch, only its earliest window goes to the key's bucket, as a
representative. The rest are salted across all buckets, so a common passage cannot cause skew.
Salted windows copy their source from the representative once regrouped by origin batch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.compact_windows import WINDOW_DTYPE
from siftwell.llm.frames import ROW_KEY, get_shuffle_partitions, materialize_by_keys

SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
SOURCE_SPAN_COLUMNS = ["source_id", "source_variant", "source_start", "source_end"]
# A window with its source span and its key's total occurrence count (`holders`).
# Both are zero for a salted window until it is resolved.
SHARED_WINDOW_DTYPE = np.dtype(
    [
        *(
            (name, WINDOW_DTYPE[name])
            for name in WINDOW_DTYPE.names
            if name != "holders"
        ),
        *(
            (name, WINDOW_DTYPE[span_col])
            for span_col, name in zip(SPAN_COLUMNS, SOURCE_SPAN_COLUMNS)
        ),
        ("holders", "<i8"),
    ]
)
WINDOW_BLOCK_SCHEMA = "bucket long, home long, windows binary"
SHARED_WINDOW_BLOCK_SCHEMA = f"{WINDOW_BLOCK_SCHEMA}, sources binary"
# A key with more than this many windows in one batch is salted across all buckets.
HOT_KEY_THRESHOLD = 64

Columns = dict[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class SharedWindows:
    """Serialized `SHARED_WINDOW_DTYPE` arrays, one row of `parcels` per bucket and origin batch.

    Source-only windows are stored in a separate `sources` column, which many steps can prune.
    """

    parcels: DataFrame
    buckets: int

    def stored(self, folder: str) -> Self:
        """Materialize the windows, preserving the bucket partitioning for key lookups."""
        return replace(
            self, parcels=materialize_by_keys(self.parcels, ["bucket"], folder)
        )

    def seeking(self) -> Self:
        """Drop windows that are covered or in their source's document, except for hot keys."""
        return replace(self, parcels=self.parcels.withColumn("sources", F.lit(b"")))

    def with_keys(self, keys_df: DataFrame) -> Self:
        """Keep only the windows whose `key` appears in `keys_df`."""

        def filter_by_keys(blocks: pa.Table, bucket_keys: pa.Table) -> pa.Table:
            windows, origins = _deserialize_windows(
                blocks, SHARED_WINDOW_DTYPE, "sources"
            )
            is_match = pc.is_in(
                pa.array(windows["key"]), bucket_keys["key"].combine_chunks()
            )
            indices = np.flatnonzero(np.asarray(is_match) | (windows["holders"] == 0))
            return _serialize_by_origin(windows.take(indices), origins[indices], blocks)

        bucket = F.pmod("key", F.lit(self.buckets)).alias("bucket")
        grouped_keys = (
            keys_df.select("key").distinct().select(bucket, "key").groupBy("bucket")
        )
        cogrouped = self.parcels.groupBy("bucket").cogroup(grouped_keys)
        return replace(
            self,
            parcels=cogrouped.applyInArrow(filter_by_keys, SHARED_WINDOW_BLOCK_SCHEMA),
        )

    def summed_up(
        self, aggregate_fn: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Apply `aggregate_fn` to the windows of each origin batch. A text never spans batches."""

        def aggregate_batch(blocks: pa.Table) -> pa.Table:
            windows, _ = _deserialize_windows(blocks, SHARED_WINDOW_DTYPE, "sources")
            return pa.table(aggregate_fn(_resolve_hot_key_windows(windows)))

        return self.parcels.groupBy("home").applyInArrow(aggregate_batch, schema)


def find_shared_windows(
    texts: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> SharedWindows:
    """Return the windows of `texts` whose key occurs more than once."""

    def bucket_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for origin, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            windows = extract_windows(batch)
            windows["holders"] = counts = _representative_counts(windows)
            buckets = (
                np.where(counts, windows["key"], np.arange(len(windows))) % num_buckets
            )
            buckets, packed = _serialize_windows(
                windows, buckets.astype(np.min_scalar_type(num_buckets))
            )
            origins = np.full(len(buckets), origin)
            yield pa.record_batch(
                {"bucket": buckets, "home": origins, "windows": packed}
            )

    def drop_unique_keys(blocks: pa.Table) -> pa.Table:
        windows, origins = _deserialize_windows(blocks, WINDOW_DTYPE)
        indices, shared = _filter_shared_windows(windows)
        return _serialize_by_origin(shared, origins[indices], blocks)

    blocks = texts.mapInArrow(bucket_windows, WINDOW_BLOCK_SCHEMA).repartition(
        get_shuffle_partitions(texts), "bucket"
    )
    return SharedWindows(
        blocks.groupBy("bucket").applyInArrow(
            drop_unique_keys, SHARED_WINDOW_BLOCK_SCHEMA
        ),
        num_buckets,
    )


def is_uncovered_match(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the uncovered shared windows whose source is in another document."""
    return ~windows["covered"] & (windows["doc_id"] != windows["source_id"])


class OverlapGroups:
    """Runs of overlapping or adjacent `windows` with the same document and `group_keys`."""

    def __init__(self, windows: np.ndarray, *group_keys: np.ndarray) -> None:
        groups = np.zeros(len(windows), np.int64)
        for values in (*(windows[name] for name in ROW_KEY), *group_keys):
            groups = _factorize(groups | _factorize(values)) << 32
        # Pack the group id into the upper 32 bits of each position so one sweep handles all groups.
        starts = groups | windows["start"]
        ends = groups | windows["end"]
        order = np.argsort(starts)
        is_run_start = (
            starts[order] > np.maximum.accumulate(np.append(-1, ends[order]))[:-1]
        )
        self.windows = windows.take(order)
        self._opens = is_run_start
        self._firsts = np.flatnonzero(is_run_start)

    def spans(self, columns: list[str] = SPAN_COLUMNS) -> Columns:
        """Return each run's merged span, in its own document or its source as set by `columns`."""
        *key_cols, start_col, end_col = columns
        return {
            **{name: self.windows[name][self._firsts] for name in key_cols},
            start_col: np.minimum.reduceat(self.windows[start_col], self._firsts),
            end_col: np.maximum.reduceat(self.windows[end_col], self._firsts),
        }

    def lists(self, field: str) -> pa.ListArray:
        """Collect the windows' `field` values into one list per run."""
        offsets = np.append(self._firsts, len(self.windows))
        return pa.ListArray.from_arrays(offsets, pa.array(self.windows[field]))

    def places(self, boundary: str, mask: np.ndarray) -> pa.ListArray:
        """Return each run's sorted, distinct starts or ends for the windows selected by `mask`."""
        run_ids = np.cumsum(self._opens)[mask] - 1
        positions = np.sort(run_ids << 32 | self.windows[boundary][mask])
        positions = positions[_run_starts_and_lengths(positions)[0]]
        offsets = np.searchsorted(positions >> 32, np.arange(len(self._firsts) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(positions.astype(np.int32)))


def _serialize_windows(
    windows: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the distinct labels and the serialized windows for each label."""
    order = np.argsort(labels, kind="stable")
    run_starts = _run_starts_and_lengths(labels[order])[0]
    offsets = np.append(run_starts, len(windows)) * windows.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(windows.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(run_starts), buffers)
    return labels[order[run_starts]].astype(np.int64), packed.cast(pa.binary())


def _deserialize_windows(
    blocks: pa.Table, dtype: np.dtype, *extra_cols: str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the `windows` column and `extra_cols`, returning windows and their origin ids."""
    columns = (
        {"home": blocks["home"], "windows": blocks[name]}
        for name in ("windows", *extra_cols)
    )
    blocks = pa.concat_tables(map(pa.table, columns))
    buffer = bytearray().join(part.as_buffer() for part in blocks["windows"])
    sizes = pc.binary_length(blocks["windows"]).to_numpy() // dtype.itemsize
    return np.frombuffer(buffer, dtype), np.repeat(blocks["home"].to_numpy(), sizes)


def _serialize_by_origin(
    windows: np.ndarray, origins: np.ndarray, input_blocks: pa.Table
) -> pa.Table:
    """Serialize windows into one block per origin batch, keeping the bucket of `input_blocks`."""
    # Salted windows are resolved only after regrouping by origin, so they and all their possible
    # representatives must remain match candidates.
    is_candidate = (
        is_uncovered_match(windows)
        | (windows["holders"] == 0)
        | (windows["holders"] > HOT_KEY_THRESHOLD)
    )
    labels, packed = _serialize_windows(windows, 2 * origins + is_candidate)
    origins = np.unique(labels // 2)
    payloads = {
        name: packed.take(
            pc.index_in(2 * origins + candidate_bit, pa.array(labels))
        ).fill_null(b"")
        for name, candidate_bit in (("windows", True), ("sources", False))
    }
    return pa.table(
        {"bucket": input_blocks["bucket"][: len(origins)], "home": origins} | payloads
    )


def _representative_counts(windows: np.ndarray) -> np.ndarray:
    """Return the number of occurrences that each window represents.

    This is normally 1. For a hot key, the earliest window gets the full count and the rest get 0.
    """
    counts = np.ones(len(windows), np.int32)
    keys = np.sort(windows["key"])
    run_starts, sizes = _run_starts_and_lengths(keys)
    is_hot = pc.is_in(
        pa.array(windows["key"].copy()),
        pa.array(keys[run_starts[sizes > HOT_KEY_THRESHOLD]]),
    )
    indices = np.flatnonzero(is_hot)
    indices = indices[
        np.lexsort(
            [windows[name][indices] for name in reversed(["key", *SPAN_COLUMNS])]
        )
    ]
    run_starts, sizes = _run_starts_and_lengths(windows["key"][indices])
    counts[indices] = 0
    counts[indices[run_starts]] = sizes
    return counts


def _filter_shared_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's shared and salted windows as indices and `SHARED_WINDOW_DTYPE` records."""
    salted_indices = np.flatnonzero(windows["holders"] == 0)
    indices = np.flatnonzero(windows["holders"])
    keys = windows["key"][indices]
    counts = windows["holders"][indices]
    order = np.argsort(keys)
    run_starts, sizes = _run_starts_and_lengths(keys[order])
    counts = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    is_shared = counts > 1
    indices = indices[order[np.repeat(is_shared, sizes)]]
    sizes = sizes[is_shared]
    counts = counts[is_shared]
    run_starts = np.cumsum(sizes) - sizes

    aggregates = {"holders": counts}
    is_earliest = np.ones(len(indices), bool)
    for span_col, name in zip(SPAN_COLUMNS, SOURCE_SPAN_COLUMNS):
        values = np.where(
            is_earliest,
            windows[span_col][indices],
            np.iinfo(WINDOW_DTYPE[span_col]).max,
        )
        aggregates[name] = np.minimum.reduceat(values, run_starts)
        is_earliest &= values == np.repeat(aggregates[name], sizes)

    # Preserve the input order, where adjacent windows are similar and compress well.
    key_codes = np.append(
        np.repeat(np.arange(len(sizes)), sizes),
        np.full(len(salted_indices), len(sizes)),
    )
    indices = np.append(indices, salted_indices)
    order = np.argsort(indices)
    indices = indices[order]
    key_codes = key_codes[order]
    windows = windows.take(indices)
    shared = np.empty(len(indices), SHARED_WINDOW_DTYPE)
    for name in SHARED_WINDOW_DTYPE.names:
        shared[name] = (
            np.append(aggregates[name], 0)[key_codes]
            if name in aggregates
            else windows[name]
        )
    return indices, shared


def _resolve_hot_key_windows(windows: np.ndarray) -> np.ndarray:
    """Copy each representative's source and count to its salted windows within an origin batch.

    Salted windows whose representative was filtered out are dropped.
    """
    is_salted = windows["holders"] == 0
    if not is_salted.any():
        return windows
    key_codes = _factorize(windows["key"])
    representatives = np.full(len(windows), -1)
    representatives[key_codes[~is_salted]] = np.flatnonzero(~is_salted)
    representatives = representatives[key_codes]
    salted_indices = np.flatnonzero(is_salted & (representatives >= 0))
    for name in (*SOURCE_SPAN_COLUMNS, "holders"):
        windows[name][salted_indices] = windows[name][representatives[salted_indices]]
    return windows.compress(representatives >= 0)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, where equal values share a code."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _run_starts_and_lengths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(values))
