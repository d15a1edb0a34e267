"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost (the sum of its
squared piece lengths). Pieces are processed longest first, and each is assigned to the best bin
that satisfies all three limits (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Pieces are hash-partitioned into pools that are packed independently. Each pool is a representative
sample of the lengths, so packing efficiency is close to that of packing the whole corpus at once.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from siftwell.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, tokenize_pieces

DOCUMENTS_PER_POOL = 4096
# Only a document's last piece leaves a bin open, so a typical pool stays under half this limit.
MAX_OPEN_BINS = 2 * DOCUMENTS_PER_POOL
MAX_UNSALTED_DUPLICATES = 2
ROWS_PER_BATCH = 512
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, doc_ids array<long>, offsets array<long>, "
    "input_ids array<int>"
)


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacity limits and the bin selection heuristic.

    `max_attention` defaults to the cost of one piece that fills a sequence. `weights` apply to
    tokens, documents and attention, each normalized by its capacity. The `norm` rule minimizes the
    weighted squared capacity remaining after placement; `dot` maximizes the weighted dot product
    of the bin's remaining capacity and the piece's demand.
    """

    max_tokens: int = 2048
    max_documents: int = 512
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.capacity) < 1:
            raise ValueError("every capacity must be at least 1")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule: {self.rule}")

    @property
    def capacity(self) -> tuple[int, int, int]:
        """Capacity of an empty sequence, as (tokens, documents, attention)."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention

    @property
    def longest_piece(self) -> int:
        """Maximum piece length, in tokens, that fits in a sequence."""
        return min(self.max_tokens, math.isqrt(self.capacity[2]))


class BinPacker:
    """Online bin packer for one pool. Tracks only bins with remaining capacity.

    When `max_open` bins are open, the fullest is closed early before a new one is opened (Csirik
    and Johnson, "Bounded Space On-Line Bin Packing", 2001). No pieces are dropped.
    `on_close` is called with a bin's id when it is closed to further pieces.
    """

    def __init__(
        self,
        config: BestFitConfig,
        max_open: int = MAX_OPEN_BINS,
        on_close: Callable[[int], None] = lambda bin_id: None,
    ) -> None:
        self._fit = config
        self._max_open = max_open
        self._on_close = on_close
        self._capacity = np.array(config.capacity)[:, None]
        self._weights = np.array(config.weights) / np.array(config.capacity, float) ** 2
        self._room = np.empty((3, 0), np.int64)
        self._numbers: list[int] = []
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin, or a new one; return the bin id and token offset."""
        demand = np.array([[length], [1], [length * length]])
        feasible_slots = np.flatnonzero((self._room >= demand).all(axis=0))
        slot = (
            feasible_slots[self._best(self._room[:, feasible_slots], demand)]
            if len(feasible_slots)
            else self._open()
        )
        placement = self._numbers[slot], self._fit.max_tokens - int(self._room[0, slot])
        self._room[:, slot] -= demand[:, 0]
        min_remaining = self._room[:, slot].min()
        if min_remaining < 0:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        if min_remaining == 0:
            self._close(slot)
        return placement

    def _best(self, remaining_capacity: np.ndarray, demand: np.ndarray) -> int:
        if self._fit.rule == "dot":
            return np.argmax(
                self._weights @ (remaining_capacity * demand.astype(float))
            )
        return np.argmin(
            self._weights @ np.square(remaining_capacity - demand, dtype=float)
        )

    def _close(self, slot: int) -> None:
        self._room = np.delete(self._room, slot, axis=1)
        self._on_close(self._numbers.pop(slot))

    def _open(self) -> int:
        if len(self._numbers) == self._max_open:
            self._close(self._room[0].argmin())
        self._room = np.hstack([self._room, self._capacity])
        self._numbers.append(self._opened)
        self._opened += 1
        return len(self._numbers) - 1


def pool_count(
    documents: DataFrame, documents_per_pool: int = DOCUMENTS_PER_POOL
) -> int:
    """Return a pool count that bounds a task's open bins; each document leaves at most one open."""
    return max(1, math.ceil(documents.count() / documents_per_pool))


def pack_pieces(
    pieces_df: DataFrame, num_pools: int, config: BestFitConfig = BestFitConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset`, and drop its `repeat` column.

    Also requires the `doc_id`, `piece` and `length` columns from `tokenize_pieces`. Pieces are
    streamed, so a task stores only the remaining capacity of its open bins. All pieces of a sequence
    end up in one partition. Length ties are broken by id and piece, so the result is independent of
    input order. Duplicate rows are placed separately, and salted across all pools from their third
    occurrence in a partition; only then does the result depend on input partitioning.
    """
    pooled_df = _partition_by_pool(pieces_df, num_pools)
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool_id, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for pool_id, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool_id != current_pool_id:
                    current_pool_id = pool_id
                    packer = BinPacker(config)
                bin_id, offset = packer.place(length)
                sequence_ids.append(bin_id * num_pools + pool_id)
                offsets.append(offset)
            yield (
                batch.drop_columns("sequence_id")
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    return pooled_df.mapInArrow(
        assign_sequences,
        StructType([*pooled_df.drop("sequence_id").schema, *placement_fields]),
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: BestFitConfig = BestFitConfig(),
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Return packed training sequences: `sequence_id`, `n_tokens`, `input_ids`, and the per-piece
    `doc_ids` and `offsets` that a trainer needs to build its attention mask.

    Every row is split by `tokenize_pieces` and placed as in `pack_pieces`. Token ids are shuffled
    only once, and a task buffers only the token ids of its open bins.
    """
    num_pools = pool_count(documents, documents_per_pool)
    pooled_df = _partition_by_pool(
        tokenize_pieces(documents, vocabulary, config.longest_piece), num_pools
    )
    return pooled_df.mapInArrow(
        lambda batches: _assemble_sequences(batches, num_pools, config), SEQUENCE_SCHEMA
    )


def _partition_by_pool(pieces_df: DataFrame, num_pools: int) -> DataFrame:
    """Partition pieces by pool and sort longest first. A pool's id is its first `sequence_id`."""
    # Identical rows are interchangeable, so a retried task assigns the same pools in any row order.
    salt = F.when(
        F.col("repeat") >= MAX_UNSALTED_DUPLICATES,
        F.xxhash64("repeat", F.spark_partition_id()),
    )
    # Hash the whole row so that different texts with the same id are also spread across pools.
    return (
        pieces_df.drop("sequence_id", "offset")
        .withColumn("repeat", salt)
        .withColumn("sequence_id", F.pmod(F.xxhash64("*"), F.lit(num_pools)))
        .drop("repeat")
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", F.desc("length"), "doc_id", "piece")
    )


def _assemble_sequences(
    batches: Iterator[pa.RecordBatch], num_pools: int, config: BestFitConfig
) -> Iterator[pa.RecordBatch]:
    pieces = (
        piece
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
        for piece in batch.slice(start, ROWS_PER_BATCH).to_pylist()
    )
    sequences = (
        _build_sequence(bin_id * num_pools + pool_id, bin_pieces)
        for pool_id, pool_pieces in groupby(pieces, itemgetter("sequence_id"))
        for bin_id, bin_pieces in _pack_bins(pool_pieces, config)
    )
    schema = pa.schema(
        {
            "sequence_id": pa.int64(),
            "n_tokens": pa.int64(),
            "doc_ids": pa.list_(pa.int64()),
            "offsets": pa.list_(pa.int64()),
            "input_ids": pa.list_(pa.int32()),
        }
    )
    for rows in batched(sequences, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _pack_bins(
    pieces: Iterator[dict], config: BestFitConfig
) -> Iterator[tuple[int, list[dict]]]:
    """Pack one pool, yielding each bin's id and pieces as soon as the bin is closed."""
    pieces_by_bin = defaultdict(list)
    closed_bin_ids = []
    packer = BinPacker(config, on_close=closed_bin_ids.append)
    for piece in pieces:
        bin_id, offset = packer.place(piece["length"])
        pieces_by_bin[bin_id].append({**piece, "offset": offset})
        yield from (
            (closed_id, pieces_by_bin.pop(closed_id)) for closed_id in closed_bin_ids
        )
        closed_bin_ids.clear()
    yield from pieces_by_bin.items()


def _build_sequence(sequence_id: int, pieces: list[dict]) -> dict:
    token_ids = np.frombuffer(
        b"".join(piece["ids"] for piece in pieces), TOKEN_ID_DTYPE
    )
    return {
        "sequence_id": sequence_id,
        "n_tokens": len(token_ids),
        "doc_ids": [piece["doc_id"] for piece in pieces],
        "offsets": [piece["offset"] for piece in pieces],
        "input_ids": token_ids.astype(np.int32),
    }
