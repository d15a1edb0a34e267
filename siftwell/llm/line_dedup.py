"""Hash-based deduplication of lines that appear in many documents.

Line hashes are range-partitioned and sorted by hash, document and position, so the document that
keeps a line is scanned before those that drop it. The result is one run-length encoded keep bitmap
per affected document. Texts are only shuffled when the bitmaps are applied.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.llm.frames import (
    ROW_KEY,
    bind,
    select_texts_with_id,
    materialize_step,
    unnest_rows,
    nest_rows,
)
from siftwell.llm.hashing import utf8_texts
from siftwell.sources.scratch import temporary_folder

# `high` and `low` form a line's 128-bit hash. `settled` flags occurrences already marked for removal.
OCCURRENCE_SCHEMA = "high long, low long, settled boolean, doc_id long, variant int, position int, n_lines int"
UTF8_MAX_BYTES = 4


def build_keep_bitmaps(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep_largest: bool = True,
) -> DataFrame:
    """Build a keep bitmap for each document with lines to drop, keyed by `doc_id` and `variant`.
    The `kept_runs` column encodes the bitmap's set bits as (`start`, `length`) runs.

    Lines are split on line feeds and compared after stripping ASCII whitespace and lowercasing A-Z.
    A line of at least `min_chars` code points that appears in at least `min_documents` documents is
    kept only in the one with the largest id (the smallest if `keep_largest` is false), which retains
    all its occurrences. Rows that share an id count as one document. Rows with a null id are ignored.
    """
    threshold = max(min_documents, 2)

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _mark_local_duplicates(
                _extract_line_occurrences(batch, min_chars), threshold, keep_largest
            )

    with temporary_folder(documents.sparkSession, "lines") as folder:
        # Materialize first, since range partitioning needs an extra pass to sample its boundaries.
        occurrences = materialize_step(
            select_texts_with_id(documents).mapInArrow(hash_lines, OCCURRENCE_SCHEMA),
            folder,
        )
        doc_order = F.desc("doc_id") if keep_largest else F.asc("doc_id")
        dropped_lines = (
            occurrences.repartitionByRange("high", "low")
            .sortWithinPartitions("high", "low", doc_order, "position")
            .mapInArrow(
                lambda batches: _find_lines_to_drop(batches, threshold),
                OCCURRENCE_SCHEMA,
            )
        )
        positions = F.sort_array(F.collect_set("position"))
        bitmaps = dropped_lines.groupBy(*ROW_KEY, "n_lines").agg(
            positions.alias("dropped")
        )
        runs = _complement_runs(F.col("dropped"), F.col("n_lines"))
        return materialize_step(bitmaps.select(*ROW_KEY, runs.alias("kept_runs")))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each `text`, adding the original line count `n_lines` and `n_dropped`.

    Null text counts as one empty line. If all lines are dropped, the row remains with empty text.
    """
    text = F.coalesce("row.text", F.lit(""))
    runs = F.col("kept_runs")

    def join_kept_lines(lines: Column) -> Column:
        slices = F.transform(
            runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(slices), "\n")

    n_lines = F.size(F.split(text, "\n")).cast("long")
    n_kept = F.aggregate(runs, F.lit(0), lambda total, run: total + run["length"])
    # Bitmaps grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    return unnest_rows(
        nest_rows(documents).join(bitmaps.hint("shuffle_hash"), ROW_KEY, "left"),
        text=F.when(runs.isNull(), text).otherwise(
            bind(F.split(text, "\n"), join_kept_lines)
        ),
        n_lines=n_lines,
        n_dropped=F.when(runs.isNull(), 0).otherwise(n_lines - n_kept),
    )


def drop_duplicate_lines(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate lines across documents. `options` are passed to `build_keep_bitmaps`."""
    return apply_bitmaps(documents, build_keep_bitmaps(documents, **options))


def _extract_line_occurrences(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    digests, locations = [], []
    for row_index, text in enumerate(utf8_texts(batch)):
        lines = text.lower().split(b"\n")
        for position, line in enumerate(lines):
            key = line.strip()
            has_enough_bytes = len(key) >= UTF8_MAX_BYTES * min_chars
            if has_enough_bytes or len(key.decode(errors="replace")) >= min_chars:
                digests.append(xxhash.xxh3_128_digest(key))
                locations.append((row_index, position, len(lines)))
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    row_indices, positions, line_counts = np.array(locations, np.int32).reshape(-1, 3).T
    return pa.record_batch(
        {
            "high": high,
            "low": low,
            "settled": np.zeros(len(row_indices), bool),
            "doc_id": batch["doc_id"].take(row_indices),
            "variant": batch["variant"].take(row_indices),
            "position": positions,
            "n_lines": line_counts,
        }
    )


def _mark_local_duplicates(
    lines: pa.RecordBatch, threshold: int, keep_largest: bool
) -> pa.RecordBatch:
    """Mark each line for removal from all but its first `threshold` documents in this batch.

    Marked occurrences are salted across all range partitions to avoid skew, so even the most
    frequent line sends only a few documents per batch to its own partition.
    """
    direction = "descending" if keep_largest else "ascending"
    lines = lines.sort_by(
        [("high", "ascending"), ("low", "ascending"), ("doc_id", direction)]
    )
    is_duplicate = _document_ranks(lines)[0] > threshold
    salts = np.random.default_rng(0).integers(-(2**63), 2**63, len(lines))
    high = np.where(
        is_duplicate, salts + lines["doc_id"].to_numpy(), lines["high"].to_numpy()
    )
    return lines.set_column(0, "high", pa.array(high)).set_column(
        2, "settled", pa.array(is_duplicate)
    )


def _document_ranks(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted occurrence's 1-based dense document rank and its line's document count."""

    def detect_changes(column: str) -> np.ndarray:
        values = lines[column].to_numpy()
        return np.diff(values, prepend=~values[:1]) != 0

    is_new_line = detect_changes("high") | detect_changes("low")
    line_ids = np.cumsum(is_new_line) - 1
    global_ranks = np.cumsum(is_new_line | detect_changes("doc_id"))
    ranks = global_ranks - global_ranks[is_new_line][line_ids] + 1
    return ranks, ranks[np.roll(is_new_line, -1)][line_ids]


def _find_lines_to_drop(
    batches: Iterator[pa.RecordBatch], threshold: int
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition and yield the occurrences to drop, some of them more than once.

    For a line that may continue in the next batch, only the first `threshold` documents are buffered.
    """
    carryover = []
    for batch in batches:
        is_duplicate = batch["settled"].to_numpy(zero_copy_only=False)
        yield batch.filter(is_duplicate)
        lines = pa.concat_batches([*carryover, batch.filter(~is_duplicate)])
        ranks, doc_counts = _document_ranks(lines)
        yield lines.filter((ranks > 1) & (doc_counts >= threshold))
        high = lines["high"].to_numpy()
        low = lines["low"].to_numpy()
        carryover = [
            lines.filter((high == high[-1:]) & (low == low[-1:]) & (ranks <= threshold))
        ]


def _complement_runs(dropped_positions: Column, n_lines: Column) -> Column:
    def build_run(prev_drop: Column, next_drop: Column) -> Column:
        return F.struct(
            (prev_drop + 1).alias("start"), (next_drop - prev_drop - 1).alias("length")
        )

    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run["length"] > 0)
