"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each document gets two
collections of m half-keys, and each (left, right) pair is the key for one table (Andoni and Indyk
2006; Christiani 2019), giving m * m tables from the minhashes of m bands. A half-key unique to one
document cannot cause a collision, so most documents never need a full table key generated.

Documents that collide in a table are candidate pairs, which are verified on the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm import set_links
from siftwell.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    materialize_step,
    unnest_rows,
    join_texts,
    nest_rows,
)
from siftwell.llm.hashing import (
    ShingleHasher,
    odd_multipliers,
    split_batches,
    utf8_texts,
    word_hashes,
)
from siftwell.operators.graph import connected_components
from siftwell.operators.joins import join_dimension
from siftwell.sources.scratch import temporary_folder

SKETCH_SCHEMA = "doc_id long, variant int, size long, digest binary, halves array<long>"
SHINGLE_SET_SCHEMA = "node long, size long, crowded boolean, shingles array<long>"
SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class TensoredBanding:
    """Similarity threshold and recall settings for near-duplicate detection.

    Sets of `shingle_words`-word shingles match if their Jaccard similarity is at least `percent`.
    The half-key collections are sized so that the false negative probability for a pair exactly at
    the threshold is below `miss_chance`. Buckets of up to `bucket_limit` sets are compared pairwise;
    larger ones use the exact search in `set_links`, so the limit does not reduce recall.
    """

    percent: int = 80
    shingle_words: int = 5
    minhashes_per_half: int = 3
    miss_chance: float = 1e-5
    bucket_limit: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def collection_size(self) -> int:
        """Number of half-keys in each of the two collections."""
        half_key_miss_prob = 1 - (self.percent / 100) ** self.minhashes_per_half
        return (
            math.ceil(math.log(self.miss_chance / 2, half_key_miss_prob))
            if half_key_miss_prob
            else 1
        )


def find_near_duplicate_clusters(
    documents: DataFrame, banding: TensoredBanding = TensoredBanding()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster),
    and `kept` (whether that id is the row's own).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields
    a single shorter shingle, and a text with no words matches nothing. Rows that share an id are
    each compared by their own text. Rows with a null id have no component and are kept.
    """
    component_id = F.col("survivor.doc_id")
    return _assign_clusters(documents, banding).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, banding: TensoredBanding = TensoredBanding()
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicate_clusters` cluster, plus all null-id rows."""
    survivors_df = _assign_clusters(documents, banding).select("survivor.*").distinct()
    deduplicated_df = (
        nest_rows(documents).dropDuplicates(ROW_KEY).join(survivors_df, ROW_KEY)
    )
    return unnest_rows(deduplicated_df).union(
        documents.filter(F.col("doc_id").isNull())
    )


def _assign_clusters(documents: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Return each row's `doc_id`, `size`, and `survivor` (the key of its cluster's retained row)."""
    row_key = F.struct(*ROW_KEY)
    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    with temporary_folder(documents.sparkSession, "near-dedup") as temp_dir:
        texts_df = select_keyed_texts(documents)
        sketches_df = materialize_step(
            texts_df.mapInArrow(
                lambda batches: _compute_minhash_sketches(batches, banding),
                SKETCH_SCHEMA,
            ),
            temp_dir,
        )
        # Collapse identical shingle sets into a single graph node.
        nodes_df = materialize_step(
            sketches_df.filter(is_eligible)
            .groupBy("digest", "size")
            .agg(F.min(row_key).alias("first"), F.first("halves").alias("halves"))
            .withColumn("node", F.monotonically_increasing_id()),
            temp_dir,
        )
        clustered_df = nodes_df.join(
            _find_components(documents, nodes_df, banding, temp_dir), "node", "left"
        )
        clustered_df = clustered_df.select(
            "digest", "first", F.coalesce("component", "node").alias("class")
        )
        survivors_df = clustered_df.groupBy("class").agg(
            F.min("first").alias("survivor")
        )
        survivor_lookup_df = join_dimension(
            clustered_df, survivors_df, ["class"], "inner"
        ).select("digest", "survivor")
        survivor = (
            F.when(is_eligible, F.col("survivor")).otherwise(row_key).alias("survivor")
        )
        return materialize_step(
            join_dimension(sketches_df, survivor_lookup_df, ["digest"]).select(
                "doc_id", "size", survivor
            )
        )


def _find_components(
    documents: DataFrame, nodes_df: DataFrame, banding: TensoredBanding, temp_dir: str
) -> DataFrame:
    """Return the connected `component` of every `node` with at least one verified match."""
    threshold_percent = banding.percent
    members_df = materialize_step(_bucket_members(nodes_df, banding), temp_dir)
    candidates_df = members_df.groupBy("node").agg(
        F.bool_or("crowded").alias("crowded")
    )
    candidate_keys_df = nodes_df.join(candidates_df, "node").select(
        "first.*", "node", "size", "crowded"
    )
    texts_df = join_texts(candidate_keys_df, documents)
    shingle_sets_df = materialize_step(
        texts_df.mapInArrow(
            lambda batches: _build_shingle_set_batches(batches, banding),
            SHINGLE_SET_SCHEMA,
        ),
        temp_dir,
    )

    prefix_index_df = materialize_step(
        set_links.build_prefix_index(
            shingle_sets_df.filter("crowded"), threshold_percent
        ),
        temp_dir,
    )
    pairs_df = _bucket_candidate_pairs(members_df, threshold_percent).union(
        set_links.pivot_candidate_pairs(prefix_index_df, threshold_percent)
    )
    components_df = connected_components(
        set_links.verify_candidate_pairs(pairs_df, shingle_sets_df, threshold_percent)
    )

    pairs_df = materialize_step(
        set_links.remaining_candidate_pairs(
            prefix_index_df, components_df, threshold_percent
        ).distinct(),
        temp_dir,
    )
    cross_component_edges_df = materialize_step(
        set_links.verify_candidate_pairs(pairs_df, shingle_sets_df, threshold_percent),
        temp_dir,
    )
    if cross_component_edges_df.isEmpty():
        return components_df
    return connected_components(cross_component_edges_df.union(components_df))


def _shingle_sets(
    batch: pa.RecordBatch, banding: TensoredBanding
) -> Iterator[np.ndarray]:
    hasher = ShingleHasher(banding.shingle_words)
    for text in utf8_texts(batch):
        sorted_hashes = np.sort(hasher(word_hashes(text)))
        yield np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )


def _compute_minhash_sketches(
    batches: Iterator[pa.RecordBatch], banding: TensoredBanding
) -> Iterator[pa.RecordBatch]:
    num_half_keys = 2 * banding.collection_size
    permutations = odd_multipliers(
        num_half_keys * banding.minhashes_per_half, banding.seed
    )[:, None]
    for batch in split_batches(batches):
        sizes, digests = [], []
        minhashes = np.full(
            (len(batch), len(permutations)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(minhashes, _shingle_sets(batch, banding)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                permuted = permutations * shingles[start : start + SHINGLES_PER_BATCH]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        half_keys = (
            minhashes.reshape(-1, banding.minhashes_per_half).sum(axis=1).view(np.int64)
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_half_keys
        yield (
            batch.select(ROW_KEY)
            .append_column("size", pa.array(sizes, pa.int64()))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("halves", pa.ListArray.from_arrays(offsets, half_keys))
        )


def _build_shingle_set_batches(
    batches: Iterator[pa.RecordBatch], banding: TensoredBanding
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = [
            shingles.view(np.int64) for shingles in _shingle_sets(batch, banding)
        ]
        node_metadata = batch.select(["node", "size", "crowded"])
        yield node_metadata.append_column(
            "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
        )


def _bucket_members(nodes_df: DataFrame, banding: TensoredBanding) -> DataFrame:
    """Return each `node` and `size` in a shared `bucket`, flagging oversized buckets as `crowded`."""
    half_keys_df = nodes_df.select(
        "node", "size", F.posexplode("halves").alias("slot", "half")
    )
    is_left = F.col("slot") < banding.collection_size
    collections_df = (
        _filter_shared_keys(half_keys_df, "half")
        .groupBy("node", "size")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        )
    )
    bucket_keys_df = (
        collections_df.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", "size", F.xxhash64("left", "right").alias("bucket"))
    )
    is_oversized = F.col("count") > banding.bucket_limit
    return _filter_shared_keys(bucket_keys_df, "bucket").select(
        "bucket", "node", "size", is_oversized.alias("crowded")
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    return join_dimension(
        df, df.groupBy(key).count().filter(F.col("count") > 1), [key], "inner"
    )


def _bucket_candidate_pairs(members_df: DataFrame, threshold_percent: int) -> DataFrame:
    small_buckets_df = members_df.filter("NOT crowded").select("bucket", "node", "size")
    pairs_df = small_buckets_df.toDF("bucket", "src", "size").join(
        small_buckets_df.toDF("bucket", "dst", "other"), "bucket"
    )
    passes_size_filter = set_links.meets_jaccard_threshold(
        F.least("size", "other"), F.col("size"), F.col("other"), threshold_percent
    )
    return pairs_df.filter((F.col("src") > F.col("dst")) & passes_size_filter).select(
        "src", "dst"
    )
