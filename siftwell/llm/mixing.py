"""Mix sources according to target weights, into shards that are each representative of the mix.

Each source's documents are randomly ordered and sampled, over multiple passes if needed, until
the source's target is met. That stream is split into blocks of equal word count, a `SplittingTree`
assigns the blocks to shards, and each shard is shuffled independently. Planning uses only ids and
sizes; the text is not shuffled until the plan is applied.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftwell.functions.text import tokenize
from siftwell.llm.frames import row_key, materialize_step, unnest_rows, text_or_empty
from siftwell.llm.splitting_tree import MAX_BLOCKS, SplittingTree
from siftwell.operators.joins import join_null_safe, join_dimension
from siftwell.operators.sequences import add_running_total

# A mix configuration lists every source, and that list is sent to every task.
MAX_SOURCES = 100_000
DOCUMENTS_PER_CELL = 2048

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix: the selected documents, their repeats and their shard assignments."""

    sized: DataFrame
    repeated: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int
    seed: int

    def ledger(self) -> DataFrame:
        """Return each input row's `doc_id`, `size` in words, its source's `source_size` and
        `target`, its sampled word count (`taken`), its `source`, and its assigned `shards`.
        """
        sorted_shards = F.sort_array(F.collect_list("shard")).alias("shards")
        with_shards_df = join_dimension(
            self.sized, self.draws.groupBy("unit").agg(sorted_shards), ["unit"]
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        return join_null_safe(
            with_shards_df, F.broadcast(self.sources), ["source"]
        ).select(
            "unit.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return one unchanged document row per draw. Each partition is a shuffled shard."""
        keyed_df = documents.select(
            _sampling_unit(), _digest(), F.struct("*").alias("row")
        )
        keyed_df = _number_duplicates(keyed_df, self.repeated).join(self.draws, "unit")
        sort_key = F.xxhash64("unit", "pass", "shard", F.lit(self.seed))
        return unnest_rows(
            keyed_df.repartitionById(self.shards, "shard").sortWithinPartitions(
                sort_key
            )
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_passes: int = 2,
    block_words: int = 2048,
    shard_words: int = 4_000_000,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with `scale` times the input word count. Documents must have a `source` column.

    `weights` is either a mapping from source to weight (missing sources get zero), or a function
    that takes all sources, sorted by code point with null last, and returns their weights. Each
    source is read at most `max_passes` times; any shortfall is redistributed by weight.

    Documents are sampled whole, so a source misses its target by at most half a document. Null is
    treated as a regular source, and documents with no words are never sampled. Rows with the same
    source, id and text are sampled individually and are interchangeable. The plan depends on
    `seed` but not on row order. The block size grows beyond `block_words` if there would otherwise
    be a billion blocks.
    """
    spark = documents.sparkSession
    word_count = F.size(tokenize(text_or_empty())).cast("long")
    sized_df = materialize_step(
        documents.select(
            _sampling_unit(), _digest(), _source(), word_count.alias("size")
        )
    )
    duplicate_units_df = materialize_step(
        sized_df.groupBy("unit").count().where(F.col("count") > 1).select("unit")
    )
    sized_df = _number_duplicates(sized_df, duplicate_units_df)

    source_names, row_counts, source_sizes = _source_totals(sized_df)
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    caps = [max_passes * words for words in source_sizes]
    targets = allocate_capped_shares(
        Fraction(scale) * sum(source_sizes), source_weights, caps
    )
    columns = {
        "source": pa.array(source_names, pa.string()),
        "rank": pa.array(range(len(source_names)), pa.int64()),
        "source_size": pa.array(source_sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "cells": pa.array(
            [math.ceil(n / DOCUMENTS_PER_CELL) for n in row_counts], pa.int64()
        ),
        "words_before": pa.array(accumulate(source_sizes, initial=0), pa.int64())[:-1],
    }
    sources_df = spark.createDataFrame(pa.table(columns))

    block_words = max(block_words, math.ceil(sum(targets) / (MAX_BLOCKS - MAX_SOURCES)))
    quotas = tuple(math.ceil(target / block_words) for target in targets)
    tree = SplittingTree(quotas, max(1, math.ceil(sum(targets) / shard_words)), seed)
    block = F.expr(f"position DIV {block_words}")
    streams_df = _build_source_streams(sized_df, sources_df, seed).withColumn(
        "block", block
    )
    draws_df = streams_df.join(_assign_blocks_to_shards(spark, tree), ["rank", "block"])
    draws_df = materialize_step(draws_df.select("unit", "pass", "shard"))
    return MixPlan(
        sized_df, duplicate_units_df, sources_df, draws_df, tree.shards, seed
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Plan and apply a mix. `options` are forwarded to `plan_mix`."""
    return plan_mix(documents, weights, **options).apply(documents)


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, capping each share and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: caps[index] / nonzero_weights[index]
    ):
        shares[index] = min(
            Fraction(caps[index]), total * nonzero_weights[index] / remaining_weight
        )
        total -= shares[index]
        remaining_weight -= nonzero_weights[index]
    return shares


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_unit() -> Column:
    # A struct makes a null-safe join key: unlike plain columns, its null fields compare equal.
    return F.struct(
        _source(), *row_key(), F.lit(None).cast("long").alias("copy")
    ).alias("unit")


def _digest() -> Column:
    # With many null-id rows, different texts collide on the 32-bit variant hash.
    return F.xxhash64(text_or_empty()).alias("digest")


def _number_duplicates(df: DataFrame, duplicate_units_df: DataFrame) -> DataFrame:
    """Make each duplicate row a separate sampling unit by giving it a distinct `copy` value.

    Duplicates are numbered per input partition, so no single task has to hold a whole group.
    """
    if duplicate_units_df.isEmpty():
        return df.drop("digest")
    with_partition_df = df.withColumn("part", F.spark_partition_id())
    duplicates_df = materialize_step(
        join_dimension(with_partition_df, duplicate_units_df, ["unit"], "left_semi")
    )
    keys = ["unit", "digest", "part"]
    running_count = F.sum("count").over(
        Window.partitionBy("unit", "digest").orderBy("part")
    )
    offsets_df = (
        duplicates_df.groupBy(*keys)
        .count()
        .select(*keys, (running_count - F.col("count")).alias("before"))
    )
    copy_number = F.col("before") + F.row_number().over(
        Window.partitionBy(*keys).orderBy("part")
    )
    numbered_df = (
        duplicates_df.join(offsets_df, keys)
        .withColumn("number", copy_number)
        .withColumn(
            "unit", F.col("unit").withField("copy", F.xxhash64("digest", "number"))
        )
        .select(df.columns)
    )
    return (
        join_dimension(df, duplicate_units_df, ["unit"], "left_anti")
        .unionByName(numbered_df)
        .drop("digest")
    )


def _source_totals(sized_df: DataFrame) -> tuple[list[Source], list[int], list[int]]:
    totals_df = sized_df.groupBy("source").agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")
    )
    rows = (
        totals_df.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    return tuple([row[name] for row in rows] for name in totals_df.columns)


def _build_source_streams(
    sized_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Return one row per draw: source `rank`, `unit`, `pass`, and `position` in the source's stream.

    Each source is hash-partitioned into cells of bounded size, which form the stream in order.
    Once each cell's starting word offset is known, all cells are sampled in parallel.
    """
    random_key = F.xxhash64("unit", F.lit(seed))
    units_df = (
        join_null_safe(
            sized_df.where(F.col("size") > 0), F.broadcast(sources_df), ["source"]
        )
        .groupBy("rank", F.pmod(random_key, F.col("cells")).alias("cell"), "unit")
        .agg(F.sum("size").alias("words"))
    )
    cell_totals_df = units_df.groupBy("rank", "cell").agg(F.sum("words").alias("words"))
    start_offset = F.col("running_total") - F.col("words") - F.col("words_before")
    cell_offsets_df = (
        add_running_total(cell_totals_df, ["rank", "cell"], "words")
        .join(F.broadcast(sources_df), "rank")
        .select("rank", "cell", "source_size", "target", start_offset.alias("start"))
    )
    schema = (
        f"rank long, unit {sized_df.schema['unit'].dataType.simpleString()}, pass long"
    )
    cell_units_df = units_df.join(cell_offsets_df, ["rank", "cell"]).withColumn(
        "lot", random_key
    )
    return cell_units_df.groupBy("rank", "cell").applyInArrow(
        _sample_cell, f"{schema}, position long"
    )


def _sample_cell(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("lot")
    source_size, target, start_offset = (
        cell[name][0].as_py() for name in ("source_size", "target", "start")
    )
    word_counts = cell["words"].to_numpy()
    pass_samples = []
    for pass_index in range(int(target // source_size) + 1):
        offset = pass_index * source_size + start_offset
        indices = _fill_word_budget(word_counts, target - offset)
        sample = cell.select(["rank", "unit"]).take(indices)
        sample = sample.append_column("pass", [np.full(len(indices), pass_index)])
        positions = offset + np.cumsum(word_counts[indices]) - word_counts[indices]
        pass_samples.append(sample.append_column("position", [positions]))
    return pa.concat_tables(pass_samples)


def _fill_word_budget(words: np.ndarray, budget: float) -> np.ndarray:
    """Greedily select row indices within budget, plus the smallest skipped row if that gets closer."""
    selected, skipped = [], []
    for index, word_count in enumerate(words.tolist()):
        if word_count <= budget:
            selected.append(index)
            budget -= word_count
        else:
            skipped.append((word_count, index))
    if skipped and min(skipped)[0] < 2 * budget:
        selected.append(min(skipped)[1])
    return np.array(selected, np.int64)


def _assign_blocks_to_shards(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    def generate_assignments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                ranks, blocks = tree.blocks(shard)
                yield pd.DataFrame({"rank": ranks, "block": blocks, "shard": shard})

    return spark.range(tree.shards).mapInPandas(
        generate_assignments, "rank long, block long, shard int"
    )
