"""Substring deduplication: find exact and near-duplicate passages from earlier documents.

1. Convert each text to compact windows, and join them across the hash functions of a band to give
   each window a signature (see `compact_windows`).
2. Match each window to the earliest window with the same signature. A passage shared by a million
   documents therefore yields a million matches rather than all pairs (see `shared_windows`).
3. Merge a document's overlapping matches with the same source into runs.
4. Extract only those runs from the texts and verify them on their shingle sets. A run that fails is
   split where its source position jumps, then retried down to its shortest passages.
5. The earliest document with a signature may share too little with the others, masking matches
   between them. Signatures left uncovered by step 4 are therefore rechecked word for word, which
   guarantees that no exact duplicate is missed.
6. Compare the remaining uncovered text with every earlier candidate that passes an exact prefix
   filter, in growing batches, until it is covered or no candidates remain. Words that cannot match
   an earlier document are skipped, and covered words are not verified again. Excerpts are compared
   with their sources in tiles to avoid shuffling a text once per pair.

The search shuffles the texts once to select those with a match. These texts and their excerpts are
materialized by key, so later joins only need to shuffle the spans.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell.llm.compact_windows import (
    PassageSearch,
    SourceIndex,
    PassageVerifier,
    minhash_windows,
    select_probe_shingles,
    shingle_windows,
    verbatim_windows,
)
from siftwell.llm.frames import (
    ROW_KEY,
    select_texts_with_id,
    get_shuffle_partitions,
    materialize_step,
    materialize_by_keys,
    unnest_rows,
    join_texts,
    nest_rows,
)
from siftwell.llm.hashing import utf8_texts
from siftwell.llm.shared_windows import (
    SOURCE_SPAN_COLUMNS,
    SPAN_COLUMNS,
    Columns,
    OverlapGroups,
    SharedWindows,
    is_uncovered_match,
    find_shared_windows,
)
from siftwell.operators.joins import join_dimension
from siftwell.sources.scratch import temporary_folder

SPAN_SCHEMA = "doc_id long, variant int, start int, end int"
MATCH_SCHEMA = f"{SPAN_SCHEMA}, source_id long, source_variant int, source_start int, source_end int"
PASSAGE_SCHEMA = f"{MATCH_SCHEMA}, similarity double"
MATCH_RUN_SCHEMA = (
    f"{MATCH_SCHEMA}, keys array<long>, starts array<int>, ends array<int>"
)
REGION_SCHEMA = f"{SPAN_SCHEMA}, starts array<int>, ends array<int>"
SHINGLE_SCHEMA = f"{SPAN_SCHEMA}, key long, holders long, source_id long"
SEEN_SHINGLES_SCHEMA = (
    f"{SPAN_SCHEMA}, keys array<long>, holders array<long>, source_ids array<long>"
)
QUERY_EXCERPT_SCHEMA = (
    f"{SEEN_SHINGLES_SCHEMA}, text string, covers array<array<int>>, "
    "probes array<struct<key: long, holders: long, source_id: long>>"
)
WINDOWS_PER_BUCKET = 1_000_000
BUCKETS_PER_PARTITION = 2
# Each iteration multiplies the number of candidates considered per shingle by this factor.
SWEEP_GROWTH_FACTOR = 16
SAMPLING_HASH_RANGE = 1 << 30
CHARS_PER_TILE = 1 << 20


def find_duplicate_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Find passages that duplicate a passage in a document with a lower id.

    Each row has the `doc_id` and `variant`, the passage's `start` and `end` as zero-based code point
    offsets, the corresponding `source_id`, `source_variant`, `source_start` and `source_end`, and
    the `similarity`. Passages within a document may overlap. Words are split on ASCII whitespace,
    with A-Z lowercased. Duplicates within the same id and rows with a null id are ignored.
    """
    texts = select_texts_with_id(documents)
    spark = documents.sparkSession
    with temporary_folder(spark, "passages") as folder:
        sizes = materialize_step(
            texts.select(*ROW_KEY, F.octet_length("text").alias("bytes")), folder
        )
        num_buckets = _bucket_count(sizes, search)
        with temporary_folder(spark, "signatures") as step_folder:
            window_fn = partial(minhash_windows, search=search)
            windows = find_shared_windows(texts, window_fn, num_buckets).stored(
                step_folder
            )
            match_runs = materialize_step(
                windows.seeking().summed_up(_merge_match_runs, MATCH_RUN_SCHEMA),
                step_folder,
            )
            matched = join_texts(_matched_keys(sizes, match_runs), documents)
            matched = materialize_by_keys(matched, ROW_KEY, step_folder)
            near_matches = materialize_step(
                _verify_match_runs(match_runs, matched, search), folder
            )
            unresolved = windows.with_keys(
                _uncovered_match_keys(match_runs, near_matches)
            )
            regions = unresolved.summed_up(
                _merge_window_regions, REGION_SCHEMA
            ).distinct()
            regions = materialize_step(
                _join_overlapping_passages(regions, near_matches), step_folder
            )
            excerpts = materialize_by_keys(
                _excerpts(regions, matched), ROW_KEY, f"{folder}/excerpts"
            )

        # A plain scan packs tasks by size, so a few excerpts do not produce many tiny batches.
        scanned = spark.read.schema(excerpts.schema).parquet(f"{folder}/excerpts/*")
        exact_candidates = scanned.where(F.size("starts") > 0)
        verbatim = find_shared_windows(
            exact_candidates, partial(verbatim_windows, search=search), num_buckets
        )
        exact_matches = materialize_step(
            verbatim.seeking().summed_up(_merge_exact_matches, PASSAGE_SCHEMA), folder
        )
        passages = near_matches.unionByName(exact_matches)

        is_covered = _in_passage(F.col("start"), F.col("end"))
        flagged = scanned.select(*SPAN_COLUMNS, "text", is_covered.alias("covered"))
        window_fn = partial(shingle_windows, search=search)
        shingles = find_shared_windows(flagged, window_fn, num_buckets).stored(folder)
        return materialize_step(
            _add_missed_passages(passages, excerpts, shingles, search, folder)
        )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from each row's `text`, preserving the surrounding whitespace.

    `removed` lists the disjoint removed spans by `start` and `end` in the original text, and
    `n_removed_chars` is their total length. Null text becomes an empty string.
    """
    merged = (
        _group_overlapping_spans(passages, ROW_KEY)
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    text = F.coalesce("row.text", F.lit(""))
    spans = F.coalesce("spans", F.array().cast(merged.schema["spans"].dataType))
    retained_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(text)),
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    lengths = F.transform(spans, lambda span: span["end"] - span["start"])
    return unnest_rows(
        join_dimension(nest_rows(documents), merged, ROW_KEY),
        text=F.when(F.col("spans").isNull(), text).otherwise(
            F.array_join(retained_segments, "")
        ),
        removed=spans,
        n_removed_chars=F.aggregate(
            lengths, F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
    )


def drop_duplicate_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove duplicate passages, keeping each only in the first document that contains it."""
    return remove_passages(documents, find_duplicate_passages(documents, search))


def _bucket_count(sizes: DataFrame, search: PassageSearch) -> int:
    """Choose a bucket count so each bucket fits in a task, even if every other byte starts a word."""
    max_words = (sizes.agg(F.sum("bytes")).first()[0] or 0) / 2
    max_windows = (
        max_words * search.bands * search.hashes_per_band * 2 / (search.width + 1)
    )
    min_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(sizes)
    return max(min_buckets, math.ceil(max_windows / WINDOWS_PER_BUCKET))


def _matched_keys(sizes: DataFrame, match_runs: DataFrame) -> DataFrame:
    """Return all row keys for the matched ids, since a source's other variants may also match."""
    ids = match_runs.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    return sizes.select(ROW_KEY).join(ids, "doc_id", "left_semi").distinct()


def _filter_uncovered_matches(windows: np.ndarray) -> np.ndarray:
    """Keep windows that match another document and are not covered by a passage."""
    return windows.compress(is_uncovered_match(windows))


def _merge_match_runs(windows: np.ndarray) -> Columns:
    """Merge overlapping matches per document and source, listing the windows in each run."""
    matches = _filter_uncovered_matches(windows)
    runs = OverlapGroups(matches, matches["source_id"], matches["source_variant"])
    window_lists = {f"{name}s": runs.lists(name) for name in ("key", "start", "end")}
    return runs.spans() | runs.spans(SOURCE_SPAN_COLUMNS) | window_lists


def _merge_window_regions(windows: np.ndarray) -> Columns:
    """Merge overlapping window spans across all bands.

    `starts` and `ends` list only the first band's windows, as identical passages match in all bands.
    """
    runs = OverlapGroups(windows)
    first_band = runs.windows["band"] == 0
    return runs.spans() | {
        f"{bound}s": runs.places(bound, first_band) for bound in ("start", "end")
    }


def _merge_exact_matches(windows: np.ndarray) -> Columns:
    """Merge uncovered exact matches that are contiguous in both the document and its source."""
    uncovered = _filter_uncovered_matches(windows)
    shifts = uncovered["start"] - uncovered["source_start"]
    runs = OverlapGroups(
        uncovered, uncovered["source_id"], uncovered["source_variant"], shifts
    )
    passages = runs.spans() | runs.spans(SOURCE_SPAN_COLUMNS)
    return passages | {"similarity": np.ones(len(passages["start"]))}


def _group_seen_shingles(shingles: np.ndarray) -> Columns:
    """Collect each excerpt's shingles that also occur in an earlier document."""
    runs = OverlapGroups(_filter_uncovered_matches(shingles))
    fields = {"keys": "key", "holders": "holders", "source_ids": "source_id"}
    return runs.spans() | {name: runs.lists(field) for name, field in fields.items()}


def _select_shingle_columns(shingles: np.ndarray) -> Columns:
    return {
        name: shingles[name] for name in (*SPAN_COLUMNS, "key", "holders", "source_id")
    }


def _group_overlapping_spans(spans: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group each key's overlapping spans into runs (gaps and islands)."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    runs = spans.withColumn("run", run_start).withColumn(
        "run", F.max("run").over(window_spec)
    )
    return runs.groupBy(*keys, "run")


def _excerpts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Join spans to `texts` on the row key and extract each span's substring as `text`."""
    excerpt = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    return texts.join(spans, ROW_KEY).select(*spans.columns, excerpt.alias("text"))


def _join_excerpts(spans: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Add `text` to rows whose span matches one of the disjoint `excerpts`.

    The excerpts are already stored by the join key, so only the spans are shuffled.
    """
    excerpt_ranges = excerpts.select(*SPAN_COLUMNS, "text").toDF(
        *ROW_KEY, "low", "high", "text"
    )
    joined = excerpt_ranges.join(spans, ROW_KEY).where("low <= start AND end <= high")
    return joined.select(*spans.columns, "text")


def _verify_match_runs(
    match_runs: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    candidates = _excerpts(
        match_runs.select(*SPAN_COLUMNS, *SOURCE_SPAN_COLUMNS).distinct(), texts
    )
    sources = _excerpts(
        match_runs.select(SOURCE_SPAN_COLUMNS).distinct().toDF(*SPAN_COLUMNS), texts
    )
    pairs = join_dimension(
        candidates,
        sources.toDF(*SOURCE_SPAN_COLUMNS, "source"),
        SOURCE_SPAN_COLUMNS,
        "inner",
    )
    schema = to_arrow_schema(StructType.fromDDL(PASSAGE_SCHEMA))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        verifier = PassageVerifier(search)
        for batch in batches:
            rows = batch.select([*SPAN_COLUMNS, *SOURCE_SPAN_COLUMNS]).to_pylist()
            passages = [
                {
                    **row,
                    "start": row["start"] + start,
                    "end": row["start"] + end,
                    "source_start": row["source_start"] + source_start,
                    "source_end": row["source_start"] + source_end,
                    "similarity": similarity,
                }
                for row, *text_pair in zip(
                    rows, utf8_texts(batch), utf8_texts(batch, "source")
                )
                for start, end, source_start, source_end, similarity in verifier(
                    *text_pair
                )
            ]
            yield pa.RecordBatch.from_pylist(passages, schema)

    return pairs.mapInArrow(verify_batches, PASSAGE_SCHEMA)


def _join_overlapping_passages(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a `passages` array with the `start` and `end` of each passage overlapping the span."""
    passage_list = F.collect_list(F.struct("start", "end")).alias("passages")
    start, end = F.col("start"), F.col("end")
    overlapping = F.filter(
        "passages", lambda passage: (passage["start"] < end) & (passage["end"] > start)
    )
    spans = join_dimension(spans, passages.groupBy(*ROW_KEY).agg(passage_list), ROW_KEY)
    return spans.withColumn("passages", F.coalesce(overlapping, F.array()))


def _in_passage(start: Column, end: Column) -> Column:
    """Check whether a span is contained in one of the row's `passages`."""
    return F.exists(
        "passages",
        lambda passage: (passage["start"] <= start) & (passage["end"] >= end),
    )


def _uncovered_match_keys(match_runs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the `key` of each match not contained in any of its document's passages."""
    is_covered = _in_passage(F.col("start"), F.col("end"))
    uncovered = _join_overlapping_passages(match_runs, passages).where(~is_covered)
    keys = F.filter(
        "keys", lambda _, i: ~_in_passage(F.col("starts")[i], F.col("ends")[i])
    )
    return uncovered.select(F.explode(keys).alias("key"))


def _add_missed_passages(
    passages: DataFrame,
    excerpts: DataFrame,
    shingles: SharedWindows,
    search: PassageSearch,
    folder: str,
) -> DataFrame:
    """Extend `passages` with the near duplicates among the excerpts that are not yet covered.

    The candidates for each of the shared `shingles` are tried in pseudorandom order. An excerpt is
    no longer queried once covered, so a large cluster of near duplicates is resolved by the first
    few candidates without an all-pairs comparison.
    """
    queries = _join_excerpts(
        shingles.seeking().summed_up(_group_seen_shingles, SEEN_SHINGLES_SCHEMA),
        excerpts,
    )
    rank = (
        F.pmod(F.xxhash64(*SPAN_COLUMNS), F.lit(SAMPLING_HASH_RANGE))
        / SAMPLING_HASH_RANGE
        * F.col("holders")
    )

    postings = None
    rank_start = 0
    max_frequency = math.inf
    while rank_start < max_frequency:
        covered_spans = materialize_step(_covers(passages), folder)
        queries = materialize_step(
            _with_probes(queries, covered_spans, rank_start, search), folder
        )
        probes = queries.select(*SPAN_COLUMNS, F.inline("probes"))
        max_frequency = probes.agg(F.max("holders")).first()[0]
        if max_frequency is None:
            break
        if postings is None:
            postings = materialize_step(
                shingles.with_keys(probes).summed_up(
                    _select_shingle_columns, SHINGLE_SCHEMA
                ),
                folder,
            )
        rank_end = max(rank_start, 1) * SWEEP_GROWTH_FACTOR
        probe_keys = probes.select("key").distinct().hint("shuffle_hash")
        candidates = join_dimension(
            postings.where((rank >= rank_start) & (rank < rank_end)),
            probe_keys,
            ["key"],
            "left_semi",
        )
        tiles = materialize_step(_assign_search_tiles(probes, candidates), folder)
        passages = passages.unionByName(
            materialize_step(_search_tiles(tiles, queries, excerpts, search), folder)
        )
        rank_start = rank_end
    return passages


def _assign_search_tiles(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign excerpts to tiles, with `seeks` true for queries and false for candidate sources.

    Shingles that first occur in the same document tend to appear in the same excerpts, so they form
    one group (`crowd`). Both sides of a group are split into chunks of bounded size, and each pair
    of a query chunk and a source chunk is a `tile`.
    """
    group = F.col("source_id").alias("crowd")
    is_query = F.col("seeks")
    length = F.expr("end - start")
    members = (
        probes.select(group, *SPAN_COLUMNS, F.lit(True).alias("seeks"))
        .union(candidates.select(group, *SPAN_COLUMNS, F.lit(False)))
        .distinct()
    )
    chunk_counts = (
        F.least(
            F.ceil(F.sum(F.when(side, length)) / CHARS_PER_TILE), F.count_if(side)
        ).alias(name)
        for name, side in (("rows", is_query), ("columns", ~is_query))
    )
    grids = (
        members.groupBy("crowd").agg(*chunk_counts).where("rows > 0 AND columns > 0")
    )
    chunk = F.pmod(
        F.xxhash64("crowd", *SPAN_COLUMNS), F.expr("if(seeks, rows, columns)")
    )
    other_chunk = F.explode(F.expr("sequence(0, if(seeks, columns, rows) - 1)"))
    tile = F.when(is_query, F.array("crowd", chunk, "other")).otherwise(
        F.array("crowd", "other", chunk)
    )
    replicated = join_dimension(members, grids, ["crowd"], "inner").withColumn(
        "other", other_chunk
    )
    return replicated.select(*SPAN_COLUMNS, "seeks", tile.alias("tile"))


def _search_tiles(
    tiles: DataFrame, queries: DataFrame, excerpts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Find new passages that each tile's query excerpts share with earlier sources in that tile."""
    schema = to_arrow_schema(StructType.fromDDL(PASSAGE_SCHEMA))

    def search_tile(tile: pa.Table) -> pa.Table:
        query_rows, source_rows = tile.filter(tile["seeks"]), tile.filter(
            pc.invert(tile["seeks"])
        )
        source_rows = source_rows.sort_by(
            [(name, "ascending") for name in SPAN_COLUMNS]
        )
        source_index = SourceIndex(utf8_texts(source_rows), search)
        matches = []
        ids, variants, offsets = (
            source_rows[name].to_pylist() for name in (*ROW_KEY, "start")
        )
        for row, text in zip(
            query_rows.drop_columns("text").to_pylist(), utf8_texts(query_rows)
        ):
            num_earlier = bisect_left(ids, row["doc_id"])
            for i, passage in source_index.passages(
                text, row["covers"], row["probes"], num_earlier
            ):
                query_span = (
                    row["doc_id"],
                    row["variant"],
                    *(row["start"] + pos for pos in passage[:2]),
                )
                source_span = (
                    ids[i],
                    variants[i],
                    *(offsets[i] + pos for pos in passage[2:4]),
                )
                matches.append(
                    dict(zip(schema.names, (*query_span, *source_span, passage[4])))
                )
        return pa.Table.from_pylist(matches, schema)

    queries = queries.select(
        *SPAN_COLUMNS, "text", "covers", F.col("probes.key").alias("probes")
    )
    sources = _join_excerpts(tiles.where("NOT seeks"), excerpts)
    members = (
        tiles.where("seeks").join(queries, SPAN_COLUMNS).unionByName(sources, True)
    )
    repartitioned = members.repartition(get_shuffle_partitions(members), "tile")
    return repartitioned.groupBy("tile").applyInArrow(search_tile, PASSAGE_SCHEMA)


def _covers(passages: DataFrame) -> DataFrame:
    """Merge each text's passages into a sorted array of disjoint `spans`."""
    return (
        _group_overlapping_spans(passages, ROW_KEY)
        .agg(F.array(F.min("start"), F.max("end")).alias("span"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _with_probes(
    queries: DataFrame,
    covered_spans: DataFrame,
    num_checked: int,
    search: PassageSearch,
) -> DataFrame:
    """Keep excerpts that may still match a source, adding the `probes` with unchecked candidates.

    `covers` lists the covered spans that overlap each excerpt, relative to the excerpt's start.
    """
    start, end = F.col("start"), F.col("end")
    overlapping = F.filter("spans", lambda span: (span[0] < end) & (span[1] > start))
    overlapping = F.transform(
        overlapping, lambda span: F.array(span[0] - start, span[1] - start)
    )
    schema = to_arrow_schema(StructType.fromDDL(QUERY_EXCERPT_SCHEMA))
    array_cols = "keys", "holders", "source_ids"

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, probes = [], []
            for i, text in enumerate(utf8_texts(batch)):
                seen_keys, counts, source_ids = (
                    batch[name][i].values.to_numpy() for name in array_cols
                )
                frequencies = dict(zip(seen_keys.tolist(), counts.tolist()))
                keys = select_probe_shingles(
                    text, frequencies, np.array(batch["covers"][i].as_py()), search
                )
                if pending_keys := [
                    key for key in keys if frequencies[key] > num_checked
                ]:
                    source_by_key = dict(zip(seen_keys.tolist(), source_ids.tolist()))
                    row_indices.append(i)
                    probes.append(
                        [
                            (key, frequencies[key], source_by_key[key])
                            for key in pending_keys
                        ]
                    )
            filtered = batch.take(pa.array(row_indices, pa.int64()))
            yield filtered.append_column(
                "probes", pa.array(probes, schema.field("probes").type)
            )

    return (
        queries.join(covered_spans, ROW_KEY, "left")
        .select(
            *SPAN_COLUMNS,
            *array_cols,
            "text",
            F.coalesce(overlapping, F.array()).alias("covers"),
        )
        .where(
            ~F.exists("covers", lambda span: (span[0] <= 0) & (span[1] >= end - start))
        )
        .mapInArrow(add_probes, QUERY_EXCERPT_SCHEMA)
    )
