"""Exact Jaccard similarity joins on shingle sets: candidate generation and verification.

Each set is a row with `node`, `size` and `shingles`. Large groups, such as thousands of pages from
one template, are too expensive to compare pairwise. They are searched with the prefix and position
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), which have
no false negatives: with shingles ordered by ascending frequency, similar sets must share a prefix
shingle. Sets that only have a passage in common share no prefix shingle. Near duplicates are first
compared with a representative pivot, so only the few that do not match it need further comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.operators.joins import join_dimension

ENTRIES_PER_TILE = 1024
PARITY_WORDS = 8
SET_PROFILE_COLUMNS = ("node", "size", "rest", "n_shared", "parity")


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check whether the overlap and set sizes give a Jaccard similarity of at least `threshold_pct`."""
    return overlap * (100 + threshold_pct) >= (size + other_size) * threshold_pct


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the distinct (`src`, `dst`) pairs whose full sets meet the Jaccard threshold."""
    joined = pairs.select("src", "dst").distinct()
    for endpoint in ("src", "dst"):
        endpoint_sets = sets.select(
            F.col("node").alias(endpoint), F.col("shingles").alias(f"{endpoint}_set")
        )
        joined = join_dimension(joined, endpoint_sets, [endpoint], "inner")
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("src_set", "dst_set"), "src_set", "dst_set")
    )
    return joined.filter(meets_jaccard_threshold(*sizes, threshold_pct)).select(
        "src", "dst"
    )


def build_prefix_index(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return a row for each `shingle` that could be the rarest a `node` shares with a similar set.

    `rest` counts the node's shingles from that one onward, an upper bound on the overlap.
    `typicality` is the mean number of other sets containing each of the node's shingles. `n_shared`
    counts its shingles that occur in any other set, each of which flips one bit of `parity`.
    """
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(PARITY_WORDS))
    parity = (
        F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0))
        for index in range(PARITY_WORDS)
    )
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    ranked = (
        join_dimension(postings, shared_counts, ["shingle"], "inner")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            (F.sum(F.col("count") - 1) / F.col("size")).alias("typicality"),
            F.array(*parity).alias("parity"),
        )
    )
    min_overlap = F.expr(f"(size * {threshold_pct} + 99) DIV 100")
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    entries = ranked.withColumn("n_shared", F.size("shared").cast("long")).select(
        "*", F.posexplode(F.slice("shared", 1, prefix_length)).alias("place", "shingle")
    )
    suffix_length = F.col("n_shared") - F.col("place")
    return entries.withColumn("rest", suffix_length).select(
        "shingle", "typicality", *SET_PROFILE_COLUMNS
    )


def pivot_candidate_pairs(prefix_index: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each node (`src`) with the highest-`typicality` node (`dst`) for each prefix shingle."""
    pivot = F.max(F.struct("typicality", *SET_PROFILE_COLUMNS)).alias("other")
    joined = join_dimension(
        prefix_index, prefix_index.groupBy("shingle").agg(pivot), ["shingle"], "inner"
    )
    return joined.filter(
        _passes_overlap_bounds(threshold_pct) & (F.col("node") != F.col("other.node"))
    ).select(F.col("node").alias("src"), F.col("other.node").alias("dst"))


def remaining_candidate_pairs(
    prefix_index: DataFrame, components: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return all candidate pairs that could still merge two of the current `components`.

    Among the nodes sharing a shingle, such a pair must include one outside the largest component,
    so only those nodes probe for matches. Each shingle's nodes are split into tiles to distribute
    the join across tasks.
    """
    labelled = join_dimension(prefix_index, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    cross_component_shingles = (
        labelled.groupBy("shingle", "component")
        .agg(F.count("*").alias("holders"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("holders", "component"))["component"].alias("largest"),
            F.ceil(F.sum("holders") / ENTRIES_PER_TILE).alias("tiles"),
            F.min("size").alias("least_size"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    candidates = join_dimension(
        labelled, cross_component_shingles, ["shingle"], "inner"
    ).filter(
        meets_jaccard_threshold(
            F.col("rest"), F.col("size"), F.col("least_size"), threshold_pct
        )
    )
    probes = candidates.filter(F.col("component") != F.col("largest")).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    postings = candidates.select(
        "shingle",
        F.pmod(F.xxhash64("node"), F.col("tiles")).alias("tile"),
        F.struct(*SET_PROFILE_COLUMNS, "component").alias("other"),
    )
    is_cross_component = F.col("component") != F.col("other.component")
    return (
        probes.join(postings, ["shingle", "tile"])
        .filter(is_cross_component & _passes_overlap_bounds(threshold_pct))
        .select(
            F.greatest("node", "other.node").alias("src"),
            F.least("node", "other.node").alias("dst"),
        )
    )


def _passes_overlap_bounds(threshold_pct: int) -> Column:
    """Check whether an entry and `other` pass the position and bitmap bounds on their overlap.

    Each differing parity bit implies a shingle present in only one of the two sets (Sandes et al.,
    "Bitmap Filter", 2020). This distinguishes copies that were edited in different places.
    """
    hamming_distance = sum(
        F.bit_count(F.col("parity")[index].bitwiseXOR(F.col("other.parity")[index]))
        for index in range(PARITY_WORDS)
    )
    parity_bound = (F.col("n_shared") + F.col("other.n_shared") - hamming_distance) / 2
    max_overlap = F.least("rest", "other.rest", parity_bound)
    return meets_jaccard_threshold(
        max_overlap, F.col("size"), F.col("other.size"), threshold_pct
    )
