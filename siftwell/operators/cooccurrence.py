"""Exact counts of items that occur in the same groups: tags in posts, products in baskets."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.operators.aggregates import count_by, sum_by
from siftwell.operators.joins import join_dimension
from siftwell.operators.ranking import top_k, top_k_per_group
from siftwell.sources.scratch import materialize, materialize_measured

TILE_ITEMS = 512
PAIRS_PER_TASK = 20_000_000
# One bit of a non-negative bigint for each.
MAX_HOT_GROUPS = 63


def materialize_memberships(memberships: DataFrame, group: str, item: str) -> DataFrame:
    """Each `group` with each of its items, as `item`, once and without nulls, in scratch space."""
    named = memberships.select(F.col(group).alias("group"), F.col(item).alias("item"))
    return materialize(named.dropna().distinct())


def frequent_pairs(
    memberships: DataFrame,
    group: str,
    item: str,
    min_count: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """The pairs of items that share at least `min_count` groups.

    Returns `item_a` < `item_b`, the groups with both (`together`), and the groups with each
    (`count_a`, `count_b`). Repeated memberships count once. Three steps keep the work in bounds,
    and none of them loses a pair:

    1. Items in fewer than `min_count` groups drop out.
    2. The largest groups of more than `tile_items` items are giants. Each item sets aside the
       largest `min_count` - 1 of its giants and is not paired there, since a frequent pair must
       still meet in some other group: the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE
       2006). A pair that does meet gets the groups set aside credited from two bit masks.
    3. What remains of a large group is cut into tiles, which are spread over all tasks.
    """
    return frequent_pairs_from_members(
        materialize_memberships(memberships, group, item), min_count, tile_items
    )


def frequent_pairs_from_members(
    members: DataFrame, min_count: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """`frequent_pairs` for a caller that has further use for the `stored_members`."""
    pairs, items = _count_cooccurrences(
        members, min_count, min(min_count - 1, MAX_HOT_GROUPS), tile_items
    )
    return _decode_pairs(pairs, items).select(
        "item_a", "item_b", "together", "count_a", "count_b"
    )


def top_cooccurring_items(
    memberships: DataFrame,
    group: str,
    item: str,
    k: int,
    min_count: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Each `item` with the `k` items that it is most often `together` with, the least on a tie.

    Each of those is an `other`, numbered by `position`; `count` and `other_count` are their groups.
    No giant is paired up at all. Items that meet in an ordinary group get their giants credited as
    in `frequent_pairs`. All others differ only in which giants hold them, so of the items with the
    same giants only the `k` + 1 least can be anybody's nearest.

    Partners are ranked by their codes, so only those that stay are joined with names and counts.
    """

    def best(partners: DataFrame) -> DataFrame:
        return top_k_per_group(partners, ["a"], [F.desc("together"), "b"], k)

    members = materialize_memberships(memberships, group, item)
    pairs, items = _count_cooccurrences(members, min_count, MAX_HOT_GROUPS, tile_items)
    nearest = best(_symmetrize_pairs(pairs))
    in_giants = items.filter(F.bit_count("giants") >= min_count)
    if not in_giants.isEmpty():
        nearest = best(
            nearest.drop("position")
            .unionByName(
                _top_partners_in_hot_groups(in_giants, k, min_count, tile_items)
            )
            .groupBy("a", "b")
            .agg(F.max("together").alias("together"))
        )
    return (
        _decode_pairs(nearest, items)
        .select("item_a", "item_b", "count_a", "count_b", "together", "position")
        .toDF("item", "other", "count", "other_count", "together", "position")
    )


def _top_partners_in_hot_groups(
    items: DataFrame, k: int, min_count: int, tile_items: int
) -> DataFrame:
    """Each code `a` with its `k` best partners `b` by giants alone, found between their masks."""
    masks = items.select(F.col("giants").alias("item")).distinct()
    bits = masks.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(MAX_HOT_GROUPS - 1)))
    )
    held = bits.filter(F.getbit("item", "bit") == 1)
    pairs = frequent_pairs(held, "bit", "item", min_count, tile_items)
    overlaps = (
        _symmetrize_pairs(pairs.withColumnsRenamed({"item_a": "a", "item_b": "b"}))
        .union(masks.select("item", "item", F.bit_count("item")))
        .toDF("giants", "other_giants", "together")
    )
    leaders = top_k_per_group(items, ["giants"], ["code"], k + 1).select(
        "giants", "code"
    )
    offers = overlaps.join(leaders.toDF("other_giants", "b"), "other_giants")
    best = top_k_per_group(offers, ["giants"], [F.desc("together"), "b"], k + 1)
    partners = join_dimension(items, best, ["giants"], "inner").filter(
        F.col("code") != F.col("b")
    )
    return partners.select(F.col("code").alias("a"), "b", "together")


def _count_cooccurrences(
    members: DataFrame, min_count: int, giants_aside: int, tile_items: int
) -> tuple[DataFrame, DataFrame]:
    """The frequent pairs that meet outside the giants set aside, and the frequent items.

    A pair has the `code` of its items as `a` < `b`. Codes ascend with the items.
    """
    sizes, load = _group_sizes(members)
    has_giants = load["largest"] > tile_items
    if has_giants:
        members = _mark_hot_groups(members, sizes.filter(F.col("size") > tile_items))
    else:
        members = members.withColumn("giant", F.lit(0))

    items = materialize(
        members.groupBy("item")
        .agg(F.count("*").alias("count"), F.bit_or("giant").alias("giants"))
        .filter(F.col("count") >= min_count)
        .withColumn("aside", _lowest_bits(F.col("giants"), giants_aside))
        .orderBy("item")
        .withColumn("code", F.monotonically_increasing_id())
    )
    meeting = (
        join_dimension(members, items, ["item"], "inner")
        .filter(F.col("giant").bitwiseAND(F.col("aside")) == 0)
        .select("group", "code", "giants", "aside")
    )
    chunks = F.lit(1)
    if has_giants:
        meeting = materialize(meeting)
        sizes, load = _group_sizes(meeting)
        meeting = join_dimension(meeting, sizes, ["group"], "inner")
        chunks = F.ceil(F.col("size") / tile_items)

    counts = _count_pairs_in_tiles(meeting, chunks, load["pairs"])
    return counts.filter(F.col("together") >= min_count), items


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "together")


def _group_sizes(members: DataFrame) -> tuple[DataFrame, dict]:
    """The `size` of each group of two or more, and the largest size and the pairs of them all."""
    size = F.col("size")
    return materialize_measured(
        count_by(members, ["group"], "size").filter(size > 1),
        largest=F.coalesce(F.max(size), F.lit(0)),
        pairs=F.coalesce(F.sum(size / 2 * (size - 1)), F.lit(0)),
    )


def _mark_hot_groups(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Add the group's bit as `giant`: the lowest for the largest group, 0 for an ordinary one."""
    place = F.row_number().over(Window.orderBy(F.desc("size"), "group"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place - 1)
    giants = top_k(large_groups, "size", MAX_HOT_GROUPS).select(
        "group", bit.alias("giant")
    )
    return members.join(F.broadcast(giants), "group", "left").fillna(0, "giant")


def _lowest_bits(mask: Column, count: int) -> Column:
    steps = F.array_repeat(F.lit(0), count)
    return mask - F.aggregate(steps, mask, lambda rest, _: rest.bitwiseAND(rest - 1))


def _count_pairs_in_tiles(
    members: DataFrame, chunks: Column, pairs: float
) -> DataFrame:
    """For codes `a` < `b` that meet, the groups where they do plus those that they set aside.

    A group is cut into `chunks`, and every two of its chunks form a tile.
    """
    # The output dwarfs the input, so the task count follows the pairs and not the input's bytes.
    cores = members.sparkSession.sparkContext.defaultParallelism
    tile = ["group", "low", "high"]
    tiled = (
        members.withColumn("chunk", F.pmod(F.xxhash64("code"), chunks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .repartition(max(cores, math.ceil(pairs / PAIRS_PER_TASK)), *tile)
    )
    meetings = (
        tiled.alias("a")
        .join(tiled.alias("b").hint("merge"), tile)
        .filter("a.code < b.code AND (a.chunk != b.chunk OR low = high)")
        .selectExpr(
            "a.code AS a",
            "b.code AS b",
            "bit_count(a.giants & b.giants & (a.aside | b.aside)) AS set_aside",
        )
    )
    return meetings.groupBy("a", "b").agg(
        (F.count("*") + F.max("set_aside")).alias("together")
    )


def _decode_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add `item_a` and `count_a` for the code `a`, and the same for `b`."""
    for side in ("a", "b"):
        about = items.select("code", "item", "count").toDF(
            side, f"item_{side}", f"count_{side}"
        )
        pairs = join_dimension(pairs, about, [side], "inner")
    return pairs


def frequent_itemsets(
    memberships: DataFrame, group: str, item: str, min_count: int, min_share: float
) -> DataFrame:
    """All sets of two or more `items` that lie in `min_count` groups and `min_share` of all.

    Returns the ascending `items`, the groups that hold them (`count`) and their `support`.

    Sets grow one item at a time, each only by the later items of the groups that hold it. Groups
    keep only their frequent items, of which there are at most the mean group size divided by
    `min_share`; that bounds every array here, however large a group is.
    """
    if min_share <= 0:
        raise ValueError("min_share must be positive")
    members = materialize_memberships(memberships, group, item)
    groups = members.select("group").distinct().count()
    threshold = max(min_count, math.ceil(Fraction(str(min_share)) * groups))

    common = count_by(members, ["item"], "count").filter(F.col("count") >= threshold)
    contents = (
        join_dimension(members, common, ["item"], "left_semi")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("item")).alias("later"))
        .filter(F.size("later") > 1)
    )
    nothing_yet = F.slice("later", 1, 0)
    holders = _extend_itemsets(
        count_by(contents, ["later"], "count").withColumn("items", nothing_yet)
    )

    levels = []
    while True:
        # Merging equal holders also spreads the sets of one large group over all tasks.
        open_holders = holders.filter(F.size("later") > 0)
        grown = _extend_itemsets(
            materialize(sum_by(open_holders, ["items", "later"], "count"))
        )
        level, found = materialize_measured(
            sum_by(grown, ["items"], "count").filter(F.col("count") >= threshold),
            sets=F.count("*"),
        )
        levels.append(level)
        # A set of n + 1 items needs n + 1 frequent subsets of n items.
        if found["sets"] < len(levels) + 2:
            break
        holders = join_dimension(grown, level.select("items"), ["items"], "left_semi")
    return reduce(DataFrame.union, levels).withColumn(
        "support", F.col("count") / groups
    )


def _extend_itemsets(holders: DataFrame) -> DataFrame:
    """Grow each set by each of the `later` items of the groups that hold it."""
    steps = holders.select("*", F.posexplode("later").alias("place", "next"))
    return steps.select(
        F.array_append("items", F.col("next")).alias("items"),
        F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        "count",
    )
