"""Detect bots from their sharing behavior so that charts can down-weight their mentions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.times import DAY, HOUR
from siftwell.operators.joins import join_dimension
from siftwell.sources.scratch import materialize
from siftwell.tracks.catalog import distinct_track_ids
from siftwell.tracks.mentions import has_sharer

# (human threshold, bot threshold) for each feature.
MENTIONS_PER_DAY = (10.0, 100.0)
HOURS_PER_DAY = (8.0, 20.0)
REPEAT_RATIO = (0.6, 0.98)
GAP_VARIATION = (0.6, 0.1)
# Confidence that an account is a bot when a single feature reaches its bot threshold.
SIGNAL_CONFIDENCE = 0.8
# Mention count at which an account's score gets half weight.
HALF_SATURATION_MENTIONS = 20
MIN_GAPS = 5


def automation_scores(timed_shares: DataFrame) -> DataFrame:
    """Return each account's `score` from 0 (human) to 1 (bot), with the underlying features.

    - `mentions_per_day` and `hours_per_day`: averages over active days. Bots can post nonstop.
    - `repeat_share`: the fraction of mentions that repeat a track the account already shared.
    - `gap_variation`: the coefficient of variation of the gaps between same-day mentions. A fixed
      schedule gives 0; humans share in bursts, which gives 1 or more.

    One strong feature is enough for a high score, but accounts with few mentions always score low.
    """
    return _score_accounts(
        materialize(timed_shares.filter(has_sharer()).distinct().drop("urls"))
    )


def discounted_popularity(catalog: DataFrame, timed_shares: DataFrame) -> DataFrame:
    """Return raw and bot-discounted mention counts for each shared catalog track.

    `organic_mentions` weights each mention by one minus its account's automation score. Only
    mentions with a timestamp and a sharer are included.
    """
    mentions = materialize(timed_shares.filter(has_sharer()).distinct().drop("urls"))
    account_track_counts = mentions.groupBy(
        "username", F.col("id_song").alias("id")
    ).count()
    scored = join_dimension(
        account_track_counts,
        _score_accounts(mentions).select("username", "score"),
        ["username"],
    )
    totals = scored.groupBy("id").agg(
        F.sum("count").alias("mentions"),
        F.round(F.sum(F.col("count") * (1 - F.col("score"))), 6).alias(
            "organic_mentions"
        ),
    )
    return totals.join(distinct_track_ids(catalog), "id", "left_semi")


def _score_accounts(mentions: DataFrame) -> DataFrame:
    account_counts = mentions.groupBy("username").agg(
        F.count("*").alias("mentions"), F.count_distinct("id_song").alias("tracks")
    )
    features = account_counts.join(
        _compute_activity_features(mentions), "username"
    ).select(
        "username",
        "mentions",
        "active_days",
        (F.col("mentions") / F.col("active_days")).alias("mentions_per_day"),
        "hours_per_day",
        (1 - F.col("tracks") / F.col("mentions")).alias("repeat_share"),
        "gap_variation",
    )
    human_likelihood = (
        _human_likelihood("mentions_per_day", *MENTIONS_PER_DAY)
        * _human_likelihood("hours_per_day", *HOURS_PER_DAY)
        * _human_likelihood("repeat_share", *REPEAT_RATIO)
        * _human_likelihood("gap_variation", *GAP_VARIATION)
    )
    volume_weight = F.col("mentions") / (F.col("mentions") + HALF_SATURATION_MENTIONS)
    return features.withColumn(
        "score", F.round(volume_weight * (1 - human_likelihood), 6)
    )


def _compute_activity_features(mentions: DataFrame) -> DataFrame:
    """Compute timing features per account. Each account-day window has at most 86,400 rows."""
    second = F.col("second")
    active_seconds = mentions.select(
        "username", F.unix_seconds("shared_at").alias("second")
    ).distinct()
    day_window = Window.partitionBy("username", F.floor(second / DAY)).orderBy(second)
    previous = F.col("previous")
    gap = second - F.col("previous")
    is_new_day = previous.isNull()
    is_new_hour = is_new_day | (F.floor(second / HOUR) != F.floor(previous / HOUR))
    gap_variation = F.when(
        F.count(gap) >= MIN_GAPS, F.round(F.stddev_pop(gap) / F.avg(gap), 9)
    )
    return (
        active_seconds.withColumn("previous", F.lag(second).over(day_window))
        .groupBy("username")
        .agg(
            F.count_if(is_new_day).alias("active_days"),
            (F.count_if(is_new_hour) / F.count_if(is_new_day)).alias("hours_per_day"),
            gap_variation.alias("gap_variation"),
        )
    )


def _human_likelihood(
    feature: str, human_threshold: float, bot_threshold: float
) -> Column:
    """Return the likelihood that an account is human given one feature: 1 if normal or null."""
    strength = (F.col(feature) - human_threshold) / (bot_threshold - human_threshold)
    return 1 - SIGNAL_CONFIDENCE * F.least(F.greatest(strength, F.lit(0)), F.lit(1))
