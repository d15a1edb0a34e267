"""Test that the models beat naive baselines on held-out data and are free of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwell.cases.models import forecast_new_cases
from siftwell.cases.parsing import aggregate_daily_cases, cast_case_columns
from siftwell.plans.cases import queries as cases
from siftwell.plans.posts import queries as posts
from siftwell.plans.retail import queries as retail
from siftwell.plans.tracks import queries as tracks
from siftwell.posts.collection import get_latest_posts
from siftwell.posts.suggestions import suggest_hashtags
from siftwell.posts.themes import fit_post_topics
from siftwell.retail import customers
from siftwell.retail.cleaning import clean_sales
from siftwell.retail.products import forecast_demand
from siftwell.sources.archive import read_feed
from siftwell.tracks import automation
from tests.support import query_rows, assert_same_rows, collect_rows, utc


@pytest.fixture(params=["large_sample", "odd"])
def archive(request):
    return request.getfixturevalue(request.param)


def ranked_lists(rows):
    """Group (key, position, item) rows into lists, asserting unique items and positions 1..n."""
    items_by_key = defaultdict(list)
    for key, position, item, *_ in sorted(rows):
        items_by_key[key].append(item)
        assert position == len(items_by_key[key]) == len(set(items_by_key[key]))
    return items_by_key


def test_recommendations_exclude_seen_tracks_and_beat_popularity_baseline(
    spark, archive
):
    shares_sql = """SELECT username, id_song, shared_at < TIMESTAMP '2020-11-16' FROM track_mentions
                WHERE username <> '' AND shared_at IS NOT NULL
                  AND id_song IN (SELECT id FROM track_catalog)"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for account, track, in_training in query_rows(archive, shares_sql):
        (train if in_training else holdout)[account].add(track)
    sharer_counts = Counter(track for seen in train.values() for track in seen)
    popular_tracks = sorted(
        sharer_counts, key=lambda track: (-sharer_counts[track], track)
    )

    rows = collect_rows(tracks.track_recommendations(spark, archive))
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    recommended = ranked_lists(rows)
    assert recommended.keys() <= train.keys()
    hits = baseline_hits = 0
    for account, seen in train.items():
        assert len(recommended[account]) == min(10, len(popular_tracks) - len(seen))
        assert all(
            track in sharer_counts and track not in seen
            for track in recommended[account]
        )
        hits += not holdout[account].isdisjoint(recommended[account])
        baseline = islice((track for track in popular_tracks if track not in seen), 10)
        baseline_hits += not holdout[account].isdisjoint(baseline)
    assert hits >= (1.5 if len(popular_tracks) > 10 else 1) * baseline_hits


def test_hashtag_suggestions_beat_popularity_baseline(spark, archive):
    hashtags_sql = """SELECT id, created_at < TIMESTAMP '2020-11-16',
                       [lower(entity.text) FOR entity IN coalesce(entities.hashtags, [])]
                FROM latest_posts WHERE retweeted_status IS NULL AND created_at IS NOT NULL"""
    tag_counts, holdout = Counter(), {}
    for post, in_training, tags in query_rows(archive, hashtags_sql):
        labels = set(tags) - {"covid19", "", None}
        tag_counts.update(labels) if in_training else holdout.update({post: labels})
    candidates = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:50]

    suggested = ranked_lists(collect_rows(posts.hashtag_suggestion(spark, archive)))
    assert suggested.keys() == holdout.keys()
    assert all(
        len(tags) == 3 and set(tags) <= set(candidates) for tags in suggested.values()
    )
    if len(holdout) >= 500:
        hits = sum(
            not labels.isdisjoint(suggested[post]) for post, labels in holdout.items()
        )
        assert hits >= 3 * sum(
            not labels.isdisjoint(candidates[:3]) for labels in holdout.values()
        )


def test_hashtag_suggestions_do_not_leak_holdout_labels(spark, sample):
    cutoff = utc("2020-11-16")
    posts_df = get_latest_posts(read_feed(spark, sample, "api_posts"))
    in_training = F.col("created_at") < cutoff
    untagged_text = F.regexp_replace("full_text", r"\S*#\S*", "")
    masked_df = posts_df.withColumns(
        {
            "full_text": F.when(in_training, F.col("full_text")).otherwise(
                untagged_text
            ),
            "entities": F.when(in_training, F.col("entities")),
        }
    )
    assert_same_rows(
        suggest_hashtags(masked_df, cutoff),
        collect_rows(suggest_hashtags(posts_df, cutoff)),
    )


def test_case_forecast_beats_last_value_baseline(spark, archive):
    baseline_sql = """
        SELECT location, date, new_cases, latest
        FROM (SELECT location, arg_max(new_cases, date) AS latest,
                     DATE '2020-11-29' + unnest([1, 2, 3, 4, 5, 6, 7]) AS next_day
              FROM daily_cases WHERE date <= '2020-11-29' AND new_cases IS NOT NULL
              GROUP BY location HAVING count(*) >= 14) ahead (location, latest, date)
        LEFT JOIN daily_cases USING (location, date)"""
    baseline = query_rows(archive, baseline_sql)
    forecast = collect_rows(cases.case_forecast(spark, archive))
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in baseline])
    assert forecast and all(0 <= row[3] < float("inf") for row in forecast)

    def mean_absolute_log_error(rows):
        log_counts = np.log1p(
            np.maximum([row[2:] for row in rows if row[2] is not None], 0)
        )
        return np.abs(log_counts[:, 0] - log_counts[:, 1]).mean()

    if len(forecast) >= 200:
        assert mean_absolute_log_error(forecast) < 0.85 * mean_absolute_log_error(
            baseline
        )


def test_case_forecast_does_not_leak_future_data(spark, sample):
    daily_df = aggregate_daily_cases(
        cast_case_columns(read_feed(spark, sample, "case_reports"))
    )
    cutoff = date(2020, 11, 1)
    train_only_df = forecast_new_cases(daily_df.filter(F.col("date") <= cutoff), cutoff)
    assert_same_rows(
        train_only_df.drop("actual"),
        collect_rows(forecast_new_cases(daily_df, cutoff).drop("actual")),
    )


def test_fatality_regression_matches_numpy_least_squares(spark, archive):
    observations_sql = """
        SELECT 1, median_age, diabetes_prevalence, hospital_beds_per_thousand,
               ln(total_deaths / total_cases)
        FROM daily_cases
        WHERE total_cases > 0 AND total_deaths > 0
          AND median_age + diabetes_prevalence + hospital_beds_per_thousand IS NOT NULL
        QUALIFY date = max(date) OVER (PARTITION BY location)"""
    data = np.array(query_rows(archive, observations_sql))
    actual = collect_rows(cases.fatality_regression(spark, archive))
    _, coefficients, observations = zip(*actual, strict=True)
    assert coefficients == pytest.approx(
        np.linalg.lstsq(data[:, :4], data[:, 4])[0], rel=1e-8
    )
    assert set(observations) == {len(data)}


def test_demand_forecast_beats_last_week_baseline(spark, large_sample):
    baseline_sql = """
        WITH weekly AS (
            SELECT stockcode, date_trunc('week', invoiced_at)::DATE AS week, sum(quantity) AS units
            FROM sales WHERE quantity > 0 AND stockcode IS NOT NULL GROUP BY ALL)
        SELECT stockcode, week, coalesce(units, 0), coalesce(latest, 0)
        FROM (SELECT stockcode, max(units) FILTER (week = '2020-11-02'),
                     DATE '2020-11-09' + unnest([0, 7, 14, 21])
              FROM weekly WHERE week < '2020-11-09'
              GROUP BY stockcode HAVING count(*) >= 8) ahead (stockcode, latest, week)
        LEFT JOIN weekly USING (stockcode, week)"""
    baseline = query_rows(large_sample, baseline_sql)
    forecast = collect_rows(retail.stock_demand_forecast(spark, large_sample))
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in baseline])
    errors = [
        sum(abs(actual - predicted) for *_, actual, predicted in rows)
        for rows in (forecast, baseline)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_constant_demand_forecast_ignores_returns_and_invalid_lines(spark):
    def get_week_start(offset):
        return utc("2020-11-09") + timedelta(weeks=offset)

    lines = [("steady", 9, get_week_start(offset)) for offset in range(-8, 1)]
    lines += [("young", 5, get_week_start(offset)) for offset in range(-7, 0)] + [
        ("old", 5, get_week_start(-8))
    ]
    lines += [
        ("steady", -90, get_week_start(-1)),
        ("steady", None, get_week_start(-1)),
        ("steady", 90, None),
    ]
    lines += [(None, 1, get_week_start(offset)) for offset in range(-9, 0)]
    sales_df = spark.createDataFrame(lines, ["stockcode", "quantity", "invoiced_at"])
    expected = [
        ("steady", get_week_start(n).date(), 9 if n == 0 else 0, 9.0) for n in range(4)
    ]
    assert_same_rows(forecast_demand(sales_df, date(2020, 11, 9)), expected)


def test_demand_forecast_does_not_leak_future_data(spark, sample):
    sales_df = clean_sales(read_feed(spark, sample, "invoice_lines"))
    cutoff = date(2020, 11, 9)
    train_only_df = forecast_demand(
        sales_df.filter(F.col("invoiced_at") < utc("2020-11-09")), cutoff
    )
    assert_same_rows(
        train_only_df.drop("actual"),
        collect_rows(forecast_demand(sales_df, cutoff).drop("actual")),
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, archive):
    features_sql = """SELECT customerid, max(max(day)) OVER () - max(day), count(DISTINCT day),
                       count(DISTINCT stockcode) FROM purchases GROUP BY customerid"""
    actual = collect_rows(retail.customer_segments(spark, archive))
    assert_same_rows([row[:4] for row in actual], query_rows(archive, features_sql))

    features = np.log1p([row[1:4] for row in actual])
    segments = np.array([row[4] for row in actual])
    points = (features - features.mean(axis=0)) / np.maximum(features.std(axis=0), 1e-9)
    segment_ids, assignments = np.unique(segments, return_inverse=True)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in segment_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= set(range(5))
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.3 * (points**2).sum()


def test_repurchase_probabilities_rank_returning_customers_higher(spark, archive):
    expected_sql = """
        SELECT customerid, DATE '2020-10-01' - max(day) FILTER (day < '2020-10-01'),
               count(DISTINCT day) FILTER (day < '2020-10-01') AS days,
               bool_or(day BETWEEN '2020-10-01' AND '2020-11-30')
        FROM purchases GROUP BY customerid HAVING days > 0"""
    predictions = collect_rows(retail.customer_repurchase(spark, archive))
    assert_same_rows(
        [row[:4] for row in predictions], query_rows(archive, expected_sql)
    )
    assert all(0 <= row[4] <= 1 for row in predictions)

    retained, churned = (
        [row[4] for row in predictions if row[3] is label] for label in (True, False)
    )
    if min(len(retained), len(churned)) >= 200:
        roc_auc = (np.sign(np.subtract.outer(retained, churned)).mean() + 1) / 2
        assert roc_auc >= 0.75


def test_repurchase_probabilities_do_not_leak_future_data(spark, sample):
    purchases_df = customers.extract_purchases(
        read_feed(spark, sample, "invoice_lines")
    )
    cutoff = date(2020, 10, 1)
    full_df, train_only_df = (
        customers.predict_repurchase(df, cutoff).drop("bought_again")
        for df in (purchases_df, purchases_df.filter(F.col("day") < cutoff))
    )
    assert_same_rows(train_only_df, collect_rows(full_df))


def test_topics_separate_posts_with_different_vocabularies(spark):
    rng = random.Random(4)

    def generate_text(topic):
        return " ".join(["the", *(f"{topic}{rng.randrange(60)}" for _ in range(12))])

    rows = [
        (str(n), topic, "en", generate_text(topic))
        for topic in ("flu", "jazz")
        for n in range(2_000)
    ]
    rows += [
        (None, None, None, None),
        ("0", "wordless", "en", "@flu1 https://m.example/flu1"),
    ]
    rows += [("0", "filler", "en", "the")]
    df = spark.createDataFrame(rows, ["date", "username", "language", "tweet"])
    actual = fit_post_topics(df, topics=2).collect()

    assert len(actual) == len(rows)
    for post in actual:
        if post.username in ("flu", "jazz"):
            assert all(word.startswith(post.username) for word in post.topic_words)
            assert post.mix[post.topic] == post.weight and sum(
                post.mix
            ) == pytest.approx(1)
        elif post.username == "filler":
            assert post.mix == pytest.approx([0.5, 0.5], abs=0.01)
        else:
            assert post.topic is post.weight is post.topic_words is post.mix is None


def test_post_topics_returns_one_row_per_edge_case_post(spark, odd):
    keys_df = posts.post_topics(spark, odd).select("date", "username", "language")
    assert_same_rows(
        keys_df, query_rows(odd, "SELECT date, username, language FROM distinct_posts")
    )


def test_communities_cover_all_nodes_with_high_modularity(spark, archive):
    edges_sql = (
        "SELECT DISTINCT username, id_song FROM track_mentions WHERE username <> ''"
    )
    edges = query_rows(archive, edges_sql)
    rows = collect_rows(tracks.listener_communities(spark, archive))
    degrees = Counter(node for a, t in edges for node in (("account", a), ("track", t)))
    assert_same_rows([(row[:2], row[3]) for row in rows], degrees.items())

    community = {row[:2]: row[2] for row in rows}
    edge_communities = [
        (community["account", account], community["track", track])
        for account, track in edges
    ]
    account_degrees, track_degrees = (
        Counter(side) for side in zip(*edge_communities, strict=True)
    )
    expected_fraction = (
        sum(account_degrees[c] * track_degrees[c] for c in account_degrees)
        / len(edge_communities) ** 2
    )
    modularity = (
        np.mean([src == dst for src, dst in edge_communities]) - expected_fraction
    )
    assert modularity > (0.65 if len(edges) > 1_000 else 0)


def test_bots_score_high_and_their_mentions_are_discounted(spark):
    rng, start = random.Random(6), utc("2020-10-01")
    offsets_by_account = {
        "timer": [1_200 * n for n in range(500)],
        "promoter": [rng.randrange(3 * 86_400) for _ in range(500)],
        "fan": [
            day * 86_400 + int(rng.expovariate(1 / 2_000)) for day in [*range(60)] * 5
        ],
        "newcomer": [0, 60, 120, 180, 240, 300],
        "": [0],
    }
    fixed_tracks = {"promoter": "pushed"}
    rows = [
        (
            start + timedelta(seconds=offset),
            name,
            str(n),
            fixed_tracks.get(name, f"{name}{n}"),
        )
        for name in offsets_by_account
        for n, offset in enumerate(offsets_by_account[name])
    ]
    mentions_df = spark.createDataFrame(
        rows * 2, ["shared_at", "username", "urls", "id_song"]
    )
    scores = dict(
        collect_rows(
            automation.automation_scores(mentions_df).select("username", "score")
        )
    )
    assert min(scores["timer"], scores["promoter"]) > 0.9
    assert scores["fan"] < 0.05 and scores["newcomer"] < 0.25 and "" not in scores

    catalog_df = spark.createDataFrame(
        [("pushed",), ("pushed",), ("fan0",), ("unshared",)], ["id"]
    )
    expected = [
        ("pushed", 500, 500 * (1 - scores["promoter"])),
        ("fan0", 1, 1 - scores["fan"]),
    ]
    assert_same_rows(
        automation.discounted_popularity(catalog_df, mentions_df), expected
    )


def test_automation_signals_are_exact(spark, archive):
    signals_sql = """
        SELECT username, count(*) AS n, count(DISTINCT shared_at::DATE) AS days, n / days,
               count(DISTINCT date_trunc('hour', shared_at)) / days, 1 - count(DISTINCT id_song) / n
        FROM track_mentions WHERE shared_at IS NOT NULL AND username <> '' GROUP BY username"""
    actual = collect_rows(tracks.automated_account_scores(spark, archive))
    assert_same_rows([row[:6] for row in actual], query_rows(archive, signals_sql))
    assert all(0 <= row[-1] <= 1 for row in actual)
