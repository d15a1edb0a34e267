"""Test the approximate query plans against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from siftwell.plans.posts import queries as posts
from siftwell.plans.tracks import queries as tracks
from tests.support import query_rows, collect_rows


@pytest.fixture(params=["large_sample", "odd"])
def archive(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_are_close(approx_rows, exact_rows):
    """Compare (*key, count) rows: 99% of counts must be within 5%, and all within max(15%, 3)."""
    approx_counts = {row[:-1]: row[-1] for row in approx_rows}
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    assert (
        len(approx_rows) == len(exact_rows)
        and approx_counts.keys() == exact_counts.keys()
    )
    errors = [
        (abs(approx_counts[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert sum(error <= 0.05 * exact for error, exact in errors) >= 0.99 * len(errors)


def test_approx_track_sharers_within_tolerance(spark, archive):
    exact_sql = """SELECT id_song, count(*), count(DISTINCT nullif(username, ''))
               FROM parsed_messages WHERE id_song <> '' GROUP BY id_song"""
    approx_rows = collect_rows(tracks.approx_track_sharers(spark, archive))
    assert_distinct_counts_are_close(approx_rows, query_rows(archive, exact_sql))


def test_approx_hashtag_authors_within_tolerance(spark, archive):
    exact_sql = """
        SELECT tag, period, period_start, count(DISTINCT username)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS period,
                     unnest([day, date_trunc('week', day)::DATE, NULL]) AS period_start
              FROM post_tags WHERE day IS NOT NULL AND username IS NOT NULL)
        GROUP BY ALL"""
    approx_rows = collect_rows(posts.approx_hashtag_authors(spark, archive))
    assert_distinct_counts_are_close(approx_rows, query_rows(archive, exact_sql))


def test_approx_frequent_words_within_tolerance(spark, archive):
    exact_sql = r"""
        SELECT word, count(*)
        FROM (SELECT unnest(regexp_extract_all(full_text, '[^ \t\n\x0B\f\r]+')) AS word
              FROM api_posts)
        GROUP BY word"""
    exact_counts = dict(query_rows(archive, exact_sql))
    total = sum(exact_counts.values())
    approx_rows = collect_rows(posts.approx_frequent_words(spark, archive))
    assert {word for word, n in exact_counts.items() if n >= total / 1_000} <= {
        row[0] for row in approx_rows
    }
    for word, estimate, total_words in approx_rows:
        assert total_words == total and exact_counts[word] >= total / 2_000
        assert abs(estimate - exact_counts[word]) <= total / 2_000


def test_approx_follower_quantiles_within_tolerance(spark, archive):
    exact_sql = """SELECT lang, list_sort(list("user".followers_count))
                FROM latest_posts WHERE "user".followers_count IS NOT NULL GROUP BY lang"""
    followers_by_lang = dict(query_rows(archive, exact_sql))
    approx_rows = collect_rows(posts.approx_follower_quantiles(spark, archive))
    assert {row[:2] for row in approx_rows} == {
        (lang, p) for lang in followers_by_lang for p in (50, 90, 99)
    }
    for language, percentile, size, followers in approx_rows:
        values = followers_by_lang[language]
        min_rank = bisect_left(values, followers) + 1
        max_rank = bisect_right(values, followers)
        rank_tolerance = 0.005 * size + 1
        assert size == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= size * percentile / 100
            <= max_rank + rank_tolerance
        )
