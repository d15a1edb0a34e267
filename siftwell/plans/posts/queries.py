"""Plans that collect, load and analyze the archived posts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.posts import (
    authors,
    cleaning,
    collection,
    followers,
    hashtags,
    jobs,
    languages,
    network,
    reposts,
    runs,
    suggestions,
    themes,
    words,
)
from siftwell.sources.archive import as_csv_files, read_feed
from siftwell.sources.files import write_json_lines
from siftwell.sources.schemas import POST_EXPORT
from siftwell.sources.scratch import scratch_database, scratch_path, temporary_folder

OCTOBER = datetime(2020, 10, 1, tzinfo=UTC)
NOVEMBER = datetime(2020, 11, 1, tzinfo=UTC)
MID_NOVEMBER = datetime(2020, 11, 16, tzinfo=UTC)
DECEMBER = datetime(2020, 12, 1, tzinfo=UTC)


def _read_latest_posts(spark: SparkSession, archive: str) -> DataFrame:
    return collection.get_latest_posts(read_feed(spark, archive, "api_posts"))


def _read_cleaned_posts(spark: SparkSession, archive: str) -> DataFrame:
    return cleaning.clean_posts(read_feed(spark, archive, "scraped_posts"))


def _read_distinct_post_keys(spark: SparkSession, archive: str) -> DataFrame:
    return cleaning.get_distinct_post_keys(_read_cleaned_posts(spark, archive))


def collect_hashtag_posts(spark: SparkSession, archive: str) -> DataFrame:
    """Export and return the latest original posts with the default hashtag."""
    posts = read_feed(spark, archive, "api_posts")
    exported_posts = jobs.export_hashtag_posts(posts, scratch_path(spark, "exports"))
    return exported_posts.withColumnRenamed("languange", "language")


def posts_batch_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Run the posts job on all exports and return its three reports, one row each."""
    records = read_feed(spark, archive, "scraped_posts").select(POST_EXPORT.names)
    with as_csv_files(records) as csv_dir:
        tables = jobs.run_posts_job(spark, csv_dir, scratch_database(spark))
    return tables.all_reports()


def posts_scheduled_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill every collection run and return the log of what each run added."""
    posts = read_feed(spark, archive, "api_posts")
    return jobs.run_collection(posts, scratch_database(spark)).run_log.read()


def collection_coverage(
    spark: SparkSession, archive: str, limit: int = collection.EXPORT_LIMIT
) -> DataFrame:
    """Report how many of each day's matching posts were exported under the per-run limit."""
    posts_with_runs = runs.assign_runs(
        read_feed(spark, archive, "api_posts"), runs.RunSchedule()
    )
    return runs.compute_export_coverage(posts_with_runs, collection.DEFAULT_TAGS, limit)


def posts_flatten(spark: SparkSession, archive: str) -> DataFrame:
    """Load the nested posts from JSON Lines into a flat table."""
    with temporary_folder(spark, "replay") as temp_dir:
        write_json_lines(read_feed(spark, archive, "api_posts"), f"{temp_dir}/posts")
        tables = jobs.flatten_post_archive(
            spark, f"{temp_dir}/posts", scratch_database(spark)
        )
    return tables.flat.read()


def post_files_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the raw export lines and return each line's status, with parsed fields if valid."""
    lines = read_feed(spark, archive, "post_file_lines")
    tables = jobs.ingest_post_lines(lines, scratch_database(spark))
    valid_records = tables.records.read().withColumn("status", F.lit("ok"))
    return (
        tables.quarantine.read()
        .drop("line")
        .unionByName(valid_records, allowMissingColumns=True)
    )


def posts_history_append(
    spark: SparkSession, archive: str, second_load: datetime = NOVEMBER
) -> DataFrame:
    """Append to the history table in two loads: the runs before `second_load`, then the rest."""
    history_rows = jobs.build_history_rows(read_feed(spark, archive, "scraped_posts"))
    history = jobs.PostTables(spark, scratch_database(spark)).history
    history.append(history_rows.filter(F.col("run_at") < second_load))
    history.append(history_rows.filter(F.col("run_at") >= second_load))
    return history.read().drop("id", "week")


def posts_snapshot(spark: SparkSession, archive: str) -> DataFrame:
    """Overwrite the snapshot table with the deduplicated posts and return it."""
    snapshot = jobs.PostTables(spark, scratch_database(spark)).snapshot
    snapshot.replace(cleaning.dedupe_posts(_read_cleaned_posts(spark, archive)))
    return snapshot.read()


def posts_incremental_merge(
    spark: SparkSession,
    archive: str,
    first_batch: datetime = NOVEMBER,
    second_batch: datetime = DECEMBER,
) -> DataFrame:
    """Load the initial runs, merge two incremental batches, then replay the second batch."""
    records = read_feed(spark, archive, "scraped_posts")
    run_at = F.col("run_at")
    is_initial = run_at < first_batch
    is_final = run_at >= second_batch
    database = scratch_database(spark)
    for batch_filter in (is_initial, ~is_initial & ~is_final, is_final, is_final):
        tables = jobs.merge_collection_runs(records.filter(batch_filter), database)
    return tables.sightings.read().select(
        "date", "username", "language", "first_run_at", "last_run_at", "followers"
    )


def posts_in_language(spark: SparkSession, archive: str) -> DataFrame:
    """Count the posts in Indonesian."""
    return languages.count_posts_in_language(_read_distinct_post_keys(spark, archive))


def top_language(spark: SparkSession, archive: str) -> DataFrame:
    """Return the language with the most posts."""
    return languages.top_language(_read_distinct_post_keys(spark, archive))


def busiest_day(spark: SparkSession, archive: str) -> DataFrame:
    """Return the day with the most posts in English."""
    return languages.busiest_day(_read_distinct_post_keys(spark, archive))


def language_ranking(spark: SparkSession, archive: str) -> DataFrame:
    """Rank languages by post count, with their author count, share and busiest day."""
    return languages.rank_languages(_read_distinct_post_keys(spark, archive))


def post_word_count(spark: SparkSession, archive: str) -> DataFrame:
    """Return occurrence and post counts for each word, excluding reposts."""
    return words.count_word_usage(
        _read_latest_posts(spark, archive).filter(~collection.is_repost())
    )


def approx_frequent_words(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate which words account for at least 0.1% of all words in the API posts."""
    return words.estimate_frequent_words(read_feed(spark, archive, "api_posts"))


def text_hashtags(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the hashtags from each post's text."""
    return words.text_hashtags(_read_latest_posts(spark, archive))


def daily_top_hashtags(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten most used hashtags per day."""
    return hashtags.daily_top_hashtags(_read_cleaned_posts(spark, archive))


def trending_hashtags(spark: SparkSession, archive: str) -> DataFrame:
    """Find the days on which a hashtag's usage reaches three times its prior-week baseline."""
    return hashtags.find_trending_hashtags(_read_cleaned_posts(spark, archive))


def hashtag_pairs(spark: SparkSession, archive: str) -> DataFrame:
    """Find pairs of co-occurring hashtags."""
    return hashtags.find_hashtag_pairs(_read_cleaned_posts(spark, archive))


def hashtag_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster hashtags into connected components linked by strong co-occurrence."""
    return hashtags.cluster_hashtags(_read_cleaned_posts(spark, archive))


def approx_hashtag_authors(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct authors per hashtag by day, week and overall from stored daily sketches."""
    records = read_feed(spark, archive, "scraped_posts")
    tables = jobs.store_author_sketches(records, scratch_database(spark))
    return hashtags.estimate_distinct_authors(tables.author_sketches.read())


def hashtag_suggestion(
    spark: SparkSession, archive: str, train_before: datetime = MID_NOVEMBER
) -> DataFrame:
    """Suggest three hashtags per held-out post, excluding the search tag as most posts have it."""
    posts = _read_latest_posts(spark, archive)
    return suggestions.suggest_hashtags(posts, train_before, collection.DEFAULT_TAGS)


def post_topics(spark: SparkSession, archive: str) -> DataFrame:
    """Return each scraped post's topic distribution and the top terms of its dominant topic."""
    return themes.fit_post_topics(
        cleaning.dedupe_posts(_read_cleaned_posts(spark, archive))
    )


def author_activity(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize each author's post count, active days, main language and follower change."""
    return authors.summarize_author_activity(_read_cleaned_posts(spark, archive))


def author_follower_history(
    spark: SparkSession,
    archive: str,
    late_from: datetime = OCTOBER,
    late_to: datetime = NOVEMBER,
) -> DataFrame:
    """Build each author's follower count history, loading one batch late and then replaying it."""
    records = read_feed(spark, archive, "scraped_posts")
    run_at = F.col("run_at")
    is_before = run_at < late_from
    is_after = run_at >= late_to
    is_late = ~is_before & ~is_after
    database = scratch_database(spark)
    for batch_filter in (is_before, is_after, is_late, is_late):
        tables = jobs.merge_follower_counts(records.filter(batch_filter), database)
    return tables.followers.read().select(*followers.VERSION_COLUMNS)


def repost_spread(spark: SparkSession, archive: str) -> DataFrame:
    """Measure the reach and propagation speed of each reposted post."""
    return reposts.compute_repost_spread(read_feed(spark, archive, "api_posts"))


def approx_follower_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median and upper percentiles of author follower counts per language."""
    return authors.estimate_follower_quantiles(
        collection.flatten_posts(_read_latest_posts(spark, archive))
    )


def account_influence(spark: SparkSession, archive: str) -> DataFrame:
    """Score accounts by PageRank over the mention graph."""
    return network.compute_account_pagerank(_read_latest_posts(spark, archive))


def account_hops(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each account's distance in hops from the most mentioned account."""
    return network.compute_account_hops(_read_latest_posts(spark, archive))
