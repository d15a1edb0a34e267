"""Plans that load, revise and analyze the archived case counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siftwell.cases import jobs, models, parsing, reports, series
from siftwell.operators.joins import join_null_safe
from siftwell.operators.profiling import infer_column_types
from siftwell.posts.cleaning import clean_posts, get_distinct_post_keys, post_day
from siftwell.sources.archive import as_csv_files, read_feed
from siftwell.sources.files import write_file_lines
from siftwell.sources.schemas import CASE_REPORT
from siftwell.sources.scratch import scratch_database, scratch_path


def _read_typed_cases(spark: SparkSession, archive: str) -> DataFrame:
    return parsing.cast_case_columns(read_feed(spark, archive, "case_reports"))


def _read_daily_cases(spark: SparkSession, archive: str) -> DataFrame:
    return parsing.aggregate_daily_cases(_read_typed_cases(spark, archive))


def epidemic_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Run the epidemic job and return each location's average and peak day."""
    with as_csv_files(read_feed(spark, archive, "case_reports")) as csv_dir:
        tables = jobs.run_epidemic_job(spark, csv_dir, scratch_database(spark))
    return join_null_safe(
        tables.averages.read(), tables.peaks.read(), ["location"], "left"
    )


def case_table_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the case reports from CSV and return the typed table."""
    with as_csv_files(read_feed(spark, archive, "case_reports")) as csv_dir:
        return jobs.load_cases(spark, csv_dir, scratch_database(spark)).cases.read()


def case_files_table(spark: SparkSession, archive: str) -> DataFrame:
    """Write the raw case lines to text files and query them in place through a typed view."""
    lines = read_feed(spark, archive, "case_file_lines")
    files_dir = scratch_path(spark, "case-files")
    view_name = f"{scratch_database(spark)}.case_files"
    write_file_lines(lines, files_dir, default_header=",".join(CASE_REPORT.names))
    jobs.create_case_files_view(spark, files_dir, view_name)
    return spark.table(view_name)


def case_revisions_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert all revisions and return daily counts with the file that last updated each row."""
    database = scratch_database(spark)
    jobs.overwrite_daily_cases(_read_typed_cases(spark, archive), database)
    tables = jobs.apply_case_revisions(
        read_feed(spark, archive, "case_file_lines"), database
    )
    return tables.days.read().select(
        *parsing.DAY_KEY, *parsing.DAILY_COUNTS, "source_file"
    )


def case_revision_impact(spark: SparkSession, archive: str) -> DataFrame:
    """Dry-run the revisions and summarize inserts, updates and rejects per source file."""
    revisions = parsing.parse_revisions(read_feed(spark, archive, "case_file_lines"))
    return reports.summarize_revision_impact(
        _read_daily_cases(spark, archive), revisions
    )


def case_schema_inference(spark: SparkSession, archive: str) -> DataFrame:
    """Infer each raw column's type and report the values that would fail to cast."""
    return infer_column_types(read_feed(spark, archive, "case_reports"))


def average_new_cases(spark: SparkSession, archive: str) -> DataFrame:
    """Return the average daily new cases per location."""
    return reports.average_new_cases(_read_typed_cases(spark, archive))


def peak_new_cases(spark: SparkSession, archive: str) -> DataFrame:
    """Return the day with the most new cases for each location."""
    return reports.peak_new_cases(_read_typed_cases(spark, archive))


def case_rolling_average(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the seven-day rolling average of new cases."""
    return series.rolling_average(_read_daily_cases(spark, archive))


def case_calendar_fill(spark: SparkSession, archive: str) -> DataFrame:
    """Fill date gaps in each location's daily series of totals."""
    return series.fill_calendar(_read_daily_cases(spark, archive))


def case_total_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Return the days on which cumulative and daily counts do not reconcile."""
    return series.reconcile_totals(_read_daily_cases(spark, archive))


def continent_weekly_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up weekly cases, deaths and test positivity by location, by continent and globally."""
    return reports.weekly_rollup(_read_daily_cases(spark, archive))


def case_hotspots(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten locations by 14-day incidence for each date."""
    return series.find_hotspots(_read_daily_cases(spark, archive))


def case_waves(spark: SparkSession, archive: str) -> DataFrame:
    """Detect waves of high incidence for each location."""
    return series.detect_waves(_read_daily_cases(spark, archive))


def case_death_lag(spark: SparkSession, archive: str) -> DataFrame:
    """Correlate deaths with earlier cases at lags of up to three weeks."""
    return series.death_lag_correlation(_read_daily_cases(spark, archive))


def posts_vs_cases_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Join daily post counts with daily new case counts."""
    posts = get_distinct_post_keys(
        clean_posts(read_feed(spark, archive, "scraped_posts"))
    )
    return reports.join_daily_posts_and_cases(
        posts.select(post_day().alias("day")), _read_daily_cases(spark, archive)
    )


def case_forecast(
    spark: SparkSession, archive: str, last_training_day: date = date(2020, 11, 29)
) -> DataFrame:
    """Return a one-week forecast of new cases per location, with actuals."""
    return models.forecast_new_cases(
        _read_daily_cases(spark, archive), last_training_day
    )


def fatality_regression(spark: SparkSession, archive: str) -> DataFrame:
    """Regress case fatality rate on each location's age, diabetes and hospital bed metrics."""
    return models.fatality_regression(_read_daily_cases(spark, archive))
