"""Parse raw epidemic files into typed rows and aggregate to one row per location and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.numbers import NUMBER_PATTERN, parse_count, parse_decimal
from siftwell.functions.text import empty_to_null
from siftwell.functions.times import ISO_DATE_PATTERN, parse_date
from siftwell.operators.projection import evaluate_once
from siftwell.operators.ranking import first_row_per_group
from siftwell.sources.schemas import CASE_REPORT, COUNT, DATE, DECIMAL, TEXT

DAY_KEY = ("location", "date")
DAILY_COUNTS = ("total_cases", "new_cases", "total_deaths", "new_deaths")
# Sort key for revisions of the same location and date; the highest takes precedence.
REVISION_ORDER = ("delivered_at", "source_file", "line_no")

_PARSERS = {
    TEXT: empty_to_null,
    DATE: parse_date,
    COUNT: parse_count,
    DECIMAL: parse_decimal,
}
# SQL equivalents of `_PARSERS`, because a persistent view can only be defined as SQL text.
_SQL_PARSERS = {
    TEXT: "nullif({column}, '')",
    DATE: "if({column} RLIKE r'{date}', try_cast({column} AS date), NULL)",
    COUNT: "if({column} RLIKE r'{number}', try_cast(split_part({column}, '.', 1) AS bigint), NULL)",
    DECIMAL: "if({column} RLIKE r'{number}', try_cast({column} AS double), NULL)",
}


def _parse_column(name: str, text: Column) -> Column:
    return _PARSERS[CASE_REPORT[name].dataType](text).alias(name)


def cast_case_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the 34 columns to their schema types. Invalid values become null; no row is dropped."""
    return raw_df.select(
        *(_parse_column(name, F.col(name)) for name in CASE_REPORT.names)
    )


def build_typed_cases_sql(lines_table: str) -> str:
    """Build a query that splits `line` on every comma and casts like `cast_case_columns`."""
    field_exprs = (
        f"get(fields, {index}) AS {name}"
        for index, name in enumerate(CASE_REPORT.names)
    )
    cast_exprs = (
        _SQL_PARSERS[field.dataType].format(
            column=field.name, date=ISO_DATE_PATTERN, number=NUMBER_PATTERN
        )
        + f" AS {field.name}"
        for field in CASE_REPORT
    )
    split_sql = f"SELECT split(line, ',') AS fields FROM {lines_table}"
    return f"SELECT {', '.join(cast_exprs)} FROM (SELECT {', '.join(field_exprs)} FROM ({split_sql}))"


def has_day_key() -> Column:
    """Return a predicate that is true when both `location` and `date` are non-null."""
    return F.col("location").isNotNull() & F.col("date").isNotNull()


def aggregate_daily_cases(cases_df: DataFrame) -> DataFrame:
    """Aggregate to one row per location and date, taking each column's maximum over duplicates.

    The date range then bounds each location's row count, so windows can safely partition by
    location.
    """
    max_exprs = (
        F.max(name).alias(name) for name in cases_df.columns if name not in DAY_KEY
    )
    return cases_df.filter(has_day_key()).groupBy(*DAY_KEY).agg(*max_exprs)


def parse_revisions(lines_df: DataFrame) -> DataFrame:
    """Parse the location, date and counts from each non-header line, keeping source metadata.

    Revision files are unquoted, so every comma is a delimiter.
    """
    data_lines_df = lines_df.filter(F.col("line_no") != 1)
    parsed_cols = (
        _parse_column(name, F.get("fields", CASE_REPORT.names.index(name)))
        for name in (*DAY_KEY, *DAILY_COUNTS)
    )
    return data_lines_df.select("*", evaluate_once(fields=F.split("line", ","))).select(
        *parsed_cols,
        "delivered_at",
        F.col("file_name").alias("source_file"),
        "line_no",
        "line",
    )


def latest_revision(versions: DataFrame) -> DataFrame:
    """Return the latest version for each location and date.

    Any revision takes precedence over baseline rows, which have no source file.
    """
    return first_row_per_group(
        versions, DAY_KEY, [F.desc_nulls_last(c) for c in REVISION_ORDER]
    )
