"""Batch jobs for epidemic case files: loading, reporting, external views and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.cases import parsing, reports
from siftwell.operators.ranking import preview
from siftwell.sources.files import WHOLE_LINE_OPTIONS, read_csv
from siftwell.sources.partitions import (
    week_partition_for_timestamp,
    week_partition_for_date,
)
from siftwell.sources.schemas import CASE_REPORT, TEXT, to_string_schema, build_struct
from siftwell.sources.tables import Table
from siftwell.sources.upserts import append_new, merge, rebuild

# Matches lines of only control characters and spaces, with at least one non-whitespace character.
CONTROL_CHARS_LINE_PATTERN = r"\A\s*+[\x00- ]++\z"


class CaseTables:
    """Handles to the tables maintained by the epidemic jobs in a database."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.cases = Table(spark, f"{database}.cases")
        self.averages = Table(spark, f"{database}.average_new_cases", "orc")
        self.peaks = Table(spark, f"{database}.peak_new_cases", "orc")
        self.days = Table(spark, f"{database}.case_days", partition_by="week")
        self.quarantine = Table(
            spark, f"{database}.case_line_quarantine", partition_by="week"
        )


def load_cases(
    spark: SparkSession, input_path: str, database: str, multi_line: bool = True
) -> CaseTables:
    """Overwrite the typed case table from a CSV file, mapping columns by position.

    The file supersedes all earlier ones, so the daily counts table is also rebuilt if it exists,
    discarding any applied revisions.
    """
    tables = CaseTables(spark, database)
    tables.cases.declare(CASE_REPORT)
    raw_df = read_csv(
        spark, input_path, to_string_schema(CASE_REPORT), multi_line=multi_line
    )
    tables.cases.load(parsing.cast_case_columns(raw_df))
    if tables.days.exists():
        overwrite_daily_cases(tables.cases.read(), database)
    return tables


def run_epidemic_job(
    spark: SparkSession, input_path: str, database: str, multi_line: bool = True
) -> CaseTables:
    """Load the case file, publish each location's average and peak day, and show the peaks."""
    tables = load_cases(spark, input_path, database, multi_line)
    cases_df = tables.cases.read()
    tables.averages.replace(reports.average_new_cases(cases_df))
    tables.peaks.replace(reports.peak_new_cases(cases_df))
    preview(tables.peaks.read(), [F.asc_nulls_last("location")])
    return tables


def create_case_files_view(spark: SparkSession, input_dir: str, view_name: str) -> None:
    """Make a folder of unquoted case files queryable in place, typed, as `database.table`.

    The name is a view over a table of the files' lines, called `<name>_lines`, because Spark's CSV
    reader would by itself reject a count written as 12.0, accept NaN and fail on a very wide line.
    Headers are skipped, and so are lines of nothing but white space. That table also takes control
    characters for white space, so lines made of those come from a second one, `<name>_text`.
    """
    lines_table = Table(spark, f"{view_name}_lines", "csv")
    text_table = Table(spark, f"{view_name}_text", "text")
    read_options = {"recursiveFileLookup": "true"}
    lines_table.declare(
        build_struct(line=TEXT),
        input_dir,
        header="true",
        **WHOLE_LINE_OPTIONS,
        **read_options,
    )
    text_table.declare(build_struct(line=TEXT), input_dir, **read_options)
    control_lines_sql = f"SELECT line FROM {text_table.name} WHERE line RLIKE r'{CONTROL_CHARS_LINE_PATTERN}'"
    view_sql = parsing.build_typed_cases_sql(
        f"(SELECT line FROM {lines_table.name} UNION ALL {control_lines_sql})"
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {view_sql}")
    for table in (lines_table, text_table):
        spark.catalog.refreshTable(table.name)


def overwrite_daily_cases(cases_df: DataFrame, database: str) -> CaseTables:
    """Rebuild the daily counts table as the baseline for later revisions."""
    tables = CaseTables(cases_df.sparkSession, database)
    baseline_df = parsing.aggregate_daily_cases(cases_df).select(
        *parsing.DAY_KEY,
        *parsing.DAILY_COUNTS,
        F.lit(None).cast("timestamp").alias("delivered_at"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        week_partition_for_date(F.col("date")),
    )
    rebuild(tables.days, baseline_df)
    return tables


def select_valid_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the valid rows from `parsing.parse_revisions` in the daily counts table's schema."""
    valid_df = revisions_df.filter(parsing.has_day_key()).drop("line")
    return valid_df.select("*", week_partition_for_date(F.col("date")))


def apply_case_revisions(lines_df: DataFrame, database: str) -> CaseTables:
    """Upsert revision lines into the daily counts table and quarantine invalid lines.

    Each row records its source line, so the upsert is idempotent and files can be applied out of
    order. Only the affected week partitions are rewritten.
    """
    tables = CaseTables(lines_df.sparkSession, database)
    revisions_df = parsing.parse_revisions(lines_df)
    rejected_df = revisions_df.filter(~parsing.has_day_key()).select(
        *parsing.REVISION_ORDER, "line", week_partition_for_timestamp("delivered_at")
    )
    append_new(tables.quarantine, rejected_df, parsing.REVISION_ORDER)
    merge(tables.days, select_valid_revisions(revisions_df), parsing.latest_revision)
    return tables
