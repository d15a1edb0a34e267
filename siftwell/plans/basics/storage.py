"""Plans that write and read feeds in each supported file format and table type."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.cases.parsing import cast_case_columns
from siftwell.sources.archive import as_csv_files, feed_path, read_feed
from siftwell.sources.files import CSV_DIALECT, read_csv, read_typed_csv, write_csv
from siftwell.sources.schemas import INVOICE_LINE, POST_EXPORT, TRACK
from siftwell.sources.scratch import scratch_database, scratch_path
from siftwell.sources.tables import Table
from siftwell.sources.upserts import compact
from siftwell.tracks.catalog import clean_catalog


def _make_scratch_table(spark: SparkSession, format: str = "parquet") -> Table:
    return Table(spark, f"{scratch_database(spark)}.records", format)


def _export_to_csv(df: DataFrame) -> str:
    export_dir = scratch_path(df.sparkSession, "export")
    write_csv(df, export_dir)
    return export_dir


def _create_csv_table(df: DataFrame) -> Table:
    table = _make_scratch_table(df.sparkSession, "csv")
    table.declare(
        df.schema, _export_to_csv(df), **CSV_DIALECT, header="true", multiLine="true"
    )
    return table


def csv_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Read the scraped records from CSV as strings, taking column names from the header."""
    records = read_feed(spark, archive, "scraped_posts").select(POST_EXPORT.names)
    return read_csv(spark, _export_to_csv(records))


def csv_scan_inferred(spark: SparkSession, archive: str) -> DataFrame:
    """Read the invoice lines from CSV, inferring numeric column types."""
    csv_dir = _export_to_csv(read_feed(spark, archive, "invoice_lines"))
    return read_typed_csv(spark, csv_dir, INVOICE_LINE, infer_types=True)


def csv_export(spark: SparkSession, archive: str) -> DataFrame:
    """Export the track catalog to CSV and read it back."""
    return read_csv(
        spark, _export_to_csv(read_feed(spark, archive, "track_catalog")), TRACK
    )


def delimited_table(spark: SparkSession, archive: str) -> DataFrame:
    """Read the invoice lines through a typed external table over CSV files."""
    return _create_csv_table(read_feed(spark, archive, "invoice_lines")).read()


def bulk_load(spark: SparkSession, archive: str) -> DataFrame:
    """Create a table and load the invoice lines from CSV, matching columns by position."""
    table = _make_scratch_table(spark)
    table.declare(INVOICE_LINE)
    with as_csv_files(read_feed(spark, archive, "invoice_lines")) as csv_dir:
        table.load(read_csv(spark, csv_dir, INVOICE_LINE))
    return table.read()


def table_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Register the archived track catalog as an external table and read it by name."""
    table = _make_scratch_table(spark)
    table.declare(TRACK, feed_path(spark, archive, "track_catalog"))
    return table.read()


def append_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Append the post file lines, then the case file lines, to a Parquet table."""
    table = _make_scratch_table(spark)
    for feed in ("post_file_lines", "case_file_lines"):
        table.append(read_feed(spark, archive, feed))
    return table.read()


def overwrite_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Write the raw track catalog to a Parquet table, then overwrite it with cleaned rows."""
    table = _make_scratch_table(spark)
    raw_df = read_feed(spark, archive, "track_catalog")
    table.replace(raw_df)
    table.replace(clean_catalog(raw_df))
    return table.read()


def overwrite_orc(spark: SparkSession, archive: str) -> DataFrame:
    """Write the raw case reports to an ORC table, then overwrite it with typed rows."""
    table = _make_scratch_table(spark, "orc")
    raw_df = read_feed(spark, archive, "case_reports")
    table.replace(raw_df)
    table.replace(cast_case_columns(raw_df))
    return table.read()


def compact_table(spark: SparkSession, archive: str) -> DataFrame:
    """Compact a CSV table of the track catalog into Parquet, deduplicating by id."""
    target = _make_scratch_table(spark)
    compact(
        _create_csv_table(read_feed(spark, archive, "track_catalog")), ["id"], target
    )
    return target.read()
