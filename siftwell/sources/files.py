"""Lossless readers and writers for CSV, JSON and plain-text files."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from siftwell.functions.numbers import parse_count
from siftwell.operators.joins import join_dimension
from siftwell.sources import folders
from siftwell.sources.schemas import COUNT, FILE_LINE, TEXT
from siftwell.sources.scratch import materialize

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Lines never contain line breaks, so these options treat each line as one unmodified field.
WHOLE_LINE_OPTIONS = {"sep": "\r\n", "quote": "\r", "escape": "\r"}
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")

LINES_PER_FILE = 1_000_000
# Streams process a backlog in micro-batches of this size, checkpointing after each one.
MAX_BATCH_BYTES = 256 * 2**30


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row.

    If given, `schema` is applied by position. Otherwise column names come from the header and all
    columns are strings, unless `infer_types` enables schema inference, which takes an extra pass.

    With `multi_line`, quoted fields may span lines, so each file is read by a single task. Disable
    it for feeds with one record per line so that large files can be split across tasks.
    """
    return _csv_reader(spark, multi_line).csv(path, schema, inferSchema=infer_types)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    *,
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, matching columns by case-insensitive name. Extra columns pass through.

    Columns in `expected_schema` are cast to their declared types, and invalid values become null.
    With `infer_types`, Spark infers the types, but declared string columns remain strings to
    preserve codes such as 007. Mismatched headers across files raise an error.
    """
    reader = _csv_reader(spark, multi_line).option("enforceSchema", False)
    expected_fields = {field.name.lower(): field for field in expected_schema}
    schema, casts = StructType(), {}
    for field in reader.csv(path, inferSchema=infer_types).schema:
        target_field = expected_fields.get(field.name.lower(), field)
        schema.add(
            target_field.name, TEXT if target_field.dataType == TEXT else field.dataType
        )
        if target_field.dataType != TEXT and not infer_types:
            casts[target_field.name] = _try_cast(
                F.col(target_field.name), target_field.dataType
            )
    return reader.csv(path, schema).withColumns(casts)


def _try_cast(text: Column, data_type: DataType) -> Column:
    # Spreadsheet tools write integers as 12.0, which a plain cast to bigint rejects.
    return parse_count(F.trim(text)) if data_type == COUNT else text.try_cast(data_type)


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(**CSV_DIALECT, header=True, multiLine=multi_line)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files with headers, compatible with `read_csv`."""
    df.write.options(**CSV_DIALECT, **TIMESTAMP_OPTIONS).csv(
        path, mode=mode, header=True
    )


def replace_csv_export(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export. Raise `FileExistsError` if `path` contains non-Spark output."""
    entries = folders.children(df.sparkSession, path)
    if unexpected := [
        name for name in entries if not name.startswith(SPARK_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected[0]}"
        )
    write_csv(df, path, mode="overwrite")


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files. Timestamps without a time zone are parsed as UTC."""
    return spark.read.option("timeZone", "UTC").json(path, schema)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines files with microsecond-precision timestamps."""
    df.write.options(**TIMESTAMP_OPTIONS).json(path)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, with `file_name`, `line_no` and `delivered_at`.

    Large files are still read in parallel: lines are numbered per block and then offset.
    """
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            "_metadata.file_name",
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("file", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
    offsets = blocks.select(
        "file", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    joined = join_dimension(lines, offsets, ["file", "block"])
    return joined.withColumn("line_no", F.col("serial") + F.col("shift")).select(
        FILE_LINE.names
    )


def write_file_lines(lines: DataFrame, path: str, default_header: str) -> None:
    """Reconstruct the source text files from numbered lines, each in its own subdirectory.

    Large files are split into parts. Each part starts with the source file's header, or with
    `default_header` if the header is missing or blank.
    """
    is_header = F.col("line_no") == 1
    headers = lines.filter(is_header & F.col("line").rlike(r"[^\x00- ]")).select(
        "file_name", "line"
    )
    body = lines.filter(~is_header).withColumn(
        "part", F.floor(F.col("line_no") / LINES_PER_FILE)
    )
    parts = body.select("file_name", "part").distinct()
    part_headers = parts.join(headers, "file_name", "left").fillna(
        default_header, "line"
    )
    (
        body.unionByName(part_headers, allowMissingColumns=True)
        .select(
            F.md5(F.concat_ws("/", "file_name", "part")).alias("file"),
            "line_no",
            "line",
        )
        .repartition(lines.sparkSession.sparkContext.defaultParallelism, "file")
        .sortWithinPartitions("file", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file")
        .text(path)
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str,
    multi_line: bool = True,
) -> DataFrame:
    """Stream existing and newly arriving `csv`, `json` or `parquet` files from a directory."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if format == "csv":
        reader = reader.options(**CSV_DIALECT, header=True, multiLine=multi_line)
    # By default Spark skips files over a week older than the newest, which can drop late arrivals.
    return reader.options(timeZone="UTC", maxFileAge="36500d").load(
        path, format, schema
    )
