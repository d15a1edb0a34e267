"""Line-level validation of the collector's raw CSV files.

With a CSV reader, one unbalanced quote can corrupt the records that follow it. Validating each
line independently isolates the malformed line and reports why it was rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.text import empty_to_null
from siftwell.operators.joins import join_dimension
from siftwell.operators.projection import evaluate_once

RECORD_FIELDS = ("date", "tweet", "username", "all_hashtags", "followers", "language")

# Possessive quantifiers give linear matching time and constant stack depth for any line length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Assign a `status` to each line after the header and parse the six fields of `ok` lines.

    Invalid lines get the first matching status of `blank`, `header` (a repeated header),
    `bad_quotes` and `wrong_width`.
    """
    line = F.col("line")
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", line.alias("header")
    )
    body = join_dimension(lines.filter(F.col("line_no") != 1), headers, ["file_name"])

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    status = (
        F.when(line == "", "blank")
        .when(line == F.col("header"), "header")
        .when(~line.rlike(_CSV_LINE_PATTERN), "bad_quotes")
        .when(F.size("fields") != len(RECORD_FIELDS), "wrong_width")
        .otherwise("ok")
    )
    classified = body.select("*", evaluate_once(fields=fields)).select(
        "*", evaluate_once(status=status)
    )
    parsed_fields = (
        F.when(F.col("status") == "ok", _unquote(F.get("fields", index))).alias(name)
        for index, name in enumerate(RECORD_FIELDS)
    )
    return classified.select("file_name", "line_no", "line", "status", *parsed_fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))
