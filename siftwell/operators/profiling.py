"""Type inference for string columns, with counts of values that would break a typed load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.numbers import NUMBER_PATTERN
from siftwell.functions.times import parse_date

# Up to 18 digits always fit a bigint.
SAFE_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
TYPE_COUNT_COLUMNS = (
    "null_values",
    "integer_values",
    "decimal_values",
    "date_values",
    "other_values",
)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Count each string column's values by type and infer a type that fits them all."""
    value = F.col("value")
    null_code, integer_code, decimal_code, date_code, other_code = range(
        len(TYPE_COUNT_COLUMNS)
    )
    type_code = (
        F.when(value.isNull() | (value == ""), null_code)
        .when(value.rlike(SAFE_INTEGER_PATTERN), integer_code)
        .when(value.rlike(NUMBER_PATTERN), decimal_code)
        .when(parse_date(value).isNotNull(), date_code)
        .otherwise(other_code)
    )
    unpivoted = df.select(F.posexplode(F.array(*df.columns)).alias("index", "value"))
    # Add one null-class row per column so that every column is reported even for an empty table.
    placeholders = df.sparkSession.range(len(df.columns)).select("id", F.lit(None))
    type_counts = (
        unpivoted.select("index", type_code.alias("class"))
        .union(placeholders)
        .groupBy(F.col("index").cast("int").alias("index"))
        .agg(
            *(
                F.count_if(F.col("class") == code).alias(name)
                for code, name in enumerate(TYPE_COUNT_COLUMNS)
            )
        )
    )

    non_null_count = sum(F.col(name) for name in TYPE_COUNT_COLUMNS[1:])
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(F.col("integer_values") == non_null_count, "bigint")
        .when(
            F.col("integer_values") + F.col("decimal_values") == non_null_count,
            "double",
        )
        .when(F.col("date_values") == non_null_count, "date")
        .otherwise("string")
    )
    return type_counts.select(
        F.get(F.lit(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("position"),
        inferred_type.alias("inferred_type"),
        *TYPE_COUNT_COLUMNS,
    )
