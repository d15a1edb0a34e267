"""Row-level transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.text import empty_to_null


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    quoted = {name: "`{}`".format(name.replace("`", "``")) for name in string_cols}
    return df.withColumns(
        {name: empty_to_null(F.col(quoted[name])) for name in string_cols}
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions across all cores before expensive per-row work.

    An input that already has enough partitions is unchanged, so large data is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < df.rdd.getNumPartitions() <= cores // 2 else df


def evaluate_once(**columns: Column) -> Column:
    """Select expensive expressions as named columns that are evaluated once per row.

    Spark inlines an ordinary projection into every filter that uses it, so a parser would run
    again for each condition. Wrapping the expressions in a generator prevents this.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
