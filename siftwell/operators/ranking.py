"""Top-k selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _get_tiebreakers(df: DataFrame, measure: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in df.columns if name != measure]


def top_k(df: DataFrame, measure: str, k: int = 1) -> DataFrame:
    """Return the `k` rows with the highest `measure`, treating null as lowest.

    Ties are broken by the remaining columns in order, ascending with nulls last.
    """
    return df.orderBy(F.desc_nulls_last(measure), *_get_tiebreakers(df, measure)).limit(
        k
    )


def bottom_k(df: DataFrame, measure: str, k: int = 1) -> DataFrame:
    """Return the `k` rows with the lowest `measure`. Nulls and ties are treated as in `top_k`."""
    return df.orderBy(F.asc_nulls_first(measure), *_get_tiebreakers(df, measure)).limit(
        k
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark limits each group to `k` rows per task before the shuffle, so a skewed group costs no more
    than a small one. If `k` exceeds the window group limit threshold, groups are salted first.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = limit_per_group(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
        )
    return limit_per_group(df, *keys)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def argmax(value_col: str, measure: Column) -> Column:
    """Aggregate to the non-null value with the highest `measure`, taking the smallest on a tie."""
    is_valid = F.col(value_col).isNotNull() & measure.isNotNull()
    return F.min(F.when(is_valid, F.struct((-measure).alias("lead"), value_col)))[
        value_col
    ]


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """Print and return the first `n` rows sorted by `order_by`."""
    first_rows = df.orderBy(*order_by).limit(n)
    first_rows.show(n, truncate=60)
    return first_rows
