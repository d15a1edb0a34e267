"""Single-pass ordinary least squares regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are considered collinear when their correlation matrix has an eigenvalue below this.
DEPENDENCE_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, target: Column, features: Sequence[str]
) -> DataFrame:
    """Return the `coefficient` of each `term`, intercept included, and the `observations` count.

    Spark aggregates the means and covariances, and only that small system is solved on the driver.
    Unlike MLlib, this returns null coefficients when there is no unique solution.
    """
    columns = [*features, "_target"]
    complete_rows = df.select(*features, target.alias("_target")).dropna()
    num_observations, means, covariances = complete_rows.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in columns)),
        F.array(*(F.array(*(F.covar_pop(x, y) for y in columns)) for x in columns)),
    ).first()

    solution = None
    if num_observations > len(features):
        solution = _solve_coefficients(np.array(means), np.array(covariances))
    terms = ["intercept", *features]
    coefficients = F.lit(solution or [None] * len(terms)).cast("array<double>")
    fitted = F.arrays_zip(F.lit(terms).alias("term"), coefficients.alias("coefficient"))
    return df.sparkSession.range(1).select(
        F.inline(fitted), F.lit(num_observations).cast("bigint").alias("observations")
    )


def _solve_coefficients(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    stddevs = np.sqrt(np.diag(covariances)[:-1])
    if not (np.isfinite(covariances).all() and (stddevs > 0).all()):
        return None
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < DEPENDENCE_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlations, covariances[:-1, -1] / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
