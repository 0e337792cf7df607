"""Robust multivariate outliers by the minimum covariance determinant.

For each group of rows, the estimate starts from the medians and repeats
concentration steps: measure every row's Mahalanobis distance, keep the
closer part of the rows, and take mean and covariance from those.  Each step
lowers the determinant of the covariance, and rows far from the bulk lose
all influence on it.  Means and covariances are plain aggregates, and the
distance is a chain of column expressions (a Cholesky factor and a forward
substitution), so a group of any size is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.session import materialize


def _factor(estimates: DataFrame, size: int) -> DataFrame:
    """Replace the covariance ``c_i_j`` by its Cholesky factor ``l_i_j``."""
    for j in range(size):
        pivot = F.col(f"c_{j}_{j}") - sum((F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        estimates = estimates.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(pivot, F.lit(1e-12))))
        estimates = estimates.withColumns({
            f"l_{i}_{j}": (F.col(f"c_{j}_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)),
                                                     F.lit(0.0))) / F.col(f"l_{j}_{j}")
            for i in range(j + 1, size)})
    return estimates.drop(*(f"c_{i}_{j}" for i in range(size) for j in range(i, size)))


def _with_distance(rows: DataFrame, estimates: DataFrame, features: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the row's group."""
    size = len(features)
    joined = rows.join(estimates, rows["group_key"].eqNullSafe(estimates["estimate_key"]), "left")
    for i, name in enumerate(features):
        known = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - known) / F.col(f"l_{i}_{i}"))
    return joined.select(*rows.columns, sum((F.col(f"z_{i}") ** 2 for i in range(size)), F.lit(0.0)).alias("distance"))


def _estimate(rows: DataFrame, features: list[str], floors: list[float]) -> DataFrame:
    """Mean ``m_i`` and factored covariance of each group."""
    size = len(features)
    covariance: list[Column] = [
        (F.covar_pop(features[i], features[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
        for i in range(size) for j in range(i, size)]
    estimates = rows.groupBy(F.col("group_key").alias("estimate_key")).agg(
        *(F.avg(name).alias(f"m_{i}") for i, name in enumerate(features)), *covariance)
    return materialize(_factor(estimates, size))


def robust_distance(rows: DataFrame, features: dict[str, float], kept_share: float = 0.75,
                    steps: int = 3) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance from the bulk of the row's ``group_key``.

    ``features`` maps each column to the smallest standard deviation that
    counts, so a statistic that is constant in a group does not reject the
    first row that differs a little.  Distances are scaled so that their
    median in a group is the number of features, about what normal data has.
    A group of one row has distance 0.
    """
    names, floors = list(features), list(features.values())
    size = len(names)
    rows = materialize(rows)
    centre = rows.groupBy(F.col("group_key").alias("estimate_key")).agg(
        *(F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q_{i}")
          for i, name in enumerate(names)))
    # The first spread comes from the quartiles: 1.35 standard deviations apart in normal data.
    estimates = materialize(centre.select(
        "estimate_key", *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(size)),
        *((F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35, F.lit(floors[i])) if i == j else F.lit(0.0))
          .alias(f"l_{i}_{j}") for i in range(size) for j in range(i + 1))))
    for _ in range(steps):
        near = _with_distance(rows, estimates, names)
        limits = near.groupBy(F.col("group_key").alias("limit_key")).agg(
            F.percentile_approx("distance", kept_share, 1000).alias("limit"))
        near = (near.join(limits, F.col("group_key").eqNullSafe(F.col("limit_key")))
                .where(F.col("distance") <= F.col("limit")))
        estimates = _estimate(near, names, floors)
    far = _with_distance(rows, estimates, names)
    medians = far.groupBy(F.col("group_key").alias("median_key")).agg(
        F.greatest(F.percentile_approx("distance", 0.5, 1000) / size, F.lit(1.0)).alias("scale"))
    return (far.join(medians, F.col("group_key").eqNullSafe(F.col("median_key")))
            .withColumn("distance", F.col("distance") / F.col("scale")).drop("median_key", "scale"))
