"""Whitening of embeddings, with identical vectors counted instead of repeated.

Vectors are grouped by their whole-number entries.  The mean and covariance
are sums over the distinct vectors, weighted by how often each occurs, or by
one.  Tasks add up centred products as matrices and Spark sums their cells, so
the driver receives one number for each pair of dimensions.  Each distinct
vector is projected once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.vectors import matrix
from loadcurve.session import materialize

# Components with a smaller share of the largest variance hold rounding errors only.
LEAST_VARIANCE = 1e-12


def _summed(groups: DataFrame, column: str, size: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray],
            kind: str = "double") -> np.ndarray:
    """``part(vectors, weights)`` of ``size`` cells, added up over all groups."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(matrix(batch[column]), batch["weight"].to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(size), "total": total.ravel()})

    cells = groups.select(column, "weight").mapInArrow(totals, f"cell long, total {kind}")
    found = cells.groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    result = np.zeros(size, np.int64 if kind == "long" else float)
    result[found["cell"].to_numpy(int)] = found["total"].to_numpy()
    return result


def covariance(groups: DataFrame, column: str, width: int, centre: Callable[[np.ndarray], np.ndarray],
               total: int) -> np.ndarray:
    """Weighted covariance, with divisor ``total``, of vectors that ``centre`` has centred."""

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = centre(vectors)
        return (centred * weights[:, None]).T @ centred

    return _summed(groups, column, width * width, products).reshape(width, width) / total


def whiten(rows: DataFrame, vector: str, components: int = 32, weights: str = "count") -> DataFrame:
    """``rows`` with the columns ``n, deviation, whitened, explained, identity_error``.

    ``vector`` holds arrays of whole numbers, all of one length.
    ``whitened`` is the array of the row's projections on the principal
    components, by falling variance, each divided by its standard deviation.
    ``explained`` has each component's share of the whole variance.
    ``deviation`` (decimal) is the sum over dimensions of
    ``(n * x - sum)**2``, exact, with ``n`` vectors in the fit.
    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity.

    With ``weights="one"``, each distinct vector counts once in the fit.
    Components without variance are left out, so constant vectors have empty
    arrays.  Rows with a null vector are dropped; a table without vectors has
    no rows.  Columns of ``rows`` with one of the new names are replaced.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    rows = rows.drop(*added).where(F.col(vector).isNotNull())
    weight = F.count("*") if weights == "count" else F.lit(1).cast("long")
    groups = materialize(rows.groupBy(F.col(vector).alias("x")).agg(weight.alias("weight")))
    total, width = groups.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    total = int(total)
    sums = _summed(groups, "x", width, lambda x, w: (x * w[:, None]).sum(axis=0), "long")

    def centre(x: np.ndarray) -> np.ndarray:
        # The difference is taken between whole numbers, so nothing is lost to a large mean.
        return (total * x - sums) / total

    spread = covariance(groups, "x", width, centre, total) if total else np.zeros((0, 0))
    variances, axes = np.linalg.eigh(spread)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = min(components, int((variances > LEAST_VARIANCE * max(variances.max(initial=0), 1e-300)).sum()))
    scale = axes[:, :kept] / np.sqrt(variances[:kept])
    explained = (variances[:kept] / max(spread.trace(), 1e-300)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"])
            if not len(x):
                continue
            offsets = total * x - sums
            if width * float(np.abs(offsets).max(initial=0)) ** 2 >= 2 ** 62:
                offsets = offsets.astype(object)
            deviation = [Decimal(int(value)) for value in (offsets * offsets).sum(axis=1)]
            whitened = centre(x) @ scale
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["weight"], pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(0, whitened.size + 1, kept, np.int32) if kept else
                                          np.zeros(len(x) + 1, np.int32), whitened.ravel())],
                names=["x", "weight", "deviation", "whitened"])

    whitened = materialize(groups.mapInArrow(
        project, "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"))
    error = covariance(whitened, "whitened", kept, lambda z: z, total) - np.eye(kept) if kept else np.zeros(1)
    return (rows.join(whitened.drop("weight").withColumnRenamed("x", vector), vector)
            .withColumns({"n": F.lit(total).cast("long"), "explained": F.lit(explained).cast("array<double>"),
                          "identity_error": F.lit(float(np.abs(error).max()))}))
