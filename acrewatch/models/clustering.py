"""K-means run to convergence, with no empty clusters and each row assigned to its nearest centroid."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.models.linear import FitError

# Maximum centroid shift at convergence. A row can then be closer to another cluster's mean than to
# its own by at most twice this value.
CONVERGENCE_TOLERANCE = 1e-3

# Each iteration reduces within-cluster variance, so only rounding error could exhaust this limit.
_MAX_ITERATIONS = 1000


def assign_clusters(
    df: DataFrame, columns: Sequence[str], k: int, order_col: str, seed: int
) -> DataFrame:
    """Add a 0-based ``cluster`` label, ordered by mean ``order_col``, and the ``distance`` to the centroid.

    Produces fewer than ``k`` clusters only if there are fewer than ``k`` distinct rows. ``df`` is scanned
    repeatedly, so it should be materialised first.
    """
    if df.isEmpty():
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    train_df = VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        df
    )
    centres = np.array(
        KMeans(k=k, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE / 2)
        .fit(train_df)
        .clusterCenters()
    )

    # MLlib may stop early or leave a cluster empty, so finish with additional Lloyd iterations.
    for _ in range(_MAX_ITERATIONS):
        distances = _distances(columns, centres)
        nearest_idx = (F.array_position(distances, F.array_min(distances)) - 1).cast(
            "int"
        )
        cluster_rows = sorted(
            df.groupBy(nearest_idx).agg(*map(F.avg, columns)).collect()
        )
        means = np.array([row[1:] for row in cluster_rows])
        if (
            len(means) < k
            and (farthest_row := _find_farthest_row(df, columns, means)) is not None
        ):
            centres = np.vstack([means, farthest_row])
        elif (
            means.shape != centres.shape
            or np.linalg.norm(means - centres, axis=1).max() > CONVERGENCE_TOLERANCE
        ):
            centres = means
        else:
            break
    else:
        raise FitError(f"The clusters did not settle in {_MAX_ITERATIONS} passes")

    labels = np.argsort(
        np.argsort(means[:, list(columns).index(order_col)], kind="stable")
    )
    assigned_df = df.withColumn("_nearest", nearest_idx)
    lookups = {
        "cluster": F.lit(labels.tolist()),
        "distance": _distances(columns, means),
    }
    return assigned_df.withColumns(
        {name: array[F.col("_nearest")] for name, array in lookups.items()}
    ).drop("_nearest")


def _distances(columns: Sequence[str], centres: np.ndarray) -> Column:
    values = [F.col(name) for name in columns]
    return F.array(
        *(
            F.sqrt(sum((x - c) ** 2 for x, c in zip(values, centre)))
            for centre in centres.tolist()
        )
    )


def _find_farthest_row(
    df: DataFrame, columns: Sequence[str], means: np.ndarray
) -> list[float] | None:
    """Return the row farthest from its nearest centroid, or None if all distances are within rounding error."""
    max_distance, *values = df.agg(
        F.max(F.struct(F.array_min(_distances(columns, means)), *columns))
    ).first()[0]
    return values if max_distance > 1e-12 * max(1.0, np.abs(means).max()) else None
