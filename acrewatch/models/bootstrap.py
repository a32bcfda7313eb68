"""Cluster bootstrap for linear models with correlated observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from acrewatch.models.linear import FitError, LinearModel, OlsFit
from acrewatch.models.moments import Moments, build_symmetric_matrix
from acrewatch.operators.joins import broadcast_if_small
from acrewatch.sources.numbering import with_global_row_number


def cluster_bootstrap(
    df: DataFrame,
    cluster_cols: Sequence[str],
    target: str,
    fit: OlsFit,
    n_replicates: int,
    seed: int,
) -> tuple[int, list[LinearModel]]:
    """Refit on clusters sampled with replacement, and return the cluster count and the successful fits.

    Rows are pre-aggregated to sufficient statistics per cluster, and only those are resampled. Each draw
    hashes the seed, the replicate and a counter, so task retries are deterministic.
    """
    features = list(fit.model.slopes)
    columns = [*features, target]
    # Centre on the global mean so the sums can be combined without catastrophic cancellation.
    terms = [
        F.lit(1.0),
        *(F.col(name) - mean for name, mean in zip(columns, fit.moments.mean.tolist())),
    ]
    aggs = [
        *((F.sum, a * b) for a, b in combinations_with_replacement(terms, 2)),
        *((agg_fn, F.col(name)) for agg_fn in (F.min, F.max) for name in columns),
    ]
    stats_df = df.groupBy(*cluster_cols).agg(
        *(agg_fn(col).alias(f"part_{i}") for i, (agg_fn, col) in enumerate(aggs))
    )
    clusters_df = with_global_row_number(stats_df, cluster_cols).drop(*cluster_cols)
    n_clusters = clusters_df.count()

    exploded_df = clusters_df.select(
        "number",
        F.explode(F.sequence(F.lit(1), F.lit(n_replicates))).alias("replicate"),
    )
    draws_df = exploded_df.withColumn(
        "number", F.pmod(F.xxhash64(F.lit(seed), "replicate", "number"), n_clusters)
    )
    sampled_df = draws_df.join(
        broadcast_if_small(clusters_df, n_clusters * len(aggs)), "number"
    )
    totals_df = sampled_df.groupBy("replicate").agg(
        *(agg_fn(f"part_{i}") for i, (agg_fn, _) in enumerate(aggs))
    )

    models = []
    for replicate in sorted(totals_df.collect()):
        try:
            models.append(
                OlsFit(_replicate_moments(replicate, fit.moments.mean), features).model
            )
        except FitError:
            continue
    return n_clusters, models


def _replicate_moments(replicate: Row, global_mean: np.ndarray) -> Moments:
    n_columns = len(global_mean)
    cross_products, mins, maxs = np.split(
        np.array(replicate[1:]), [-2 * n_columns, -n_columns]
    )
    gram = build_symmetric_matrix(cross_products, n_columns + 1)
    n, sums = gram[0, 0], gram[0, 1:]
    return Moments(
        round(n),
        global_mean + sums / n,
        gram[1:, 1:] - np.outer(sums, sums) / n,
        mins,
        maxs,
    )
