"""Cross-validation of linear models in three passes, regardless of the number of folds and models.

Folds are hash-partitioned into one block per task. A fold's training moments combine those of the other
blocks (collected as one summary per block) with those of the other folds in its own block (kept on the executors).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acrewatch.models.linear import FitError, OlsFit
from acrewatch.models.moments import Moments, moments_by_variant
from acrewatch.operators.joins import broadcast_if_small
from acrewatch.session import task_count
from acrewatch.sources.workspace import materialize, ship_library


def cross_validate(
    df: DataFrame, fold_col: str, target: str, models: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Evaluate each fold using least-squares fits on all other folds. Input rows must be complete.

    ``fold_col`` names an integer column, and ``models`` maps model names to features. Returns one row per
    ``model`` and fold with ``train_rows``, ``test_rows`` and the ``bias``, ``mae`` and ``rmse`` of predicted
    minus actual. The error metrics are null if the model cannot be fitted on the other folds.
    """
    all_features = list(
        dict.fromkeys(name for names in models.values() for name in names)
    )
    variants = [([*features, target], F.lit(True)) for features in models.values()]
    spark = df.sparkSession
    bucketed_df = df.withColumn(
        "_block", F.pmod(F.xxhash64(fold_col), task_count(spark))
    )
    block_rows = moments_by_variant(bucketed_df, variants, ["_block"]).collect()
    other_block_moments = {}
    for model_index, features in enumerate(models.values()):
        block_moments = {
            (block, i): Moments.from_row(moments, len(features) + 1)
            for block, i, moments in block_rows
            if i == model_index
        }
        other_block_moments.update(
            zip(block_moments, _leave_one_out_moments(list(block_moments.values())))
        )
    schema = StructType.fromDDL(
        f"model string, {fold_col} int, train_rows bigint, intercept double, slopes array<double>"
    )

    def fit_folds(folds: pa.Table) -> pa.Table:
        block = folds["_block"][0].as_py()
        model_index = folds["variant"][0].as_py()
        name, features = list(models.items())[model_index]
        fold_moments = [
            Moments.from_row(moments.values(), len(features) + 1)
            for moments in folds["moments"].to_pylist()
        ]
        train_moments = (
            _merge_moments(in_block, other_block_moments[block, model_index])
            for in_block in _leave_one_out_moments(fold_moments)
        )
        fits = [
            {
                "model": name,
                fold_col: held_out,
                "train_rows": moments.n if moments else 0,
            }
            | _fit_coefficients(moments, all_features, features)
            for held_out, moments in zip(folds[fold_col].to_pylist(), train_moments)
        ]
        return pa.Table.from_pylist(fits, to_arrow_schema(schema))

    ship_library(spark)
    moments_df = moments_by_variant(bucketed_df, variants, ["_block", fold_col])
    fits_df = materialize(
        moments_df.groupBy("_block", "variant").applyInArrow(fit_folds, schema)
    )
    joined_df = df.join(broadcast_if_small(fits_df, fits_df.count()), fold_col)

    prediction = sum(
        (F.col(name) * F.col("slopes")[i] for i, name in enumerate(all_features)),
        F.col("intercept"),
    )
    error = F.col("error")
    return (
        joined_df.withColumn("error", prediction - F.col(target))
        .groupBy("model", fold_col, "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def _merge_moments(a: Moments | None, b: Moments | None) -> Moments | None:
    return a + b if a and b else a or b


def _leave_one_out_moments(moments: list[Moments]) -> list[Moments | None]:
    """For each element, merge the moments of all others, using prefix and suffix sums to avoid subtraction."""
    prefix_sums = [None, *accumulate(moments)]
    suffix_sums = [*reversed(list(accumulate(reversed(moments)))), None]
    return [
        _merge_moments(prefix_sums[i], suffix_sums[i + 1]) for i in range(len(moments))
    ]


def _fit_coefficients(
    moments: Moments | None, all_features: list[str], model_features: Sequence[str]
) -> dict:
    """Return the intercept and a slope per feature (0 if unused), or an empty dict if no fit is possible."""
    if moments is None:
        return {}
    try:
        model = OlsFit(moments, model_features).model
    except FitError:
        return {}
    return {
        "intercept": model.intercept,
        "slopes": [model.slopes.get(name, 0.0) for name in all_features],
    }
