from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from acrewatch.operators.series import date_gaps
from tests.support import collect_sorted_rows
from tests.test_plan_shapes import collect_shuffle_stats

OBSERVED_DAYS = [-40, -9, 0, 30, 31, 61, 92, 93, 124, 900, 931, 961]


def compute_gaps(spark, longer_than: int):
    days_df = spark.range(-100, 3000, 1, 2).withColumns(
        {"key": F.lit(1), "date": F.expr("date_from_unix_date(id)")}
    )
    return date_gaps(
        days_df,
        ["key"],
        {"rare": F.col("id").isin(OBSERVED_DAYS), "never": F.lit(False)},
        longer_than,
    )


@pytest.mark.parametrize("longer_than", [0, 1, 30, 31])
def test_detects_gaps_within_and_across_date_buckets(spark, longer_than):
    gaps_df = compute_gaps(spark, longer_than).select(
        "name", F.unix_date("last_seen"), F.unix_date("next_seen"), "gap_days"
    )
    assert collect_sorted_rows(gaps_df) == [
        ("rare", a, b, b - a) for a, b in pairwise(OBSERVED_DAYS) if b - a > longer_than
    ]


def test_shuffles_only_first_and_last_dates_per_bucket(spark):
    assert (
        sum(
            row_count for _, row_count in collect_shuffle_stats(compute_gaps(spark, 30))
        )
        < 3100 / 10
    )
