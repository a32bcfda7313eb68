from pyspark.sql import functions as F

from acrewatch.operators.features import annual_peaks
from tests.support import collect_sorted_rows
from tests.test_plan_shapes import collect_shuffle_stats


def test_annual_peaks_shuffles_only_near_peak_rows_and_picks_earliest_date(spark):
    day = F.col("id") % 300
    key = F.floor(F.col("id") / 300)
    ndvi = (
        F.when(day == 5, 1 - 2e-9)
        .when(day == 9, 1 - 5e-10)
        .when(day == 250, 1.0)
        .otherwise(day / 1000)
    )
    measures = {"ndvi": ndvi, "rvi": day / 100, "temp_c": -F.abs(day - 31.0)}
    columns = {"key": key, "date": F.date_from_unix_date(day.cast("int"))}
    daily_df = spark.range(0, 600, 1, 3).withColumns(
        columns | {name: F.when(key == 0, x) for name, x in measures.items()}
    )
    peaks_df = annual_peaks(daily_df, ["key"])
    assert collect_sorted_rows(peaks_df) == [
        (0, 1970, 1, "1970-01-10", 2.99, 0, "1970-02-01"),
        (1, 1970, *[None] * 5),
    ]
    assert sum(row_count for _, row_count in collect_shuffle_stats(peaks_df)) < 20
