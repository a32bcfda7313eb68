"""Global row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatch.sources.inputs import small_table
from acrewatch.sources.workspace import materialize


def with_global_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``number``, a zero-based global row number ordered by ``order_by``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one summary row per
    partition is collected, to compute the offsets. The sorted rows are materialized first, because
    recomputing the sort may produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    with_ids = materialize(sorted_df.withColumns(id_columns))
    stats = sorted(
        with_ids.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in stats), initial=0)
    offsets = [
        {"_range": index, "_shift": start - min_id}
        for (index, min_id, _), start in zip(stats, starts)
    ]
    with_offsets = with_ids.join(
        small_table(df.sparkSession, offsets, "_range int, _shift bigint"), "_range"
    )
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("number")
    )
