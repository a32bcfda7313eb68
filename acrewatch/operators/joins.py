"""Join strategy selection (broadcast, shuffle or salted) based on measured row counts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.session import SHUFFLE_PARTITIONS, task_count

# Lookup tables have a few narrow columns, so a hash table takes about 100 bytes per row.
BROADCAST_ROWS = 2_000_000
HASHED_ROWS_PER_TASK = 500_000

# Hot key threshold: above this many lookup rows per key, the join fan-out is too large for one task.
CROWDED_ROWS = 256


class KeyProfile(NamedTuple):
    """A table's total row count and the row count of its most frequent key."""

    rows: int
    largest: int

    @property
    def is_crowded(self) -> bool:
        return self.largest > CROWDED_ROWS


def profile_keys(df: DataFrame, keys: Sequence[str]) -> KeyProfile:
    row_count, max_rows_per_key = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return KeyProfile(row_count or 0, max_rows_per_key or 0)


def can_broadcast(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count``, a measured upper bound, allows it; otherwise let the join shuffle."""
    return F.broadcast(df) if can_broadcast(row_count) else df


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance the lookup table so that adaptive query execution (AQE) can split skewed join partitions.

    AQE only does this when both sides come directly from a shuffle. A lookup just grouped by the join keys
    would reuse its existing partitioning, sending all fact rows for a hot key to a single task.
    """
    return lookup_df.hint("rebalance")


def _hint_shuffle_join(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Hint a shuffle hash join for small partitions to avoid sorting the fact table, else a sort-merge join."""
    rows_per_task = row_count / int(lookup_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return lookup_df.hint(
        "shuffle_hash" if rows_per_task <= HASHED_ROWS_PER_TASK else "merge"
    )


def find_hot_keys(lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have too many lookup rows for one task, with their ``count``."""
    return lookup_df.groupBy(*keys).count().where(F.col("count") > CROWDED_ROWS)


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    profile: KeyProfile,
    hot_key_filter: Column | None = None,
) -> DataFrame:
    """Inner-join a fact table to a lookup table, handling key skew on either side.

    Fact-side skew needs no special handling: a broadcast join does not shuffle the facts, and AQE splits
    skewed partitions in a shuffle join. Lookup-side skew does, because of its output fan-out. For a hot key
    with ``n`` lookup rows, both sides are salted into ``sqrt(n)`` buckets, and each pair of buckets is joined
    in one task. Fact rows for other keys bypass this shuffle.

    ``hot_key_filter`` narrows the scan for fact rows with hot keys and must be true for all of them.
    """
    keys = list(keys)

    def join_unsalted(df: DataFrame) -> DataFrame:
        return facts_df.join(
            (
                F.broadcast(df)
                if can_broadcast(profile.rows)
                else _hint_shuffle_join(df, profile.rows)
            ),
            keys,
        )

    if not profile.is_crowded:
        return join_unsalted(lookup_df)

    hot_keys_df = prepare_for_skew_join(
        find_hot_keys(lookup_df, keys).select(
            *keys, F.ceil(F.sqrt("count")).alias("_slices")
        )
    )
    hot_keys_df = broadcast_if_small(hot_keys_df, profile.rows // CROWDED_ROWS)

    def salt_hot_keys(df: DataFrame, salt: Column) -> DataFrame:
        # Buckets are small relative to their join output, so fix the partition count to prevent AQE coalescing.
        salted_df = df.join(hot_keys_df, keys).withColumn("_salt", salt).drop("_slices")
        return salted_df.withColumn("_salt", F.xxhash64(*keys, "_salt")).repartition(
            task_count(df.sparkSession), "_salt"
        )

    candidates_df = (
        facts_df if hot_key_filter is None else facts_df.where(hot_key_filter)
    )
    num_buckets = F.col("_slices")
    lookup_bucket, fact_bucket = (
        F.pmod(F.xxhash64(*df.columns), num_buckets) for df in (lookup_df, facts_df)
    )
    salted_lookup_df = salt_hot_keys(
        lookup_df,
        F.explode(
            F.sequence(lookup_bucket, num_buckets * num_buckets - 1, num_buckets)
        ),
    )
    salted_facts_df = salt_hot_keys(
        candidates_df,
        F.explode(
            F.sequence(fact_bucket * num_buckets, (fact_bucket + 1) * num_buckets - 1)
        ),
    )
    joined_df = salted_facts_df.join(
        _hint_shuffle_join(
            salted_lookup_df.withColumn("_key", F.struct(*keys)).drop(*keys),
            profile.rows,
        ),
        "_salt",
    )
    # Use a range predicate because Spark would turn an equality into a join key and add another shuffle.
    hot_matches_df = joined_df.where(
        F.struct(*keys).between(F.col("_key"), F.col("_key"))
    ).drop("_salt", "_key")
    return join_unsalted(lookup_df.join(hot_keys_df, keys, "left_anti")).unionByName(
        hot_matches_df
    )
