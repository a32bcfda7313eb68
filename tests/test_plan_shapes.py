"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from acrewatch.jobs import JOBS
from acrewatch.operators import joins, polygons
from acrewatch.operators.yields import COUNTY_YEAR_KEY, join_county_yield
from acrewatch.operators.zonal import Zones
from acrewatch.plans.imagery import maps
from acrewatch.plans.observations import Observations
from acrewatch.session import session_settings
from acrewatch.settings import DEFAULT_STUDY
from acrewatch.sources.inputs import site_table
from acrewatch.sources.workspace import materialize
from acrewatch.streaming.feeds import pair_scenes_by_time
from tests.support import (
    as_arrow,
    assert_matches_reference_sql,
    county,
    optical,
    collect_sorted_rows,
    square,
    write_inputs,
)

UNSCALABLE_PLAN_NODES = [
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "SinglePartition",
    "BroadcastExchange",
]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins so queries are planned as if all inputs were large."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with session_settings(spark, settings):
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "regional_crop_summary",
        "site_scenes",
        "county_monthly_ndvi",
        "county_neighbours",
        "nearest_weather_point",
        "optical_radar_matchups",
        "greenest_pixel_composite",
    ],
)
def test_job_plans_have_no_unscalable_nodes(spark, odd, name):
    result_df = JOBS[name](spark, odd)
    plan = get_executed_plan(result_df)
    assert [node for node in UNSCALABLE_PLAN_NODES if node in plan] == []
    assert_matches_reference_sql(result_df, odd, name)


def test_pixel_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = get_executed_plan(JOBS["optical_scene_means"](spark, tiny))
    (scan,) = [line for line in plan.splitlines() if "optical_pixels" in line]
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(ts",
            "LessThan(ts",
            "LessThan(cloud_pct,50.0)",
        )
    )
    assert all(
        f"{op}ThanOrEqual({axis}," in pushed_filters
        for op in ("Greater", "Less")
        for axis in ("lon", "lat")
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "scene_id",
        "ts",
        "lon",
        "lat",
        "cloud_pct",
        "b4",
        "b8",
    ]


def test_zone_series_shuffles_once_after_partial_daily_aggregation(spark, tiny):
    plan = get_executed_plan(Observations.read(spark, tiny, DEFAULT_STUDY).series())
    normalized_plan = re.sub(r"#\d+L?", "", plan)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(([\w, ]*(?:zone|bundle)_id[\w, ]*), \d+\)",
        normalized_plan,
    )
    assert shuffle_keys == ["bundle_id"]
    assert re.search(
        r"Exchange hashpartitioning\(bundle_id.*\n(\W*Project .*\n)?\W*MapInArrow add_up",
        normalized_plan,
    )
    assert (plan.count("Sort [bundle_id"), plan.count("Sort [zone_id")) == (1, 0)
    assert all(
        plan.count(f"{table}.parquet") == 1
        for table in ("optical_pixels", "radar_pixels", "weather_cells")
    )


def test_rank_limit_is_applied_before_shuffle(spark, tiny):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(JOBS["weakest_sites"](spark, tiny)),
    )


def test_hot_county_key_triggers_aqe_skew_join(spark):
    county_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    county_columns = {
        "state_name": (county_id % 7).cast("string"),
        "county_name": county_id.cast("string"),
    }
    sites_df = (
        spark.range(0, 60_000, 1, 8)
        .withColumns(county_columns)
        .withColumnRenamed("id", "site_id")
    )
    year = (2020 + F.col("site_id") % 3).alias("year")
    site_years_df = sites_df.select(
        "site_id", year, F.array(*map(F.rand, range(7))).alias("features")
    )
    yields_df = (
        sites_df.select("*", year)
        .groupBy(*COUNTY_YEAR_KEY)
        .agg(F.count("*").alias("yield"))
    )
    size_config_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    settings = dict.fromkeys(size_config_keys, "20k")
    settings |= {
        "skewJoin.skewedPartitionFactor": "2",
        "forceOptimizeSkewedJoin": "false",
    }
    with session_settings(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in settings.items()}
    ):
        joined_df = join_county_yield(site_years_df, sites_df, yields_df)
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def collect_shuffle_stats(df) -> list[tuple[str, int]]:
    """Execute a DataFrame and return the output columns and row count of each shuffle."""

    def iter_shuffle_stats(node):
        if node.nodeName() == "Exchange":
            yield node.output().toString(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for child_index in range(node.children().size()):
            yield from iter_shuffle_stats(node.children().apply(child_index))

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    return list(iter_shuffle_stats(df._jdf.queryExecution().executedPlan()))


def count_shuffled_pixels(spark, points) -> tuple[int, int]:
    """Return the shuffled pixel count and match count for 1000 pixels at each integer longitude from 0 to 9."""
    pixels_df = spark.range(10_000).select(
        (F.col("id") % 10).cast("double").alias("lon"), F.lit(0.0).alias("lat"), "id"
    )
    totals_df = (
        Zones(site_table(spark, points), 0.03)
        .match(pixels_df)
        .agg(F.count("*"), F.sum("id"))
    )
    return (
        sum(
            row_count
            for columns, row_count in collect_shuffle_stats(totals_df)
            if " id#" in columns
        ),
        totals_df.first()[0],
    )


def test_skewed_cell_does_not_shuffle_pixels_of_other_cells(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10**6)
    points = [(float(lon), 0.0) for lon in range(1, 10)] + [
        (i * 1e-6, 0.0) for i in range(257)
    ]
    # The skewed cell is split into 17 salt buckets, and its 1000 pixels are replicated to each.
    assert count_shuffled_pixels(spark, points) == (17 * 1000, (9 + 257) * 1000)


def test_shuffles_only_pixels_in_occupied_cells_when_sites_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    points = [(lon + i * 1e-6, 0.0) for lon in (0, 9) for i in range(10)]
    assert count_shuffled_pixels(spark, points) == (2000, 20_000)


def test_county_interior_pixels_are_aggregated_before_any_shuffle(
    spark, tmp_path, monkeypatch
):
    pixels = [
        optical("2020-07-01", lon=x / 100, lat=y / 100)
        for x in range(-10, 110)
        for y in range(100)
    ]
    input_dir = write_inputs(
        tmp_path, optical_pixels=pixels, boundaries=[county(1, [square(0, 0)])]
    )
    step_dfs = []
    for module in (maps, polygons):
        monkeypatch.setattr(
            module, "materialize", lambda df: step_dfs.append(df) or materialize(df)
        )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10**6)
    step_dfs.append(JOBS["county_monthly_ndvi"](spark, input_dir))
    assert collect_sorted_rows(step_dfs[-1]) == [(1, "2020-07-01", 10_000, 1, 0.5)]
    assert not [
        node
        for df in step_dfs
        for node in UNSCALABLE_PLAN_NODES[:-1]
        if node in get_executed_plan(df)
    ]
    (scan_df,) = [
        df for df in step_dfs if "optical_pixels.parquet" in get_executed_plan(df)
    ]
    assert (
        sum(row_count for _, row_count in collect_shuffle_stats(scan_df))
        < len(pixels) / 10
    )


def test_edge_shared_by_many_polygons_is_distributed_across_tasks(spark, monkeypatch):
    triangles = [county(i, [[(0, 0), (1, 0), (0.5, 1 + i)]]) for i in range(300)]
    joined_dfs = []
    monkeypatch.setattr(
        polygons,
        "lookup_join",
        lambda *args: joined_dfs.append(joins.lookup_join(*args)) or joined_dfs[0],
    )
    borders_df = polygons.shared_borders(
        polygons.outline_edges(spark.createDataFrame(as_arrow("boundaries", triangles)))
    )
    assert (
        borders_df.where("shared_edges = 1 AND border_length = 1").count() == 300 * 299
    )
    assert largest_task_share(joined_dfs[0]) < 0.4


def test_skewed_tile_is_distributed_across_tasks(spark):
    sensor = F.when(F.col("id") < 300, "radar").otherwise("optical")
    columns = {
        "sensor": sensor,
        "scene_id": F.col("id"),
        "tile": F.lit("T"),
        "ts": F.timestamp_seconds("id"),
    }
    scenes_df = spark.range(400).withColumns(columns).withColumn("arrived", F.col("ts"))
    pairs_df = pair_scenes_by_time(scenes_df, scenes_df)
    assert pairs_df.count() == 300 * 100
    assert largest_task_share(pairs_df) < 0.4


def largest_task_share(df) -> float:
    partition_sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
