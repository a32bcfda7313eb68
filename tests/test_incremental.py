import pytest
from pyspark.sql import functions as F

from acrewatch.session import session_settings
from acrewatch.sources import incremental
from acrewatch.sources.incremental import (
    MONTHS_SETTING,
    KeyedTable,
    PartitionedLog,
    SceneLog,
    partition_by_date,
    hashed,
)
from acrewatch.sources.inputs import small_table
from acrewatch.sources.store import Store
from acrewatch.sources.workspace import SharedPath
from tests.support import utc_timestamp, collect_sorted_rows

SCHEMA = "id int, year int, value string"


def make_df(spark, *rows):
    return small_table(
        spark, [dict(zip(("id", "year", "value"), row)) for row in rows], SCHEMA
    )


def open_table(spark, store_dir) -> KeyedTable:
    return KeyedTable(
        Store(spark, store_dir),
        "t",
        SCHEMA,
        partition_by_date(F.make_date("year", F.lit(1), F.lit(1))),
    )


def upsert(table: KeyedTable, updates_df) -> None:
    table.replace(updates_df, ["id"], updates_df)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = open_table(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == []
    upsert(table, make_df(spark, (1, 2019, "a"), (2, 2020, "b"), (3, 2020, "c")))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(near=make_df(spark, (0, 2019, None))).inputFiles()
    for _ in range(2):
        upsert(table, make_df(spark, (2, 2020, "B"), (4, 2021, "d")))
    assert collect_sorted_rows(table.read()) == [
        (1, 2019, "a"),
        (2, 2020, "B"),
        (3, 2020, "c"),
        (4, 2021, "d"),
    ]
    assert (
        table.read(near=make_df(spark, (0, 2019, None))).inputFiles()
        == unaffected_files
    )


def test_staged_partitions_are_published_without_extra_shuffle(
    spark, table, monkeypatch
):
    rebalanced_paths = []
    original_write = incremental._write_parts
    monkeypatch.setattr(
        incremental,
        "_write_parts",
        lambda *args: rebalanced_paths.append(args[1]) or original_write(*args),
    )
    upsert(table, make_df(spark, (1, 2019, "A"), (2, 2020, "B")))
    assert collect_sorted_rows(table.read()) == [
        (1, 2019, "A"),
        (2, 2020, "B"),
        (3, 2020, "c"),
    ]
    assert [path.split("/")[-2] for path in rebalanced_paths] == ["t.staging"]


def test_replace_with_explicit_partitions_needs_no_partition_columns_in_scope(
    spark, table
):
    updates_df = make_df(spark, (2, 2020, "B"))
    partitions = table.parts_of(updates_df)
    table.replace(updates_df.select("id"), ["id"], updates_df, partitions)
    assert collect_sorted_rows(table.read(partitions)) == [
        (2, 2020, "B"),
        (3, 2020, "c"),
    ]
    assert collect_sorted_rows(table.read(set())) == []


def test_deleting_last_row_empties_partition(spark, table, tmp_path):
    table.replace(make_df(spark, (1, 2019, None)), ["id"], make_df(spark))
    assert (
        collect_sorted_rows(table.read(), "id")
        == collect_sorted_rows(Store(spark, tmp_path).read("t"), "id")
        == [(2,), (3,)]
    )


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    spark, table, tmp_path, monkeypatch
):
    def truncate_partition_and_fail(self, step):
        make_df(spark).write.mode("overwrite").parquet(
            str(tmp_path / "t.parquet" / f"period_of_1={2020 * 12}")
        )
        raise OSError("stopped while overwriting")

    updates_df = make_df(spark, (2, 2020, "B"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "_publish", truncate_partition_and_fail)
        upsert(table, updates_df)
    assert collect_sorted_rows(open_table(spark, tmp_path).read(), "value") == [
        ("B",),
        ("a",),
        ("c",),
    ]
    upsert(open_table(spark, tmp_path), updates_df)
    assert collect_sorted_rows(table.read()) == [
        (1, 2019, "a"),
        (2, 2020, "B"),
        (3, 2020, "c"),
    ]


def test_partition_scheme_change_is_rejected(spark, table, tmp_path):
    with session_settings(spark, {MONTHS_SETTING: "3"}), pytest.raises(
        ValueError, match="partitioned by period_of_1,"
    ):
        upsert(open_table(spark, tmp_path), make_df(spark, (2, 2020, "B")))


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    log = PartitionedLog(Store(spark, tmp_path), "log", SCHEMA, hashed("year"))
    for batch_id, value in [(0, "a"), (1, "first try"), (1, "b")]:
        log.append(make_df(spark, (batch_id, 2020, value)), batch_id)
    assert collect_sorted_rows(log.read(), "batch", "value") == [(0, "a"), (1, "b")]
    assert collect_sorted_rows(
        log.others_near(make_df(spark, (0, 2020, None)), 1), "value"
    ) == [("a",)]


def test_scene_lookup_prunes_partitions_by_month_and_batch(spark, tmp_path):
    schema = "scene_id string, ts timestamp"
    log = SceneLog(Store(spark, tmp_path), "log", schema)
    scene_dates = {"A": "2020-01-01", "B": "2020-01-02", "C": "2020-02-01"}
    for batch_id, scenes in enumerate(["AC", "B", "A"]):
        rows = [
            {"scene_id": scene, "ts": utc_timestamp(scene_dates[scene])}
            for scene in scenes
        ]
        latest_df = log.append(small_table(spark, rows, schema), batch_id)
    earlier_df = log.same_scenes(latest_df, 2)
    assert collect_sorted_rows(earlier_df, "scene_id", "batch") == [("A", 0)]
    scanned_partitions = {
        tuple(path.split("/")[-3:-1])
        for path in earlier_df.inputFiles()
        if "/log.parquet/" in path
    }
    assert scanned_partitions == {
        (f"period_of_1={2020 * 12}", f"batch={batch_id}") for batch_id in (0, 2)
    }


def test_partition_discovery_handles_glob_characters_in_base_path(spark, tmp_path):
    (tmp_path / "run[1]" / "part=3" / "batch=0").mkdir(parents=True)
    assert SharedPath(spark, str(tmp_path / "run[1]")).matches("part=*/*") == [
        ["part=3", "batch=0"]
    ]
