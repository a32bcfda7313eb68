import json
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acrewatch.session import session_settings
from acrewatch.sources import workspace
from acrewatch.sources.annual_table import normalize_annual_columns
from acrewatch.sources.inputs import InputError, read_input, site_table, small_table
from acrewatch.sources.report_files import parse_lines, split_reports
from acrewatch.sources.store import Store, json_records
from acrewatch.sources.text_files import read_report_folder
from acrewatch.sources.yield_responses import is_json
from tests.support import INF, NAN, record, collect_sorted_rows


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="Cannot read the table 'sites'"):
        read_input(spark, str(tmp_path), "sites")


def test_corrupt_table_error_includes_table_name(spark, tmp_path):
    (tmp_path / "sites.parquet").write_text("deliberately not Parquet")
    with pytest.raises(InputError, match="Cannot read the table 'sites'.*damaged"):
        read_input(spark, str(tmp_path), "sites")


def test_schema_mismatch_error_lists_all_invalid_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"site_id": [1], "lon": ["west"]}), tmp_path / "sites.parquet"
    )
    with pytest.raises(
        InputError,
        match="lon should be double but is string; lat should be double but is absent",
    ):
        read_input(spark, str(tmp_path), "sites")


def test_read_input_accepts_extra_and_reordered_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"note": ["x"], "lat": [2.0], "lon": [1.0], "site_id": [7]}),
        tmp_path / "sites.parquet",
    )
    assert collect_sorted_rows(read_input(spark, str(tmp_path), "sites")) == [
        (7, 1.0, 2.0)
    ]


def test_site_table_assigns_sequential_ids(spark):
    assert collect_sorted_rows(site_table(spark, [(5.0, 6.0), (1.0, 2.0)])) == [
        (1, 5.0, 6.0),
        (2, 1.0, 2.0),
    ]


def test_normalize_annual_columns_uses_preferred_alias(spark):
    legacy_df = spark.sql(
        "SELECT 2020L AS Year, 1d AS USDA_Yield_bu_acre, 2d AS Yield, 30 AS Max_Temp_C"
    )
    normalized_df = normalize_annual_columns(
        legacy_df, ["crop_year", "yield_bu_acre", "max_temp"]
    )
    assert normalized_df.dtypes == [
        ("crop_year", "int"),
        ("yield_bu_acre", "double"),
        ("max_temp", "double"),
    ]
    assert collect_sorted_rows(normalized_df) == [(2020, 2.0, 30.0)]


def test_missing_column_error_lists_accepted_aliases(spark):
    with pytest.raises(InputError, match="yield_bu_acre, Yield, USDA_Yield_bu_acre"):
        normalize_annual_columns(spark.range(1), ["yield_bu_acre"])


def test_is_json_matches_strict_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_strict_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return False
        return True

    # Fuzz with randomly corrupted copies of a synthetic payload.
    rng = random.Random(1)
    payload = json.dumps({"data": [record("1"), None], "n": [1.5, True]})
    tokens = [
        "",
        ",",
        "]",
        "}",
        "[",
        "{",
        '"',
        "'",
        "\\",
        "\n",
        "0",
        "NaN",
        "/*",
        ":",
        " ",
        "-",
        ',"x"',
    ]
    splices = (
        (rng.randrange(len(payload) + 1), rng.choice([0, 1, 5, 500]))
        for _ in range(2000)
    )
    texts = [
        payload[:offset] + rng.choice(tokens) + payload[offset + length :]
        for offset, length in splices
    ]
    texts += [
        prefix + text + suffix
        for prefix in tokens
        for suffix in tokens
        for text in (payload, "1", "")
    ]
    validity_df = spark.createDataFrame(pa.table({"text": texts})).select(
        "text", is_json(F.col("text"))
    )
    assert [
        text
        for text, is_valid in validity_df.collect()
        if is_valid != is_strict_json(text)
    ] == []


def test_json_records_null_out_non_finite_numbers_at_any_depth(spark):
    row = {
        "a": NAN,
        "b": None,
        "list": [1.5, INF],
        "map": [("k", -INF)],
        "nest": {"deep": [{"x": NAN}]},
        "no": None,
    }
    schema = (
        "a double, b string, list array<double>, map map<string, float>, "
        "nest struct<deep: array<struct<x: double>>>, no struct<x: double>"
    )
    expected = '{"a":null,"b":null,"list":[1.5,null],"map":{"k":null},"nest":{"deep":[{"x":null}]},"no":null}'
    assert collect_sorted_rows(json_records(small_table(spark, [row], schema))) == [
        (expected,)
    ]


def test_write_overwrites_rows_schema_and_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        store.write("t", spark.sql("SELECT 'old' AS a, 1 AS part"), ["part"])
        store.write("t", spark.sql("SELECT 2.5d AS b, 2 AS part"), ["part"])
    assert store.read("t").columns == ["b", "part"]
    assert collect_sorted_rows(store.read("t")) == [(2.5, 2)]


def test_reads_csv_reports_from_directory(spark, tmp_path):
    text = "\ufeffYear,USDA_Yield_bu_acre,Max_NDVI,Max_RVI,Max_Temp_C\r\n2020,171,0.5,2.5,\r\n"
    (tmp_path / "old.csv").write_bytes(text.encode())
    (tmp_path / "notes.txt").write_text("not a report\nat all")
    lines_df = parse_lines(split_reports(read_report_folder(spark, str(tmp_path))))
    assert collect_sorted_rows(
        lines_df, "line_no", "year", "yield", "max_temp", "fault"
    ) == [(2, 2020, 171.0, None, None)]


def test_materialize_uses_checkpoint_dir_and_scratch_dir_is_removed(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}):
            materialized_df = workspace.materialize(spark.range(3))
            with workspace.scratch_folder(spark) as scratch_dir:
                assert workspace.materialize(spark.range(2), scratch_dir).count() == 2
    assert all(
        str(tmp_path) in path for path in [scratch_dir, *materialized_df.inputFiles()]
    )
    assert not Path(scratch_dir).exists()
    assert materialized_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(cluster_session)


def test_read_input_supports_partition_columns_and_per_file_extra_columns(
    spark, tmp_path
):
    for site_id, extra_columns in ((1, {}), (2, {"note": ["x"]})):
        partition_dir = tmp_path / "odd name" / "sites.parquet" / f"site_id={site_id}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"lon": [1.0], "lat": [2.0], **extra_columns}),
            partition_dir / "part [1].parquet",
        )
    assert collect_sorted_rows(
        read_input(spark, str(tmp_path / "odd name"), "sites")
    ) == [(1, 1.0, 2.0), (2, 1.0, 2.0)]
