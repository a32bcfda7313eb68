import pytest

from acrewatch import cli
from acrewatch.jobs import JOBS
from acrewatch.sources.store import Store
from tests.support import optical, collect_sorted_rows, site, write_inputs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job_and_writes_result(spark, tmp_path, capsys):
    pixels = [optical("2020-07-01", cloud_pct=70.0, lon=10.4), optical("2019-07-01")]
    data_dir = write_inputs(tmp_path / "in", sites=[site(1)], optical_pixels=pixels)
    options = ["--start", "2020-01-01", "--half-width", "0.5", "--limits", "60", "80"]
    assert (
        cli.main(
            [
                "cloud_limit_sweep",
                "--input",
                data_dir,
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(Store(spark, tmp_path).read("cloud_limit_sweep")) == [
        (1, 2020, 80, 1, 1, 0.5)
    ]
    assert "july_ndvi" in capsys.readouterr().out


def test_site_option_overrides_sites_table_for_one_invocation(spark, tmp_path):
    pixels = [
        optical("2020-07-01", 0.2),
        optical("2020-07-01", 0.7, lon=-93.5, lat=42.0),
    ]
    data_dir = write_inputs(tmp_path / "in", sites=[site(7)], optical_pixels=pixels)

    def compute_site_ndvi(*options: str) -> list[tuple]:
        assert (
            cli.main(
                [
                    "optical_scene_means",
                    "--input",
                    data_dir,
                    "--output",
                    str(tmp_path),
                    *options,
                ]
            )
            == 0
        )
        return collect_sorted_rows(
            Store(spark, tmp_path).read("optical_scene_means"), "site_id", "ndvi"
        )

    assert compute_site_ndvi("--site", "-93.5", "42", "--site", "10", "50") == [
        (1, 0.7),
        (2, 0.2),
    ]
    assert compute_site_ndvi() == [(7, 0.2)]


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["yield_report", "--input", str(tmp_path)]) == 1
    assert (
        "yield_report: Cannot read the table 'annual_archive'"
        in capsys.readouterr().err
    )
