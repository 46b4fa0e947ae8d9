"""Tests for the command-line interface."""

import pytest

from spokehouse import cli
from spokehouse.plans.catalog import get_all_jobs
from tests.comparing import rows_of
from tests.samples import record, write_feeds


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    data_dir = write_feeds(tmp_path / "in", trip_records=[record("2026-05-04 08:00")])
    cli.main(
        [
            "bike_maintenance_flags",
            data_dir,
            "--as-of",
            "2026-05-06",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out"), "bikeid", "idle_days") == [
        ("7", 2)
    ]
