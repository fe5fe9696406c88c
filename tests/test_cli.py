"""Tests for the command-line interface."""

import json

import pytest

from dipwatch.cli import EXIT_REJECTED, build_parser, main
from dipwatch.jobs import JOBS
from dipwatch.settings import yesterday
from tests.compare import values
from tests.lakes import DAY, day, make_feature, make_monitor, pageview


@pytest.fixture
def root(make_lake):
    return make_lake(
        pageview=[pageview("a"), pageview("b", day(1))],
        features=[make_feature()],
        monitors=[make_monitor()],
    )


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_monitoring_run_defaults_to_yesterday_and_requires_output():
    parser = build_parser()
    assert (
        parser.parse_args(["catalogue_monitoring_run", "lake", "--output", "out"]).day
        == yesterday()
    )
    with pytest.raises(SystemExit, match="2"):
        parser.parse_args(["catalogue_monitoring_run", "lake"])


def test_prints_result_to_stdout_and_rejection_reason_to_stderr(
    spark, root, output, capsys
):
    command = [
        "run_monitor",
        root,
        "--output",
        output,
        "--day",
        str(DAY),
        "--platform-id",
        "ios",
        "--feature-id",
    ]
    assert main([*command, "card"], spark) == 0
    assert "Threshold was met exactly" in capsys.readouterr().out
    assert main([*command, "cart"], spark) == EXIT_REJECTED
    assert "valid features: card" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        (["incremental_counts_merge", "--loads", f"..{day(1)}"], "event_date", DAY),
        (
            [
                "custom_monitors_isolated",
                "--day",
                str(DAY),
                "--condition",
                "british",
                "country_code = 'GB'",
            ],
            "total",
            1,
        ),
        (["stream_new_versions", "--files-per-batch", "1"], "records", 2),
    ],
)
def test_passes_options_to_job_and_saves_result(
    spark, root, output, tmp_path, command, column, expected
):
    assert (
        main([*command, "--output", output, "--save", f"{tmp_path}/saved", root], spark)
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/saved"), column) == [(expected,)]


def test_loads_sql_monitors_from_json_file(spark, root, output, tmp_path, capsys):
    query = "SELECT path, list_no FROM pageview JOIN features ON list_no = browser_id WHERE received_date = :day"
    (tmp_path / "own.json").write_text(
        json.dumps([{"name": "traffic", "query": query, "thresholds": [1]}])
    )
    command = [
        "sql_monitor_run",
        root,
        "--output",
        output,
        "--day",
        str(DAY),
        "--monitors",
        f"{tmp_path}/own.json",
    ]
    assert main([*command, "--tables", "pageview", "features"], spark) == 0
    assert "check_failed" in capsys.readouterr().out
