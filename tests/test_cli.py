import pytest

from tests.support import (
    T1,
    T2,
    make_trips_with_amounts,
    collect_load_records,
    write_landing_file,
    make_trip,
)
from tierwell import TAXI
from tierwell.cli import main
from tierwell.jobs.catalog import discover_jobs
from tierwell.tables.scratch import get_checkpoint_dir


@pytest.fixture
def tierwell(spark, lake, capsys):
    """Yield a CLI runner that drops the test lake's catalog entries before each command."""

    def run_cli(*args, status=0):
        for name in lake.namespace.objects():
            lake.namespace.drop(name)
        namespace_args = [
            "--namespace",
            lake.namespace.name,
            "--location",
            lake.namespace.location,
        ]
        assert main([*namespace_args, *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    yield run_cli
    spark.sql("USE default")


def test_cli_manages_lake_end_to_end(spark, tierwell, lake, landing, tmp_path):
    write_landing_file(
        landing, "2023-01", [*make_trips_with_amounts(1), make_trip(passenger_count=0)]
    )
    assert "val_media_total_mes" in tierwell("run", landing.path, "--loaded-at", T1)
    write_landing_file(landing, "2023-05", make_trips_with_amounts(5))
    assert "|load " in tierwell("status", landing.path)
    incremental_args = ("--mode", "incremental", "--periods", "2023-05")
    tierwell("run", landing.path, *incremental_args, "--loaded-at", T2)
    assert collect_load_records(lake.silver) == [
        ("2023-01", 1.0, T1),
        ("2023-05", 5.0, T2),
    ]

    assert "nothing" in tierwell("resume")
    assert "nothing" in tierwell("compact")
    assert "retyped" not in tierwell("drift", landing.path)
    tierwell("curate", "--keep-rejected")
    inspect_output = tierwell("inspect")
    assert (
        "quarantine_taxi" in inspect_output
        and "gold_media_passageiros_hora" in inspect_output
    )
    assert "|6.0" in tierwell(
        "inspect", "--sql", "SELECT sum(total_amount) FROM silver_taxi"
    )
    tierwell("export", tmp_path / "export", "--periods", "2023-05")
    assert spark.read.parquet(str(tmp_path / "export")).count() == 1


def test_error_output_starts_with_error_code(tierwell, landing):
    assert tierwell("run", landing.path, status=1).startswith("missing_file: ")
    stderr = tierwell("run", landing.path, "--mode", "incremental", status=1)
    assert stderr.startswith("bad_request: ")


def test_jobs_are_listed_and_run_by_name(spark, tierwell, awkward_dir, tmp_path):
    assert len(tierwell("jobs").splitlines()) == len(discover_jobs())
    tierwell("job", "daypart_demand", awkward_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_status_and_drift_ignore_row_limit(tierwell, landing):
    for period in ("2023-01", "2024-01"):
        write_landing_file(
            landing,
            period,
            make_trips_with_amounts(1),
            {**TAXI.types, "vendorid": "int"},
        )
    assert tierwell("--rows", 1, "status", landing.path).count("|load ") == 2
    assert tierwell("--rows", 1, "drift", landing.path).count("retyped") == 2
