"""Test that the CLI forwards its options to the jobs."""

import pytest

from lotwatch.catalog import JOBS
from lotwatch.cli import main
from tests.support import (
    BUILDING_A,
    A,
    B,
    add_records,
    make_crime,
    collect_sorted_rows,
    make_ticket,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_forwards_job_and_city_options(spark, tmp_path):
    data_dir = add_records(tmp_path / "data", [make_ticket(1, A), make_ticket(2, B)])
    output_dir = str(tmp_path / "saved")
    main(
        [
            "run",
            "features_as_of",
            data_dir,
            "--grid-width",
            "0.01",
            "--cutoff",
            "2023-07-01",
            "--save",
            output_dir,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "building", "violations_count"
    ) == [("[(42.330,-83.040)]", 2)]


def test_show_prints_stored_table(tmp_path, capsys):
    data_dir = add_records(tmp_path / "data", [make_crime(1, A)])
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        main(["run", "publish_incidents", data_dir, "--out-dir", store_dir])
    capsys.readouterr()
    main(["show", store_dir, "incidents"])
    assert capsys.readouterr().out.count(BUILDING_A) == 1
    main(["superseded", store_dir])
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "clean_crimes", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "holds none of crimes.parquet" in capsys.readouterr().err
