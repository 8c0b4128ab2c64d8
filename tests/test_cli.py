"""End-to-end CLI tests, from job file to stored tables. The malformed record is synthetic."""

import json

import pytest

from landfall.cli import main
from landfall.reports.live import REPORTS
from tests.support.compare import assert_rows


@pytest.fixture
def job_file(site) -> str:
    job, path = site.job, site.folder / "jobs.json"
    entry = {
        "job_id": job.job_id,
        "dataset": job.dataset,
        "source": {"uri": job.source_uri},
        "bronze": {"table_name": job.table_name, "location": job.table_location},
    }
    path.write_text(json.dumps({"jobs": [entry]}))
    return str(path)


def test_dataset_lifecycle_from_plan_to_expire(site, job_file, capsys):
    def run_cli(*args: str) -> dict:
        assert main([*args, "--config", job_file]) == 0
        result = json.loads(capsys.readouterr().out)
        assert result.pop("job_id") == site.job.job_id
        return result

    site.deliver(
        {
            "a.csv": b"id\n1",
            "copy.csv": b"id\n1",
            "b.json": b'{"id": 2}\nINFO {"id": 3}',
        }
    )
    assert run_cli("plan") == {"duplicate": 1, "load": 2}
    assert run_cli("run", "--job-id", site.job.job_id)["rows_loaded"] == 2
    assert run_cli("check") == {"ok": 2}
    assert run_cli("replay") == {"rows_moved": 1}
    site.store_rows(("9", "crashed", "r", 1))
    site.store_rows(("8", "crashed", "r", 1))
    assert run_cli("compact")["files_merged"] >= 2
    assert run_cli("repair")["uncommitted"]["raw_rows"] == 2
    assert_rows(site.raw("id"), ["1", "2", "3"])
    assert run_cli(
        "expire", "--archive", f"{site.folder}/old", "--keep-from", "9999-01-01"
    )["dates_archived"]
    assert_rows(
        site.spark.read.parquet(f"{site.folder}/old/things").select("id"),
        ["1", "2", "3"],
    )


def test_reports_reflect_completed_run(spark, site, job_file):
    common_args = ["--config", job_file, "--run-log", f"{site.folder}/log"]
    site.deliver({"a.csv": b"id\n1\n2\n3,surplus"})
    assert main(["run", *common_args]) == 0
    assert main(["report", "runs", "--config", job_file]) == 2
    for name in REPORTS:
        assert (
            main(["report", name, *common_args, "--output", f"{site.folder}/{name}"])
            == 0
        )
    rows = {
        name: spark.read.parquet(f"{site.folder}/{name}").collect() for name in REPORTS
    }
    assert (
        rows["runs"][0].outcome,
        rows["batches"][0].batch_rows,
        rows["damage"][0].records,
    ) == ("finished", 2, 1)
    assert {name for name in REPORTS if len(rows[name]) != 1} == {
        "overlaps",
        "failures",
    }


def test_split_writes_csv_chunks(site, capsys):
    site.deliver({"a.csv": b"id\n1\n2\n3"})
    assert (
        main(
            [
                "split",
                "--input",
                f"{site.landing}/a.csv",
                "--output",
                f"{site.folder}/out",
                "--chunks",
                "2",
            ]
        )
        == 0
    )
    assert len(json.loads(capsys.readouterr().out)["chunks"]) == 2
    assert (site.folder / "out/a_chunk_2.csv").read_text() == "id\n3\n"


def test_unknown_job_is_reported_without_traceback(job_file, capsys):
    assert main(["run", "--config", job_file, "--job-id", "other_raw"]) == 2
    assert "unknown job other_raw; the list has things_raw" in capsys.readouterr().err
