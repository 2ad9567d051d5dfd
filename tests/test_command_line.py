from lakewright import __main__ as command_line
from lakewright.plans.catalog import discover_all_jobs
from lakewright.storage.published import read_table
from tests.support import assert_same_rows


def test_list_prints_all_jobs_with_descriptions(capsys):
    command_line.main(["list"])
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys() == discover_all_jobs().keys() and "scd2_merge" in listed_jobs
    )


def test_run_writes_result_and_saved_tables(spark, tiny_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["run", "fault_first_hops", tiny_data, "--output", str(tmp_path)])
    assert_same_rows(
        read_table(spark, f"{tmp_path}/result"), read_table(spark, f"{tmp_path}/saved")
    )
