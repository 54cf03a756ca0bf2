"""Tests for CLI options and exit codes."""

from datetime import date

import pytest

from taxaloom.cli import build_parser, discover_jobs, main
from tests.support import get_sample_folder

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source() -> str:
    return get_sample_folder("sf0.001")


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name.replace("_", "-") in help_text for name in discover_jobs())


def test_validation_exits_with_4_unless_columns_match(source, store):
    validate_args = ["replacement-validate", "--source", source, "--store", store]
    staging_args = [*validate_args, "--edited-table", "checklist_staging"]
    assert (main(validate_args), main(staging_args)) == (4, 4)
    assert main(["sheet-ingest-staging", "--source", source, "--store", store]) == 0
    assert main(staging_args) == 0


def test_publish_logs_counts_and_fails_if_output_exists(source, tmp_path, caplog):
    command = [
        "publish-data-package",
        "--source",
        source,
        "--out",
        str(tmp_path / "package"),
    ]
    assert main(command) == 0
    assert "'core_list': 200" in caplog.text
    assert main(command) == 1


def test_archive_date_defaults_to_today(source, store, caplog):
    archive_table = f"checklist_{date.today():%Y%m%d}"
    assert main(["archive-and-replace", "--source", source, "--store", store]) == 0
    assert (
        main(["show", "--source", source, "--store", store, "--table", archive_table])
        == 0
    )
    assert f"stored tables: checklist, {archive_table}, sheet_quarantine" in caplog.text


def test_passes_options_to_job_and_writes_result(spark, source, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "unmatched-name-worklist",
                "--source",
                source,
                "--top",
                "1",
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert {row.name_rank for row in spark.read.parquet(result_path).collect()} == {1}
