"""Tests for end-to-end runs, resumed runs and the CLI."""

import json
import shutil

import pytest

from starmart.cli import main
from starmart.errors import SchemaMismatchError
from starmart.plain_sql import load_statement
from starmart.plans.catalog import REPORTS, STREAMS
from starmart.plans.jobs import run_jobs
from starmart.plans.outputs import Outputs
from starmart.session import run_concurrently
from starmart.sources.documents import PAYABLE_COLUMNS
from starmart.sources.extract import parquet_source
from starmart.sources.staging import read_csv
from starmart.sources.tables import WAREHOUSE_SOURCES
from starmart.storage.commits import published_folder
from starmart.warehouse import model
from tests.comparing import assert_matches_sql


@pytest.fixture
def own_run(finished_run, folder) -> Outputs:
    """Return an isolated copy of the finished run for jobs that modify its outputs."""
    shutil.copytree(finished_run.folder.uri, folder.uri)
    return Outputs.below(folder)


def test_missing_source_or_unknown_job_fails_before_writing(spark, tmp_path, folder):
    source = parquet_source(spark, str(tmp_path))
    with pytest.raises(SchemaMismatchError):
        run_jobs(source, Outputs.below(folder))
    with pytest.raises(ValueError, match="load_everything"):
        run_jobs(source, Outputs.below(folder), ["load_everything"])
    assert not folder.exists()


def test_every_report_returns_rows_from_stored_outputs(spark, own_run, small_dir):
    source = parquet_source(spark, small_dir)

    def find_empty_reports(names: list[str]) -> list[str]:
        return [name for name in names if not REPORTS[name](source, own_run).collect()]

    assert not any(
        run_concurrently(
            spark, find_empty_reports, [list(REPORTS)[n::4] for n in range(4)]
        )
    )


class TestCommandLine:
    def test_runs_only_the_selected_job(self, tiny_dir, folder):
        path_args = ["--source", tiny_dir, "--output", folder.uri]
        assert main(["run", *path_args, "--job", "load_dim_produto"]) == 0
        warehouse = Outputs.below(folder).warehouse
        assert_matches_sql(
            warehouse.read(model.DIM_PRODUTO), tiny_dir, load_statement("dim_produto")
        )
        assert not warehouse.table(model.DIM_CLIENTE).exists()

    def test_stages_extract_as_csv(self, tiny_dir, folder):
        assert (
            main(["stage", "payables", "--source", tiny_dir, "--output", folder.uri])
            == 0
        )
        staged_df = read_csv(
            published_folder(folder / "staging" / "payables"), PAYABLE_COLUMNS
        )
        assert_matches_sql(staged_df, tiny_dir, load_statement("payables_extract"))

    def test_scoring_before_training_fails_with_actionable_error(
        self, tiny_dir, folder, caplog
    ):
        assert (
            main(
                [
                    "report",
                    "score_requests",
                    "--source",
                    tiny_dir,
                    "--output",
                    folder.uri,
                ]
            )
            == 1
        )
        assert "run the training job first" in caplog.text

    def test_refreshing_up_to_date_slice_rewrites_no_files(self, finished_run):
        files = finished_run.slice.read().inputFiles()
        assert main(["refresh-slice", "--output", finished_run.folder.uri]) == 0
        assert finished_run.slice.read().inputFiles() == files

    @pytest.mark.parametrize("name", STREAMS)
    def test_each_stream_processes_available_data(
        self, spark, own_run, small_dir, name
    ):
        assert (
            main(
                ["stream", name, "--source", small_dir, "--output", own_run.folder.uri]
            )
            == 0
        )
        folder = own_run.folder / "streams" / name
        assert (
            STREAMS[name](folder, parquet_source(spark, small_dir), own_run)
            .read()
            .count()
        )
