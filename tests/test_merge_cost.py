"""Tests for merge shuffle cost and edge cases where the single-pass merge needs join semantics."""

from pyspark.sql import DataFrameWriter

from starmart.storage.commits import superseded_folders
from starmart.storage.tables import Table
from tests.comparing import assert_same_rows
from tests.shop import create_dataframe

COLUMNS = {"id": "bigint", "name": "string"}


def make_id_name_df(spark, *bounds):
    return spark.range(*bounds).selectExpr("id", "string(id) AS name")


def test_merge_into_existing_table_shuffles_and_sorts_once(spark, folder, monkeypatch):
    table = Table(folder, COLUMNS, ["id"], ranged_by="id")
    table.merge(make_id_name_df(spark, 100))
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = table.merge(make_id_name_df(spark, 50, 120))
    assert (result.kept, result.unchanged, result.inserted) == (50, 50, 20)
    assert_same_rows(table.read().collect(), make_id_name_df(spark, 120).collect())
    assert ["".join(plans).count(operator) for operator in ("Exchange ", "Sort ")] == [
        1,
        1,
    ]


def test_initial_load_duplicate_check_reads_only_key_columns(spark, folder):
    result = Table(folder, COLUMNS, ["id"], ranged_by="id").merge(
        make_id_name_df(spark, 100)
    )
    assert result.inserted == 100
    plan = result.actions._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan and "name#" not in plan


def test_null_key_never_matches_existing_rows(spark, folder):
    table = Table(folder, COLUMNS, ["id"])
    for name in ("first", "second"):
        assert (
            table.merge(
                create_dataframe(spark, "id bigint; name string", [(None, name)])
            ).inserted
            == 1
        )
    assert_same_rows(table.read().collect(), [(None, "first"), (None, "second")])


def test_full_batch_skips_materialization_and_keeps_unchanged_ranges(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("starmart.storage.tables.IDS_PER_RANGE", 50)
    monkeypatch.delattr("starmart.storage.tables.materialize_compactly")
    table = Table(folder, COLUMNS, ["id"], ranged_by="id")
    table.merge(make_id_name_df(spark, 100))
    original_files = set(table.read().inputFiles())
    result = table.merge(make_id_name_df(spark, 50, 120), full=True)
    assert (result.kept, result.unchanged, result.inserted) == (50, 50, 20)
    assert_same_rows(table.read().collect(), make_id_name_df(spark, 120).collect())
    assert original_files < set(table.read().inputFiles())


def test_partial_batch_commits_merged_files_without_rewriting(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("starmart.storage.tables.IDS_PER_RANGE", 50)
    table = Table(folder / "names", COLUMNS, ["id"], ranged_by="id")
    table.merge(make_id_name_df(spark, 120))
    original_files = set(table.read().inputFiles())
    result = table.merge(make_id_name_df(spark, 90, 130))
    assert (result.kept, result.unchanged, result.inserted) == (90, 30, 10)
    assert_same_rows(table.read().collect(), make_id_name_df(spark, 130).collect())

    new_files = set(table.read().inputFiles()) - original_files
    assert new_files and new_files < set(result.actions.inputFiles())
    (unchanged_range,) = (
        old for old in superseded_folders(folder) if old.uri.endswith("id_range=1")
    )
    assert not any(unchanged_range.uri in file for file in original_files)
