from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from starmart.errors import (
    ConcurrentWriteError,
    EmptyInputError,
    MissingOutputError,
    DuplicateKeyError,
)
from starmart.operators import keys
from starmart.storage import partitioned, tables
from starmart.storage.commits import (
    CommitLog,
    published_folder,
    publishing,
    superseded_folders,
)
from starmart.storage.partitioned import PartitionedTable
from starmart.storage.scratch import CHECKPOINT_SETTING, materialize
from starmart.storage.tables import Table
from tests.comparing import assert_same_rows
from tests.shop import create_dataframe

COLUMNS = {"id": "int", "name": "string", "version": "int"}


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(
        spark, "id int; name string; version int", values
    )


@pytest.fixture
def table(folder, monkeypatch):
    monkeypatch.setattr(tables, "IDS_PER_RANGE", 10)
    return Table(folder, COLUMNS, ["id"], ranged_by="id")


def test_merge_upserts_without_deleting(table, rows):
    table.merge(rows((1, "kept", 1), (2, None, 1), (3, "old", 1), (4, "case", 1)))
    result = table.merge(
        rows((2, None, 1), (3, None, 1), (4, "CASE", 1), (5, "new", 1))
    )

    expected = [
        (1, "kept", 1),
        (2, None, 1),
        (3, None, 1),
        (4, "CASE", 1),
        (5, "new", 1),
    ]
    assert_same_rows(table.read().collect(), expected)
    assert dict(result.actions.collect()) == {
        2: "unchanged",
        3: "updated",
        4: "updated",
        5: "inserted",
    }
    assert (result.rows_before, result.kept, result.processed, result.rows_after) == (
        4,
        1,
        4,
        5,
    )


def test_merging_repeated_or_empty_batch_does_not_rewrite_files(table, rows):
    batch_df = rows((1, "a", 1), (2, None, None))
    table.merge(batch_df)
    files = table.read().inputFiles()
    assert table.merge(batch_df).unchanged == 2
    assert table.merge(rows()).processed == 0
    assert table.read().inputFiles() == files


def test_merge_rewrites_only_changed_id_ranges(spark, table, rows):
    table.merge(rows(*((n, "same", 1) for n in range(100))))
    files_before = set(table.read().inputFiles())
    table.merge(rows(*((n, "same", 2 if n == 7 else 1) for n in range(5, 101))))
    files_after = set(table.read().inputFiles())
    rewritten_rows = spark.read.parquet(*(files_after - files_before)).collect()
    assert sorted(row.id for row in rewritten_rows) == [*range(10), 100]
    assert len(files_before & files_after) == 9
    assert "Join" not in table.read()._jdf.queryExecution().toString()


def test_merge_rejects_duplicate_keys_in_initial_and_later_batches(table, rows):
    for expected_count in (0, 1):
        with pytest.raises(DuplicateKeyError, match="1 keys repeat"):
            table.merge(rows((1, "a", 1), (2, "b", 1), (2, "b", 1)))
        assert table.read().count() == expected_count
        table.merge(rows((2, "stored", 1)))


def test_change_detection_distinguishes_null_empty_and_swapped_values(spark, folder):
    table = Table(folder, dict.fromkeys("kab", "string"), ["k"])
    schema = "k string; a string; b string"
    table.merge(
        create_dataframe(
            spark, schema, [("1", None, "x"), ("2", "", None), ("3", "x,", "y")]
        )
    )
    changed_rows = [("1", "x", None), ("2", None, None), ("3", "x", ",y")]
    assert table.merge(create_dataframe(spark, schema, changed_rows)).updated == 3


def test_sparse_ids_use_bounded_number_of_partitions(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "RANGES", 3)
    sparse_rows = [(n * 1009, "first", 1) for n in range(-20, 20)]
    table.merge(rows(*sparse_rows))
    table.merge(rows((-1009 * 20, "second", 1)))
    assert_same_rows(
        table.read().collect(), [(-1009 * 20, "second", 1), *sparse_rows[1:]]
    )
    assert len(get_data_directories(table)) == 3


def test_remove_rewrites_only_ranges_with_matching_ids(table, rows):
    table.merge(rows(*((n, "a", 1) for n in (1, 2, 15, 25))))
    dirs_before = get_data_directories(table)
    table.remove(keys.KeySet(rows(*((n, None, None) for n in (2, 16, 25, None))), "id"))
    assert sorted(row.id for row in table.read().collect()) == [1, 15]
    assert (
        len(dirs_before & get_data_directories(table)) == 1
        and table.merge(rows()).rows_before == 2
    )


def test_older_version_does_not_overwrite_newer_version(table, rows):
    for version in (2, 1, 4, 3, 4):
        table.merge(rows((1, f"v{version}", version)), newer="version")
    assert_same_rows(table.read().collect(), [(1, "v4", 4)])


def get_data_directories(table) -> set[Path]:
    return {Path(urlparse(file).path).parent for file in table.read().inputFiles()}


def test_batch_id_is_committed_with_its_rows(table, rows):
    for batch_id in range(1, 4):
        result = table.merge(
            rows((0, "hot", batch_id), (batch_id, "new", 1)), batch_id=batch_id
        )
        assert result.rows_after == batch_id + 1
        assert table.has_batch(batch_id) and not table.has_batch(batch_id + 1)
        assert len(get_data_directories(table)) == 1


@pytest.mark.parametrize(("limit", "looked_at"), [(10, [8, 31]), (1, [8, 9, 30, 31])])
def test_small_batch_merge_prunes_unrelated_id_ranges(
    table, rows, monkeypatch, limit, looked_at
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", limit)
    table.merge(rows(*((n, "old", 1) for n in range(50))))
    batch_df = rows((8, "old", 1), (31, "new", 1))
    result = table.merge(batch_df)
    assert (result.unchanged, result.updated, result.kept) == (1, 1, 48)
    assert sum("id_range=" in file for file in result.actions.inputFiles()) == 2
    assert (
        sorted(row.id for row in table.read(keys.KeySet(batch_df, "id")).collect())
        == looked_at
    )
    assert table.read(keys.KeySet(rows(), "id")).isEmpty()


def test_partial_write_is_not_visible_to_readers(spark, table, rows):
    table.replace(rows((1, "before", 1)))
    failing_column = when(col("id") < 99, "fine").otherwise(raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        table.merge(
            spark.range(100).withColumns({"name": failing_column, "version": lit(1)})
        )
    assert_same_rows(table.read().collect(), [(1, "before", 1)])


def test_uncommitted_rows_are_never_visible(folder, table, rows):
    def interrupt_commit():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        Table(folder, COLUMNS, ["id"], before_commit=interrupt_commit).merge(
            rows((1, "lost", 1))
        )
    assert folder.count("*/*/*.parquet") and table.read().isEmpty()
    table.merge(rows((2, "stored", 1)))
    assert_same_rows(table.read().collect(), [(2, "stored", 1)])


def test_replacing_table_from_itself_preserves_reader_snapshot(table, rows):
    table.replace(rows((1, "a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("version", col("version") + 1))
    assert (snapshot_df.first().version, table.read().first().version) == (1, 2)


def test_conflicting_concurrent_commit_is_rejected(folder):
    log = CommitLog(folder)
    base_commit = log.latest()
    log.commit({"by": "first"}, after=base_commit)
    with pytest.raises(ConcurrentWriteError):
        log.commit({"by": "second"}, after=base_commit)
    assert log.latest().content == {"by": "first"}


def test_latest_commit_is_found_after_old_commits_expire(folder):
    for number in (2, 9, 10):
        (folder / "_commits" / f"{number:010d}.json").write_text(f'{{"n": {number}}}')
    log = CommitLog(folder)
    assert log.latest().content == {"n": 10}
    log.commit({"n": 11}, after=log.latest())
    assert log.latest().number == 11


def test_failed_publish_preserves_previous_version(folder):
    with publishing(folder) as target:
        (target / "note").write_text("first")
    with pytest.raises(InterruptedError), publishing(folder) as target:
        (target / "note").write_text("second")
        raise InterruptedError
    assert (published_folder(folder) / "note").read_text() == "first"


def test_only_unreferenced_folders_are_listed_as_superseded(folder, rows):
    table = Table(folder / "warehouse" / "names", COLUMNS, ["id"], ranged_by="id")
    table.replace(rows((1, "first", 1)))
    (v1_dir,) = get_data_directories(table)
    table.replace(rows((1, "second", 1), (2**30, "second", 1)))
    v2_dirs = get_data_directories(table)
    table.merge(rows((1, "third", 1)))
    superseded_paths = {Path(directory.uri) for directory in superseded_folders(folder)}
    assert len(superseded_paths) == 2 and superseded_paths == {
        v1_dir.parent,
        *(v2_dirs - get_data_directories(table)),
    }
    partitioned_table = PartitionedTable(folder / "by_version", COLUMNS, ["version"])
    partitioned_table.replace(rows((1, "a", 1), (2, "b", 2)))
    partitioned_table.replace_partitions(rows((2, "c", 2)), [[2]])
    superseded_dirs = superseded_folders(partitioned_table.folder)
    (replaced_file,) = (
        file
        for directory in superseded_dirs
        for file in Path(directory.uri).rglob("*.parquet")
    )
    assert pd.read_parquet(replaced_file).name.tolist() == ["b"]


class TestPartitionedTable:
    @pytest.fixture
    def table(self, folder, rows):
        table = PartitionedTable(folder, COLUMNS, ["version"])
        table.replace(rows((1, "a", 1), (2, "b", 2), (3, "c", 3)))
        return table

    def test_replace_overwrites_all_partitions(self, table, rows):
        table.replace(rows((9, "z", 2)))
        assert_same_rows(table.read().collect(), [(9, "z", 2)])
        (file,) = table.read().inputFiles()
        assert "/version=2/" in file and file.endswith(".snappy.parquet")

    def test_only_listed_partitions_are_replaced_added_or_dropped(self, table, rows):
        def get_first_partition_file():
            return table.read().where("version = 1").select(input_file_name()).first()

        file_before = get_first_partition_file()
        table.replace_partitions(
            rows((7, "no", 1), (8, "x", 2), (9, "y", 4)), [[2], [3], [4]]
        )
        assert_same_rows(
            table.read().collect(), [(1, "a", 1), (8, "x", 2), (9, "y", 4)]
        )
        assert get_first_partition_file() == file_before

    def test_external_parquet_readers_see_only_current_rows(self, spark, table, rows):
        table.replace(rows((4, "d", 1), (5, "e", 2), (6, "f", 3)))
        table.replace_partitions(rows((7, "g", 2)), [[2], [3]])
        expected = [(4, "d", 1), (7, "g", 2)]
        assert_same_rows(spark.read.parquet(table.folder.uri).collect(), expected)
        assert_same_rows(pd.read_parquet(table.folder.uri).values.tolist(), expected)

    @pytest.mark.parametrize("moves", range(5))
    def test_interrupted_partition_swap_is_completed_on_read(
        self, table, rows, monkeypatch, moves
    ):
        allowed_moves = iter([partitioned._move] * moves)
        new_rows = [(8, "x", 2), (9, "y", 4)]
        with monkeypatch.context() as patch, pytest.raises(StopIteration):
            patch.setattr(
                partitioned, "_move", lambda *args: next(allowed_moves)(*args)
            )
            table.replace(rows(*new_rows))
        assert_same_rows(table.read().collect(), new_rows)

    def test_rejected_empty_replace_preserves_existing_rows(self, table, rows):
        with pytest.raises(EmptyInputError):
            table.replace(rows(), allow_empty=False)
        assert table.read().count() == 3
        table.replace(rows())
        assert table.read().isEmpty()

    def test_read_raises_on_unpublished_table(self, folder):
        with pytest.raises(MissingOutputError):
            PartitionedTable(folder, COLUMNS, ["version"]).read()


def test_materialize_writes_to_configured_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    materialized_df = materialize(session.range(5))
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
