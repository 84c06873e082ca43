"""Tests for table folders, the JDBC sink and the shared scratch directory."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import column, frame, collect_sorted_tuples
from tripmill.errors import SettingsError
from tripmill.storage.database import Database, DatabaseSettings, embedded_url
from tripmill.storage.folder import TableFolder
from tripmill.storage.workspace import CHECKPOINT_DIR_KEY, checkpoint, get_shared_dir


def make_stub_session(master):
    """Return a stub session with no shared directory or database configured."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_csv_stage_round_trips_all_values(spark, tmp_path):
    texts = [
        " x ",
        "a,b",
        '"',
        '""',
        "\\",
        'a\\"b',
        "a\r\nb",
        "\r",
        "\n\n",
        "#x",
        "\ufeffx",
    ]
    texts += ["NA", "null", "\0", "😀" * 30_000, None]
    rows = [
        (n, text, 0.1 + n * 1e-17, datetime(2019, 3, 10, 2, 30, 0, n))
        for n, text in enumerate(texts)
    ]
    rows += [(-1, "old", -1e-300, datetime(1, 1, 1)), (-2, None, None, None)]
    original_df = frame(spark, "n int, text string, x double, at timestamp_ntz", rows)
    folder = TableFolder(spark, tmp_path, "csv")
    folder.replace("stage", original_df.union(original_df))
    assert collect_sorted_tuples(
        folder.replace("stage", original_df).frame
    ) == collect_sorted_tuples(original_df)
    assert all(
        file.read_bytes().startswith(b"n,text,x,at\n")
        for file in (tmp_path / "stage").glob("*.csv")
    )


def test_replace_does_not_affect_other_tables(spark, folder):
    folder.replace("other", spark.range(2))
    folder.replace("table", spark.range(5))
    assert folder.replace("table", spark.range(3)).row_count == 3
    assert (column(folder.read("table"), "id"), column(folder.read("other"), "id")) == (
        [0, 1, 2],
        [0, 1],
    )


def test_replace_backs_up_table_from_previous_run(spark, folder):
    folder.replace("table", spark.range(5))
    next_run_folder = TableFolder(spark, folder.root)
    assert not next_run_folder.discard_own("table")
    for row_count in (4, 3):
        next_run_folder.replace("table", spark.range(row_count))
    (backup_name,) = folder.names_in("_replaced")
    assert (
        folder.read("table").count(),
        folder.read(f"_replaced/{backup_name}").count(),
    ) == (3, 5)


def test_replace_rejects_externally_created_directory(spark, folder):
    spark.range(2).write.parquet(folder.path("theirs"))
    folder.append("theirs", spark.range(2, 3))
    with pytest.raises(SettingsError, match="will not be replaced"):
        folder.replace("theirs", spark.range(9))
    assert column(folder.read("theirs"), "id") == [0, 1, 2]


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/etc", "*"])
def test_table_name_must_resolve_below_root(spark, folder, name):
    with pytest.raises(SettingsError):
        folder.replace(name, spark.range(1))


def test_truncated_metadata_file_is_treated_as_missing(folder):
    folder.write_note("note", {"rows": 3})
    assert (folder.read_note("note"), folder.read_note("other")) == ({"rows": 3}, None)
    Path(folder.path("torn.json")).write_text('{"rows": ')
    assert folder.read_note("torn") is None


def test_database_replace_recreates_table_and_preserves_nulls(spark):
    database = Database(
        spark, DatabaseSettings(embedded_url(spark, "replacing"), batch_size=2)
    )
    database.replace("members", spark.range(9))
    rows = [(0, None, True), (1, 2.5, None), (2, 0.1, False)]
    materialized = database.replace(
        "members", frame(spark, "id bigint, fare double, flag boolean", rows)
    )
    assert (materialized.row_count, collect_sorted_tuples(materialized.frame)) == (
        3,
        rows,
    )


def test_database_read_is_partitioned_across_connections(spark):
    database = Database(
        spark, DatabaseSettings(embedded_url(spark, "replacing"), connections=4)
    )
    result_df = database.replace(
        "numbers", spark.range(-1, 100).selectExpr("nullif(id, -1) AS id")
    ).frame
    assert result_df.rdd.getNumPartitions() == 4 and column(result_df, "id") == [
        None,
        *range(100),
    ]


def test_database_table_is_rewritten_when_task_retry_duplicates_rows(
    spark, monkeypatch
):
    url = embedded_url(spark, "replacing")
    database = Database(spark, DatabaseSettings(url))
    df = spark.range(4)

    def count_after_task_retry(name):
        monkeypatch.undo()
        df.limit(2).write.jdbc(url, name, mode="append")
        return database.count(name)

    monkeypatch.setattr(database, "count", count_after_task_retry)
    assert column(database.replace("numbers", df).frame, "id") == [0, 1, 2, 3]


def test_database_settings_repr_hides_credentials():
    # The URL and password are dummy values.
    assert "hunter2" not in repr(
        DatabaseSettings("jdbc:mysql://host/db?password=hunter2", "loader", "hunter2")
    )


def test_checkpoints_and_scratch_tables_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed = checkpoint(spark.range(5), total="sum(id)")
    assert (checkpointed.row_count, checkpointed.figures) == (5, {"total": 10})
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(TableFolder.scratch(spark, "trial").root).parent == shared_dir


def test_only_local_session_falls_back_to_local_storage():
    assert Path(get_shared_dir(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(SettingsError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_stub_session("yarn"))
    with pytest.raises(SettingsError, match="database.url"):
        DatabaseSettings.from_session(make_stub_session("yarn"))


@pytest.mark.parametrize("touched", [0, 3, 1500])
def test_reads_only_affected_partitions_regardless_of_count(spark, folder, touched):
    folder.append(
        "facts",
        spark.range(7).selectExpr("id AS trip_seq", "nullif(id, 0) AS day"),
        "day",
    )
    even_days_df = spark.range(touched).selectExpr(
        "id AS trip_seq", "nullif(2 * id, 0) AS day"
    )
    result_df = folder.read_partitions("facts", even_days_df, "day")
    assert (
        sorted(map(tuple, result_df.collect()))
        == [(0, None), (2, 2), (4, 4), (6, 6)][:touched]
    )
