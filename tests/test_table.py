import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fenceline.sources import filesystem
from fenceline.sources.table import Table
from tests.support import sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value bigint"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a folder" / "totals"), key=["key"])


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_overwrites_all_rows_and_preserves_reader_snapshot(table, pairs):
    snapshot_df = table.replace(pairs(("a", 1)))
    table.upsert(pairs(("b", 2)))
    assert sorted_rows(table.replace(pairs(("c", 3)))) == [("c", 3)]
    assert sorted_rows(snapshot_df) == [("a", 1)]
    assert len(table.folders()) == 1


def test_unused_paths_are_safe_to_delete(spark, table, pairs, tmp_path):
    table.replace(pairs(("a", 1)))
    table.replace(pairs(("b", 2)))
    table.append(pairs(("c", 3)))
    unused_names = [Path(path).name for path in table.unused_paths()]
    assert sorted(name.startswith("data-") for name in unused_names) == [
        False,
        False,
        True,
    ]

    copy_path = shutil.copytree(
        table.location, tmp_path / "copy", ignore=shutil.ignore_patterns(*unused_names)
    )
    vacuumed_table = Table(spark, str(copy_path), key=["key"])
    vacuumed_table.upsert(pairs(("d", 4)))
    assert sorted_rows(vacuumed_table.read()) == [("b", 2), ("c", 3), ("d", 4)]


def test_read_returns_latest_row_per_key_before_and_after_compaction(
    table, pairs, monkeypatch
):
    monkeypatch.setattr("fenceline.sources.table.REWRITE_AT_SHARE", 100)
    table.append(pairs(("a", 1), ("b", 1), (None, 1)))
    table.upsert(pairs(("a", 2), (None, 2)))
    table.upsert(pairs(("a", None), ("c", 3)))
    table.append(pairs(("d", 4)))
    assert sorted_rows(table.read()) == [
        (None, 2),
        ("a", None),
        ("b", 1),
        ("c", 3),
        ("d", 4),
    ]
    assert len(table.folders()) == 4
    monkeypatch.undo()
    table.upsert(pairs(("d", 5)))
    assert len(table.folders()) == 1
    assert sorted_rows(table.read()) == [
        (None, 2),
        ("a", None),
        ("b", 1),
        ("c", 3),
        ("d", 5),
    ]


def test_small_upserts_do_not_rewrite_large_table(spark, table, pairs, monkeypatch):
    monkeypatch.setattr("fenceline.sources.table.MAX_UPSERTS", 2)
    table.replace(
        spark.range(50_000).select(
            F.col("id").cast("string").alias("key"), F.col("id").alias("value")
        )
    )
    (base_dir,) = table.folders()
    for update in [("7", -1), ("8", -2), ("7", -3)]:
        table.upsert(pairs(update))
    assert (table.folders()[0], len(table.folders()), table.read().count()) == (
        base_dir,
        2,
        50_000,
    )
    assert sorted_rows(table.read().filter("value < 0")) == [("7", -3), ("8", -2)]


def test_large_upsert_triggers_compaction(spark, table, plan_of):
    df = spark.range(9_000).select(
        F.col("id").cast("string").alias("key"), F.col("id").alias("value")
    )
    table.replace(df)
    table.upsert(df.filter("value % 2 = 0").withColumn("value", -F.col("value")))
    assert "Exchange" not in plan_of(table.read())
    assert (table.read().count(), table.read().filter("value < 0").count()) == (
        9_000,
        4_499,
    )


def test_repeated_upserts_keep_file_count_bounded(table, pairs, monkeypatch):
    monkeypatch.setattr("fenceline.sources.table.KEPT_VERSIONS", 2)
    df, file_counts = pairs(("a", 0)).checkpoint(), []
    for value in range(8):
        table.upsert(df.withColumn("value", F.lit(value)))
        file_counts.append(len(list(Path(table.location).rglob("*"))))
    assert file_counts[-1] == file_counts[3]
    assert sorted_rows(table.read()) == [("a", 7)]


def test_cleanup_preserves_files_from_previous_application(table, pairs, monkeypatch):
    monkeypatch.setattr("fenceline.sources.table.KEPT_VERSIONS", 0)
    previous_df = table.replace(pairs(("a", 1)))
    monkeypatch.setattr(filesystem, "_own_paths", set())
    table.replace(pairs(("b", 2)))
    assert sorted_rows(previous_df) == [("a", 1)]
    assert len(table.unused_paths()) == 2


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_uncommitted_write_leaves_table_unchanged(
    table, pairs, stop_before_commit, write
):
    table.replace(pairs(("a", 1)))
    with stop_before_commit("totals"):
        write(table, pairs(("a", 2)))
    assert sorted_rows(table.read()) == [("a", 1)]


def test_table_initialised_from_existing_files_does_not_modify_them(
    spark, table, pairs, tmp_path
):
    source_path = str(tmp_path / "source")
    pairs(("a", 1), ("b", 1)).drop("value").write.parquet(source_path)
    table.ensure_columns(pairs().schema, starting_from=source_path)
    table.upsert(pairs(("a", 2)))
    table.compact()
    assert sorted_rows(table.read()) == [("a", 2), ("b", None)]
    assert sorted_rows(spark.read.parquet(source_path)) == [("a",), ("b",)]


def test_accumulate_processes_each_append_exactly_once(
    spark, table, pairs, tmp_path, stop_before_commit
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    source_table = Table(spark, str(tmp_path / "ledger"))
    table.replace(pairs(("a", 100), ("b", 100)))
    source_table.append(pairs(("a", 1), ("a", 2)))
    with stop_before_commit("totals"):
        table.accumulate(source_table, sum_by_key)
    source_table.append(pairs((None, 5)))
    for _ in range(2):
        table.accumulate(source_table, sum_by_key)
        table.compact()
        assert sorted_rows(table.read()) == [(None, 5), ("a", 103), ("b", 100)]
    source_table.compact()
    with pytest.raises(ValueError, match="rewritten"):
        table.accumulate(source_table, sum_by_key)


def test_existing_paths_are_neither_overwritten_nor_marked_for_removal(spark, tmp_path):
    path = str(tmp_path / "file")
    filesystem.create_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, path, "other")
    with pytest.raises(FileExistsError):
        filesystem.create_temp_dir(spark, str(tmp_path))
    assert filesystem.read_text(spark, path) == "é"
