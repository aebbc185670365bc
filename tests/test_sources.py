from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tagwarden import Catalog, DataFolder, StaleCopyError, Warehouse
from tagwarden.operators.ordering import last_write_wins
from tagwarden.session import settings
from tagwarden.sources import config_rows
from tagwarden.sources.files import Folder
from tagwarden.sources.schemas import INTEGER, TEXT, TIME, build_schema
from tagwarden.sources.scratch import (
    materialize,
    scratch_scope,
    self_contained,
    get_checkpoint_dir,
)
from tagwarden.sources.table import ConcurrentWriteError, StoredTable
from tests.support import assert_same_rows, fail_once, create_df, write_rows

NOTES = build_schema(id=INTEGER, note=TEXT)
EVENTS_SCHEMA = build_schema(id=INTEGER, at=TIME)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_append_resolves_columns_by_name_and_defaults_only_omitted_columns(
    spark, warehouse
):
    table = warehouse.table("notes", NOTES, defaults={"note": F.lit("none")})
    assert table.read().collect() == []
    table.append(create_df(spark, [(None, 1)], "NOTE string, id int"))
    table.append(create_df(spark, [(2,)], "id long"))
    table.append(create_df(spark, [("x",)], "note string"))
    assert_same_rows(
        warehouse.table("NOTES").read(), [(1, None), (2, "none"), (None, "x")]
    )
    with pytest.raises(ValueError, match="no columns"):
        table.append(create_df(spark, [(1,)], "other long"))


def test_labeled_append_is_idempotent_after_overwrite(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2), "first")
    table.replace(table.read().filter("id = 1"))
    warehouse.table("numbers").append(spark.range(2), "first")
    assert ids(table) == [1]


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table("numbers", origin=spark.range(3))
    failing_df = spark.range(0, 100, numPartitions=4).select(
        F.when(F.col("id") == 99, F.raise_error("boom"))
        .otherwise(F.col("id"))
        .alias("id")
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="boom"):
            write(failing_df)
    with pytest.raises(KeyError), table.replacing(spark.range(9)):
        raise KeyError
    assert ids(table) == [0, 1, 2]
    assert len(table.superseded_folders()) == 3


def test_overwrite_preserves_reader_snapshot_and_can_change_schema(spark, warehouse):
    table = warehouse.table("numbers")
    snapshot_df = table.create(spark.range(2))
    with pytest.raises(FileExistsError):
        table.create(spark.range(9))
    table.replace(snapshot_df.withColumn("double", F.col("id") * 2))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(warehouse.table("numbers").read(), [(0, 0), (1, 2)])
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [True]


def test_overwrite_fails_on_concurrent_append(spark, warehouse):
    table = warehouse.table("numbers", origin=spark.range(1))
    with pytest.raises(ConcurrentWriteError), table.replacing(table.read()):
        warehouse.table("numbers").append(spark.range(5, 6))
    assert ids(table) == [0, 5]


def test_concurrent_appends_commit_once_per_label(spark, warehouse, monkeypatch):
    barrier = Barrier(4)
    original_write = StoredTable._write

    def write_and_wait(*args):
        segments = original_write(*args)
        barrier.wait(60)
        return segments

    monkeypatch.setattr(StoredTable, "_write", write_and_wait)
    with ThreadPoolExecutor(4) as pool:
        committed = pool.map(
            lambda label: warehouse.table("numbers").append(spark.range(1), label),
            ["a", "a", "a", "b"],
        )
    assert sorted(committed) == [False, False, True, True]
    assert ids(warehouse.table("numbers")) == [0, 0]


def test_only_first_claim_succeeds_when_existence_checks_race(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "holds", lambda *_: False)
    folder = Folder(spark, str(tmp_path))
    assert (
        folder.claim("1", "first"),
        folder.claim("1", "second"),
        folder.claimed("1"),
    ) == (True, False, "first")


def test_expire_rewrites_only_cutoff_partition_regardless_of_commit_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(config_rows, "MAX_CONFIG_ROWS", 3)
    table = warehouse.dated_table("events", EVENTS_SCHEMA, "at")
    for day in range(1, 20):
        rows = [(10 * day + hour, datetime(2025, 5, day, hour)) for hour in (1, 9)]
        table.append(create_df(spark, rows, EVENTS_SCHEMA).coalesce(1), f"day {day}")
    table.append(create_df(spark, [(0, None)], EVENTS_SCHEMA))
    files = set(table.read().inputFiles())

    for _ in range(2):
        table = warehouse.dated_table("events", EVENTS_SCHEMA, "at")
        table.expire(datetime(2025, 5, 17, 9))
        assert ids(table) == [0, 179, 181, 189, 191, 199]
        assert (
            len(files & set(table.read().inputFiles())) == 3
            and len(table.superseded_folders()) == 17
        )
    table.expire(datetime(2025, 6, 1), F.col("id").isin(0, 181))
    assert (
        ids(table) == [0, 179, 189, 191, 199] and len(table.superseded_folders()) == 18
    )
    assert len(table.newest_rows().inputFiles()) == 1 and table.has("day 2")


def test_first_expire_partitions_existing_history_by_day(spark, warehouse):
    history_df = create_df(
        spark, [(day, datetime(2025, 5, day)) for day in range(1, 6)], EVENTS_SCHEMA
    )
    table = warehouse.dated_table("events", EVENTS_SCHEMA, "at", history_df)
    table.expire(datetime(2025, 5, 2))
    files = set(table.read().inputFiles())
    table.expire(datetime(2025, 5, 4))
    assert ids(table) == [4, 5] and set(table.read().inputFiles()) < files


def test_add_column_is_metadata_only(spark, warehouse):
    table = warehouse.table("numbers", origin=spark.range(1))
    table.append(spark.range(1, 2))
    files = table.read().inputFiles()
    for name in ("note", "NOTE"):
        table.add_column(name, TEXT)
    assert (table.version, table.read().inputFiles()) == (2, files)
    table.append(create_df(spark, [(2, "new")], NOTES))
    assert_same_rows(table.read(), [(0, None), (1, None), (2, "new")])


@pytest.mark.parametrize("changed_file", ["a b.parquet", "more.parquet"])
def test_rewritten_copy_raises_when_source_changes(
    spark, warehouse, tmp_path, changed_file
):
    def open_copy() -> StoredTable:
        return warehouse.table(
            "notes", origin=DataFolder(spark, str(tmp_path)).read("notes")
        )

    write_rows(
        tmp_path / "notes.parquet" / "a b.parquet", NOTES, [{"id": 1}, {"id": 2}]
    )
    open_copy().delete_where(F.col("id") == 2)
    assert ids(open_copy()) == [1]
    write_rows(tmp_path / "notes.parquet" / changed_file, NOTES, [{"id": 1}, {"id": 3}])
    with pytest.raises(StaleCopyError):
        open_copy().read()
    open_copy().reset()
    assert 3 in ids(open_copy())


def test_delete_is_atomic_and_keeps_rows_where_condition_is_null(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("notes", NOTES)
    table.append(
        create_df(spark, [(1, "old"), (2, None), (3, "new"), (3, "new")], NOTES)
    )
    fail_once(monkeypatch, "_publish", "notes")
    with pytest.raises(OSError):
        table.delete_where(F.col("note") == "old")
    assert ids(table) == [1, 2, 3, 3]
    table.delete_where(F.col("note") == "old")
    assert ids(table) == [2, 3, 3]


def test_upsert_keeps_last_write_per_key_and_compacts_only_affected_buckets(
    spark, warehouse
):
    table = warehouse.upsert_table("notes", NOTES, ["id"], last_write_wins("id"))
    expected = dict.fromkeys(range(100), "first")
    table.upsert(create_df(spark, expected.items(), NOTES))
    files = set(table.read().inputFiles())
    for note in ("a", None, "c"):
        with settings(spark, {"spark.sql.shuffle.partitions": 3}):
            table.upsert(create_df(spark, [(7, note)], NOTES))
        assert_same_rows(table.read(), (expected | {7: note}).items())
    assert len(files - set(table.read().inputFiles())) == 1
    assert len(table.read().inputFiles()) == len(files) == 8


def test_small_upserts_are_compacted_without_rewriting_large_bucket(spark, warehouse):
    table = warehouse.upsert_table("notes", NOTES, ["id"], last_write_wins("id"))
    table.upsert(spark.range(20_000).selectExpr("id", "md5(string(id)) AS note"))
    files = set(table.read().inputFiles())
    for note in "abcd":
        table.upsert(create_df(spark, [(7, note)], NOTES))
    assert (
        files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == len(files) + 1
    )
    assert table.read().filter("id = 7").collect() == [(7, "d")]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with scratch_scope():
        assert materialize(spark.range(5)).count() == 5
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before
    assert outer_df.count() == 3


def test_self_contained_job_cleans_up_intermediate_tables(spark):
    paths_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with scratch_scope():
        assert (
            self_contained(lambda df: materialize(materialize(df)))(
                spark.range(4)
            ).count()
            == 4
        )
        assert len(set(Path(get_checkpoint_dir(spark)).iterdir()) - paths_before) == 1
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == paths_before


def test_read_does_not_modify_session_config(spark, small_tables):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    conf_before = session.conf.getAll
    DataFolder(session, str(small_tables)).read("dq_rules").count()
    assert session.conf.getAll == conf_before


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_collect_config_raises_above_row_limit_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr(config_rows, "MAX_CONFIG_ROWS", 3)
    assert len(config_rows.collect_config(spark.range(3))) == 3
    with pytest.raises(ValueError, match="configuration rows"):
        config_rows.collect_config(spark.range(4))


def test_catalog_lookup_is_case_insensitive(spark):
    spark.range(3).write.saveAsTable("default.catalog_test")
    catalog = Catalog.of_metastore(
        spark, {"Default.Catalog_Test": "id", "one.twin": None, "two.twin": None}
    )
    assert catalog["catalog_TEST"].rows.count() == 3
    assert catalog.find("default", "twin") is None
    for name in ("twin", "nowhere"):
        with pytest.raises(KeyError):
            catalog[name]
