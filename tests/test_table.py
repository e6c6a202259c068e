"""Tests for tables, the alert log and scratch space under retries, failures and concurrency."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import InjectedFailure, fail_once, get_physical_plan
from tripline.sources import table as tables
from tripline.sources.alert_log import AlertLog
from tripline.sources.console import Console
from tripline.sources.filesystem import Folder
from tripline.sources.scratch import materialize, new_scratch_path, scratch_scope
from tripline.sources.state import StateStore
from tripline.sources.table import Partitioning, Step, Table


@pytest.fixture
def open_table(spark, tmp_path):
    partitioning = Partitioning("parity", "string(id % 2)")
    return lambda: Table(spark, str(tmp_path), "id bigint", partitioning)


def collect_ids(df) -> list[int]:
    return sorted(id for (id,) in df.collect())


def test_append_is_idempotent_per_step(spark, open_table):
    for step in (Step("a", 0), Step("a", 0), Step("a", 1), Step("a", 0), Step("b", 0)):
        assert collect_ids(open_table().append(spark.range(2), step)) == [0, 1]
    assert collect_ids(open_table().read()) == [0, 0, 0, 1, 1, 1]


def test_table_is_readable_as_partitioned_parquet(spark, open_table, tmp_path):
    open_table().append(spark.range(6), Step("a", 0))
    open_table().rewrite(lambda df: df.where("id > 1"), ["1"])
    odd_df = spark.read.parquet(str(tmp_path)).where("parity = 1").select("id")
    assert collect_ids(odd_df) == [
        3,
        5,
    ] and "PartitionFilters: [isnotnull(parity" in get_physical_plan(odd_df)
    assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == [0, 2, 3, 4, 5]


def test_write_failing_before_commit_marker_is_not_visible(
    spark, open_table, monkeypatch
):
    open_table().append(spark.range(2))
    monkeypatch.setattr(Folder, "rename", fail_once(Folder.rename))
    with pytest.raises(InjectedFailure):
        open_table().rewrite(lambda df: df.union(df))
    assert collect_ids(open_table().read()) == [0, 1]
    assert not open_table().reclaimable()
    assert len(open_table().reclaimable(abandoned_after_seconds=0)) == 1


@pytest.mark.parametrize("move", range(2, 7))
def test_committed_rewrite_recovers_from_failure_at_any_rename(
    spark, open_table, monkeypatch, move
):
    open_table().append(spark.range(2), Step("a", 0))
    monkeypatch.setattr(Folder, "rename", fail_once(Folder.rename, on_call=move))
    with pytest.raises(InjectedFailure):
        open_table().rewrite(lambda df: df.union(df), step=Step("a", 1))
    assert collect_ids(open_table().read()) == [0, 0, 1, 1] and open_table().has(
        Step("a", 1)
    )


def test_rewrite_modifies_only_selected_partitions(spark, open_table):
    table = open_table()
    table.append(spark.range(6))
    even_folder, odd_folder = table.folders()
    table.rewrite(lambda df: df.where("id > 1"), ["1"])
    assert collect_ids(table.read()) == [0, 2, 3, 4, 5]
    assert even_folder in table.folders() and odd_folder not in table.folders()


def test_rewrite_preserves_concurrently_appended_rows(spark, open_table):
    open_table().append(spark.range(4))

    def append_then_filter(df):
        open_table().append(spark.range(10, 12))
        return df.where("id = 0")

    open_table().rewrite(append_then_filter)
    assert collect_ids(open_table().read()) == [0, 10, 11]


def test_concurrent_appends_are_all_committed(spark, open_table):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda id: open_table().append(spark.range(id, id + 1, 1, 1)), range(6)
            )
        )
    assert collect_ids(open_table().read()) == list(range(6))


def test_empty_append_creates_no_data_directory(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(5).where("id < 0"), Step("a", 0))
    assert table.has(Step("a", 0)) and not table.folders() and table.read().isEmpty()


def test_rewrite_deletes_only_directories_from_current_run(spark, open_table, tmp_path):
    open_table().append(spark.range(1))
    (preexisting_file,) = (file.name for file in tmp_path.rglob("*.parquet"))
    table = open_table()
    for _ in range(2):
        table.rewrite(lambda df: df)
    ((folder, size),) = table.reclaimable().items()
    assert [file.name for file in Path(folder).rglob("*.parquet")] == [
        preexisting_file
    ] and size > 0
    assert (
        collect_ids(table.read()) == [0] and len(list(tmp_path.rglob("*.parquet"))) == 2
    )


def test_state_store_keeps_latest_rows_and_merges_metadata(spark, tmp_path):
    state = StateStore(spark, str(tmp_path))
    assert state.rows() is None and not state.has(Step("a", 0))
    state.save(Step("a", 0), spark.range(3), clock=1, firing=True)
    state.save(Step("b", 5), spark.range(1), clock=2)
    reopened = StateStore(spark, str(tmp_path))
    assert collect_ids(reopened.rows()) == [0] and reopened.notes() == {
        "clock": 2,
        "firing": True,
    }
    assert reopened.has(Step("a", 0)) and not reopened.has(Step("a", 1))
    assert len(list(tmp_path.iterdir())) == 1


def test_existing_table_can_be_opened_by_path(spark, open_table, tmp_path):
    with pytest.raises(FileNotFoundError):
        tables.open_table(spark, str(tmp_path))
    open_table().append(spark.range(2))
    tables.open_table(spark, str(tmp_path)).append(spark.range(2, 4))
    assert collect_ids(open_table().read(["1"])) == [1, 3]


def test_alert_log_writes_each_step_exactly_once(spark, tmp_path, monkeypatch):
    lines = spark.range(2).selectExpr("'same line'")
    alert_log = AlertLog(spark, str(tmp_path))
    assert alert_log.read().isEmpty()
    monkeypatch.setattr(Folder, "rename", fail_once(Folder.rename))
    with pytest.raises(InjectedFailure):
        alert_log.append(lines, Step("writer", 0))
    for batch_id in (0, 0, 1):
        alert_log.append(lines, Step("writer", batch_id))
    assert collect_ids(alert_log.read()) == ["same line"] * 4
    assert alert_log.last_step("writer") == 1 and alert_log.last_step("other") is None


def test_console_prints_all_rows_in_order(spark, capsys):
    Console().show(spark.range(5_000).selectExpr("NULL", "string(id)"))
    assert capsys.readouterr().out.split() == list(map(str, range(5_000)))


def test_console_reports_truncated_output(spark, capsys):
    Console(max_rows=2).show(spark.range(3).selectExpr("NULL", "string(id)"))
    assert capsys.readouterr().out == "0\n1\n(only the first 2 rows are shown)\n"


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=sc, conf={}))
