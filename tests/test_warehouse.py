"""Tests for publishing, reading previous releases, appends, upserts and compaction."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from factlake import Table, Warehouse
from factlake.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    MissingInputError,
    SchemaChangeError,
)
from factlake.runtime.files import Location
from factlake.runtime.scratch import SHARED_FOLDER_SETTING, get_shared_folder
from factlake.sources.catalog import register_release
from factlake.sources.merges import compact, upsert
from tests.support import get_physical_plan, to_sorted_tuples

LOG_TABLE = Table("bronze", "log")
KEYED_TABLE = Table("bronze", "keyed", key=("id",), partition_by=("fy",))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "id int, fy int")


def test_previous_releases_remain_readable(warehouse, rows):
    first_df = warehouse.store(LOG_TABLE, rows((1, 2020)))
    warehouse.store(LOG_TABLE, rows((2, 2021)))
    reopened = Warehouse(warehouse.spark, warehouse.root)
    assert to_sorted_tuples(reopened.read(LOG_TABLE)) == [(2, 2021)]
    assert (
        to_sorted_tuples(reopened.release(1).read(LOG_TABLE))
        == to_sorted_tuples(first_df)
        == [(1, 2020)]
    )


def test_uncommitted_changes_are_not_visible(warehouse, rows):
    warehouse.store(LOG_TABLE, rows((1, 2020)))
    with pytest.raises(InterruptedError), warehouse.publishing() as draft:
        draft.replace(LOG_TABLE, rows((2, 2021)))
        draft.replace(KEYED_TABLE, rows((2, 2021)))
        draft.remember("job", cursor=5)
        assert to_sorted_tuples(warehouse.read(LOG_TABLE)) == [(1, 2020)]
        raise InterruptedError
    assert to_sorted_tuples(warehouse.read(LOG_TABLE)) == [(1, 2020)]
    assert warehouse.latest().progress("job") == {}
    with pytest.raises(MissingInputError, match="bronze.keyed"):
        warehouse.read(KEYED_TABLE)


def test_concurrent_writes_conflict_only_on_same_table(warehouse, rows):
    with warehouse.publishing() as draft:
        draft.replace(KEYED_TABLE, rows((1, 2020)))
        warehouse.store(LOG_TABLE, rows((2, 2020)))
    with pytest.raises(
        ConcurrentWriteError, match="bronze.log"
    ), warehouse.publishing() as draft:
        draft.append(LOG_TABLE, rows((3, 2020)))
        warehouse.store(LOG_TABLE, rows((4, 2020)))
    assert to_sorted_tuples(warehouse.read(KEYED_TABLE)) + to_sorted_tuples(
        warehouse.read(LOG_TABLE)
    ) == [(1, 2020), (4, 2020)]


def test_append_adds_new_columns_and_preserves_existing_columns(warehouse, rows):
    with warehouse.publishing() as draft:
        assert draft.append(LOG_TABLE, rows((1, 2020), (1, 2020))) == 2
        assert (
            draft.append(
                LOG_TABLE, rows((2, 0)).selectExpr("id AS ID", "true AS listed")
            )
            == 1
        )
    assert to_sorted_tuples(warehouse.read(LOG_TABLE)) == [
        (1, 2020, None),
        (1, 2020, None),
        (2, None, True),
    ]


@pytest.mark.parametrize(
    "column", ["array(1) AS extra", "1.5 AS extra", "'x' AS fy", "1L AS fy"]
)
def test_append_rejects_unsupported_schema_changes(warehouse, rows, column):
    warehouse.store(LOG_TABLE, rows((1, 2020)))
    with pytest.raises(SchemaChangeError), warehouse.publishing() as draft:
        draft.append(LOG_TABLE, rows((2, 0)).selectExpr("id", column))


def test_empty_append_is_noop(warehouse, rows):
    warehouse.store(LOG_TABLE, rows((1, 2020)))
    files_before = sorted(Path(warehouse.root).rglob("*"))
    with warehouse.publishing() as draft:
        assert draft.append(LOG_TABLE, rows().selectExpr("*", "1 AS extra")) == 0
    assert sorted(Path(warehouse.root).rglob("*")) == files_before


def test_upsert_applies_changes_and_rewrites_only_affected_partitions(warehouse, rows):
    before_df = warehouse.store(
        KEYED_TABLE, rows((1, 2020), (2, 2020), (3, None), (4, 2020), (9, 2019))
    )
    for changes in ([(1, 2021), (2, -1), (4, -1)], [(1, None), (4, 2022), (5, 2022)]):
        with warehouse.publishing() as draft:
            upsert(draft, KEYED_TABLE, rows(*changes), deleted="fy <=> -1")
    after_df = warehouse.read(KEYED_TABLE)
    assert to_sorted_tuples(after_df) == [
        (1, None),
        (3, None),
        (4, 2022),
        (5, 2022),
        (9, 2019),
    ]
    assert to_sorted_tuples(after_df.filter("fy = 2020")) == []
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "fy=2019" in unchanged_file
    assert not re.search("Join|Exchange|Union", get_physical_plan(after_df))


def test_output_file_count_is_independent_of_task_count(spark, warehouse):
    multi_partition_df = spark.range(0, 900, 1, 30).selectExpr(
        "int(id)", "int(2020 + id % 3) AS fy"
    )
    assert len(warehouse.store(KEYED_TABLE, multi_partition_df).inputFiles()) == 3


def test_compaction_merges_appends_above_threshold(warehouse, rows):
    with warehouse.publishing() as draft:
        for row_id in range(3):
            draft.append(LOG_TABLE, rows((row_id, 2020)))
    assert compact(warehouse) == []
    assert compact(warehouse, max_appends=1) == ["bronze.log"]
    assert compact(warehouse, max_appends=1) == []
    assert to_sorted_tuples(warehouse.read(LOG_TABLE)) == [
        (row_id, 2020) for row_id in range(3)
    ]


def test_only_one_concurrent_writer_creates_release_file(spark, tmp_path):
    for attempt in range(5):
        file = Location(spark, str(tmp_path / f"{attempt}.json"))
        with ThreadPoolExecutor(8) as pool:
            created_flags = list(pool.map(file.create_text, "01234567"))
        assert created_flags.count(True) == 1
        assert file.read_text() == str(created_flags.index(True))
    assert len(list(tmp_path.iterdir())) == 5


def test_catalog_matches_registered_release(spark, warehouse, rows):
    warehouse.store(
        Table("bronze", "log", buckets=2), rows((7, 2020)).toDF("cik", "fy")
    )
    warehouse.store(KEYED_TABLE, rows((1, 2020), (2, 2020), (3, 2021)))
    register_release(warehouse.latest(), "shop_")
    with warehouse.publishing() as draft:
        upsert(draft, KEYED_TABLE, rows((1, None)))
    assert to_sorted_tuples(spark.table("shop_bronze.keyed")) == [
        (1, 2020),
        (2, 2020),
        (3, 2021),
    ]
    assert register_release(warehouse.latest(), "shop_") == [
        "shop_bronze.keyed",
        "shop_bronze.log",
    ]
    assert to_sorted_tuples(spark.table("shop_bronze.keyed")) == [
        (1, None),
        (2, 2020),
        (3, 2021),
    ]
    assert to_sorted_tuples(spark.table("shop_bronze.log")) == [(7, 2020)]


def test_register_views_skips_empty_tables(spark, warehouse, rows):
    warehouse.store(LOG_TABLE, rows((1, 2020)))
    warehouse.store(KEYED_TABLE, rows())
    assert warehouse.latest().register_views("bronze") == ["bronze_log"]
    assert to_sorted_tuples(spark.table("bronze_log")) == [(1, 2020)]


def test_cluster_requires_shared_folder_setting():
    def make_mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_mock_session({SHARED_FOLDER_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_mock_session({}))
