from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from oddsmill import schemas
from oddsmill.sources import scratch
from oddsmill.sources import table as tables
from oddsmill.sources.changes import delete_rows
from oddsmill.sources.files import Location
from oddsmill.sources.table import ConcurrentRewriteError, Table, write_split
from tests.helpers import values

NUMBERS = schemas.schema(id=schemas.LONG, note=schemas.STRING)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(Location(spark, str(tmp_path / "odd [name], {really}*")), NUMBERS)


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint"), ("note", "string")]
    assert table.read().count() == 0


def test_append_adds_rows_and_replace_overwrites_them(spark, table):
    table.append(spark.range(2))
    table.append_records([{"id": 5, "note": "by hand"}])
    before_df = table.read()
    table.replace(before_df.filter("id > 0"))
    table.append(spark.range(9, 10))
    assert values(table, "id") == [1, 5, 9]
    assert values(before_df, "id") == [0, 1, 5]
    assert table.version == 4


def test_keyed_append_is_idempotent_after_compaction(spark, table):
    table.append(spark.range(2), key="batch 1/a.b")
    table.append(spark.range(2, 3), key="b")
    table.compact()
    replayed = table.append(spark.range(7), key="batch 1/a.b")
    assert values(table, "id") == [0, 1, 2]
    assert replayed.rows == 2
    assert len(table.snapshot().folders) == 1
    assert len(table.unused_folders()) == 3


def test_recommitting_part_with_same_key_preserves_data(spark, table):
    part = table.write(spark.range(2))
    table.commit(part, key="a")
    table.commit(part, key="a")
    assert values(table, "id") == [0, 1]


def test_failed_or_uncommitted_write_is_not_visible(spark, table):
    table.append(spark.range(1))
    table.write(spark.range(5), replace=True)
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df)
    assert values(table, "id") == [0]


def test_chunked_replace_is_atomic(spark, table):
    table.replace_in_pieces([lambda: spark.range(2), lambda: spark.range(5, 6)])
    failing_df = spark.range(1).filter(assert_true(col("id") < 0).isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace_in_pieces([lambda: spark.range(9), lambda: failing_df])
    assert values(table, "id") == [0, 1, 5]


def test_rewrite_preserves_rows_appended_after_snapshot(spark, table):
    table.append(spark.range(2))
    snapshot = table.snapshot()
    table.append(spark.range(7, 8))
    table.replace(snapshot.read().filter("id > 0"), snapshot.emptied())
    assert values(table, "id") == [1, 7]
    table.compact()
    assert values(table, "id") == [1, 7]


def test_conflicting_rewrite_raises(spark, table):
    table.append(spark.range(3))
    snapshot = table.snapshot()
    delete_rows(table, col("id") == 0)
    with pytest.raises(ConcurrentRewriteError):
        table.replace(snapshot.read().filter("id < 2"), snapshot.emptied())
    assert values(table, "id") == [1, 2]


def test_partitions_are_rewritten_and_compacted_independently(spark, table):
    partitioned_table = Table(
        table.folder, NUMBERS, initial=spark.range(30), layout="id DIV 10"
    )
    partitioned_table.compact()
    before = partitioned_table.snapshot().sections
    delete_rows(partitioned_table, (col("id") < 10) | (col("id") == 15))
    partitioned_table.append(spark.range(19, 20))
    partitioned_table.compact()
    after = partitioned_table.snapshot().sections
    assert sorted(after.values()) == ["1", "2"]
    assert [after[folder] for folder in before.keys() & after.keys()] == ["2"]
    assert values(partitioned_table, "id") == sorted(
        [*range(10, 15), *range(16, 30), 19]
    )
    assert len(partitioned_table.unused_folders()) == 4


def test_reads_do_not_list_full_commit_history(table, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_PER_FOLDER", 4)
    for batch_id in range(21):
        table.append_records(
            [{"id": batch_id}], key=f"batch {batch_id}", replace=batch_id == 18
        )
    listed_folders = []
    original_child_names = Location.child_names

    def spy(folder, *pattern):
        listed_folders.append(folder.name)
        return original_child_names(folder, *pattern)

    monkeypatch.setattr(Location, "child_names", spy)
    assert values(table, "id") == [18, 19, 20]
    assert table.find("batch 1") and not table.find("batch 99")
    assert [int(name) for name in listed_folders if name.isdigit()] == [5, 4, 0]


def test_initial_rows_are_retained_until_first_replace(spark, table):
    seeded_table = Table(table.folder, NUMBERS, initial=spark.range(2))
    seeded_table.append(spark.range(2, 3))
    assert values(seeded_table, "id") == [0, 1, 2]
    seeded_table.replace(spark.range(0))
    assert values(seeded_table, "id") == []


@pytest.mark.parametrize("limit", [0, 2, 4])
def test_write_split_writes_both_tables_even_if_one_is_empty(spark, warehouse, limit):
    targets = warehouse.table("low", NUMBERS), warehouse.table("high", NUMBERS)
    for table, part in zip(
        targets, write_split(spark.range(4), col("id") < limit, *targets)
    ):
        table.commit(part)
    assert [values(table, "id") for table in targets] == [
        [*range(limit)],
        [*range(limit, 4)],
    ]
    assert warehouse.unused_folders() == []


def test_staged_files_remain_in_checkpoint_dir_until_scope_exits(spark):
    with scratch.scratch_scope(spark):
        file = scratch.stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert Path(file).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert Path(file).exists()
    assert not Path(file).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
