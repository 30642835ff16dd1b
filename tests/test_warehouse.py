"""Tests for warehouse commits, partitioning, materialization and table maintenance."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType

from strongroom import Dataset, Table, column
from strongroom.errors import ConcurrentWriteError
from strongroom.session import PREFERRED_SETTINGS, configure, run_concurrently, settings
from strongroom.sources.housekeeping import compact, find_unreferenced_folders
from strongroom.sources.scratch import materialize
from strongroom.sources.views import publish_views, register_views
from tests.support import Crash, CrashingWarehouse, folders, tuples

COLUMNS = (
    column("n", LongType(), "A number"),
    column("part", StringType(), "Its partition"),
)
UNPARTITIONED = Table("test", "plain", "Numbers", COLUMNS)
PARTITIONED = replace(UNPARTITIONED, name="parted", partition_by="part")


@pytest.fixture
def numbers(spark):
    return lambda values: spark.sql(f"VALUES {values} AS rows(n, part)")


def input_files(df) -> list[Path]:
    return [Path.from_uri(uri) for uri in df.inputFiles()]


def test_declared_table_is_empty_until_written(warehouse):
    assert warehouse.read(UNPARTITIONED).columns == ["n", "part"]
    assert warehouse.read(UNPARTITIONED).isEmpty()
    with pytest.raises(KeyError):
        warehouse.read(Table("test", "undeclared", "Takes the columns of its rows"))


def test_publish_resolves_columns_by_name_and_preserves_comments(
    spark, warehouse, numbers
):
    written_df = warehouse.publish(
        UNPARTITIONED, numbers("(1, 'a')").select("part", "n")
    )
    assert tuples(written_df) == [(1, "a")]
    assert spark.read.parquet(*written_df.inputFiles()).schema["n"].metadata == {
        "comment": "A number"
    }
    assert warehouse.snapshot().declarations() == [UNPARTITIONED]


def test_failed_transaction_leaves_no_visible_writes(warehouse, numbers):
    warehouse.publish(UNPARTITIONED, numbers("(1, 'a')"))
    with pytest.raises(Crash), CrashingWarehouse(
        warehouse, after=PARTITIONED
    ).transaction() as tx:
        tx.replace(UNPARTITIONED, numbers("(2, 'a')"))
        tx.append(PARTITIONED, numbers("(3, 'a')"))
    assert tuples(warehouse.read(UNPARTITIONED)) == [(1, "a")]
    assert warehouse.read(PARTITIONED).isEmpty()


def test_snapshot_is_isolated_from_later_overwrite(warehouse, numbers):
    warehouse.publish(UNPARTITIONED, numbers("(1, 'a')"))
    snapshot = warehouse.snapshot()
    warehouse.publish(UNPARTITIONED, numbers("(2, 'a')"))
    assert tuples(snapshot.read(UNPARTITIONED)) == [(1, "a")]


def test_second_concurrent_commit_is_rejected(warehouse, numbers):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as tx:
        tx.append(UNPARTITIONED, numbers("(1, 'a')"))
        warehouse.publish(UNPARTITIONED, numbers("(2, 'a')"))
    assert tuples(warehouse.read(UNPARTITIONED)) == [(2, "a")]


def test_specified_partitions_are_overwritten_even_without_new_rows(warehouse, numbers):
    warehouse.publish(
        PARTITIONED, numbers("(1, 'a/b=%20'), (2, 'c'), (3, NULL), (4, '007')")
    )
    untouched_folders = folders(warehouse, PARTITIONED, ["007"])
    warehouse.publish(
        PARTITIONED, numbers("(5, 'c')"), partitions=["a/b=%20", "c", None]
    )
    assert tuples(warehouse.read(PARTITIONED)) == [(4, "007"), (5, "c")]
    assert folders(warehouse, PARTITIONED, ["007"]) == untouched_folders


def test_warehouse_is_readable_via_dataset_and_sql(spark, warehouse, numbers):
    warehouse.publish(PARTITIONED, numbers("(1, 'a')"))
    register_views(warehouse)
    assert tuples(Dataset(spark, warehouse.root).read(PARTITIONED)) == [(1, "a")]
    assert tuples(spark.sql("SELECT n FROM parted WHERE part = 'a'")) == [(1,)]


def test_published_views_show_committed_rows_and_descriptions(
    spark, warehouse, numbers
):
    table = replace(PARTITIONED, description="The store's numbers")
    warehouse.publish(table, numbers("(1, 'old'), (2, 'a,b}'), (3, NULL)"))
    with warehouse.transaction() as tx:
        tx.replace(table, numbers("(4, 'new')"), partitions=["old"])
        tx.create(UNPARTITIONED)
    publish_views(warehouse)
    assert tuples(spark.table("test.parted")) == [(2, "a,b}"), (3, None), (4, "new")]
    assert spark.table("test.plain").isEmpty()
    assert spark.catalog.getTable("test.parted").description == "The store's numbers"
    assert spark.catalog.listColumns("test.plain")[0].description == "A number"


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = Table("test", "undeclared", "Takes the columns of its rows")
    with warehouse.transaction() as tx:
        tx.append(table, spark.sql("SELECT 1 AS n, 'a' AS first"))
        tx.append(table, spark.sql("SELECT 'b' AS second, 2 AS n"))
    assert tuples(warehouse.read(table)) == [(1, "a", None), (2, None, "b")]
    with pytest.raises(
        TypeError, match="n is stored as"
    ), warehouse.transaction() as tx:
        tx.append(table, spark.sql("SELECT 'three' AS n"))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        checkpoint_dir in path.parents
        for path in input_files(materialize(spark.range(3)))
    )


def test_transaction_cleans_up_only_its_own_scratch_files(spark, warehouse):
    existing_df = materialize(spark.range(3))
    with warehouse.transaction():
        (tx_files,) = run_concurrently(
            spark, [lambda: input_files(materialize(existing_df))]
        )
        assert tx_files and all(path.exists() for path in tx_files)
    assert not any(path.exists() for path in tx_files)
    assert existing_df.count() == 3


def test_configure_forces_utc_but_preserves_tuning_overrides(spark):
    tuning_key = next(iter(PREFERRED_SETTINGS))
    with settings(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo", tuning_key: "false"}
    ):
        configure(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get(tuning_key) == "false"


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows(
    warehouse, numbers
):
    for values in ("(2, 'a'), (3, 'b'), (5, NULL)", "(1, 'a'), (4, NULL)"):
        with warehouse.transaction() as tx:
            tx.append(PARTITIONED, numbers(values))
            tx.append(UNPARTITIONED, numbers(values))
    rows = tuples(warehouse.read(PARTITIONED))
    untouched_folders = folders(warehouse, PARTITIONED, ["b"])
    assert find_unreferenced_folders(warehouse) == []

    assert compact(warehouse) == ["parted", "plain"]
    assert (
        tuples(warehouse.read(PARTITIONED))
        == tuples(warehouse.read(UNPARTITIONED))
        == rows
    )
    assert len(warehouse.read(PARTITIONED).inputFiles()) == 3
    assert folders(warehouse, PARTITIONED, ["b"]) == untouched_folders
    assert compact(warehouse) == []

    unreferenced_folders = set(map(Path, find_unreferenced_folders(warehouse)))
    active_files = input_files(warehouse.read(PARTITIONED)) + input_files(
        warehouse.read(UNPARTITIONED)
    )
    assert len(unreferenced_folders) == 5
    assert sum(path.name.startswith("part=") for path in unreferenced_folders) == 2
    assert all(unreferenced_folders.isdisjoint(path.parents) for path in active_files)
