"""Tests for the vault loader: versioning, invalid keys, idempotency and crash recovery."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom import BadKeys, Vault, Warehouse
from strongroom.errors import LoadOrderError, NullKeyError
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import LOCATION, PRODUCT, RETAIL
from strongroom.vault import audit
from strongroom.vault.load_log import log_table
from strongroom.vault.loader import DELIVERIES_PER_COMMIT
from strongroom.vault.merge import HASH_COLLISIONS
from strongroom.vault.quarantine import quarantine_table
from strongroom.vault.rollback import roll_back
from tests.sales import (
    NOVEMBER,
    OCTOBER,
    OPEN_END,
    arrival,
    load_sales,
    listed,
    sale,
    staged,
)
from tests.support import Crash, CrashingWarehouse, assert_same_rows, folders, tuples

SALES_WITH_NULL_KEY = [
    sale(1),
    sale(2, sales=20),
    sale(2, city=None),
    sale(3, city="Keizer"),
]
COLLIDING_KEY_A = {"category": "a", "sub_category": "b~c"}
COLLIDING_KEY_B = {"category": "a~b", "sub_category": "c"}


def contents(vault: Vault) -> list[tuple]:
    return tuples(audit.build_row_inventory(vault.tables()))


def test_create_is_idempotent_and_preserves_rows(vault):
    vault.create()
    load_sales(vault, [sale()])
    vault.create()
    tables = {table.name: table for table in vault.warehouse.snapshot().declarations()}
    assert [tables[table.name] for table in RETAIL.tables] == RETAIL.tables
    assert len(contents(vault)) == len(RETAIL.tables)


def test_members_are_numbered_by_payload_with_nulls_last(vault):
    load_sales(vault, [sale(sales=amount) for amount in (80, None, 80, -5)])
    columns = [
        "sub_id",
        "sales",
        "valid_from",
        "valid_to",
        "is_active",
        "length(hash_diff)",
    ]
    assert tuples(vault.tables().satellite, *columns) == [
        (sub_id, amount, arrival(1), OPEN_END, True, 16)
        for sub_id, amount in enumerate((-5, 80, 80, None), 1)
    ]


@pytest.mark.parametrize(
    "backlog", [2, DELIVERIES_PER_COMMIT, DELIVERIES_PER_COMMIT + 1]
)
def test_strict_load_with_null_key_writes_nothing(vault, tmp_path, backlog):
    sales = [*map(sale, range(1, backlog)), sale(backlog, city=None)]
    with pytest.raises(NullKeyError):
        load_sales(vault, sales, bad_keys=BadKeys.FAIL)
    assert list(tmp_path.iterdir()) == []


def test_null_key_rejects_entire_delivery(spark, vault):
    vault.load_deliveries(
        staged(spark, [*SALES_WITH_NULL_KEY, sale(9)]), listed(spark, [1, 2, 3, 4])
    )
    assert tuples(vault.log(), "load_id", "status", "staged_rows", "loaded_rows") == [
        (1, "loaded", 1, 1),
        (2, "rejected", 2, 0),
        (3, "loaded", 1, 1),
        (4, "empty", 0, 0),
    ]
    assert tuples(vault.tables().satellite, "sales", "is_active") == [
        (10, True),
        (10, True),
    ]


def test_quarantined_rows_are_stored_unchanged(spark, vault):
    load_sales(vault, SALES_WITH_NULL_KEY, bad_keys=BadKeys.SET_ASIDE)
    quarantined_df = vault.warehouse.read(quarantine_table(RETAIL))
    staged_df = staged(spark, SALES_WITH_NULL_KEY)
    assert tuples(quarantined_df, *staged_df.columns) == tuples(
        staged_df.filter("city IS NULL")
    )
    assert tuples(vault.tables().active_members(), "sales") == [(10,), (20,)]


def test_hash_collision_is_reported_once_and_rows_load_under_first_key(vault):
    load_sales(vault, [sale(1, **COLLIDING_KEY_B), sale(1, **COLLIDING_KEY_A)])
    load_sales(vault, [sale(2, **COLLIDING_KEY_B), sale(2, **COLLIDING_KEY_B)])
    collisions = tuples(
        vault.warehouse.read(HASH_COLLISIONS), "dropped_key", "kept_key"
    )
    assert collisions == [(["a~b", "c"], ["a", "b~c"])]
    assert tuples(vault.tables().hub(PRODUCT), *PRODUCT.columns) == [("a", "b~c")]
    assert tuples(vault.tables().satellite, "sub_id") == [(1,), (2,)]


def test_colliding_hash_stays_quarantined_in_later_runs(vault):
    sales = [
        sale(1, **COLLIDING_KEY_A),
        sale(2, **COLLIDING_KEY_B),
        sale(3, sales=30, **COLLIDING_KEY_A),
    ]
    for _ in range(2):
        load_sales(vault, sales, bad_keys=BadKeys.QUARANTINE, per_commit=1)
    quarantined = tuples(
        vault.warehouse.read(quarantine_table(RETAIL)), "delivery_id", "reason"
    )
    assert quarantined == [(2, "hash_collision"), (3, "hash_collision")]
    assert tuples(vault.tables().satellite, "sales", "is_active") == [(10, True)]


def test_rerun_commits_nothing(vault):
    load_sales(vault, SALES_WITH_NULL_KEY)
    version = vault.warehouse.snapshot().version
    load_sales(vault, SALES_WITH_NULL_KEY)
    assert vault.warehouse.snapshot().version == version


def test_load_timestamps_must_be_strictly_increasing(spark, vault, tmp_path):
    load_sales(vault, [sale(2)])
    imported_vault = Vault(Warehouse(spark, str(tmp_path / "copy")), RETAIL)
    imported_vault.import_tables(vault.tables())
    for target in (vault, imported_vault):
        with pytest.raises(LoadOrderError, match="already has a load"):
            target.load(staged(spark, [sale()]), arrival(1), "SRC1")
    same_ts_deliveries_df = listed(spark, [3, 4], load_ts=arrival(3))
    for per_commit in (1, 2):
        with pytest.raises(LoadOrderError, match="same time"):
            vault.load_deliveries(
                staged(spark, []), same_ts_deliveries_df, per_commit=per_commit
            )


def test_late_arriving_delivery_is_logged_without_blocking_others(vault):
    sales = [sale(1, city="Keizer"), sale(2), sale(3, sales=30)]
    load_sales(vault, sales[1:2])
    for _ in range(2):
        load_sales(vault, sales)
    log = tuples(vault.log(), "load_id", "status", "staged_rows", "loaded_rows")
    assert log == [(1, "late", 1, 0), (2, "loaded", 1, 1), (3, "loaded", 1, 1)]
    assert tuples(vault.tables().active_members(), "sales") == [(30,)]

    roll_back(vault, arrival(0))
    load_sales(vault, sales)
    assert tuples(vault.tables().active_members(), "sales") == [(10,), (30,)]


def test_load_rewrites_only_month_partitions_where_it_closes_members(vault):
    def list_satellite_dirs():
        return folders(vault.warehouse, RETAIL.satellite_table)

    load_sales(vault, [sale(1, report_period=OCTOBER)])
    october_dirs = list_satellite_dirs()
    load_sales(vault, [sale(2, report_period=NOVEMBER)])
    both_month_dirs = list_satellite_dirs()
    load_sales(vault, [sale(3, report_period=NOVEMBER)])
    assert list_satellite_dirs() == both_month_dirs > october_dirs
    load_sales(vault, [sale(4, report_period=NOVEMBER, sales=11)])
    assert list_satellite_dirs() & both_month_dirs == october_dirs


def test_load_is_atomic_and_resumable_after_crash(spark, vault, tmp_path):
    sales = [sale(1), sale(2, sales=20), sale(2, city="Keizer")]
    load_sales(vault, sales[:1])
    rows_before_crash = contents(vault)
    for table in (
        LOCATION.table,
        RETAIL.link_table,
        RETAIL.satellite_table,
        log_table(RETAIL),
    ):
        with pytest.raises(Crash):
            load_sales(
                Vault(CrashingWarehouse(vault.warehouse, after=table), RETAIL), sales
            )
        assert contents(vault) == rows_before_crash

    load_sales(vault, sales)
    reference_vault = Vault(Warehouse(spark, str(tmp_path / "undisturbed")), RETAIL)
    load_sales(reference_vault, sales)
    assert contents(vault) == contents(reference_vault)


def test_commit_batch_size_does_not_affect_imported_vault(spark, awkward_dir, tmp_path):
    data = RetailData(spark, awkward_dir)
    vaults = {
        size: Vault(Warehouse(spark, str(tmp_path / str(size))), RETAIL)
        for size in (5, 64)
    }
    for size, vault in vaults.items():
        vault.import_tables(data.vault)
        vault.load_deliveries(
            data.staged, data.deliveries, BadKeys.SET_ASIDE, per_commit=size
        )
    for table in (*RETAIL.tables, log_table(RETAIL), HASH_COLLISIONS):
        assert_same_rows(
            *(vault.warehouse.read(table).drop("commit") for vault in vaults.values())
        )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(1, 4), st.sampled_from("abcde"), st.sampled_from([None, 1, 2])
        ),
        min_size=20,
        max_size=40,
    ),
    per_commit=st.sampled_from([2, 64]),
)
def test_active_members_match_latest_delivery_per_link(
    spark, tmp_path_factory, rows, per_commit
):
    vault = Vault(Warehouse(spark, str(tmp_path_factory.mktemp("vault"))), RETAIL)
    load_sales(
        vault, [sale(n, city=c, quantity=q) for n, c, q in rows], per_commit=per_commit
    )

    latest_delivery = {
        city: max(n for n, c, _ in rows if c == city) for _, city, _ in rows
    }
    tables = vault.tables()
    active_rows = tuples(
        tables.resolve(tables.active_members(), LOCATION), "city", "quantity"
    )
    assert Counter(active_rows) == Counter(
        (c, q) for n, c, q in rows if n == latest_delivery[c]
    )
    checks = (
        audit.orphans,
        audit.wrong_hashes,
        audit.validity_overlaps,
        audit.misnumbered_members,
    )
    assert [check.__name__ for check in checks if not check(tables).isEmpty()] == []
