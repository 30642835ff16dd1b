"""Tests for the store details satellite of the location hub. All stores are synthetic."""

import pytest

from strongroom import Vault
from strongroom.retail.model import LOCATION, RETAIL, STORE_DETAILS, STORE_RECORDS
from strongroom.sources.records import from_records
from strongroom.vault.hub_satellite import load_hub_satellite
from strongroom.vault.quarantine import set_aside_table
from strongroom.vault.rekeying import rekey_in_place
from strongroom.vault.rollback import roll_back
from tests.sales import OPEN_END, DEFAULT_SALE, arrival, load_sales, sale
from tests.support import Crash, CrashingWarehouse, folders, tuples


def load_store_records(vault: Vault, *records: tuple[int, str | None, str]) -> None:
    """Load (export day, city, store name) records, treating later arguments as later updates."""
    rows = (
        DEFAULT_SALE
        | {"record_id": n, "load_ts": arrival(day), "city": city, "store_name": name}
        for n, (day, city, name) in enumerate(records)
    )
    records_df = from_records(vault.warehouse.spark, rows, STORE_RECORDS.schema)
    staged_df = records_df.selectExpr(
        "*", "load_ts AS s_load_dts", "'REG' AS s_load_source"
    )
    load_hub_satellite(vault, STORE_DETAILS, staged_df, "record_id")


def read_versions(vault: Vault) -> list[tuple]:
    versions_df = vault.tables().resolve(
        vault.warehouse.read(STORE_DETAILS.table), LOCATION
    )
    return tuples(versions_df, "city", "valid_from", "valid_to", "store_name")


def test_load_creates_versions_only_on_change_without_data_loss(vault):
    load_sales(vault, [sale(9)])
    sales_satellite_dirs = folders(vault.warehouse, RETAIL.satellite_table)
    initial = [
        (1, "Salem", "draft"),
        (1, "Salem", "A"),
        (1, "Keizer", "K"),
        (1, None, "nowhere"),
    ]
    updates = [
        (0, "Salem", "old"),
        (2, "Salem", "A"),
        (3, "Salem", "B"),
        (4, "Salem", "A"),
    ]
    for table in (LOCATION.table, STORE_DETAILS.table):
        with pytest.raises(Crash):
            load_store_records(
                Vault(CrashingWarehouse(vault.warehouse, table), RETAIL), *initial
            )
    assert read_versions(vault) == [] and vault.tables().hub(LOCATION).count() == 1

    for records in (initial, initial + updates, initial + updates):
        load_store_records(vault, *records)
    assert read_versions(vault) == [
        ("Keizer", arrival(1), OPEN_END, "K"),
        ("Salem", arrival(1), arrival(3), "A"),
        ("Salem", arrival(3), arrival(4), "B"),
        ("Salem", arrival(4), OPEN_END, "A"),
    ]
    hub_rows = tuples(vault.tables().hub(LOCATION), "city", "s_load_dts")
    assert hub_rows == [("Keizer", arrival(1)), ("Salem", arrival(9))]
    quarantined_rows = tuples(
        vault.warehouse.read(set_aside_table(STORE_DETAILS.table)),
        "store_name",
        "reason",
    )
    assert quarantined_rows == [("nowhere", "null_key"), ("old", "late")]
    assert folders(vault.warehouse, RETAIL.satellite_table) == sales_satellite_dirs


def test_versions_stay_consistent_after_rekeying_and_rollback(vault):
    load_store_records(vault, (1, "Salem", "A"), (2, "Salem", "wrong"))
    vault = rekey_in_place(vault)
    roll_back(vault, arrival(1))
    assert read_versions(vault) == [("Salem", arrival(1), OPEN_END, "A")]
    load_store_records(vault, (1, "Salem", "A"), (2, "Salem", "B"))
    assert [version[-1] for version in read_versions(vault)] == ["A", "B"]
