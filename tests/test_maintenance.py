"""Tests for the side effects and invariants of rollback, repair, archiving, rekeying and exports."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from strongroom import BadKeys, Vault, Warehouse
from strongroom.errors import ModelError
from strongroom.operators.staging import add_delivery_metadata
from strongroom.plans import checks, maintenance, marts, reads
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import (
    LOCATION,
    PRODUCT,
    RETAIL,
    SNAPSHOT_TIMES,
    STAGED_SALES,
)
from strongroom.session import run_concurrently
from strongroom.sources.records import from_records
from strongroom.vault import audit
from strongroom.vault.maintenance import (
    archive_closed,
    fix_overlapping_intervals,
    read_full_history,
)
from strongroom.vault.quarantine import quarantine_table
from strongroom.vault.rekeying import UNKEYED_LINKS, UNKEYED_MEMBERS, rekey
from strongroom.vault.restoring import repair_log_table, restore_lost_members
from strongroom.vault.rollback import roll_back
from strongroom.vault.single_table import load_legacy_satellite
from strongroom.vault.star_schema import dimension_table, export_star
from strongroom.vault.time_travel import point_in_time_table, write_point_in_time
from tests.sales import OCTOBER, OPEN_END, arrival, load_sales, listed, sale, staged
from tests.support import Crash, CrashingWarehouse, folders, tuples

HISTORY = [
    sale(1),
    sale(2, sales=20),
    sale(3, sales=30),
    sale(3, city="Keizer", segment="Home"),
]


def all_rows(vault: Vault) -> list[list[tuple]]:
    return [tuples(vault.warehouse.read(table)) for table in RETAIL.tables]


def test_rollback_restores_previous_state_and_allows_reload(vault):
    load_sales(vault, HISTORY[:2])
    rows_at_cutoff = all_rows(vault)
    load_sales(vault, HISTORY)
    latest_rows = all_rows(vault)

    with pytest.raises(Crash):
        roll_back(
            Vault(CrashingWarehouse(vault.warehouse, LOCATION.table), RETAIL),
            arrival(2),
        )
    assert all_rows(vault) == latest_rows
    for _ in range(2):
        roll_back(vault, arrival(2))
        assert all_rows(vault) == rows_at_cutoff
    load_sales(vault, HISTORY)
    assert all_rows(vault) == latest_rows


def test_rollback_does_not_rewrite_unaffected_months(vault):
    load_sales(vault, [sale(0, report_period=OCTOBER)])
    tables = (RETAIL.link_table, RETAIL.satellite_table)
    october_dirs = {table: folders(vault.warehouse, table) for table in tables}
    load_sales(vault, HISTORY)
    roll_back(vault, arrival(1))
    assert all(
        october_dirs[table] < folders(vault.warehouse, table) for table in tables
    )
    assert tuples(vault.tables().satellite, "sales", "is_active") == [
        (10, True),
        (10, True),
    ]


def test_archiving_does_not_drop_or_duplicate_rows(vault):
    load_sales(vault, HISTORY)
    for table in (RETAIL.archive_table, RETAIL.satellite_table):
        with pytest.raises(Crash):
            archive_closed(
                Vault(CrashingWarehouse(vault.warehouse, table), RETAIL), arrival(3)
            )
    assert tuples(read_full_history(vault), "tier") == [("live",)] * 4
    for _ in range(2):
        archive_closed(vault, before=arrival(3))
    tiers = tuples(read_full_history(vault), "tier", "sales")
    assert tiers == [("archive", 10), ("live", 10), ("live", 20), ("live", 30)]


def test_rollback_reactivates_archived_version(vault):
    load_sales(vault, HISTORY)
    archive_closed(vault, before=arrival(9))
    roll_back(vault, arrival(2))
    history = tuples(read_full_history(vault), "tier", "sales", "is_active")
    assert history == [("archive", 10, False), ("live", 20, True)]


def test_archiving_preserves_historical_query_results(spark, vault):
    as_of = [arrival(1), arrival(2)]
    queries = [
        *(
            partial(job, as_of=as_of)
            for job in (reads.sat_as_of, reads.pit_table, marts.mart_as_of)
        ),
        partial(reads.key_totals_as_of, keys=[("segment", "Consumer")], as_of=as_of),
        partial(maintenance.vault_rollback, cutoff=arrival(1)),
        *(
            reads.sat_history,
            checks.check_unique,
            checks.check_orphans,
            checks.check_lost_members,
        ),
    ]

    def run_queries() -> list[list[tuple]]:
        tasks = (partial(query, spark, vault.warehouse.root) for query in queries)
        return list(map(tuples, run_concurrently(spark, tasks)))

    load_sales(vault, [*HISTORY, sale(1, sales=11)])
    vault.warehouse.publish(STAGED_SALES, staged(spark, []))
    results_before = run_queries()
    assert results_before[3] == [(1, 1, 2, 21, 2), (2, 1, 1, 20, 1)]
    archive_closed(vault, before=arrival(9))
    assert vault.tables().satellite.filter("NOT is_active").isEmpty()
    assert run_queries() == results_before


def test_permanently_rolled_back_delivery_is_not_reloaded(vault):
    load_sales(vault, HISTORY[:2])
    roll_back(vault, arrival(1), for_good=True)
    roll_back(vault, arrival(0))
    load_sales(vault, HISTORY[:3])
    assert tuples(vault.log(), "load_id", "status") == [
        (1, "loaded"),
        (2, "undone"),
        (3, "loaded"),
    ]
    assert tuples(vault.tables().history, "sales", "is_active") == [
        (10, False),
        (30, True),
    ]


def test_rekey_migrates_archive_load_log_and_quarantine(spark, vault, tmp_path):
    load_sales(vault, [*HISTORY, sale(2, city=None)], bad_keys=BadKeys.SET_ASIDE)
    archive_closed(vault, before=arrival(3))
    rekeyed = rekey(vault.tables(), Warehouse(spark, str(tmp_path / "new")))
    cols = ["tier", "valid_from", "valid_to", "sales"]
    assert tuples(read_full_history(rekeyed), *cols) == tuples(
        read_full_history(vault), *cols
    )
    assert tuples(rekeyed.log(), "load_id") == [(1,), (2,), (3,)]
    assert tuples(rekeyed.warehouse.read(quarantine_table(RETAIL)), "delivery_id") == [
        (2,)
    ]
    assert audit.orphans(rekeyed.tables()).isEmpty()


def test_restores_lost_members_atomically_from_archive(spark, vault):
    initial_sales = [sale(1, sales=amount) for amount in (1, 2, 3)]
    sales = [
        *initial_sales,
        sale(2, sales=1),
        sale(2, sales=4),
        sale(1, city="Keizer"),
        sale(3, city="Keizer"),
    ]
    staged_df = add_delivery_metadata(staged(spark, sales), listed(spark, [1, 2, 3]))
    legacy_df = load_legacy_satellite(vault.warehouse, vault.tables(), staged_df)
    vault.overwrite({RETAIL.satellite_table: legacy_df})
    archive_closed(vault, before=arrival(9))

    source_df = staged_df.filter("delivery_id < 3")
    with pytest.raises(Crash):
        restore_lost_members(
            Vault(CrashingWarehouse(vault.warehouse, RETAIL.archive_table), RETAIL),
            source_df,
        )
    assert tuples(vault.tables().satellite, "sales") == [(4,)]
    for _ in range(2):
        restore_lost_members(vault, source_df)
    assert tuples(vault.tables().satellite, "sales", "valid_to") == [
        (1, OPEN_END),
        (4, OPEN_END),
    ]
    assert tuples(
        vault.warehouse.read(repair_log_table(RETAIL)),
        "outcome",
        "sub_id",
        "former_valid_to",
    ) == [
        ("removed", 3, arrival(2)),
        ("restored", 1, arrival(2)),
        ("unknown", 1, arrival(3)),
    ]


def test_repair_removes_validity_overlaps(spark, vault, awkward_dir):
    source_tables = RetailData(spark, awkward_dir).vault
    vault.import_tables(source_tables)
    fix_overlapping_intervals(vault)
    assert not audit.validity_overlaps(source_tables).isEmpty()
    assert audit.validity_overlaps(vault.tables()).isEmpty()


def test_rekey_migrates_or_quarantines_every_link_and_member(
    spark, warehouse, awkward_dir
):
    old = RetailData(spark, awkward_dir).vault
    new = rekey(old, warehouse).tables()
    compare_cols = old.satellite.drop(RETAIL.link_hash).columns
    members_df = new.satellite.unionByName(warehouse.read(UNKEYED_MEMBERS))
    assert tuples(members_df, *compare_cols) == tuples(old.satellite, *compare_cols)
    assert (
        0 < new.link.count() == old.link.count() - warehouse.read(UNKEYED_LINKS).count()
    )
    assert audit.orphans(new).filter("problem != 'no_members'").isEmpty()
    assert audit.wrong_hashes(new).filter("sub_id IS NULL").isEmpty()


def test_rekeyed_vault_loads_without_hash_collisions(spark, vault, tmp_path):
    first = sale(1, category="a", sub_category="b~c")
    load_sales(vault, [first])
    rekeyed = rekey(vault.tables(), Warehouse(spark, str(tmp_path / "new")))
    load_sales(
        rekeyed,
        [first, first | {"delivery_id": 2}, sale(2, category="a~b", sub_category="c")],
    )
    tables = rekeyed.tables()
    members = tuples(
        tables.resolve(tables.active_members(), PRODUCT), "category", "valid_from"
    )
    assert members == [("a", arrival(1)), ("a~b", arrival(2))]


def test_rekeyed_warehouse_persists_hash_scheme(spark, vault, tmp_path):
    load_sales(vault, [sale(1)])
    target = rekey(vault.tables(), Warehouse(spark, str(tmp_path / "new"))).warehouse
    with pytest.raises(ModelError, match="256 bits, not 128"):
        load_sales(Vault(target, RETAIL), [sale(2)])
    load_sales(Vault.open(target, RETAIL), [sale(2)])
    assert target.read(RETAIL.link_table).count() == 1
    assert checks.check_stored_hashes(spark, target.root).isEmpty()


def test_star_schema_export_has_referential_integrity(spark, warehouse, awkward_dir):
    source_tables = RetailData(spark, awkward_dir).vault
    fact_df = export_star(source_tables, warehouse, F.count("*").alias("members"))
    for hub in RETAIL.hubs:
        dimension_ids = tuples(warehouse.read(dimension_table(hub)), f"{hub.name}_id")
        assert dimension_ids == [
            (i,) for i in range(source_tables.hub(hub).count() + 1)
        ]
        assert set(tuples(fact_df, f"{hub.name}_id")) <= set(dimension_ids)


def test_point_in_time_write_overwrites_only_requested_snapshots(spark, vault):
    def write_snapshots(times: dict[int, datetime]) -> None:
        rows = (
            {"snapshot_id": snapshot_id, "as_of": ts}
            for snapshot_id, ts in times.items()
        )
        snapshots_df = from_records(spark, rows, SNAPSHOT_TIMES.schema)
        write_point_in_time(vault.tables(), snapshots_df, vault.warehouse)

    load_sales(vault, HISTORY[:3])
    table = point_in_time_table(RETAIL)
    write_snapshots({1: arrival(1), 2: arrival(2), 3: arrival(3)})
    first_snapshot_dirs = folders(vault.warehouse, table, [1])
    write_snapshots({2: arrival(3), 3: datetime(2000, 1, 1, tzinfo=UTC)})
    assert tuples(vault.warehouse.read(table), "snapshot_id", "versions_so_far") == [
        (1, 1),
        (2, 3),
    ]
    assert folders(vault.warehouse, table, [1]) == first_snapshot_dirs
