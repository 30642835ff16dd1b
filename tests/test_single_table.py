"""Tests for standalone hub, link and satellite loads and the three satellite reload strategies."""

import pytest
from pyspark.sql import functions as F

from strongroom.operators.staging import add_delivery_metadata
from strongroom.retail.model import LOCATION, RETAIL, SEGMENT
from strongroom.vault.load_log import satellite_log_table
from strongroom.vault.quarantine import null_key_table, set_aside_table
from strongroom.vault.sender_order import history_table, load_in_export_order
from strongroom.vault.single_table import (
    load_hubs,
    load_legacy_satellite,
    load_link,
    load_satellite,
)
from tests.sales import OPEN_END, arrival, listed, sale, staged
from tests.support import folders, tuples

AMOUNTS = {"Z": 5, "A": 10, "B": 20, "C": 30}
# Each case lists one link's deliveries, then the expected (active members, stored row count)
# for the standard strategy and for the legacy strategy.
RELOADS = [
    (["AB"], ("AB", 2), ("AB", 2)),
    (["AB", "AB"], ("AB", 2), ("", 2)),
    (["AB", "AC"], ("AC", 4), ("C", 3)),
    (["AB", "AC", "AC"], ("AC", 4), ("A", 4)),
    (["AB", "A"], ("A", 3), ("", 2)),
    (["AB", "ABC"], ("ABC", 5), ("C", 3)),
    (["AB", "ZAB"], ("ZAB", 5), ("ZAB", 5)),
    (["A", "AA"], ("AA", 3), ("A", 2)),
    (["A", "B", "A"], ("A", 3), ("A", 3)),
]


def stamped(spark, sales):
    return add_delivery_metadata(staged(spark, sales), listed(spark, range(1, 4)))


@pytest.fixture
def reloads(spark):
    """Return staged rows for all cases, with one link per case and the case index in `quantity`."""
    sales = [
        sale(
            delivery_id, city=f"case {case_id}", quantity=case_id, sales=AMOUNTS[letter]
        )
        for case_id, (deliveries, *_) in enumerate(RELOADS)
        for delivery_id, letters in enumerate(deliveries, 1)
        for letter in letters
    ]
    return stamped(spark, sales)


def outcomes(satellite_df) -> list[tuple[str, int]]:
    letter_by_amount = {amount: letter for letter, amount in AMOUNTS.items()}
    active_members = [""] * len(RELOADS)
    row_counts = [0] * len(RELOADS)
    for case_id, amount, is_active in tuples(
        satellite_df, "quantity", "sales", "is_active"
    ):
        active_members[case_id] += letter_by_amount[amount] * is_active
        row_counts[case_id] += 1
    return list(zip(active_members, row_counts, strict=True))


def test_standard_reload_replaces_entire_member_set(vault, reloads):
    load_satellite(vault, reloads.filter("delivery_id = 1"))
    for _ in range(2):
        load_satellite(vault, reloads)
        assert outcomes(vault.tables().satellite) == [
            expected for _, expected, _ in RELOADS
        ]


def test_late_delivery_is_logged_and_quarantined(spark, vault):
    staged_df = stamped(spark, [sale(1, city="Keizer"), sale(2), sale(3, sales=30)])
    load_satellite(vault, staged_df.filter("delivery_id = 2"))
    for _ in range(2):
        load_satellite(vault, staged_df)
    log_df, quarantined_df = (
        vault.warehouse.read(get_table(RETAIL.satellite_table))
        for get_table in (satellite_log_table, set_aside_table)
    )
    assert tuples(log_df.filter("status = 'late'"), "s_load_dts", "staged_rows") == [
        (arrival(1), 1)
    ]
    assert tuples(quarantined_df, "city", "reason") == [("Keizer", "late")]
    assert tuples(vault.tables().satellite, "sales", "is_active") == [
        (10, False),
        (30, True),
    ]


def test_reload_moves_links_out_of_null_shard_and_later_loads_do_not_rewrite_it(
    spark, vault
):
    table = RETAIL.satellite_table
    changed_later = [
        sale(1, city="Bend"),
        sale(2, city="Bend"),
        sale(3, city="Bend", sales=30),
    ]
    staged_df = stamped(
        spark, [sale(1), sale(1, city="Keizer"), sale(2, sales=20), *changed_later]
    )
    load_satellite(vault, staged_df.filter("delivery_id = 1"))
    vault.overwrite({table: vault.tables().satellite})
    load_satellite(vault, staged_df.filter("delivery_id <= 2"))
    assert vault.warehouse.read(table, [None]).count() == 1
    null_shard_dirs = folders(vault.warehouse, table, [None])
    load_satellite(vault, staged_df)
    assert folders(vault.warehouse, table, [None]) == null_shard_dirs
    assert tuples(vault.tables().satellite.filter("is_active"), "sales") == [
        (10,),
        (20,),
        (30,),
    ]


def test_legacy_reload_deactivates_unchanged_members_in_separate_table(vault, reloads):
    legacy_df = load_legacy_satellite(vault.warehouse, vault.tables(), reloads)
    assert outcomes(legacy_df) == [expected for *_, expected in RELOADS]
    assert vault.tables().satellite.isEmpty()


def test_hub_load_skips_only_own_null_keys_and_keeps_first_load_timestamp(spark, vault):
    staged_df = stamped(spark, [sale(1, city=None), sale(2), sale(3, segment="")])
    for _ in range(2):
        load_hubs(vault, staged_df, [LOCATION, SEGMENT])
    assert tuples(vault.tables().hub(LOCATION), "city", "s_load_dts") == [
        ("Salem", arrival(2))
    ]
    segments = tuples(vault.tables().hub(SEGMENT), "segment", "s_load_dts")
    assert segments == [("", arrival(3)), ("Consumer", arrival(1))]


def test_link_load_is_idempotent_for_link_and_quarantine_tables(spark, vault):
    staged_df = stamped(spark, [sale(1, city=None), sale(2), sale(3)])
    for _ in range(2):
        load_link(vault, staged_df)
    assert tuples(vault.tables().link, "s_load_dts") == [(arrival(2),)]
    assert tuples(vault.warehouse.read(null_key_table(RETAIL)), "delivery_id") == [(1,)]


@pytest.mark.parametrize("first_run", [(1, 2), (1, 3), (2, 3)])
def test_late_export_splits_identical_exports_into_separate_versions(
    spark, vault, first_run
):
    staged_df = staged(spark, [sale(1, sales=10), sale(2, sales=10), sale(3, sales=30)])
    late_export_ts = arrival(1).replace(hour=12)
    extracted_at = F.when(F.col("delivery_id") == 3, F.lit(late_export_ts))
    deliveries_df = listed(spark, [1, 2, 3]).withColumn("extracted_at", extracted_at)
    load_in_export_order(
        vault, staged_df, deliveries_df.filter(F.col("delivery_id").isin(*first_run))
    )
    for _ in range(2):
        load_in_export_order(vault, staged_df, deliveries_df)
    history_df = vault.warehouse.read(history_table(RETAIL))
    assert tuples(
        history_df, "valid_from", "valid_to", "delivery_id", "sales", "is_active"
    ) == [
        (arrival(1), late_export_ts, 1, 10, False),
        (late_export_ts, arrival(2), 3, 30, False),
        (arrival(2), OPEN_END, 2, 10, True),
    ]
