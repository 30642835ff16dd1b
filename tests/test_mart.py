"""Tests for profit mart metrics, strict builds, incremental refreshes and end-to-end runs."""

from decimal import Decimal

import pytest

from strongroom import Vault, Warehouse
from strongroom.errors import MartBlockedError
from strongroom.retail.mart import (
    FULL_DISCOUNTS,
    MART_OVERFLOWS,
    PROFIT_MART,
    build_profit_mart,
    read_mart,
    rebuild_mart,
    refresh_mart,
)
from strongroom.retail.model import CALENDAR, LOCATION, RETAIL
from strongroom.retail.monthly_run import LANDING_DIR, load_export, run_warehouse
from strongroom.retail.staging import REJECTED_LINES, STAGED_LINES
from strongroom.sources.views import publish_views
from strongroom.vault.rollback import roll_back
from tests.sales import (
    EXPORT_CSV,
    HEADER,
    NOVEMBER,
    OCTOBER,
    arrival,
    csv_line,
    load_sales,
    listed,
    sale,
)
from tests.support import Crash, CrashingWarehouse, assert_same_rows, folders, tuples

RESULT_COLUMNS = ["postal_code", "profit", "cost_price", "sales", "amount_discount"]
EXPECTED_EXPORT_ROWS = [
    ("05401", 33, 60, 290, 200),
    ("97301", 21, 199, 220, Decimal("44.2857")),
]
FULL_DISCOUNT_SALES = [sale(2, postal_code="free", discount=1)]
OVERFLOW_SALES = [sale(2, postal_code="huge", sales=6e11, profit=None)] * 2


def test_export_loads_end_to_end_and_identical_reload_preserves_mart(
    spark, vault, tmp_path
):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT_CSV)
    for day in (1, 1, 2):
        mart_df = load_export(
            spark, str(path), vault.warehouse.root, NOVEMBER, arrival(day)
        )
        assert tuples(mart_df, *RESULT_COLUMNS) == EXPECTED_EXPORT_ROWS
    assert [vault.warehouse.read(table).count() for table in RETAIL.tables] == [
        3,
        2,
        2,
        2,
        1,
        3,
        7,
    ]
    assert vault.warehouse.read(STAGED_LINES).count() == 14


def test_monthly_run_loads_deliveries_incrementally(spark, vault, tmp_path):
    # The truncated line and the empty city are synthetic bad records.
    files = {
        1: f"{EXPORT_CSV}cut,off\n",
        2: f"{HEADER}\n{csv_line(city='')}\n{csv_line()}\n",
    }
    files[3] = f"{HEADER}\n{csv_line(city='Keizer', sales=60, profit=5)}\n"
    for delivery_id, content in files.items():
        path = (
            tmp_path
            / LANDING_DIR
            / f"delivery_id={delivery_id}"
            / f"file_id={delivery_id}.csv"
        )
        path.parent.mkdir(parents=True)
        path.write_text(content)

    def run_pipeline(delivery_ids):
        listed(spark, delivery_ids).write.parquet(
            f"{tmp_path}/deliveries.parquet", "overwrite"
        )
        return run_warehouse(spark, str(tmp_path), vault.warehouse.root)

    assert tuples(run_pipeline([1, 2]), *RESULT_COLUMNS) == EXPECTED_EXPORT_ROWS
    for _ in range(2):
        assert tuples(run_pipeline([1, 2, 3]), "sales") == [(230,), (290,)]
    statuses = tuples(vault.log(), "load_id", "status")
    assert statuses == [(1, "loaded"), (2, "rejected"), (3, "loaded")]
    assert tuples(vault.warehouse.read(REJECTED_LINES), "raw_line") == [("cut,off",)]


def test_discount_amounts_are_rounded_once_after_summing(vault):
    load_sales(
        vault, [sale(city=city, sales="0.0001", discount=0.25) for city in "abc"]
    )
    assert tuples(build_profit_mart(vault.tables()), "amount_discount") == [
        (Decimal("0.0001"),)
    ]


def test_non_strict_build_reports_full_discounts_and_overflows(vault):
    load_sales(vault, [sale(1), *FULL_DISCOUNT_SALES, *OVERFLOW_SALES])
    for _ in range(2):
        mart_df = rebuild_mart(vault.tables(), vault.warehouse)
    assert tuples(mart_df, "postal_code", "sales", "amount_discount") == [
        ("97301", 10, 0),
        ("free", 10, None),
        ("huge", None, 0),
    ]
    full_discounts_df, overflows_df = map(
        vault.warehouse.read, (FULL_DISCOUNTS, MART_OVERFLOWS)
    )
    assert tuples(full_discounts_df.drop(RETAIL.link_hash)) == [
        (NOVEMBER, 1, arrival(2), 10)
    ]
    assert tuples(overflows_df, "postal_code", "overflows") == [("huge", "sales")]


@pytest.mark.parametrize(
    "blocker", [FULL_DISCOUNT_SALES, OVERFLOW_SALES], ids=["division", "overflow"]
)
def test_blocked_or_failed_build_preserves_existing_mart(vault, blocker):
    load_sales(vault, [sale(1)])
    rows_before = tuples(rebuild_mart(vault.tables(), vault.warehouse, strict=True))
    load_sales(vault, blocker)
    with pytest.raises(MartBlockedError):
        rebuild_mart(vault.tables(), vault.warehouse, strict=True)
    with pytest.raises(Crash):
        rebuild_mart(
            vault.tables(), CrashingWarehouse(vault.warehouse, after=PROFIT_MART)
        )
    assert tuples(read_mart(vault.warehouse)) == rows_before


def test_refresh_overwrites_only_loaded_months_and_matches_full_rebuild(vault):
    load_sales(
        vault,
        [sale(1, report_period=month, discount=1) for month in (OCTOBER, NOVEMBER)],
    )
    assert refresh_mart(vault) is None
    october_dirs = folders(vault.warehouse, PROFIT_MART, [OCTOBER])

    load_sales(vault, [sale(2, sales=25), sale(2, postal_code="97302")])
    assert refresh_mart(vault) == [NOVEMBER]
    assert refresh_mart(vault) == []
    assert folders(vault.warehouse, PROFIT_MART, [OCTOBER]) == october_dirs
    assert_same_rows(read_mart(vault.warehouse), build_profit_mart(vault.tables()))
    assert tuples(vault.warehouse.read(FULL_DISCOUNTS), "report_period") == [(OCTOBER,)]


def test_refresh_removes_stale_group(spark, vault, tmp_path):
    load_sales(vault, [sale(1)])
    incomplete = Vault(Warehouse(spark, str(tmp_path / "damaged")), RETAIL)
    incomplete.import_tables(
        vault.tables(), [t for t in RETAIL.tables if t.name != "hub_location"]
    )
    refresh_mart(incomplete)
    assert tuples(incomplete.warehouse.read(PROFIT_MART), "postal_code") == [(None,)]
    load_sales(incomplete, [sale(2)])
    assert refresh_mart(incomplete) == [NOVEMBER]
    assert tuples(incomplete.warehouse.read(PROFIT_MART), "postal_code") == [("97301",)]


def test_refresh_recomputes_months_affected_by_late_arriving_hub_row(vault):
    september = OCTOBER.replace(month=9)
    load_sales(
        vault,
        [
            sale(1, report_period=september, city="Keizer"),
            sale(1, report_period=OCTOBER),
        ],
    )
    vault.overwrite(
        {LOCATION.table: vault.tables().hub(LOCATION).filter("city = 'Keizer'")}
    )
    refresh_mart(vault)
    load_sales(vault, [sale(2, report_period=NOVEMBER)])
    assert refresh_mart(vault) == [OCTOBER, NOVEMBER]
    assert refresh_mart(vault) == []
    assert_same_rows(read_mart(vault.warehouse), build_profit_mart(vault.tables()))


def test_refresh_moves_resolved_rows_out_of_null_month(vault):
    load_sales(vault, [sale(1, report_period=OCTOBER), sale(1, city="Keizer")])
    vault.overwrite({CALENDAR.table: vault.tables().hub(CALENDAR).limit(0)})
    refresh_mart(vault)
    load_sales(vault, [sale(2, sales=5)])
    assert refresh_mart(vault) == [NOVEMBER, None]
    assert tuples(read_mart(vault.warehouse), "report_period", "sales") == [
        (NOVEMBER, 15),
        (None, 10),
    ]


def test_published_view_exposes_only_committed_refreshes(spark, vault):
    load_sales(vault, [sale(1)])
    refresh_mart(vault)
    publish_views(vault.warehouse)
    load_sales(vault, [sale(2, sales=20)])
    with pytest.raises(Crash):
        refresh_mart(
            Vault(CrashingWarehouse(vault.warehouse, after=PROFIT_MART), RETAIL)
        )
    assert tuples(spark.table("cdm.profit"), "sales") == [(10,)]
    refresh_mart(vault)
    assert tuples(spark.table("cdm.profit"), "sales") == [(20,)]
    assert spark.catalog.getDatabase("dds").description.startswith("Data Vault")


def test_refresh_after_rollback_triggers_full_rebuild(vault):
    load_sales(vault, [sale(1, report_period=OCTOBER), sale(2, report_period=NOVEMBER)])
    refresh_mart(vault)
    roll_back(vault, arrival(1))
    assert refresh_mart(vault) is None
    assert tuples(vault.warehouse.read(PROFIT_MART), "report_period") == [(OCTOBER,)]
