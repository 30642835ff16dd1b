"""Small test cases with hand-calculated expected results. All sales data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from strongroom import Vault, Warehouse
from strongroom.plans import changes, checks, locations, marts, reads, reports, staging
from strongroom.retail.model import (
    DELIVERIES,
    PRODUCT,
    RETAIL,
    STAGED_SALES,
    STORE_RECORDS,
)
from strongroom.sources.records import from_records
from tests.sales import (
    NOVEMBER,
    DEFAULT_SALE,
    arrival,
    load_sales,
    listed,
    sale,
    staged,
)
from tests.support import tuples

LAST_JANUARY = date(2024, 1, 1)
DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
MARCH = date(2025, 3, 1)


def md5_hex(*parts: object) -> str:
    return md5("~".join(map(str, parts)).encode()).hexdigest()


def store(city: str, postal_code: str = "97301") -> str:
    return md5_hex("US", "West", "Oregon", city, postal_code)


def link(city: str) -> str:
    other_hub_keys = (
        ("Furniture", "Chairs"),
        ("Consumer",),
        ("Standard",),
        (NOVEMBER,),
    )
    return md5_hex(store(city), *(md5_hex(*key) for key in other_hub_keys))


@pytest.fixture(scope="module")
def reloaded(spark, tmp_path_factory) -> str:
    """Build a warehouse with five listed deliveries for one month and return its root path.

    Only the first two are loaded into the vault. Salem has sales of (10, 10) in delivery 1,
    changes to (10, 20) in delivery 2 and reverts in delivery 3. Keizer is missing from delivery 2.
    Delivery 4 duplicates delivery 1. Delivery 5 is partial, with Bend and a row with a null city.
    """
    baseline = [{"sales": 10}, {"sales": 10}, {"city": "Keizer", "sales": None}]
    sales = [
        sale(delivery_id, **values) for delivery_id in (1, 3, 4) for values in baseline
    ]
    sales += [sale(2, sales=10), sale(2, sales=20), sale(9, city="Unlisted")]
    sales += [sale(5, city=" Bend", sales=9), sale(5, city=None)]
    vault = Vault(Warehouse(spark, str(tmp_path_factory.mktemp("reloaded"))), RETAIL)
    load_sales(vault, [row for row in sales if row["delivery_id"] <= 2])
    vault.warehouse.publish(STAGED_SALES, staged(spark, sales))
    deliveries_df = listed(spark, range(1, 5)).union(listed(spark, [5], is_full=False))
    vault.warehouse.publish(DELIVERIES, deliveries_df)
    return vault.warehouse.root


@pytest.fixture(scope="module")
def trading(spark, tmp_path_factory) -> str:
    """Build a warehouse with three stores over four non-contiguous months and return its root path.

    The product sold in Bend is deleted from the product hub, leaving an orphaned link.
    """
    fields = ("report_period", "city", "sales", "quantity", "discount", "profit")
    chair_sales = [
        (LAST_JANUARY, "Salem", 100, 1, 0, 20),
        (LAST_JANUARY, "Keizer", 300, 1, 0, 10),
        (DECEMBER, "Salem", 100, 2, 0.5, -5),
        (JANUARY, "Salem", 150, 4, 0.5, -5),
        (MARCH, "Salem", 1500, 3, 0.5, -1),
    ]
    sales = [sale(**dict(zip(fields, values, strict=True))) for values in chair_sales]
    bend_fields = {
        "city": "Bend",
        "postal_code": "97701",
        "category": "Lost",
        "report_period": JANUARY,
    }
    sales.append(sale(sales=50, quantity=None, discount=1, profit=-5, **bend_fields))
    vault = Vault(Warehouse(spark, str(tmp_path_factory.mktemp("trading"))), RETAIL)
    load_sales(vault, sales)
    vault.overwrite(
        {PRODUCT.table: vault.tables().hub(PRODUCT).filter("category != 'Lost'")}
    )
    return vault.warehouse.root


def test_change_summary_counts_links_by_change_type(spark, reloaded):
    assert tuples(changes.delivery_change_summary(spark, reloaded)) == [
        (1, 2, 0, 0, 0, 0),
        (2, 0, 0, 1, 0, 1),
        (3, 0, 1, 1, 1, 0),
        (4, 0, 2, 0, 0, 0),
        (5, 1, 0, 0, 0, 2),
    ]


def test_change_feed_counts_duplicates_and_ignores_absent_links(spark, reloaded):
    change_feed = tuples(
        changes.member_change_feed(spark, reloaded),
        "delivery_id",
        "sales",
        "copies_change",
    )
    assert change_feed == [
        (1, 10, 2),
        (1, None, 1),
        (2, 10, -1),
        (2, 20, 1),
        (3, 10, 1),
        (3, 20, -1),
        (5, 9, 1),
    ]


def test_resend_references_earliest_identical_delivery(spark, reloaded):
    resends = tuples(changes.delivery_resends(spark, reloaded))
    assert resends == [
        (1, 3, 2, None),
        (2, 2, 2, None),
        (3, 3, 2, 1),
        (4, 3, 2, 1),
        (5, 2, 2, None),
    ]


def test_only_full_delivery_ends_link_effectivity(spark, reloaded):
    assert set(tuples(changes.link_effectivity(spark, reloaded))) == {
        (link("Salem"), arrival(1), None, 1, None),
        (link("Keizer"), arrival(1), arrival(2), 1, 2),
        (link("Keizer"), arrival(3), None, 3, None),
        (link(" Bend"), arrival(5), None, 5, None),
    }


def test_restatements_report_reloaded_keys_with_changed_totals(spark, reloaded):
    assert tuples(changes.mart_restatements(spark, reloaded)) == [
        (2, NOVEMBER, "97301", 1, 20, 30, 2, 2),
        (3, NOVEMBER, "97301", 2, 30, 20, 3, 3),
    ]


def test_reconciliation_compares_vault_with_latest_delivery_per_link(spark, reloaded):
    assert set(tuples(changes.stage_vault_reconciliation(spark, reloaded))) == {
        (link("Salem"), "different", 2, 2, 20, 30, 2, 2),
        (link("Keizer"), "equal", 1, 1, 0, 0, 1, 1),
        (link(" Bend"), "only_staged", 1, 0, 9, 0, 1, 0),
    }


def test_duplicate_lookup_keys_do_not_duplicate_links(spark, reloaded):
    keys = [("segment", "Consumer")] * 2 + [
        ("segment", "consumer"),
        ("Segment", "Consumer"),
    ]
    keys += [
        ("location", "US", "West", "Oregon", "Keizer", "97301"),
        ("ship_mode",),
        ("calendar", None),
    ]
    matched_df = reads.link_lookup(spark, reloaded, keys)
    assert set(tuples(matched_df, "hub_name", RETAIL.link_hash, "requests")) == {
        ("segment", link("Salem"), 2),
        ("segment", link("Keizer"), 2),
        ("location", link("Keizer"), 1),
    }


def test_as_of_reads_include_version_at_exact_load_timestamp(spark, reloaded):
    epsilon = timedelta(microseconds=1)
    timestamps = [arrival(1) - epsilon, arrival(1), arrival(2) - epsilon, arrival(2)]
    totals = tuples(
        reads.key_totals_as_of(spark, reloaded, [("segment", "Consumer")], timestamps)
    )
    assert totals == [
        (1, 0, 0, None, None),
        (2, 2, 3, 20, 3),
        (3, 2, 3, 20, 3),
        (4, 2, 3, 30, 3),
    ]
    mart = tuples(
        marts.mart_as_of(spark, reloaded, timestamps),
        "snapshot_id",
        "sales",
        "cost_price",
    )
    assert mart == [(2, 20, 18), (3, 20, 18), (4, 30, 28)]


def test_history_version_numbers_start_at_one_per_link(spark, reloaded):
    assert tuples(
        reads.sat_history(spark, reloaded), "version_no", "sales", "valid_to"
    ) == [
        (1, 10, "2025-12-03 00:00:00"),
        (1, 10, "2025-12-03 00:00:00"),
        (1, None, "9999-12-31 23:59:59"),
        (2, 10, "9999-12-31 23:59:59"),
        (2, 20, "9999-12-31 23:59:59"),
    ]


def test_profile_uses_numeric_ordering_and_detects_whitespace_padding(spark, reloaded):
    profile_df = staging.stage_profile(spark, reloaded).filter("delivery_id = 5")
    assert tuples(profile_df.filter("column_name IN ('city', 'sales')")) == [
        (5, "city", 1, 1, " Bend", " Bend", 5, 1),
        (5, "sales", 0, 2, "9.0000", "10.0000", None, None),
    ]


def test_not_null_check_fails_delivery_only_for_null_keys(spark, reloaded):
    counts_df = checks.check_not_null(spark, reloaded)
    assert tuples(counts_df.filter("null_rows > 0")) == [(5, "city", 1, 2, False)]
    assert tuples(counts_df.groupBy("delivery_ok").count()) == [(False, 10), (True, 50)]


def test_uniqueness_check_treats_nulls_as_equal(spark, reloaded):
    assert tuples(checks.check_unique(spark, reloaded).filter("repeated_keys > 0")) == [
        ("sat_sales_agg_metrics", "member", 5, 3, 2, 2),
        ("stg_agg_sales", "grain", 14, 10, 4, 2),
        ("stg_agg_sales", "row", 14, 11, 3, 2),
    ]


def test_cube_distinguishes_null_key_from_subtotal(spark, trading):
    cube_df = reports.profit_cube(spark, trading).filter("rolled_up IN (11, 15)")
    assert tuples(
        cube_df, "rolled_up", "category", "members", "sales", "amount_discount"
    ) == [
        (11, "Furniture", 5, 2150, 1750),
        (11, None, 1, 50, None),
        (15, None, 6, 2200, 1750),
    ]


def test_geo_rollup_computes_share_of_parent_level(spark, trading):
    rollup_df = reports.profit_geo_rollup(spark, trading, [JANUARY])
    assert tuples(
        rollup_df, "geo_level", "city", "locations", "sales", "parent_share"
    ) == [
        (0, None, 2, 200, None),
        *((level, None, 2, 200, 1) for level in (1, 2, 3)),
        (4, "Bend", 1, 50, 0.25),
        (4, "Salem", 1, 150, 0.75),
    ]


def test_loss_ranking_breaks_ties_by_postal_code(spark, trading):
    top_losses = tuples(
        reports.top_loss_makers(spark, trading, top=1),
        "report_period",
        "postal_code",
        "profit",
    )
    assert top_losses == [
        (DECEMBER, "97301", -5),
        (JANUARY, "97301", -5),
        (MARCH, "97301", -1),
    ]


def test_monthly_trend_does_not_forward_fill_missing_months(spark, trading):
    trend_df = reports.profit_month_trend(spark, trading).filter(
        "postal_code = '97301'"
    )
    assert tuples(trend_df.drop("postal_code", "category", "sales")) == [
        (LAST_JANUARY, 30, None, None, 30, 30),
        (DECEMBER, -5, None, None, 25, -5),
        (JANUARY, -5, -5, 30, -5, -10),
        (MARCH, -1, None, None, -6, -6),
    ]


def test_profit_bridge_effects_sum_to_profit_change(spark, trading):
    bridge = tuples(reports.profit_bridge(spark, trading))
    assert bridge == [("Furniture", "Chairs", JANUARY, -5, -5, -100, 50, 55, -5)]


def test_month_without_sales_ends_loss_streak(spark, trading):
    assert tuples(reports.loss_streaks(spark, trading)) == [
        ("97301", "Furniture", DECEMBER, JANUARY, 2, -10, DECEMBER),
        ("97301", "Furniture", MARCH, MARCH, 1, -1, MARCH),
    ]


def test_like_for_like_growth_separates_new_and_lost_stores(spark, trading):
    growth = tuples(reports.like_for_like_growth(spark, trading))
    assert growth == [(JANUARY, "US", "West", 1, 150, 100, 50, 300, 1.5)]


def test_margins_flag_discounts_past_break_even(spark, trading):
    margins_df = reports.discount_margins(spark, trading)
    assert tuples(
        margins_df, "category", "discount", "loss_members", "margin", "past_break_even"
    ) == [
        ("Furniture", 0, 0, 30 / 400, False),
        ("Furniture", Decimal("0.5"), 3, -11 / 1750, True),
        (None, 1, 1, -0.1, True),
    ]


def test_discount_sensitivity_regresses_quantity_on_discount(spark, trading):
    (regression,) = tuples(reports.discount_sensitivity(spark, trading))
    assert regression[3:] == pytest.approx((5, 4, 1, 1 - 2 / 6.8))


def test_only_prices_far_from_median_are_outliers(spark, trading):
    outliers_df = reports.unit_price_outliers(spark, trading)
    assert tuples(outliers_df, "unit_price", "median_price") == [(1000, 100)]


def test_one_member_can_trigger_multiple_mart_blockers(spark, trading):
    blocked_df = checks.check_mart_blockers(spark, trading).filter("NOT can_publish")
    assert tuples(blocked_df) == [(JANUARY, 2, 1, 1, 1, 0, False)]


def test_postal_code_conflict_reports_top_selling_store(spark, trading):
    conflicts = tuples(locations.postal_code_conflicts(spark, trading))
    assert conflicts == [("97301", 2, 2, 2150, store("Salem"), 1850)]


def test_reporting_gaps_include_months_missing_from_calendar(spark, trading):
    assert set(tuples(locations.reporting_gaps(spark, trading))) == {
        (store("Salem"), date(2024, 2, 1), date(2024, 11, 1), 10, False),
        (store("Salem"), date(2025, 2, 1), date(2025, 2, 1), 1, False),
        (store("Keizer"), date(2024, 2, 1), MARCH, 14, True),
        (store("Bend", "97701"), date(2025, 2, 1), MARCH, 2, True),
    }


def test_store_format_uses_latest_record_as_of_month_end(spark, vault):
    load_sales(vault, [sale(sales=100), sale(city="Keizer", sales=7)])
    december_start = arrival(0)
    records = [
        (2, december_start - timedelta(seconds=1), "large", 50),
        (1, december_start - timedelta(seconds=1), "draft", 1),
        (0, december_start, "", 80),
    ]
    fields = ("record_id", "load_ts", "store_format", "floor_area")
    rows = (DEFAULT_SALE | dict(zip(fields, record, strict=True)) for record in records)
    vault.warehouse.publish(
        STORE_RECORDS, from_records(spark, rows, STORE_RECORDS.schema)
    )
    assert tuples(reports.profit_by_store_format(spark, vault.warehouse.root)) == [
        (NOVEMBER, "large", None, 1, 100, 1, 50, 2),
        (NOVEMBER, None, None, 1, 7, 1, 0, None),
    ]


def test_detects_spelling_variants_hash_collisions_and_lost_members(spark, vault):
    colliding_key = {"category": "a~b", "sub_category": "c"}
    first_delivery = [
        sale(1, city="Café Sud", postal_code="01", sales=amount, **colliding_key)
        for amount in (1, 2)
    ]
    second_delivery = [
        sale(2, city=city, postal_code="1") for city in (" CAFE\u0301  sud", "Cafe Sud")
    ]
    load_sales(
        vault,
        [*first_delivery, first_delivery[0] | {"delivery_id": 2}, *second_delivery],
    )
    vault.warehouse.publish(
        STAGED_SALES, staged(spark, [sale(category="a", sub_category="b~c")] * 2)
    )
    root = vault.warehouse.root
    master_hash_key = store("Café Sud", "01")

    same_as_df = locations.location_same_as(spark, root).filter(F.col("group_size") > 1)
    assert (
        tuples(same_as_df, "master_hk_location", "group_size")
        == [(master_hash_key, 2)] * 2
    )
    collisions = tuples(
        checks.check_hash_collision(spark, root), "category", "is_stored", "staged_rows"
    )
    assert collisions == [("a", False, 2), ("a~b", True, 0)]
    (lost_member,) = tuples(checks.check_lost_members(spark, root))
    assert lost_member[1:] == (2, 1, False, 2, 1)
