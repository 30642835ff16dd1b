"""Profit mart: profit, cost, sales and discount by month, postal code, product, segment and ship mode."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from strongroom.errors import MartBlockedError
from strongroom.functions.measures import (
    PROFIT_MEASURES,
    overflowing_measures,
    profit_sums,
    rounded_measures,
    sum_columns,
)
from strongroom.model import CONTROL_LAYER, SHARD_FIELD
from strongroom.operators.intervals import join_snapshots
from strongroom.operators.keys import (
    HUB_KEY,
    has_null,
    explode_hub_references,
    with_shard,
)
from strongroom.operators.satellite import get_active_members
from strongroom.retail.model import (
    CALENDAR,
    LOCATION,
    MART_LAYER,
    MONEY,
    REPORT_PERIOD,
    RETAIL,
    csv_fields,
)
from strongroom.session import run_concurrently
from strongroom.sources.layout import repartition_for_write
from strongroom.sources.records import partition_values, to_records
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table, column
from strongroom.sources.views import refresh_views
from strongroom.sources.warehouse import Transaction, Warehouse
from strongroom.vault.audit import hub_hashes
from strongroom.vault.load_log import REWRITTEN_MARK, shards_delivered_since
from strongroom.vault.loader import Vault
from strongroom.vault.tables import VaultTables
from strongroom.vault.time_travel import effective_intervals

logger = logging.getLogger(__name__)

GRAIN_FIELDS = (
    REPORT_PERIOD,
    *csv_fields("postal_code", "category", "sub_category", "segment", "ship_mode"),
)
GRAIN = [field.name for field in GRAIN_FIELDS]
OVERFLOWS = column(
    "overflows", StringType(), "The measures left null as too large, if any"
)

PROFIT_MART = Table(
    MART_LAYER,
    "profit",
    "Profit, cost, sales and discount for BI tools; cities that share a postal code are merged",
    (
        *GRAIN_FIELDS,
        column("profit", MONEY, "Profit, or loss if negative"),
        column(
            "cost_price", MONEY, "Sales less profit, over the sales that state both"
        ),
        column("sales", MONEY, "Revenue, net of discount"),
        column("amount_discount", MONEY, "List price less sales"),
        OVERFLOWS,
    ),
    partition_by="report_period",
)
MART_OVERFLOWS = Table(
    CONTROL_LAYER,
    "profit_overflows",
    "Rows of the profit mart with a sum that is too large for its column",
    (*GRAIN_FIELDS, OVERFLOWS),
)
FULL_DISCOUNTS = Table(
    CONTROL_LAYER,
    "profit_full_discounts",
    "Members at discount 1, which have no list price and so add no discount amount to the mart",
    (
        REPORT_PERIOD,
        *(
            RETAIL.satellite_table.schema[name]
            for name in (*RETAIL.member_key, "sales")
        ),
    ),
)
MISSING_HUB_KEYS = Table(
    CONTROL_LAYER,
    "profit_awaited_keys",
    "Hub rows that links lack; a month of the mart changes when one of its own arrives",
    (
        column("hub_name", StringType(), "The hub"),
        column("hub_hash", BinaryType(), "The hash that it has no row for"),
        SHARD_FIELD,
    ),
)
IS_FULL_DISCOUNT = "discount = 1 AND sales IS NOT NULL"
# High-water mark: the commit up to which the mart reflects the vault in the same warehouse.
MART_BUILT = "profit_mart_built"

# Report periods. A None entry represents links with no calendar hub row.
type Months = list[date | None]


def build_profit_mart(vault: VaultTables) -> DataFrame:
    """Build the mart from the vault's active members."""
    return _build_current_rows(vault).drop(OVERFLOWS.name)


def build_profit_mart_as_of(vault: VaultTables, snapshots: DataFrame) -> DataFrame:
    """Build the mart from the members effective at each snapshot, using current business keys."""
    intervals = vault.with_hub_hashes(effective_intervals(vault, *profit_sums()))
    intervals = join_snapshots(
        vault.resolve(intervals, *vault.model.hubs), snapshots, "valid_from", "until"
    )
    return mart_rows(intervals, "snapshot_id").drop(OVERFLOWS.name)


def mart_rows(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate unrounded ``profit_sums`` to the mart's grain, rounding only after aggregation."""
    money_type = MONEY.simpleString()
    overflows = overflowing_measures(money_type).alias(OVERFLOWS.name)
    aggregated = totals.groupBy(*extra_keys, *GRAIN).agg(*sum_columns(*PROFIT_MEASURES))
    return aggregated.select(
        *extra_keys, *GRAIN, *rounded_measures(money_type), overflows
    )


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the dimensions and measures of the published mart."""
    return warehouse.read(PROFIT_MART).drop(OVERFLOWS.name)


def rebuild_mart(
    vault: VaultTables, target: Warehouse, strict: bool = False
) -> DataFrame:
    """Fully rebuild the mart, ``FULL_DISCOUNTS`` and ``MART_OVERFLOWS``, and return the mart.

    With ``strict``, any row in either report raises ``MartBlockedError`` and leaves the existing
    mart unchanged.
    """
    with target.transaction() as tx:
        _overwrite_months(tx, vault, None, [], strict)
        tx.marks.pop(MART_BUILT, None)
    refresh_views(target)
    return read_mart(target)


def refresh_mart(vault: Vault, strict: bool = False) -> Months | None:
    """Incrementally refresh the mart and its published views in the vault's warehouse.

    A month is stale if links were delivered for it or a missing hub row has arrived for its links.
    Both are committed with the load, so no change is missed if a run stops before refreshing.
    Only stale months have their shards read and their files replaced.

    A late-arriving location may have links in every month, so if a month's only change is new
    location rows, only the affected postal codes are re-aggregated.

    Returns the refreshed months, or None if a full rebuild was required: on the first run, or
    after a change made outside a logged load.
    """
    with vault.warehouse.transaction() as tx:
        tables = VaultTables(vault.model, tx.read, tx.before.has_files)
        needs_rebuild = tx.marks.get(MART_BUILT, -1) < tx.marks.get(REWRITTEN_MARK, 0)
        if needs_rebuild or not tables.has(MISSING_HUB_KEYS):
            months, location_only_months = None, []
            hub_keys = explode_hub_references(
                with_shard(tables.link, vault.model), vault.model, "shard"
            )
        else:
            (months, location_only_months), hub_keys = _find_stale_months(
                tx, tables
            ), tx.read(MISSING_HUB_KEYS)
            if months:
                tables = _prune_to_months(tx, tables, months)
        if months != []:
            missing_keys = hub_keys.distinct().join(
                hub_hashes(tables), HUB_KEY, "left_anti"
            )
            write_mart = partial(
                _overwrite_months, tx, tables, months, location_only_months, strict
            )
            run_concurrently(
                tx.spark,
                [write_mart, partial(tx.replace, MISSING_HUB_KEYS, missing_keys)],
            )
            tx.marks[MART_BUILT] = tx.version
    refresh_views(vault.warehouse)
    logger.info(
        "refreshed the profit mart for %s", "all months" if months is None else months
    )
    return months


def in_months(months: Months) -> Column:
    """Return a predicate for ``report_period`` in ``months`` that never evaluates to null."""
    matches_month = F.col("report_period").isin(
        [month for month in months if month is not None]
    )
    return F.when(F.col("report_period").isNull(), None in months).otherwise(
        matches_month
    )


def find_mart_blockers(vault: VaultTables) -> DataFrame:
    """Count the issues per month that would fail a strict build or leave measures incomplete."""
    count_columns = [
        "members",
        "full_discount_members",
        "unresolved_members",
        "incomplete_members",
    ]
    links = vault.link_totals(
        *profit_sums(),
        F.count("*").alias("members"),
        F.count_if(F.expr(IS_FULL_DISCOUNT)).alias("full_discount_members"),
        F.count_if(has_null(vault.model.payload)).alias("incomplete_members"),
    )
    unresolved_count = F.when(
        has_null(vault.model.key_columns), F.col("members")
    ).otherwise(0)
    overflow_count = F.count(overflowing_measures(MONEY.simpleString()))
    return (
        vault.resolve(links, *vault.model.hubs)
        .withColumn("unresolved_members", unresolved_count)
        .groupBy(GRAIN)
        .agg(*sum_columns(*count_columns, *PROFIT_MEASURES))
        .groupBy("report_period")
        .agg(*sum_columns(*count_columns), overflow_count.alias("overflow_groups"))
        .withColumn(
            "can_publish", F.expr("full_discount_members = 0 AND overflow_groups = 0")
        )
    )


def _build_current_rows(vault: VaultTables) -> DataFrame:
    return mart_rows(
        vault.resolve(vault.link_totals(*profit_sums()), *vault.model.hubs)
    )


def _get_full_discount_members(vault: VaultTables) -> DataFrame:
    members = get_active_members(vault.satellite).filter(IS_FULL_DISCOUNT)
    # Materialize so Spark knows this side is small and can join without shuffling the link table.
    members = materialize(members.select(*vault.model.member_key, "sales"))
    return vault.resolve(vault.with_hub_hashes(members), CALENDAR)


def _apply_late_arriving_locations(
    tx: Transaction, vault: VaultTables, months: Months
) -> DataFrame:
    """Return updated mart rows for months whose only change is late-arriving location rows.

    Affected links move from the null postal code to their resolved one. Existing rows are reused
    for all other postal codes.
    """
    vault = _prune_to_months(tx, vault, months)
    location_key = LOCATION.hash_key
    missing_keys = tx.read(MISSING_HUB_KEYS).filter(F.col("hub_name") == LOCATION.name)
    missing_keys = missing_keys.selectExpr(f"hub_hash AS {location_key}")
    affected_codes = vault.hub(LOCATION).join(missing_keys, location_key, "left_semi")
    affected_codes = materialize(
        affected_codes.selectExpr(
            "explode(array(postal_code, NULL)) AS code"
        ).distinct()
    )
    join_condition = F.expr("postal_code <=> code")

    locations = (
        vault.hub(LOCATION)
        .join(affected_codes, join_condition, "left_semi")
        .select(location_key)
        .union(missing_keys)
    )
    links = vault.link.join(
        materialize(locations.distinct()), location_key, "left_semi"
    )
    recomputed = _build_current_rows(vault.of_links(links)).filter(in_months(months))
    unchanged = tx.read(PROFIT_MART, months).join(
        affected_codes, join_condition, "left_anti"
    )
    return unchanged.unionByName(
        recomputed.join(affected_codes, join_condition, "left_semi")
    )


def _find_stale_months(tx: Transaction, vault: VaultTables) -> tuple[Months, Months]:
    """Return all stale months and the subset affected only by late-arriving locations."""
    resolved_keys = tx.read(MISSING_HUB_KEYS).join(hub_hashes(vault), HUB_KEY)
    # A late-arriving calendar row moves links out of the null month, making that month stale too.
    affected_shards_sql = (
        f"explode(array(shard, if(hub_name = '{CALENDAR.name}', NULL, shard))) AS shard"
    )
    late_arrivals = to_records(
        resolved_keys.selectExpr("hub_name", affected_shards_sql).distinct()
    )
    shards = [row["shard"] for row in late_arrivals if row["hub_name"] != LOCATION.name]
    shards += shards_delivered_since(tx.marks, vault.model, tx.marks[MART_BUILT])
    get_month = _months_by_shard(tx).get
    rebuild_months = set(map(get_month, shards))
    stale_months = rebuild_months | {get_month(row["shard"]) for row in late_arrivals}
    return sorted(stale_months, key=lambda month: month or date.max), list(
        stale_months - rebuild_months
    )


def _months_by_shard(tx: Transaction) -> dict[str, date]:
    calendar = to_records(tx.read(CALENDAR.table))
    return {row[CALENDAR.hash_key].hex(): row["report_period"] for row in calendar}


def _get_shards_for_months(tx: Transaction, months: Months) -> list[str | None]:
    """Return the partitions that may contain these months, plus the null partition for hubs."""
    shard_to_month = _months_by_shard(tx)
    stored_shards = set(tx.before.tables[RETAIL.link_table.name].folders.values())
    return [
        *(shard for shard in stored_shards if shard_to_month.get(shard) in months),
        None,
    ]


def _prune_to_months(
    tx: Transaction, vault: VaultTables, months: Months
) -> VaultTables:
    return replace(
        vault, read=partial(tx.read, partitions=_get_shards_for_months(tx, months))
    )


def _overwrite_months(
    tx: Transaction,
    vault: VaultTables,
    months: Months | None,
    relocated: Months,
    strict: bool,
) -> None:
    """Overwrite the given months (all if None) in the mart and its two data quality reports.

    ``relocated`` is the subset of ``months`` affected only by late-arriving locations.
    """
    month_filter = F.lit(True) if months is None else in_months(months)

    def write_report(table: Table, violations: DataFrame) -> None:
        unchanged = tx.read(table).filter(~month_filter)
        written = tx.replace(
            table,
            unchanged.union(violations.filter(month_filter).select(unchanged.columns)),
        )
        if strict and (example := written.filter(month_filter).first()):
            raise MartBlockedError(f"{table.name} would list {example}")

    def write_measures() -> None:
        if relocated:
            rebuild_months = [month for month in months if month not in relocated]
            rows = _build_current_rows(
                _prune_to_months(tx, vault, rebuild_months)
            ).filter(in_months(rebuild_months))
            rows = repartition_for_write(
                rows, "report_period", partitions=rebuild_months
            )
            rows = rows.unionByName(
                _apply_late_arriving_locations(tx, vault, relocated)
            )
        else:
            rows = repartition_for_write(
                _build_current_rows(vault).filter(month_filter),
                "report_period",
                partitions=months,
            )
        written = tx.replace(PROFIT_MART, rows, months)
        write_report(MART_OVERFLOWS, written.filter(F.col(OVERFLOWS.name).isNotNull()))

    def write_full_discounts() -> None:
        write_report(FULL_DISCOUNTS, _get_full_discount_members(vault))

    run_concurrently(tx.spark, [write_measures, write_full_discounts])
