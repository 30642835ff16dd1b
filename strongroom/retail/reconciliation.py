"""Restatements caused by reloads, and source-to-vault reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.measures import sum_or_zero
from strongroom.operators.combine import union_by_name
from strongroom.operators.keys import has_null, filter_and_hash_keys
from strongroom.operators.ranking import first_per_key
from strongroom.operators.staging import add_delivery_metadata
from strongroom.retail.model import CALENDAR, RETAIL
from strongroom.sources.scratch import materialize
from strongroom.vault.intake import get_target_shards
from strongroom.vault.tables import VaultTables

MEASURES = ("sales", "profit")
CONTROL_TOTALS = ("count(*) AS rows", "sum(sales) AS sales", "sum(profit) AS profit")


def compute_restatements(staged: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare sales and profit before and after a reload, per delivery, month and postal code.

    Only reloaded keys are included, and groups with unchanged totals are omitted.
    """
    keys = RETAIL.key_columns
    totals = (
        staged.filter(~has_null(keys))
        .groupBy("delivery_id", *keys)
        .agg(*map(F.expr, CONTROL_TOTALS))
    )
    previous_measures = F.lag(F.struct(*MEASURES)).over(
        Window.partitionBy(keys).orderBy("s_load_dts")
    )
    return (
        add_delivery_metadata(totals, deliveries)
        .withColumn("before", previous_measures)
        .filter("before IS NOT NULL")
        .groupBy("delivery_id", "report_period", "postal_code")
        .agg(
            F.count("*").alias("combinations"),
            sum_or_zero("before.sales").alias("sales_before"),
            sum_or_zero("sales").alias("sales_after"),
            sum_or_zero("before.profit").alias("profit_before"),
            sum_or_zero("profit").alias("profit_after"),
        )
        .filter("sales_before != sales_after OR profit_before != profit_after")
    )


def reconcile(
    staged: DataFrame, deliveries: DataFrame, vault: VaultTables
) -> DataFrame:
    """Compare each link's latest delivery with its active members, for months present on both sides."""
    link_hash = vault.model.link_hash
    calendar = vault.hub(CALENDAR)
    staged_in_scope = staged.join(calendar, "report_period", "left_semi")
    versions = (
        filter_and_hash_keys(
            add_delivery_metadata(staged_in_scope, deliveries), vault.model
        )
        .groupBy(link_hash, "report_period", "s_load_dts")
        .agg(*map(F.expr, CONTROL_TOTALS))
    )
    latest = materialize(first_per_key(versions, [link_hash], F.desc("s_load_dts")))
    common_months = calendar.join(
        latest.select("report_period").distinct(), "report_period", "left_semi"
    )
    stored = vault.in_shards(get_target_shards(latest, vault.model)).link_totals(
        *map(F.expr, CONTROL_TOTALS)
    )
    stored = stored.join(common_months, CALENDAR.hash_key, "left_semi")

    sides = {"staged": latest, "stored": stored}
    status_expr = """
        CASE WHEN stored_rows = 0 THEN 'only_staged'
             WHEN staged_rows = 0 THEN 'only_stored'
             WHEN staged_rows = stored_rows AND staged_sales = stored_sales
                  AND staged_profit = stored_profit THEN 'equal'
             ELSE 'different'
        END AS status"""
    comparison = (
        union_by_name(df.withColumn("side", F.lit(side)) for side, df in sides.items())
        .groupBy(link_hash)
        .agg(
            *(
                F.expr(f"sum(if(side = '{side}', rows, 0)) AS {side}_rows")
                for side in sides
            ),
            *(
                sum_or_zero(f"if(side = '{side}', {name}, NULL)").alias(
                    f"{side}_{name}"
                )
                for name in MEASURES
                for side in sides
            ),
        )
    )
    return comparison.selectExpr(link_hash, status_expr, f"* EXCEPT ({link_hash})")
