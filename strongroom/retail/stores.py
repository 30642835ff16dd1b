"""Reports built on an as-of join between vault sales and the store register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.measures import safe_divide
from strongroom.functions.times import month_number
from strongroom.operators.keys import has_null
from strongroom.operators.ranking import first_per_key
from strongroom.retail.model import LOCATION
from strongroom.retail.totals import sales_and_profit_aggs, store_totals
from strongroom.vault.tables import VaultTables


def profit_by_format(vault: VaultTables, store_records: DataFrame) -> DataFrame:
    """Aggregate monthly store count, sales, profit and floor area by historical and current format.

    Sales and store records are each reduced to one row per store and month. The as-of join is then
    a union and a forward fill, so there is no fan-out however many rows a store has.
    """
    store_key = LOCATION.hash_key
    keyed_records = store_records.filter(~has_null(LOCATION.columns)).withColumns(
        {
            store_key: F.unhex(vault.model.hashing.key_hex(LOCATION.columns)),
            "month": month_number("load_ts"),
        }
    )
    latest_per_month = first_per_key(
        keyed_records, [store_key, "month"], F.desc("load_ts"), F.desc("record_id")
    )
    record_fields = "nullif(store_format, '') AS format, if(floor_area > 0, floor_area, NULL) AS area"
    store_history = latest_per_month.selectExpr(
        store_key, "month", f"struct({record_fields}) AS record"
    )
    monthly_sales = store_totals(vault, "inner").withColumn(
        "month", month_number("report_period")
    )

    as_of_window = Window.partitionBy(store_key).orderBy("month")
    unbounded_window = as_of_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_record = F.last("record", ignorenulls=True)
    sales_with_known_area = "coalesce(sum(if(past.area IS NULL, NULL, sales)), 0)"
    return (
        monthly_sales.unionByName(store_history, allowMissingColumns=True)
        .withColumns(
            {
                "past": latest_record.over(as_of_window),
                "present": latest_record.over(unbounded_window),
            }
        )
        .filter("record IS NULL")
        .selectExpr("*", "past.format AS format_then", "present.format AS format_now")
        .groupBy("report_period", "format_then", "format_now")
        .agg(
            F.count("*").alias("stores"),
            *sales_and_profit_aggs(),
            F.expr("CAST(coalesce(sum(past.area), 0) AS DECIMAL(28, 1)) AS floor_area"),
            safe_divide(sales_with_known_area, "sum(past.area)").alias(
                "sales_per_area"
            ),
        )
    )
