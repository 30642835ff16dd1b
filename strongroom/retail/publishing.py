"""Monthly loads into a published warehouse, with control totals of the data exposed to BI tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType

from strongroom.functions.measures import total
from strongroom.model import CONTROL_LAYER
from strongroom.operators.keys import has_null
from strongroom.retail.mart import GRAIN, PROFIT_MART, refresh_mart
from strongroom.retail.model import REPORT_PERIOD
from strongroom.sources.records import partition_values
from strongroom.sources.table import Table, column
from strongroom.sources.views import publish_views, refresh_views
from strongroom.vault.loader import Vault

PUBLISHED_TOTALS = Table(
    CONTROL_LAYER,
    "published_totals",
    "Control totals of the published profit mart after each monthly run",
    (
        column(
            "run_month", DateType(), "The month in which the run's deliveries arrived"
        ),
        REPORT_PERIOD,
        column("mart_rows", LongType(), "Rows of the mart"),
        column(
            "unresolved_rows",
            LongType(),
            "Those with a null key, for lack of a hub row",
        ),
        column("sales", DecimalType(28, 4), "Their revenue"),
        column("profit", DecimalType(28, 4), "Their profit"),
    ),
)


def run_monthly_loads(vault: Vault, staged: DataFrame, deliveries: DataFrame) -> None:
    """Publish the mart, then run one load and refresh for each month in which rows arrived.

    After each run, the mart is read through the catalog and its control totals are appended to
    ``PUBLISHED_TOTALS``. Runs already recorded there are skipped. A failed run leaves the last
    published mart in place.
    """
    warehouse = vault.warehouse
    refresh_mart(vault)
    publish_views(warehouse)
    runs = deliveries.withColumn("run_month", F.trunc("load_ts", "month"))
    pending = runs.join(warehouse.read(PUBLISHED_TOTALS), "run_month", "left_anti")
    pending_with_rows = pending.join(
        staged.select("delivery_id").distinct(), "delivery_id"
    )
    for month in sorted(partition_values(pending_with_rows, "run_month")):
        vault.load_deliveries(staged, runs.filter(F.col("run_month") <= month))
        refresh_mart(vault)
        published_mart = warehouse.spark.table(
            f"{PROFIT_MART.layer}.{PROFIT_MART.name}"
        )
        totals = published_mart.groupBy(
            F.lit(month).alias("run_month"), "report_period"
        ).agg(
            F.count("*").alias("mart_rows"),
            F.count_if(has_null(GRAIN)).alias("unresolved_rows"),
            *(total(name).alias(name) for name in ("sales", "profit")),
        )
        with warehouse.transaction() as tx:
            tx.append(PUBLISHED_TOTALS, totals)
    refresh_views(warehouse)
