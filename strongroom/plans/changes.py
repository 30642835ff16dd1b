"""Change detection jobs that compare staged deliveries with each other and with the vault.

Deliveries are processed in arrival order, and those missing from the deliveries table are excluded.
Rows with a null key column are also excluded, except when detecting duplicate deliveries.
"""

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.model import VAULT_LAYER
from strongroom.plans.workspace import open_output_warehouse
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import MART_LAYER, RETAIL, SALES_COLUMNS
from strongroom.retail.reconciliation import reconcile, compute_restatements
from strongroom.sources.layout import repartition_for_write
from strongroom.sources.records import partition_values
from strongroom.sources.table import Table
from strongroom.vault import deliveries

CHANGE_FEED = Table(
    MART_LAYER,
    "member_changes",
    "Sales that each delivery added or removed",
    partition_by="delivery_id",
)
LINK_STATUS = Table(
    VAULT_LAYER,
    f"sts_{RETAIL.link.name}",
    "The intervals in which each link was being delivered",
)


def delivery_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, unchanged and changed links per delivery to summarize the impact of a reload.

    Also counts links that revert to an earlier state, and previously delivered links for the same
    month that are missing from the delivery.
    """
    data = RetailData(spark, data_dir)
    return deliveries.change_summary(data.staged, data.deliveries, data.vault.model)


def member_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a change feed of the sales each delivery adds or removes, for incremental consumers.

    Sales are compared by their measures, so inserting one does not report the others as changed
    through renumbering. The feed is partitioned by delivery.
    """
    data = RetailData(spark, data_dir)
    delivery_ids = partition_values(data.staged, "delivery_id")
    with open_output_warehouse(spark, output_dir).transaction() as tx:
        feed = deliveries.change_feed(data.staged, data.deliveries, data.vault.model)
        return format_for_display(
            tx.replace(
                CHANGE_FEED,
                repartition_for_write(feed, "delivery_id", partitions=delivery_ids),
            )
        )


def delivery_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify deliveries that duplicate an earlier one, so that their load can be skipped.

    ``resend_of`` is the earliest delivery with the same multiset of rows, ignoring row order.
    """
    data = RetailData(spark, data_dir)
    return deliveries.find_duplicate_deliveries(
        data.staged, data.deliveries, SALES_COLUMNS
    )


def link_effectivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a link status table to track deletions, which the satellite does not capture.

    A link's effectivity interval opens with a delivery that contains it, and closes with the next
    full delivery for its month that omits it. The link may become effective again later.
    """
    data = RetailData(spark, data_dir)
    with open_output_warehouse(spark, output_dir).transaction() as tx:
        intervals = deliveries.link_effectivity(
            data.staged, data.deliveries, data.vault.model
        )
        return format_for_display(tx.replace(LINK_STATUS, intervals))


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each reload restated previously reported sales and profit, for financial reporting.

    Returns before and after totals by month and postal code where they differ. Only previously
    delivered key combinations are included.
    """
    data = RetailData(spark, data_dir)
    return compute_restatements(data.staged, data.deliveries)


def stage_vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vault against staging to detect drift in the months present in both.

    Compares each link's active row count, sales and profit with its latest delivery. ``status``
    indicates whether they match or the link is missing from one side.
    """
    data = RetailData(spark, data_dir)
    return format_for_display(reconcile(data.staged, data.deliveries, data.vault))
