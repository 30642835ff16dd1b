"""Weekly control totals for the incoming feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, TimestampType

from strongroom.functions.measures import sum_columns
from strongroom.functions.times import month_number
from strongroom.model import CONTROL_LAYER
from strongroom.operators.keys import has_null
from strongroom.operators.staging import add_delivery_metadata
from strongroom.retail.model import RETAIL
from strongroom.session import settings
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table, column
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.sink import start_foreach_batch

# A month's data is due the following month, so rows arriving two or more months later are late.
LATE_AFTER_MONTHS = 2
# The state is small, so avoid creating a state store per shuffle partition on a large cluster.
STATE_PARTITIONS = 4

WEEKLY_TOTALS = Table(
    CONTROL_LAYER,
    "weekly_totals",
    "What each source delivered in each week",
    (
        column(
            "week_start", TimestampType(), "Monday 00:00 UTC of the week of arrival"
        ),
        column("load_source", StringType(), "The sending system"),
        column("row_count", LongType(), "Rows, with repeats and reloads"),
        column("null_key_rows", LongType(), "Rows with a null key column"),
        column(
            "late_rows",
            LongType(),
            "Rows that came two or more months after their month",
        ),
        column("sales", DecimalType(28, 4), "Control total"),
    ),
)


def stream_weekly_totals(
    staged: DataFrame,
    deliveries: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``WEEKLY_TOTALS`` for rows whose delivery is listed by ``deliveries``.

    The state holds one row per delivery and month, so it needs no watermark and drops no late data.
    Each batch joins it to the current delivery list, so a delivery may be listed after its rows.
    """
    totals_df = staged.groupBy("delivery_id", "report_period").agg(
        F.count("*").alias("row_count"),
        F.count_if(has_null(RETAIL.key_columns)).alias("null_key_rows"),
        F.sum("sales").alias("sales"),
    )

    def process_batch(state_df: DataFrame, _: int) -> None:
        with warehouse.transaction() as tx:
            # Materialize first: Spark commits only the state that is read, and a join to an empty
            # delivery list would read none of it.
            enriched_df = add_delivery_metadata(materialize(state_df), deliveries())
            tx.replace(WEEKLY_TOTALS, _aggregate_by_week(enriched_df))

    with settings(
        staged.sparkSession, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return start_foreach_batch(
            totals_df, warehouse, WEEKLY_TOTALS.name, process_batch, every, "complete"
        )


def _aggregate_by_week(totals_df: DataFrame) -> DataFrame:
    is_late = (
        month_number("s_load_dts") - month_number("report_period") >= LATE_AFTER_MONTHS
    )
    return (
        totals_df.withColumn(
            "late_rows", F.when(is_late, F.col("row_count")).otherwise(0)
        )
        .groupBy(
            F.date_trunc("week", "s_load_dts").alias("week_start"),
            F.col("s_load_source").alias("load_source"),
        )
        .agg(*sum_columns("row_count", "null_key_rows", "late_rows", "sales"))
    )
