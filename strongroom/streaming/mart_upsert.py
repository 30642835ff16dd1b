"""Incrementally upsert into the profit mart directly from a stream of staged rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from strongroom.functions.measures import PROFIT_MEASURES, profit_sums, sum_columns
from strongroom.model import CONTROL_LAYER, LOAD_FIELDS
from strongroom.operators.keys import has_null
from strongroom.operators.ranking import first_per_key
from strongroom.operators.staging import add_delivery_metadata
from strongroom.retail.mart import GRAIN, PROFIT_MART, mart_rows
from strongroom.retail.model import DELIVERY_ID, RETAIL
from strongroom.session import run_concurrently
from strongroom.sources.layout import repartition_for_write
from strongroom.sources.records import to_records
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table, column
from strongroom.sources.warehouse import Transaction, Warehouse
from strongroom.streaming.sink import start_transactional_stream
from strongroom.vault.quarantine import null_key_table

_KEY_FIELDS = [field for hub in RETAIL.hubs for field in hub.key]
_SUM_FIELDS = [
    column(name, DecimalType(38, 10), "Unrounded sum") for name in PROFIT_MEASURES
]
LATEST_TOTALS = Table(
    CONTROL_LAYER,
    "latest_totals",
    "For each combination of keys, the totals of its newest delivery as far as it has arrived",
    (*_KEY_FIELDS, LOAD_FIELDS[0], *_SUM_FIELDS),
    partition_by="report_period",
)
PENDING_TOTALS = Table(
    CONTROL_LAYER,
    "parked_totals",
    "Totals of streamed rows that wait for their delivery to be listed",
    (DELIVERY_ID, *_KEY_FIELDS, *_SUM_FIELDS),
    partition_by="delivery_id",
)


def stream_mart(
    staged: DataFrame,
    deliveries: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into the mart. Rows may be out of order and deliveries may span batches.

    Only the latest delivery counts for each key combination: its rows accumulate, a newer delivery
    replaces its totals, and an older one is ignored. ``deliveries`` returns the current delivery
    list. Totals for an unlisted delivery are deferred and applied once it is listed, even if no
    more rows arrive. Rows with a null key column are quarantined.
    """
    has_null_key = has_null(RETAIL.key_columns)

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        listed = deliveries()
        null_key_df = add_delivery_metadata(
            batch_df.filter(has_null_key), listed, keep_unlisted=True
        )
        valid_groups = batch_df.filter(~has_null_key).groupBy(
            "delivery_id", *RETAIL.key_columns
        )
        upsert_totals = partial(
            _upsert_or_defer_totals, tx, valid_groups.agg(*profit_sums()), listed
        )
        run_concurrently(
            tx.spark,
            [upsert_totals, partial(tx.append, null_key_table(RETAIL), null_key_df)],
        )

    def apply_pending_totals(tx: Transaction) -> None:
        if tx.before.has_files(PENDING_TOTALS):
            _upsert_or_defer_totals(
                tx, tx.read(PENDING_TOTALS, partitions=[]), deliveries()
            )

    return start_transactional_stream(
        staged, warehouse, PROFIT_MART.name, process_batch, every, apply_pending_totals
    )


def recompute_latest_totals(existing_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Recompute ``LATEST_TOTALS`` for only the mart rows affected by ``totals_df``."""
    versions_df = (
        existing_df.join(totals_df.select(GRAIN), GRAIN, "left_semi")
        .unionByName(totals_df.select(existing_df.columns))
        .groupBy(*RETAIL.key_columns, "s_load_dts")
        .agg(*sum_columns(*PROFIT_MEASURES))
    )
    return first_per_key(versions_df, RETAIL.key_columns, F.desc("s_load_dts"))


def _upsert_or_defer_totals(
    tx: Transaction, arrived: DataFrame, listed: DataFrame
) -> None:
    """Upsert new and pending totals for listed deliveries, and defer totals for unlisted ones."""
    newly_listed_df = tx.read(PENDING_TOTALS).join(listed, "delivery_id", "left_semi")
    candidates_df = arrived.unionByName(newly_listed_df)
    totals_df = materialize(
        add_delivery_metadata(candidates_df, listed, keep_unlisted=True)
    )
    is_listed = F.col("s_load_dts").isNotNull()
    delivery_periods_df = totals_df.select(
        "delivery_id", "report_period", is_listed.alias("due")
    )
    delivery_periods = to_records(delivery_periods_df.distinct())
    ready_periods = [record for record in delivery_periods if record["due"]]
    if (
        len(ready_periods) < len(delivery_periods)
        or ready_periods
        and tx.before.has_files(PENDING_TOTALS)
    ):
        tx.replace(
            PENDING_TOTALS,
            totals_df.filter(~is_listed),
            {record["delivery_id"] for record in ready_periods},
        )
    if not ready_periods:
        return

    months, totals_df = {
        record["report_period"] for record in ready_periods
    }, totals_df.filter(is_listed)
    latest_df = materialize(
        recompute_latest_totals(tx.read(LATEST_TOTALS, months), totals_df)
    )

    def upsert(table: Table, updates_df: DataFrame) -> None:
        # Parquet files are immutable, so each month's unchanged rows are rewritten too. They
        # aren't shuffled as long as the batch is small enough for a broadcast join.
        unchanged_df = tx.read(table, months).join(
            totals_df.select(GRAIN), GRAIN, "left_anti"
        )
        updates_df = repartition_for_write(
            updates_df, "report_period", partitions=months
        )
        tx.replace(table, unchanged_df.unionByName(updates_df), months)

    updates_by_table = {LATEST_TOTALS: latest_df, PROFIT_MART: mart_rows(latest_df)}
    run_concurrently(
        tx.spark, (partial(upsert, *update) for update in updates_by_table.items())
    )
