"""Select and log loads for an independently scheduled satellite, accounting for every row."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import micros
from strongroom.model import LOAD_COLUMNS
from strongroom.operators.combine import union_by_name
from strongroom.session import run_concurrently
from strongroom.sources.records import from_records, to_records
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Transaction
from strongroom.vault.load_log import LATE, satellite_log_table
from strongroom.vault.quarantine import set_aside_table

logger = logging.getLogger(__name__)


def merge_pending_loads(
    tx: Transaction,
    df: DataFrame,
    merge: Callable[[DataFrame], None],
    satellite: Table,
    watermark_key: str,
    *other_log_tables: Table,
) -> None:
    """Call ``merge`` with the rows of pending loads, if any. ``df`` must include load metadata.

    Loads that are already logged are skipped. Loads at or before the satellite's high-water mark
    (``watermark_key``) are logged as late and their rows quarantined. The rest are logged as loaded.
    """
    log_table = satellite_log_table(satellite)
    if existing_logs := [
        table for table in (log_table, *other_log_tables) if tx.before.has_files(table)
    ]:
        logged_loads_df = union_by_name(
            tx.read(table).select("s_load_dts") for table in existing_logs
        )
        df = df.join(logged_loads_df, "s_load_dts", "left_anti")
    is_late = (
        F.unix_micros("s_load_dts") <= tx.marks[watermark_key]
        if watermark_key in tx.marks
        else F.lit(False)
    )
    row_counts_df = df.groupBy(LOAD_COLUMNS).agg(F.count("*").alias("staged_rows"))
    log_entries = to_records(
        row_counts_df.withColumn("status", F.when(is_late, LATE).otherwise("loaded"))
    )
    if not log_entries:
        return

    pending_timestamps = [
        micros(entry["s_load_dts"]) for entry in log_entries if entry["status"] != LATE
    ]
    if late_count := len(log_entries) - len(pending_timestamps):
        quarantine = set_aside_table(satellite)
        logger.warning(
            "%d loads came too late; their rows are in %s", late_count, quarantine.name
        )
        tx.append(quarantine, df.filter(is_late).withColumn("reason", F.lit(LATE)))
    writes = [
        partial(
            tx.append,
            log_table,
            from_records(tx.spark, log_entries, log_table.schema).coalesce(1),
        )
    ]
    if pending_timestamps:
        tx.marks[watermark_key] = max(pending_timestamps)
        writes.append(partial(merge, df.filter(~is_late)))
    run_concurrently(tx.spark, writes)
