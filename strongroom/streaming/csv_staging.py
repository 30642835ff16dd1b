"""Stream CSV deliveries into staging, with quarantine and a control record per file."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.operators.csv_lines import parse_lines
from strongroom.retail.model import CSV_SCHEMA
from strongroom.retail.staging import (
    STAGED_PARTS,
    UNLISTED_DELIVERIES,
    ParsedLines,
    parse_files,
    backfill_report_periods,
    write_lines,
)
from strongroom.sources.csv_files import PART_COLUMNS, scan_lines
from strongroom.sources.scratch import materialize
from strongroom.sources.warehouse import Transaction, Warehouse
from strongroom.streaming.sink import start_transactional_stream


def stream_files(
    landing_dir: str,
    deliveries: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Stage CSV files from a landing directory. ``deliveries`` returns the current delivery list.

    ``STAGED_PARTS`` is shared with ``stage_files``, so the two can alternate on one directory.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        parsed = parse_files(batch_df, skipped_parts=tx.read(STAGED_PARTS))
        _stage_batch(tx, parsed, deliveries())
        tx.append(STAGED_PARTS, parsed.sizes.select(PART_COLUMNS).distinct())

    lines_df = scan_lines(warehouse.spark.readStream, landing_dir)
    return start_transactional_stream(
        lines_df,
        warehouse,
        "csv_files",
        process_batch,
        every,
        partial(_backfill_unlisted_deliveries, deliveries),
    )


def stream_lines(
    lines_df: DataFrame,
    deliveries: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Stage CSV lines numbered by the producer, which lets them arrive in any order or batch."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        _stage_batch(
            tx,
            ParsedLines.counted(materialize(parse_lines(batch_df, CSV_SCHEMA))),
            deliveries(),
        )

    return start_transactional_stream(
        lines_df,
        warehouse,
        "csv_lines",
        process_batch,
        every,
        partial(_backfill_unlisted_deliveries, deliveries),
    )


def _stage_batch(tx: Transaction, parsed: ParsedLines, deliveries: DataFrame) -> None:
    backfill_report_periods(tx, deliveries)
    write_lines(tx, parsed, deliveries)


def _backfill_unlisted_deliveries(
    deliveries: Callable[[], DataFrame], tx: Transaction
) -> None:
    if tx.before.has_files(UNLISTED_DELIVERIES):
        backfill_report_periods(tx, deliveries())
