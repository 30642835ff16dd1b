"""Ingest delivered CSV files into the typed staging table and quarantine invalid lines."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, StringType

from strongroom.functions.measures import sum_columns
from strongroom.model import CONTROL_LAYER
from strongroom.operators.combine import union_by_name
from strongroom.operators.csv_lines import IS_ACCEPTED, IS_REJECTED, parse_lines
from strongroom.operators.staging import add_delivery_period
from strongroom.retail.model import (
    CSV_SCHEMA,
    DELIVERY_ID,
    FILE_ID,
    LINE_NO,
    RAW_LINE,
    STAGED_SALES,
)
from strongroom.session import run_concurrently
from strongroom.sources.csv_files import (
    PART_COLUMNS,
    count_lines_per_split,
    list_parts,
    number_lines,
    scan_lines,
    with_position,
)
from strongroom.sources.records import partition_values, to_records
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table, column
from strongroom.sources.warehouse import Transaction, Warehouse

STAGED_LINES = replace(
    STAGED_SALES,
    columns=(FILE_ID, LINE_NO, *STAGED_SALES.columns),
    partition_by="delivery_id",
)
REJECTED_LINES = Table(
    CONTROL_LAYER,
    "rejected_lines",
    "Delivered lines that the staging types refuse, for the sender to correct",
    (
        FILE_ID,
        LINE_NO,
        DELIVERY_ID,
        column(
            "reason", StringType(), "fields, too_long, not_a_number or out_of_range"
        ),
        column("column_name", StringType(), "The leftmost column with that fault"),
        RAW_LINE,
    ),
)
REFUSED_LINES = replace(
    REJECTED_LINES,
    name="refused_lines",
    description="The bad lines for which the last strict run refused whole deliveries",
)
FILE_CONTROL = Table(
    CONTROL_LAYER,
    "file_control",
    "What became of the lines of each delivered file",
    (
        FILE_ID,
        DELIVERY_ID,
        column("ignored_lines", LongType(), "The header and empty lines"),
        column("staged_lines", LongType(), "Well-formed data lines"),
        column("rejected_lines", LongType(), "Other data lines"),
        column("sales", DecimalType(28, 4), "Control total of the staged lines"),
        column("is_clean", BooleanType(), "Whether no line was rejected"),
    ),
)
STAGED_PARTS = Table(
    CONTROL_LAYER,
    "staged_parts",
    "The landed files and parts of files that need not be read again",
    (
        DELIVERY_ID,
        FILE_ID,
        column("first_line", LongType(), "The line that the part starts at"),
    ),
)
UNLISTED_DELIVERIES = Table(
    CONTROL_LAYER,
    "unlisted_deliveries",
    "Deliveries whose staged rows have no month yet, because they came before their listing",
    (DELIVERY_ID,),
)


@dataclass(frozen=True)
class ParsedLines:
    """Parsed, numbered ``lines`` and partial line counts (``sizes``) that sum to each file's total."""

    lines: DataFrame
    sizes: DataFrame

    @staticmethod
    def counted(lines: DataFrame) -> "ParsedLines":
        line_counts = lines.groupBy("file_id", "delivery_id").agg(
            F.count("*").alias("lines")
        )
        return ParsedLines(lines, line_counts)

    def without_deliveries(self, delivery_ids: list[int]) -> "ParsedLines":
        is_included = ~F.col("delivery_id").isin(delivery_ids)
        return ParsedLines(
            self.lines.filter(is_included), self.sizes.filter(is_included)
        )


def stage_files(
    warehouse: Warehouse,
    landing_dir: str,
    deliveries: DataFrame,
    strict: bool = False,
    listed_only: bool = False,
) -> list[int]:
    """Stage unprocessed files from the landing directory and return the refused delivery IDs.

    If ``strict``, a delivery with any invalid line is refused: none of it is staged, its invalid
    lines are written to ``REFUSED_LINES``, and the next run retries it. With ``listed_only``, a
    delivery's files are deferred until it is listed in ``deliveries``.
    """
    with warehouse.transaction() as tx:
        backfill_report_periods(tx, deliveries)
        pending = list_parts(tx.spark, landing_dir).join(
            tx.read(STAGED_PARTS), PART_COLUMNS, "left_anti"
        )
        if listed_only:
            pending = pending.join(deliveries, "delivery_id", "left_semi")
        pending = materialize(pending)
        # The reader needs explicit paths, and Spark keeps every scan's file list on the driver anyway.
        paths = [part["path"] for part in to_records(pending.select("path"))]
        if not paths:
            return []

        parsed = parse_files(scan_lines(tx.spark.read, paths))
        refused_ids = []
        if strict:
            invalid_lines = tx.replace(REFUSED_LINES, parsed.lines.filter(IS_REJECTED))
            refused_ids = sorted(partition_values(invalid_lines, "delivery_id"))
        accepted_parts = pending.filter(~F.col("delivery_id").isin(refused_ids))
        stage_lines = partial(
            write_lines, tx, parsed.without_deliveries(refused_ids), deliveries
        )
        run_concurrently(
            tx.spark, [stage_lines, partial(tx.append, STAGED_PARTS, accepted_parts)]
        )
        return refused_ids


def backfill_report_periods(tx: Transaction, deliveries: DataFrame) -> None:
    """Backfill the report period of rows staged before their delivery was listed.

    Call this before staging more rows.
    """
    if not tx.before.has_files(UNLISTED_DELIVERIES):
        return
    unlisted = tx.read(UNLISTED_DELIVERIES)
    if listed_ids := partition_values(
        unlisted.join(deliveries, "delivery_id"), "delivery_id"
    ):
        tx.replace(
            STAGED_LINES,
            add_delivery_period(tx.read(STAGED_LINES, listed_ids), deliveries),
            listed_ids,
        )
        tx.replace(
            UNLISTED_DELIVERIES, unlisted.join(deliveries, "delivery_id", "left_anti")
        )


def parse_files(
    raw_lines: DataFrame,
    delivery_id: int | None = None,
    skipped_parts: DataFrame | None = None,
) -> ParsedLines:
    """Parse and number the lines of complete files in a single scan."""
    lines = materialize(parse_lines(with_position(raw_lines), CSV_SCHEMA))
    splits = count_lines_per_split(lines, delivery_id)
    if skipped_parts is not None:
        splits = splits.join(skipped_parts, PART_COLUMNS, "left_anti")
    splits = materialize(splits)
    return ParsedLines(number_lines(lines, splits), splits)


def write_lines(tx: Transaction, parsed: ParsedLines, deliveries: DataFrame) -> None:
    """Write each parsed data line to staging or quarantine, and update the control tables."""
    accepted = add_delivery_period(parsed.lines.filter(IS_ACCEPTED), deliveries)
    candidate_ids = (
        tx.read(UNLISTED_DELIVERIES)
        .union(parsed.sizes.select("delivery_id"))
        .distinct()
    )
    writes = [
        partial(tx.append, STAGED_LINES, accepted),
        partial(tx.append, REJECTED_LINES, parsed.lines.filter(IS_REJECTED)),
        partial(
            tx.replace,
            UNLISTED_DELIVERIES,
            candidate_ids.join(deliveries, "delivery_id", "left_anti"),
        ),
    ]
    staged, rejected, _ = run_concurrently(tx.spark, writes)
    tx.replace(
        FILE_CONTROL,
        _build_file_control_records(
            parsed.sizes, staged, rejected, tx.read(FILE_CONTROL)
        ),
    )


def _build_file_control_records(
    line_counts: DataFrame,
    staged: DataFrame,
    rejected: DataFrame,
    existing_totals: DataFrame,
) -> DataFrame:
    """Add the written rows to the per-file control totals. All other lines count as ignored."""
    file_keys = ["file_id", "delivery_id"]
    deltas = [
        line_counts.selectExpr(*file_keys, "lines AS ignored_lines"),
        staged.selectExpr(
            *file_keys, "-1L AS ignored_lines", "1L AS staged_lines", "sales"
        ),
        rejected.selectExpr(*file_keys, "-1L AS ignored_lines", "1L AS rejected_lines"),
    ]
    return (
        union_by_name([*deltas, existing_totals])
        .groupBy(file_keys)
        .agg(*sum_columns("ignored_lines", "staged_lines", "rejected_lines", "sales"))
        .fillna(0, ["staged_lines", "rejected_lines"])
        .withColumn("is_clean", F.expr("rejected_lines = 0"))
    )
