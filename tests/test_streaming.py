"""Tests that streams resume from checkpoints and handle replayed micro-batches idempotently."""

import time
from collections.abc import Callable
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom import Vault, Warehouse
from strongroom.retail.mart import PROFIT_MART
from strongroom.retail.model import DELIVERY_LINES, RETAIL, STAGED_SALES
from strongroom.retail.staging import FILE_CONTROL, REJECTED_LINES, STAGED_LINES
from strongroom.session import settings
from strongroom.sources.records import from_records
from strongroom.streaming.csv_staging import stream_files, stream_lines
from strongroom.streaming.mart_upsert import stream_mart
from strongroom.streaming.monitoring import WEEKLY_TOTALS, stream_weekly_totals
from strongroom.streaming.sink import read_landing_stream
from strongroom.streaming.vault_load import (
    new_links_table,
    stream_deliveries,
    stream_new_links,
)
from strongroom.vault.quarantine import null_key_table
from tests.sales import (
    HEADER,
    NOVEMBER,
    OCTOBER,
    csv_line,
    load_sales,
    listed,
    sale,
    staged,
)
from tests.support import assert_same_rows, tuples


class StreamHarness:
    """Writes records to a landing folder and restarts the streaming query after each write."""

    def __init__(
        self,
        warehouse,
        start: Callable[[DataFrame], StreamingQuery],
        table=STAGED_SALES,
    ):
        self.warehouse = warehouse
        self.start = start
        self.table = table
        self.folder = f"{warehouse.root}-landing"

    def send(self, *records: dict) -> None:
        df = from_records(self.warehouse.spark, records, self.table.schema)
        df.coalesce(1).write.parquet(self.folder, "append")
        self.drain()

    def drain(self) -> StreamingQuery:
        query = self.start(
            read_landing_stream(self.warehouse.spark, self.folder, self.table)
        )
        query.awaitTermination()
        return query

    def replay_last_batch(self) -> None:
        """Simulate a crash between the sink write and the checkpoint commit, then restart."""
        last_commit = max(Path(self.warehouse.root).glob("_streams/*/commits/[0-9]"))
        for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            path.unlink()
        assert self.drain().recentProgress[0].batchId == int(last_commit.name)


@pytest.fixture
def deliveries(spark) -> Callable[[], DataFrame]:
    return lambda: listed(spark, range(1, 9))


def test_streaming_vault_load_matches_batch_load(spark, vault, deliveries, tmp_path):
    sales = [
        sale(1),
        sale(2, sales=20),
        sale(3, city=None),
        sale(4),
        sale(4, city="Keizer"),
    ]
    harness = StreamHarness(
        vault.warehouse, lambda df: stream_deliveries(df, deliveries, vault)
    )
    harness.send(*sales[:2])
    harness.send(*sales[2:])
    harness.replay_last_batch()

    batch_vault = Vault(Warehouse(spark, str(tmp_path / "batch")), RETAIL)
    load_sales(batch_vault, sales)
    for table in RETAIL.tables:
        assert_same_rows(vault.warehouse.read(table), batch_vault.warehouse.read(table))


def test_late_rows_for_loaded_delivery_fail_stream(vault, deliveries):
    harness = StreamHarness(
        vault.warehouse, lambda df: stream_deliveries(df, deliveries, vault)
    )
    harness.send(sale(1))
    with pytest.raises(
        StreamingQueryException, match="delivery 1 did not arrive whole"
    ):
        harness.send(sale(1, city="Keizer"))


def test_unlisted_delivery_fails_stream_until_listed(spark, vault):
    ids = [1]
    harness = StreamHarness(
        vault.warehouse,
        lambda df: stream_deliveries(df, lambda: listed(spark, ids), vault),
    )
    with pytest.raises(StreamingQueryException, match="delivery 2 is not listed"):
        harness.send(sale(1), sale(2, sales=20))
    ids += [2, 3]
    harness.send(sale(3, sales=30))
    history = tuples(vault.tables().satellite, "sales", "is_active")
    assert history == [(10, False), (20, False), (30, True)]


def test_new_link_is_emitted_exactly_once(vault):
    load_sales(vault, [sale()])
    harness = StreamHarness(
        vault.warehouse, lambda df: stream_new_links(df, vault.tables, vault.warehouse)
    )
    harness.send(sale(), sale(city=None), sale(city="Keizer"), sale(2, city="Keizer"))
    harness.send(
        sale(3, city="Keizer"), sale(report_period=OCTOBER), sale(report_period=None)
    )
    harness.replay_last_batch()
    emitted_df = vault.warehouse.read(new_links_table(RETAIL))
    assert tuples(emitted_df, "report_period") == [(OCTOBER,), (NOVEMBER,)]


def test_mart_uses_latest_delivery_regardless_of_arrival_order(warehouse, deliveries):
    def read_mart_sales():
        return tuples(warehouse.read(PROFIT_MART), "report_period", "sales")

    harness = StreamHarness(
        warehouse, lambda df: stream_mart(df, deliveries, warehouse)
    )
    harness.send(
        sale(2, sales=1),
        sale(2, city="Keizer", sales=2),
        sale(2, report_period=OCTOBER),
    )
    assert read_mart_sales() == [(OCTOBER, 10), (NOVEMBER, 3)]
    harness.send(sale(3, sales=40), sale(99, sales=9000))
    assert read_mart_sales() == [(OCTOBER, 10), (NOVEMBER, 42)]
    harness.send(sale(3, sales=500), sale(1, sales=7000), sale(4, city=None))
    harness.replay_last_batch()
    assert read_mart_sales() == [(OCTOBER, 10), (NOVEMBER, 542)]
    assert tuples(warehouse.read(null_key_table(RETAIL)), "delivery_id") == [(4,)]


def test_mart_includes_early_rows_once_delivery_is_listed(spark, warehouse):
    ids = []
    harness = StreamHarness(
        warehouse, lambda df: stream_mart(df, lambda: listed(spark, ids), warehouse)
    )
    harness.send(
        sale(1, sales=500), sale(2, city="Keizer", sales=30), sale(3, sales=9000)
    )
    assert warehouse.read(PROFIT_MART).isEmpty()
    ids.append(1)
    harness.send(sale(1, sales=7))
    assert tuples(warehouse.read(PROFIT_MART), "sales") == [(507,)]
    ids.append(2)
    harness.drain()
    harness.replay_last_batch()
    assert tuples(warehouse.read(PROFIT_MART), "sales") == [(537,)]


def test_idle_stream_detects_newly_listed_delivery(spark, warehouse, tmp_path):
    ids, landing_dir = [], str(tmp_path / "landing")
    staged(spark, [sale(1, sales=500)]).write.parquet(landing_dir)
    stream_df = read_landing_stream(spark, landing_dir, STAGED_SALES)
    with settings(spark, {"spark.sql.streaming.noDataProgressEventInterval": "500"}):
        query = stream_mart(
            stream_df, lambda: listed(spark, ids), warehouse, every="1 second"
        )
    try:
        query.processAllAvailable()
        ids.append(1)
        deadline = time.monotonic() + 90
        while (
            not warehouse.snapshot().has_files(PROFIT_MART)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    assert tuples(warehouse.read(PROFIT_MART), "sales") == [(500,)]


def test_weekly_totals_count_each_row_exactly_once(warehouse, deliveries):
    harness = StreamHarness(
        warehouse, lambda df: stream_weekly_totals(df, deliveries, warehouse)
    )
    harness.send(sale(7), sale(6, city=None))
    harness.send(
        sale(1, report_period=date(2025, 10, 31)), sale(7, sales=None), sale(99)
    )
    harness.replay_last_batch()
    assert tuples(warehouse.read(WEEKLY_TOTALS)) == [
        (datetime(2025, 12, 1, tzinfo=UTC), "SRC1", 2, 1, 1, 20),
        (datetime(2025, 12, 8, tzinfo=UTC), "SRC1", 2, 0, 0, 10),
    ]


def test_weekly_totals_include_early_rows_once_delivery_is_listed(spark, warehouse):
    ids = []
    harness = StreamHarness(
        warehouse,
        lambda df: stream_weekly_totals(df, lambda: listed(spark, ids), warehouse),
    )
    harness.send(sale(1))
    assert warehouse.read(WEEKLY_TOTALS).isEmpty()
    ids.append(1)
    harness.send(sale(1))
    assert tuples(warehouse.read(WEEKLY_TOTALS), "row_count") == [(2,)]


def test_file_control_totals_accumulate_across_out_of_order_batches(
    warehouse, deliveries
):
    # The truncated line is synthetic test data.
    numbered_lines = enumerate([HEADER, csv_line(), "cut,off", csv_line(sales=5)], 1)
    lines = [
        {"file_id": 7, "line_no": n, "delivery_id": 1, "raw_line": text}
        for n, text in numbered_lines
    ]
    harness = StreamHarness(
        warehouse, lambda df: stream_lines(df, deliveries, warehouse), DELIVERY_LINES
    )
    harness.send(lines[3])
    assert tuples(warehouse.read(FILE_CONTROL)) == [(7, 1, 0, 1, 0, 5, True)]
    harness.send(*lines[:3])
    harness.replay_last_batch()
    assert tuples(warehouse.read(FILE_CONTROL)) == [(7, 1, 1, 2, 1, 15, False)]
    assert tuples(warehouse.read(STAGED_LINES), "line_no") == [(2,), (4,)]
    assert tuples(warehouse.read(REJECTED_LINES), "line_no") == [(3,)]


def test_csv_files_are_staged_incrementally(warehouse, deliveries, tmp_path):
    for delivery_id in (1, 2):
        path = (
            tmp_path
            / "landing"
            / f"delivery_id={delivery_id}"
            / f"file_id={delivery_id}.csv"
        )
        path.parent.mkdir(parents=True)
        path.write_text(f"{HEADER}\n\n{csv_line()}\n")
        stream_files(
            str(tmp_path / "landing"), deliveries, warehouse
        ).awaitTermination()
    rows = tuples(warehouse.read(STAGED_LINES), "file_id", "line_no", "report_period")
    assert rows == [(1, 3, NOVEMBER), (2, 3, NOVEMBER)]
