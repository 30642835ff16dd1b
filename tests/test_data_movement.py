"""Tests that loads and refreshes avoid unnecessary shuffles and writes. All rows are synthetic."""

import re
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from strongroom.operators.legacy_reload import MAX_SINGLE_SHUFFLE_LOADS
from strongroom.operators.staging import add_delivery_metadata
from strongroom.plans.order_lines import ORDER_LINES
from strongroom.retail import mart
from strongroom.retail.model import LOCATION, RETAIL
from strongroom.session import ROWS_PER_TASK, settings
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.loader import Vault
from strongroom.vault.rekeying import rekey_in_place
from strongroom.vault.single_table import load_legacy_satellite
from tests.sales import NOVEMBER, OCTOBER, arrival, load_sales, listed, sale, staged
from tests.support import assert_same_rows, tuples
from tests.test_scale import count_shuffled_rows


@dataclass(frozen=True)
class WriteMetrics:
    """The output path, shuffled row count and shuffled columns of a Parquet write."""

    path: str
    rows: int
    columns: set[str]


@pytest.fixture
def watch(monkeypatch):
    """Provide a function that starts recording table and scratch writes in the list it returns."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        df = writer._df
        plan = df._sc._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        inputs = " ".join(re.findall(r"\) Exchange\nInput.*", plan))
        writes.append(
            WriteMetrics(
                path, count_shuffled_rows(df), set(re.findall(r"(\w+)#", inputs))
            )
        )
        original_parquet(writer, path, **options)

    def start_recording() -> list[WriteMetrics]:
        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
        return writes

    return start_recording


def test_late_arriving_location_reaggregates_only_its_postal_code(vault, watch):
    other_stores = [{"postal_code": str(code)} for code in range(300)]
    stores = [{"city": "Salem"}, {"city": "Keizer"}, {"city": "Lost"}]
    stores += [store | {"city": "Other"} for store in other_stores]
    load_sales(vault, [sale(1, report_period=OCTOBER, **store) for store in stores])
    partial_hub_df = (
        vault.tables().hub(LOCATION).filter("city NOT IN ('Salem', 'Lost')")
    )
    vault.overwrite({LOCATION.table: partial_hub_df})
    mart.refresh_mart(vault)
    load_sales(vault, [sale(2, report_period=NOVEMBER)])

    writes = watch()
    assert mart.refresh_mart(vault) == [OCTOBER, NOVEMBER]
    assert sum(write.rows for write in writes) < 100
    mart_df = mart.read_mart(vault.warehouse)
    assert_same_rows(mart_df, mart.build_profit_mart(vault.tables()))
    affected_df = mart_df.filter("postal_code IS NULL OR postal_code = '97301'")
    assert tuples(affected_df, "postal_code", "sales") == [
        ("97301", 10),
        ("97301", 20),
        (None, 10),
    ]


def test_link_with_plain_keys_is_shuffled_without_hash_columns(spark, warehouse, watch):
    order_lines_df = spark.range(60, numPartitions=2).selectExpr(
        "id DIV 2 AS l_orderkey",
        "id DIV 4 AS l_partkey",
        "id DIV 6 AS l_suppkey",
        "int(id % 2) AS l_linenumber",
        "DATE '2025-01-01' AS l_shipdate",
        "'N' AS l_returnflag",
        "'O' AS l_linestatus",
    )
    vault = Vault(warehouse, ORDER_LINES)
    writes = watch()
    vault.load(order_lines_df.filter("l_orderkey < 20"), arrival(1), "SRC1")
    vault.load(order_lines_df, arrival(2), "SRC1")

    first, second = (write for write in writes if "/lnk_order_line/" in write.path)
    assert first.rows == 20 and ORDER_LINES.link_hash not in first.columns
    assert not (first.columns | second.columns) & set(ORDER_LINES.hub_hashes)
    assert (
        tuples(vault.tables().link, "s_load_dts")
        == [(arrival(1),)] * 20 + [(arrival(2),)] * 10
    )
    assert not any("dropped_key" in write.columns for write in writes)


def make_reloaded_sales(num_loads: int = 4) -> list:
    """Build 50 sales per load for each of 3 stores, changing never, every load or every 2 loads."""
    return [
        sale(load_id, city=city, sales=amount, quantity=1 if amount else version)
        for load_id in range(1, num_loads + 1)
        for city, version in {
            "Same": 1,
            "Swing": load_id % 2,
            "Step": load_id // 2,
        }.items()
        for amount in range(50)
    ]


def test_new_month_with_reloads_is_shuffled_once(vault, watch):
    sales, writes = make_reloaded_sales(), watch()
    load_sales(vault, sales)
    assert [write.rows for write in writes if "sales" in write.columns] == [len(sales)]
    assert (
        sum("/rows-" in write.path for write in writes) == 2
    ), "only keys go to scratch"


@pytest.mark.parametrize("task_rows", ["20", "1000"])
def test_batched_load_of_new_month_matches_sequential_loads(
    spark, vault, tmp_path, task_rows
):
    sales = [
        *make_reloaded_sales(),
        sale(1),
        sale(3),
        sale(4, sales=None),
        sale(4, sales=None),
    ]
    sequential_vault = Vault(Warehouse(spark, str(tmp_path / "singly")), RETAIL)
    load_sales(sequential_vault, sales, per_commit=1)
    with settings(spark, {ROWS_PER_TASK: task_rows}):
        load_sales(vault, sales)
    assert_same_rows(vault.tables().satellite, sequential_vault.tables().satellite)
    assert_same_rows(vault.log().drop("commit"), sequential_vault.log().drop("commit"))


def test_rekeying_shuffles_satellite_once(vault, watch):
    load_sales(vault, [sale(sales=amount) for amount in range(300)])
    writes = watch()
    with settings(
        vault.warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        rekey_in_place(vault)
    (sat_write,) = (
        write for write in writes if f"/{RETAIL.satellite_table.name}/" in write.path
    )
    assert sat_write.rows < 2 * 300
    assert "hash_diff" not in sat_write.columns


def build_legacy_satellite(vault, num_loads: int):
    spark = vault.warehouse.spark
    deliveries_df = listed(spark, range(1, num_loads + 1))
    staged_df = add_delivery_metadata(
        staged(spark, make_reloaded_sales(num_loads)), deliveries_df
    )
    return load_legacy_satellite(vault.warehouse, vault.tables(), staged_df)


def test_single_shuffle_legacy_reload_matches_multi_pass(spark, vault, watch):
    load_sales(vault, [sale(0, city="Same", sales=0), sale(0, city="Undelivered")])
    with settings(spark, {ROWS_PER_TASK: "20"}):
        multi_pass_result = build_legacy_satellite(vault, 4).toArrow()
    writes = watch()
    assert_same_rows(build_legacy_satellite(vault, 4), multi_pass_result)
    assert sum(write.rows for write in writes) < 2.2 * len(make_reloaded_sales(4))
    assert len(writes) == 4, "no turn has a write of its own"


@pytest.mark.parametrize(
    "loads", [MAX_SINGLE_SHUFFLE_LOADS, MAX_SINGLE_SHUFFLE_LOADS + 1]
)
def test_legacy_reload_replays_loads_at_and_above_single_shuffle_limit(vault, loads):
    unchanged_by_link = (
        build_legacy_satellite(vault, loads)
        .filter("sales = 49")
        .groupBy(RETAIL.link_hash)
    )
    load_times_df = unchanged_by_link.agg({"s_load_dts": "collect_list"}).toDF(
        "link", "loads"
    )
    odd_load_times = [arrival(load_id) for load_id in range(1, loads + 1, 2)]
    assert (odd_load_times,) in tuples(load_times_df, "sort_array(loads)")


def test_import_shuffles_only_modified_hash_diffs(spark, vault, tmp_path, watch):
    load_sales(vault, [sale(sales=1), sale(sales=2), sale(sales=3), sale(sales=None)])
    edited_hash = F.expr(
        "CASE sales WHEN 1 THEN X'00' WHEN 2 THEN NULL ELSE hash_diff END"
    )
    satellite_df = vault.warehouse.read(RETAIL.satellite_table).withColumn(
        "hash_diff", edited_hash
    )
    vault.overwrite({RETAIL.satellite_table: satellite_df})

    imported_vault = Vault(Warehouse(spark, str(tmp_path / "copy")), RETAIL)
    writes = watch()
    imported_vault.import_tables(vault.tables())
    assert not any("hash_diff" in write.columns for write in writes)
    assert_same_rows(imported_vault.tables().satellite, vault.tables().satellite)
