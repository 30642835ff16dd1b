"""Tests for the properties that let jobs scale to large, skewed tables."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.satellite import (
    detect_changed_versions,
    build_members,
    get_latest_load,
    open_members,
)
from strongroom.operators.staging import add_load_metadata
from strongroom.plans import checks, locations, marts, reads, reports, table_loads
from strongroom.plans.catalog import discover_jobs
from strongroom.plans.table_loads_sql import SAT_RELOAD
from strongroom.retail.model import RETAIL
from strongroom.session import ROWS_PER_TASK, settings
from strongroom.sources.scratch import materialize
from strongroom.streaming.mart_upsert import LATEST_TOTALS, recompute_latest_totals
from strongroom.vault import lookups
from strongroom.vault.tables import VaultTables
from tests.sales import NOVEMBER, OCTOBER, arrival, load_sales, sale, staged
from tests.support import assert_same_rows, data_dir, run_duckdb_sql, tuples

ROWS = 24_000
# Lower the AQE thresholds so skew handling triggers at kilobytes, not hundreds of megabytes.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}
READING_MODULES = {module.__name__ for module in (checks, locations, reads, reports)}
READING_JOBS = [
    job for job in discover_jobs().values() if job.__module__ in READING_MODULES
]


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_members(spark):
    """Yield the members of a skewed load in which half the rows are duplicates of one sale."""
    conf = {
        ROWS_PER_TASK: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    df = staged(spark, [sale()]).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(ROWS)))
    )
    df = df.withColumn("city", F.expr(f"if(n <= {ROWS // 2}, city, string(n))"))
    with settings(spark, conf):
        yield build_members(add_load_metadata(df, arrival(1), "SRC1"), RETAIL)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total row count across its shuffle stages."""
    df.collect()
    plan_text = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_text)
    assert counts or "ShuffleQueryStage" not in plan_text
    return sum(int(float(count)) for count in counts)


def largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == ROWS
    return partition_ids.value_counts().max() / ROWS


def test_numbering_duplicates_spreads_hot_link_across_tasks(hot_members):
    assert largest_task_share(hot_members) < 0.2
    assert hot_members.select(RETAIL.link_hash, "sub_id").distinct().count() == ROWS
    assert hot_members.agg(F.max("sub_id")).first()[0] == ROWS // 2


def test_latest_load_join_spreads_hot_link_across_tasks(hot_members):
    satellite_df = materialize(open_members(hot_members))
    assert largest_task_share(get_latest_load(satellite_df, RETAIL.link_hash)) < 0.25


def test_hub_hash_join_spreads_hot_link_across_tasks(spark, hot_members):
    satellite_df = materialize(open_members(hot_members).repartition(8))
    link_df = (
        satellite_df.select(RETAIL.link_hash).distinct().to(RETAIL.link_table.schema)
    )
    tables = {
        RETAIL.satellite_table: satellite_df,
        RETAIL.link_table: materialize(link_df),
    }
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        members_df = VaultTables(
            RETAIL, tables.get, tables.__contains__
        ).active_members()
        assert largest_task_share(members_df) < 0.25


def test_reload_aggregates_only_incoming_links(spark, vault):
    load_sales(vault, [sale(1, city=str(i)) for i in range(200)])
    incoming_df = add_load_metadata(
        staged(spark, [sale(city="7", sales=20)]), arrival(2), "SRC1"
    )
    members_df = build_members(incoming_df, RETAIL)
    existing_df = vault.warehouse.read(RETAIL.satellite_table)
    assert (
        count_shuffled_rows(
            detect_changed_versions(
                materialize(members_df), existing_df, RETAIL.link_hash
            )
        )
        < 10
    )


def test_micro_batch_reaggregates_only_affected_mart_rows(spark):
    def build_totals(postal_codes) -> DataFrame:
        df = staged(spark, [sale(postal_code=str(code)) for code in postal_codes])
        return materialize(
            add_load_metadata(df, arrival(1), "SRC1").to(LATEST_TOTALS.schema)
        )

    updated_df = recompute_latest_totals(build_totals(range(200)), build_totals([7]))
    assert count_shuffled_rows(updated_df) < 10
    assert tuples(updated_df, "postal_code", "sales") == [("7", 20)]


def test_lookup_aggregates_only_links_matching_key(spark, vault, monkeypatch):
    load_sales(vault, [sale(1, city=str(i)) for i in range(200)])
    shuffled_row_counts = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(lookups, "materialize", materialize_spy)
    key = ("location", "US", "West", "Oregon", "7", "97301")
    assert tuples(reads.key_totals_as_of(spark, vault.warehouse.root, [key])) == [
        (1, 1, 1, 10, 1)
    ]
    assert max(shuffled_row_counts) < 10


def test_time_travel_pushes_down_validity_predicates(spark, plan):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan_text = plan(
            reads.sat_as_of(spark, data_dir("sf0.001"), [arrival(1), arrival(2)])
        )
    assert (
        "LessThanOrEqual(valid_from" in plan_text
        and "GreaterThan(valid_to" in plan_text
    )


def test_reload_with_split_links_recovers_from_lost_shuffle_files(
    spark, tiny_tasks, awkward_dir
):
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    with ThreadPoolExecutor(1) as pool:
        reload_future = pool.submit(table_loads.sat_reload, spark, awkward_dir)
        for _ in range(30):
            wait([reload_future], timeout=0.3)
            map_output_tracker.removeOutputsOnExecutor(executor_id)
    assert_same_rows(reload_future.result(), run_duckdb_sql(awkward_dir, SAT_RELOAD))


@pytest.mark.parametrize(
    "job", [*READING_JOBS, marts.mart_as_of], ids=lambda job: job.__name__
)
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, plan, job):
    plan_text = plan(job(spark, data_dir("sf0.001")))
    assert not re.findall(
        r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan_text
    )


def test_mart_pushes_down_active_filter_and_prunes_columns(spark, plan):
    plan_text = plan(marts.mart_profit(spark, data_dir("sf0.001")))
    assert "EqualTo(is_active,true)" in plan_text
    assert not re.findall(
        r"ReadSchema:.*(hash_diff|valid_from|s_load_dts|quantity|city)", plan_text
    )


def test_mart_does_not_force_broadcast_joins(spark, plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan(marts.mart_profit(spark, data_dir("sf0.001")))


def test_loads_and_monthly_reports_prune_other_months(spark, vault, tmp_path):
    load_sales(vault, [sale(1, report_period=OCTOBER)])
    for path in tmp_path.glob("warehouse/dds/*/*/shard=*/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not parquet")
    load_sales(
        vault,
        [sale(2, report_period=NOVEMBER), sale(3, report_period=NOVEMBER, sales=11)],
    )
    assert vault.log().where("status = 'loaded'").count() == 3
    for report in (marts.mart_profit, reports.profit_cube, reports.profit_geo_rollup):
        assert set(
            tuples(report(spark, vault.warehouse.root, [NOVEMBER]), "sales")
        ) == {(11,)}
