"""Tests that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.plans import predictions as jobs
from strongroom.plans.shared_sql import ACTIVE_MEMBERS, LINK_HEX
from strongroom.retail.dataset import RetailData
from strongroom.retail.learning.forecast import forecast_next_month, forecast_sales
from strongroom.retail.learning.imputation import impute_profit
from strongroom.retail.learning.loss_risk import OFFER_KEYS, loss_risk
from strongroom.retail.learning.prediction import latest_period
from strongroom.retail.model import CALENDAR, RETAIL
from tests.sales import load_sales, sale
from tests.support import assert_same_rows, data_dir, run_duckdb_sql, tuples

LATEST_PERIOD_SQL = "(SELECT max(report_period) FROM hub_calendar)"
OUTPUT_CHECKS = {
    jobs.loss_risk_model: "loss_probability BETWEEN 0 AND 1",
    jobs.profit_imputation: "abs(estimated_profit) < double('inf')",
    jobs.sales_forecast: "forecast_sales >= 0 AND forecast_sales < double('inf')",
    jobs.sales_outlook: "forecast_sales >= 0 AND forecast_sales < double('inf')",
}


@pytest.fixture(scope="module")
def sample() -> str:
    return data_dir("sf0.01")


def frame(input_dir: str, sql: str) -> pd.DataFrame:
    return run_duckdb_sql(input_dir, sql).to_pandas()


def with_scaled_members(vault, measure: str, factor: int, condition: Column):
    """Return the vault with `measure` scaled by `factor` for members matching `condition`."""
    members_df = vault.resolve(vault.with_hub_hashes(vault.satellite), CALENDAR)
    scaled_col = F.col(measure) * F.when(condition, factor).otherwise(1)
    scaled_df = members_df.withColumn(measure, scaled_col).to(vault.satellite.schema)
    return replace(
        vault,
        read=lambda t: scaled_df if t == RETAIL.satellite_table else vault.read(t),
    )


def with_latest_month_changed(vault, measure: str):
    return with_scaled_members(
        vault, measure, -3, F.col("report_period") == latest_period(vault)
    )


def test_loss_risk_beats_base_rate_without_leaking_staged_measures(spark, sample):
    data = RetailData(spark, sample)
    masked_df = data.staged.withColumns(
        dict.fromkeys(["sales", "quantity", "profit"], F.lit(1))
    )
    scores = loss_risk(data.vault, masked_df).answers.toPandas()
    offers = frame(
        sample, f"FROM stg_agg_sales WHERE report_period > {LATEST_PERIOD_SQL}"
    )
    scored = offers.merge(scores, on=OFFER_KEYS, validate="many_to_one")
    assert len(scored) == len(offers) == scores.staged_rows.sum()

    holdout = scored[scored.profit.notna()]
    base_rate = frame(
        sample, f"SELECT avg((profit < 0)::INT) FROM ({ACTIVE_MEMBERS})"
    ).iat[0, 0]
    labels = (holdout.profit < 0).astype(float)
    brier_scores = [
        ((prob - labels) ** 2).mean() for prob in (holdout.loss_probability, base_rate)
    ]
    assert brier_scores[0] < 0.5 * brier_scores[1]
    metrics = loss_risk(data.vault, data.staged).errors.first()
    assert list(metrics) == pytest.approx([len(holdout), *brier_scores], rel=1e-3)


def test_profit_imputation_beats_overall_margin_baseline_without_leakage(spark, sample):
    perturbed_vault = with_latest_month_changed(
        RetailData(spark, sample).vault, "profit"
    )
    imputed = impute_profit(perturbed_vault).answers
    imputed = (
        imputed.selectExpr(LINK_HEX, f"* EXCEPT ({RETAIL.link_hash})")
        .toArrow()
        .to_pandas()
    )
    members = frame(
        sample,
        f"""SELECT {LINK_HEX}, sub_id, valid_from, sales::DOUBLE AS sales, profit::DOUBLE AS profit,
            coalesce(report_period = {LATEST_PERIOD_SQL} AND profit IS NOT NULL, false) AS is_holdout
        FROM ({ACTIVE_MEMBERS}) WHERE sales IS NOT NULL""",
    )
    targets = members[members.is_holdout | members.profit.isna()]
    scored = targets.merge(imputed, on=[*RETAIL.member_key, "is_holdout"])
    assert len(scored) == len(targets) == len(imputed)

    training = members.drop(targets.index)
    holdout = scored[scored.is_holdout]
    baseline = holdout.sales * training.profit.sum() / training.sales.sum()
    model_mae = (holdout.estimated_profit - holdout.profit).abs().mean()
    assert model_mae < 0.5 * (baseline - holdout.profit).abs().mean()


def test_forecast_beats_previous_month_baseline_without_leakage(spark, sample):
    vault = RetailData(spark, sample).vault
    forecasts, perturbed_forecasts = (
        forecast_sales(tables).answers.toPandas().set_index("postal_code").sort_index()
        for tables in (vault, with_latest_month_changed(vault, "sales"))
    )
    assert list(perturbed_forecasts.forecast_sales) == pytest.approx(
        list(forecasts.forecast_sales)
    )

    prev_period_sql = f"(SELECT max(report_period) FROM hub_calendar WHERE report_period < {LATEST_PERIOD_SQL})"
    actuals = frame(
        sample,
        f"""SELECT postal_code, {LATEST_PERIOD_SQL} AS report_period,
            coalesce(sum(sales) FILTER (m.report_period = {prev_period_sql}), 0) AS previous_sales,
            coalesce(sum(sales) FILTER (m.report_period = {LATEST_PERIOD_SQL}), 0) AS actual_sales
        FROM ({ACTIVE_MEMBERS}) m WHERE sales IS NOT NULL AND postal_code IS NOT NULL
        GROUP BY postal_code HAVING min(m.report_period) < {LATEST_PERIOD_SQL} ORDER BY postal_code""",
    ).set_index("postal_code")
    pd.testing.assert_frame_equal(forecasts[actuals.columns], actuals)
    model_error = (
        (forecasts.forecast_sales - actuals.actual_sales.astype(float)).abs().sum()
    )
    assert model_error < (actuals.previous_sales - actuals.actual_sales).abs().sum()


def test_median_forecast_is_robust_to_outlier_month_at_busiest_store(spark, sample):
    vault = RetailData(spark, sample).vault
    busiest = vault.active_members().agg(F.mode("hk_location")).first()[0]
    is_outlier = F.col("report_period") == F.add_months(latest_period(vault), -3)
    perturbed = with_scaled_members(
        vault, "sales", 50, is_outlier & (F.col("hk_location") == busiest)
    )
    original_median, perturbed_median = (
        forecast_sales(tables).answers.agg(F.median("forecast_sales")).first()[0]
        for tables in (vault, perturbed)
    )
    assert perturbed_median == pytest.approx(original_median, rel=0.15)


def test_next_month_forecast_from_previous_period_matches_backtest(spark, sample):
    vault = RetailData(spark, sample).vault
    calendar_df = vault.hub(CALENDAR).where(
        F.col("report_period") < latest_period(vault)
    )
    prev_vault = replace(
        vault, read=lambda t: calendar_df if t == CALENDAR.table else vault.read(t)
    )
    backtest_df = forecast_sales(vault).answers.drop("actual_sales")
    assert_same_rows(forecast_next_month(prev_vault), backtest_df)


@pytest.mark.parametrize("job", OUTPUT_CHECKS, ids=lambda job: job.__name__)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, job):
    predictions_df = job(spark, awkward_dir)
    assert (
        0 < predictions_df.count() == predictions_df.where(OUTPUT_CHECKS[job]).count()
    )
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("tables", ["sample", "awkward_dir"])
def test_store_clusters_converge_and_beat_dominant_category_baseline(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    sales = frame(
        input_dir,
        f"""SELECT lower(hex(hk_location)) AS store, category, sum(sales)::DOUBLE AS sales
        FROM ({ACTIVE_MEMBERS}) WHERE sales > 0 AND category IS NOT NULL GROUP BY ALL""",
    ).pivot_table("sales", "store", "category", fill_value=0)
    sales_mix = sales.div(sales.sum(axis=1), axis=0)
    assignments = jobs.location_mix_clusters(spark, input_dir).toPandas()
    assignments = assignments.set_index("hk_location").sort_index()
    assert list(assignments.index) == list(sales_mix.index)
    assert list(assignments.sales.astype(float)) == pytest.approx(
        list(sales.sum(axis=1))
    )
    assert set(assignments.cluster_id) == set(range(5))

    centroids = sales_mix.groupby(assignments.cluster_id).mean().to_numpy()
    distances = ((sales_mix.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.cluster_id]
    assert list(assignments.distance) == pytest.approx(
        list(assigned_distances), abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99

    dominant = sales_mix.idxmax(axis=1)
    most_common = dominant.value_counts().sort_index().nlargest(4).index
    baseline = sales_mix.groupby(
        dominant.where(dominant.isin(most_common), "pooled")
    ).transform("mean")
    assert (
        assigned_distances.sum()
        <= ((sales_mix - baseline) ** 2).to_numpy().sum() + 1e-9
    )


def test_store_clusters_are_empty_without_sales(spark, empty_dir):
    assert jobs.location_mix_clusters(spark, empty_dir).isEmpty()


def test_store_clustering_handles_high_cardinality_categories(spark, vault):
    load_sales(
        vault,
        [sale(city=f"store {n % 6 // 2}", category=f"kind {n}") for n in range(10_001)],
    )
    clusters_df = jobs.location_mix_clusters(spark, vault.warehouse.root)
    assert tuples(clusters_df, "cluster_id", "distance") == [(0, 0), (1, 0), (2, 0)]
