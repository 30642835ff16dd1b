"""Tests that approximate results stay within their documented error bounds."""

from itertools import combinations

import pytest

from strongroom.plans import estimates
from strongroom.plans.shared_sql import ACTIVE_MEMBERS, hashed_rows_sql
from strongroom.retail.sizing import QUANTILES
from tests.support import data_dir, run_duckdb_sql, tuples

FROM_COMPLETE_KEYS = f"FROM ({hashed_rows_sql()}) WHERE hk_lnk_sales_agg IS NOT NULL"


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir) -> str:
    return {"sample": data_dir("sf0.1"), "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def test_key_counts_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT report_period, count(*),
            count(DISTINCT hk_lnk_sales_agg), count(DISTINCT hk_location)
        {FROM_COMPLETE_KEYS} GROUP BY ROLLUP (report_period) HAVING count(*) > 0"""
    rows = tuples(estimates.approx_key_counts(spark, folder))
    for actual, expected in zip(
        rows, tuples(run_duckdb_sql(folder, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_hot_links_match_exact_heavy_hitters(spark, folder):
    exact_sql = f"""
        SELECT hk_lnk_sales_agg, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
        {FROM_COMPLETE_KEYS} GROUP BY hk_lnk_sales_agg QUALIFY 500 * n >= total"""
    assert tuples(estimates.approx_hot_links(spark, folder)) == tuples(
        run_duckdb_sql(folder, exact_sql)
    )


def test_quantiles_are_group_values_within_rank_error(spark, folder):
    exact_sql = f"""
        SELECT report_period, category, list(sales ORDER BY sales)
        FROM ({ACTIVE_MEMBERS}) WHERE sales IS NOT NULL GROUP BY ALL"""
    rows = tuples(estimates.approx_sales_quantiles(spark, folder))
    for row, (*group, values) in zip(
        rows, tuples(run_duckdb_sql(folder, exact_sql)), strict=True
    ):
        size = len(values)
        assert row[:3] == (*group, size)
        for estimate, q in zip(row[3:], QUANTILES.values(), strict=True):
            allowed = (
                v
                for n, v in enumerate(values, 1)
                if abs(n - q * size) <= 0.002 * size + 1
            )
            assert estimate in allowed


def test_overlap_approximates_jaccard_and_is_one_for_identical_deliveries(
    spark, folder
):
    row_sets = {}
    rows = run_duckdb_sql(
        folder, "SELECT DISTINCT * EXCLUDE (report_period) FROM stg_agg_sales"
    )
    for row in rows.to_pylist():
        row_sets.setdefault(row.pop("delivery_id"), set()).add(tuple(row.values()))
    overlaps = tuples(estimates.approx_delivery_overlap(spark, folder))
    assert [pair[:2] for pair in overlaps] == list(combinations(sorted(row_sets), 2))
    for a, b, similarity in overlaps:
        exact_jaccard = len(row_sets[a] & row_sets[b]) / len(row_sets[a] | row_sets[b])
        assert similarity == (
            1 if exact_jaccard == 1 else pytest.approx(exact_jaccard, abs=0.05)
        )
