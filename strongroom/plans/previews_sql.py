"""Expected results of the individual load steps, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    FIRST_LOAD,
    HUB_KEYS,
    KEYS,
    MEASURES,
    OPEN_END_TS,
    SATELLITE_COLUMNS,
    STORED_SATELLITE,
    TEXT_FIELDS,
    VALID_STAGED_ROWS,
    hashed_rows_sql,
    listed,
    numbered_rows_sql,
)

STAGE_PERIOD_STAMP = f"""
    SELECT {", ".join(TEXT_FIELDS)}, {MEASURES}, DATE '2025-11-01' AS report_period, {FIRST_LOAD}
    FROM stg_agg_sales"""

_DISTINCT_HUB_KEYS = " UNION ALL BY NAME ".join(
    f"""SELECT '{hub}' AS hub_name, hk_{hub} AS hub_hash, {", ".join(key_columns)},
        min(load_ts) AS s_load_dts, load_source AS s_load_source
    FROM staged WHERE hk_{hub} IS NOT NULL GROUP BY ALL"""
    for hub, key_columns in HUB_KEYS.items()
)

DISTINCT_KEYS = f"""
    WITH staged AS ({listed()})
    SELECT hub_name, hub_hash, {KEYS}, s_load_dts, s_load_source FROM ({_DISTINCT_HUB_KEYS})"""

SAT_MEMBER_NUMBER = f"""
    SELECT hk_lnk_sales_agg, load_ts AS s_load_dts, sub_id, {MEASURES}, hash_diff
    FROM ({numbered_rows_sql(VALID_STAGED_ROWS)})"""

SAT_INITIAL_LOAD = f"""
    WITH staged AS (SELECT *, {FIRST_LOAD} FROM ({hashed_rows_sql()}) WHERE hk_lnk_sales_agg IS NOT NULL)
    SELECT {SATELLITE_COLUMNS} FROM (
        SELECT *, s_load_dts AS valid_from, {OPEN_END_TS} AS valid_to, true AS is_active
        FROM ({numbered_rows_sql("FROM staged", load="true")}))"""

SAT_CLOSE = f"""
    WITH last_loads AS (
        SELECT hk_lnk_sales_agg, max(load_ts) AS closed_by FROM ({VALID_STAGED_ROWS}) GROUP BY ALL)
    SELECT {SATELLITE_COLUMNS} FROM (
        SELECT * REPLACE (
            coalesce(closed_by, valid_to) AS valid_to, is_active AND closed_by IS NULL AS is_active)
        FROM ({STORED_SATELLITE}) LEFT JOIN last_loads USING (hk_lnk_sales_agg))"""

SAT_DELTA = f"""
    WITH before AS ({STORED_SATELLITE})
    FROM ({SAT_MEMBER_NUMBER}) m
    WHERE NOT EXISTS (
        FROM before b
        WHERE b.hk_lnk_sales_agg = m.hk_lnk_sales_agg
            AND b.sub_id = m.sub_id AND b.hash_diff = m.hash_diff
            AND b.s_load_dts >= ALL (
                SELECT s_load_dts FROM before WHERE hk_lnk_sales_agg = b.hk_lnk_sales_agg))"""
