"""Expected results of the single-table loads, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    HUB_KEYS,
    MEASURES,
    MEMBER_SET,
    OPEN_END_TS,
    SATELLITE_COLUMNS,
    STORED_SATELLITE,
    VALID_STAGED_ROWS,
    listed,
    merged_hub_sql,
    merged_link_sql,
    numbered_rows_sql,
    reloaded_satellite_sql,
    union_all,
    format_utc,
)

HUB_LOCATION_LOAD = merged_hub_sql("location", listed())

HUB_PRODUCT_CATEGORY_LOAD = merged_hub_sql("product_category", listed())

HUB_SINGLE_KEYS_LOAD = union_all(
    f"""SELECT '{hub}' AS hub_name, hk_{hub} AS hash_key,
        {HUB_KEYS[hub][0]}::VARCHAR AS business_key, s_load_dts, s_load_source
    FROM ({merged_hub_sql(hub, listed())})"""
    for hub in ("segment", "ship_mode", "calendar")
)

LINK_LOAD = merged_link_sql(VALID_STAGED_ROWS)

SAT_RELOAD = f"SELECT {SATELLITE_COLUMNS} FROM ({reloaded_satellite_sql(VALID_STAGED_ROWS, STORED_SATELLITE)})"

# The recursive CTE iterates over each link's deliveries, tracking the latest load's member list.
SAT_RELOAD_LITERAL = f"""
    WITH RECURSIVE members AS ({numbered_rows_sql(VALID_STAGED_ROWS)}),
    before AS ({STORED_SATELLITE}),
    sent AS (
        SELECT hk_lnk_sales_agg, load_ts, {MEMBER_SET} AS content,
            row_number() OVER (PARTITION BY hk_lnk_sales_agg ORDER BY load_ts) AS step
        FROM members GROUP BY hk_lnk_sales_agg, load_ts),
    stored_latest AS (
        SELECT hk_lnk_sales_agg, {MEMBER_SET} AS content FROM before
        GROUP BY hk_lnk_sales_agg, s_load_dts
        QUALIFY s_load_dts = max(s_load_dts) OVER (PARTITION BY hk_lnk_sales_agg)),
    walk AS (
        SELECT hk_lnk_sales_agg, 0::BIGINT AS step, load_ts, []::VARCHAR[] AS added,
            coalesce(stored_latest.content, []) AS latest
        FROM sent LEFT JOIN stored_latest USING (hk_lnk_sales_agg) WHERE step = 1
        UNION ALL
        SELECT hk_lnk_sales_agg, step, load_ts, added, if(len(added) > 0, added, latest)
        FROM (
            SELECT s.*, w.latest,
                list_filter(s.content, lambda m: NOT list_contains(w.latest, m)) AS added
            FROM walk w JOIN sent s
                ON s.hk_lnk_sales_agg = w.hk_lnk_sales_agg AND s.step = w.step + 1)),
    unclosed AS (
        FROM before
        UNION ALL BY NAME
        SELECT hk_lnk_sales_agg, sub_id, {MEASURES}, hash_diff, load_ts AS valid_from,
            {OPEN_END_TS} AS valid_to, true AS is_active,
            load_ts AS s_load_dts, load_source AS s_load_source
        FROM members JOIN walk USING (hk_lnk_sales_agg, load_ts)
        WHERE list_contains(added, sub_id || ':' || hash_diff)),
    closings AS (
        SELECT *, (
            SELECT max(load_ts) FROM sent s
            WHERE s.hk_lnk_sales_agg = u.hk_lnk_sales_agg AND s.load_ts > u.s_load_dts) AS closed_by
        FROM unclosed u)
    SELECT {SATELLITE_COLUMNS} FROM (
        SELECT * REPLACE (
            coalesce(closed_by, valid_to) AS valid_to, is_active AND closed_by IS NULL AS is_active)
        FROM closings)"""

SAT_OUT_OF_ORDER_LOAD = f"""
    WITH members AS ({numbered_rows_sql(VALID_STAGED_ROWS)}),
    sets AS (
        SELECT hk_lnk_sales_agg, delivery_id, load_ts,
            coalesce(extracted_at, load_ts) AS valid_from, {MEMBER_SET} AS content
        FROM members GROUP BY ALL),
    changes AS (
        FROM sets
        QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY hk_lnk_sales_agg ORDER BY valid_from, load_ts)),
    versions AS (
        SELECT *,
            lead(valid_from) OVER (PARTITION BY hk_lnk_sales_agg ORDER BY valid_from, load_ts)
                AS ended
        FROM changes)
    SELECT hk_lnk_sales_agg, delivery_id, sub_id, hash_diff, valid_from,
        {format_utc(f"coalesce(ended, {OPEN_END_TS})")} AS valid_to, ended IS NULL AS is_active
    FROM versions JOIN members USING (hk_lnk_sales_agg, delivery_id)"""
