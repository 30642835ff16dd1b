"""Expected results of the whole-vault loads, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    FIRST_LOAD,
    HUB_KEYS,
    EMPTY_SATELLITE,
    OPEN_END_TS,
    STORED_SATELLITE,
    STORE_RECORDS,
    accepted,
    hashed_rows_sql,
    hex_of,
    listed,
    md5_of,
    merged_hub_sql,
    merged_link_sql,
    numbered_rows_sql,
    reloaded_satellite_sql,
    union_all,
    format_utc,
)

_KEY_TABLES = {
    **{f"hub_{hub}": f"hk_{hub}" for hub in HUB_KEYS},
    "lnk_sales_agg": "hk_lnk_sales_agg",
}
_KEY_ROWS = union_all(
    f"SELECT DISTINCT '{table}', {hash_key}, 0, NULL FROM staged"
    for table, hash_key in _KEY_TABLES.items()
)

VAULT_FIRST_LOAD = f"""
    WITH staged AS (FROM ({hashed_rows_sql()}) WHERE hk_lnk_sales_agg IS NOT NULL)
    SELECT *, {FIRST_LOAD}
    FROM (
        SELECT 'sat_sales_agg_metrics' AS table_name, hk_lnk_sales_agg AS hash_key,
            sub_id, hash_diff
        FROM ({numbered_rows_sql("FROM staged", load="true")})
        UNION ALL {_KEY_ROWS})"""


def _added(table: str) -> str:
    return f"(SELECT count(*) FROM ({table}) WHERE s_load_dts = d.load_ts)"


def _staged_count_sql(condition: str) -> str:
    return f"(SELECT count(*) FROM staged WHERE delivery_id = d.delivery_id AND {condition})"


VAULT_INCREMENTAL_LOAD = f"""
    WITH staged AS ({listed()}),
    taken AS ({accepted()}),
    satellite AS ({reloaded_satellite_sql("FROM taken", STORED_SATELLITE)})
    SELECT delivery_id,
        CASE WHEN delivery_id IN (SELECT delivery_id FROM taken) THEN 'loaded'
             WHEN delivery_id IN (SELECT delivery_id FROM staged) THEN 'rejected'
             ELSE 'empty' END AS status,
        {_staged_count_sql("true")} AS staged_rows,
        {_added(merged_hub_sql("location", "FROM taken"))} AS locations_added,
        {_added(merged_hub_sql("product_category", "FROM taken"))} AS product_categories_added,
        {_added(merged_hub_sql("segment", "FROM taken"))} AS segments_added,
        {_added(merged_hub_sql("ship_mode", "FROM taken"))} AS ship_modes_added,
        {_added(merged_hub_sql("calendar", "FROM taken"))} AS months_added,
        {_added(merged_link_sql("FROM taken"))} AS links_added,
        {_added("FROM satellite")} AS members_added,
        (SELECT count(*) FROM satellite WHERE closed_by = d.load_ts) AS members_closed
    FROM deliveries d"""


def _has_hash_collision_sql(hub: str) -> str:
    key_columns = ", ".join(HUB_KEYS[hub])
    return f"""1 < (
        SELECT count(*) FROM (
            SELECT hk_{hub}, {key_columns}, min(load_ts) AS since FROM everything
            WHERE hk_lnk_sales_agg IS NOT NULL GROUP BY ALL) k
        WHERE k.hk_{hub} = e.hk_{hub} AND k.since <= e.load_ts)"""


VAULT_LOAD_QUARANTINE = f"""
    WITH everything AS ({listed()}),
    staged AS (
        SELECT *,
            CASE WHEN hk_lnk_sales_agg IS NULL THEN 'null'
                 WHEN {_has_hash_collision_sql("location")} THEN 'collision'
                 WHEN {_has_hash_collision_sql("product_category")} THEN 'collision'
                 ELSE 'loaded' END AS fate
        FROM everything e),
    satellite AS ({reloaded_satellite_sql("FROM staged WHERE fate = 'loaded'", EMPTY_SATELLITE)}),
    link AS (SELECT min(s_load_dts) AS s_load_dts FROM satellite GROUP BY hk_lnk_sales_agg)
    SELECT delivery_id,
        {_staged_count_sql("true")} AS staged_rows,
        {_staged_count_sql("fate = 'null'")} AS null_key_rows,
        {_staged_count_sql("fate = 'collision'")} AS collision_rows,
        {_staged_count_sql("fate = 'loaded'")} AS loaded_rows,
        {_added("FROM link")} AS links_added,
        {_added("FROM satellite")} AS members_added
    FROM deliveries d"""

_ATTRIBUTES = ["store_name", "store_format", "floor_area", "opened_on"]

VAULT_SECOND_SATELLITE = f"""
    WITH counting AS (
        SELECT *, {md5_of(f"coalesce({name}::VARCHAR, '')" for name in _ATTRIBUTES)} AS hash_diff
        FROM ({STORE_RECORDS})
        QUALIFY record_id = max(record_id) OVER (PARTITION BY hk_location, load_ts)),
    changes AS (
        FROM counting QUALIFY hash_diff IS DISTINCT FROM
            lag(hash_diff) OVER (PARTITION BY hk_location ORDER BY load_ts)),
    versions AS (
        SELECT *, lead(load_ts) OVER store AS ended, min(load_ts) OVER store AS first_seen
        FROM changes WINDOW store AS (PARTITION BY hk_location ORDER BY load_ts))
    SELECT hk_location, load_ts AS valid_from, {", ".join(_ATTRIBUTES)}, hash_diff,
        {format_utc(f"coalesce(ended, {OPEN_END_TS})")} AS valid_to, ended IS NULL AS is_active,
        load_ts AS s_load_dts, load_source AS s_load_source,
        coalesce(stored, first_seen) AS hub_load_dts
    FROM versions LEFT JOIN (
        SELECT {hex_of("hk_location")} AS hk_location, s_load_dts AS stored FROM hub_location
    ) USING (hk_location)"""
