"""Expected vault row counts by table and load after an uninterrupted run, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    HUB_KEYS,
    EMPTY_SATELLITE,
    accepted,
    first_hub_rows_sql,
    reloaded_satellite_sql,
    union_all,
)

_HUB_ROWS = union_all(f"""SELECT 'hub_{hub}', hk_{hub}, s_load_dts, s_load_source
    FROM ({first_hub_rows_sql(hub, "FROM taken")})""" for hub in HUB_KEYS)

VAULT_LOAD_RESTART = f"""
    WITH taken AS ({accepted()})
    SELECT table_name, s_load_dts, s_load_source,
        count(*) AS row_count, count(DISTINCT hash_key) AS distinct_hashes
    FROM (
        SELECT 'sat_sales_agg_metrics' AS table_name, hk_lnk_sales_agg AS hash_key,
            s_load_dts, s_load_source
        FROM ({reloaded_satellite_sql("FROM taken", EMPTY_SATELLITE)})
        UNION ALL
        SELECT 'lnk_sales_agg', hk_lnk_sales_agg, min(load_ts), arg_min(load_source, load_ts)
        FROM taken GROUP BY hk_lnk_sales_agg
        UNION ALL {_HUB_ROWS})
    GROUP BY ALL"""
