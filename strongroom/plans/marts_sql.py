"""Expected results of the mart jobs, in DuckDB SQL."""

from strongroom.plans.reads_sql import members_as_of_sql
from strongroom.plans.shared_sql import (
    ACTIVE_MEMBERS,
    GRAIN,
    HUB_KEYS,
    LINK_HEX,
    LINKS,
    MEASURES,
    STORED_SATELLITE,
    accepted,
    hex_of,
    mart_sql,
    merged_hub_sql,
    merged_link_sql,
    cast_money,
    reloaded_satellite_sql,
)

MART_PROFIT = mart_sql(ACTIVE_MEMBERS)

MART_REBUILD = MART_PROFIT

_MERGED_HUB_JOINS = " ".join(
    f"LEFT JOIN ({merged_hub_sql(hub, 'FROM taken')}) USING (hk_{hub})"
    for hub in HUB_KEYS
)
_MERGED_MEMBERS = f"""
    SELECT {GRAIN}, {MEASURES}
    FROM ({reloaded_satellite_sql("FROM taken", STORED_SATELLITE)})
    JOIN ({merged_link_sql("FROM taken")}) USING (hk_lnk_sales_agg) {_MERGED_HUB_JOINS}
    WHERE is_active"""

_HAS_LATE_ARRIVING_KEY = " OR ".join(
    f"({key_columns[0]} IS NULL AND {hex_of(f'hk_{hub}')} IN (SELECT hk_{hub} FROM taken))"
    for hub, key_columns in HUB_KEYS.items()
)

MART_REFRESH_PERIODS = f"""
    WITH taken AS ({accepted()}),
    touched AS (
        SELECT hk_lnk_sales_agg FROM taken
        UNION SELECT {LINK_HEX} FROM ({LINKS}) WHERE {_HAS_LATE_ARRIVING_KEY}),
    periods AS (
        SELECT {LINK_HEX}, report_period FROM ({LINKS})
        UNION SELECT hk_lnk_sales_agg, report_period
        FROM ({merged_link_sql("FROM taken")}) {_MERGED_HUB_JOINS}),
    stale AS (SELECT DISTINCT report_period FROM periods SEMI JOIN touched USING (hk_lnk_sales_agg))
    SELECT *,
        EXISTS (FROM stale s WHERE s.report_period IS NOT DISTINCT FROM m.report_period)
            AS refreshed
    FROM ({mart_sql(_MERGED_MEMBERS)}) m"""

_AS_OF_HUB_JOINS = " ".join(
    f"""LEFT JOIN ({merged_hub_sql(hub, "FROM taken")}) h_{hub}
        ON h_{hub}.hk_{hub} = l.hk_{hub} AND h_{hub}.s_load_dts <= ended"""
    for hub in HUB_KEYS
)
_MEMBERS_BY_RUN = f"""
    SELECT run_month, {GRAIN}, {MEASURES}
    FROM runs JOIN ({reloaded_satellite_sql("FROM taken", STORED_SATELLITE)}) s
        ON s.s_load_dts <= ended AND (s.is_active OR s.closed_by > ended)
    JOIN ({merged_link_sql("FROM taken")}) l
        ON l.hk_lnk_sales_agg = s.hk_lnk_sales_agg AND l.s_load_dts <= ended
    {_AS_OF_HUB_JOINS}"""

MART_PUBLISH = f"""
    WITH taken AS ({accepted()}),
    runs AS (
        SELECT date_trunc('month', timezone('UTC', load_ts))::DATE AS run_month,
            max(load_ts) AS ended
        FROM deliveries SEMI JOIN stg_agg_sales USING (delivery_id) GROUP BY ALL)
    SELECT run_month, report_period, count(*) AS mart_rows,
        count(*) FILTER ({GRAIN.replace(",", " IS NULL OR")} IS NULL) AS unresolved_rows,
        {cast_money("sum(sales)")} AS sales, {cast_money("sum(profit)")} AS profit
    FROM ({mart_sql(_MEMBERS_BY_RUN, by=f"run_month, {GRAIN}")}) GROUP BY ALL"""

MART_AS_OF = mart_sql(
    members_as_of_sql(f"FROM snapshot_times, ({LINKS})"), by=f"snapshot_id, {GRAIN}"
)
