"""Expected results of the vault reads, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    ACTIVE_MEMBERS,
    DISCOUNT_UNITS,
    HUB_KEYS,
    KEYS,
    LINK_HEX,
    LINKS,
    MEASURES,
    OPEN_END_TS,
    STORED_SATELLITE,
    hex_of,
    cast_money,
    union_all,
    format_utc,
)

_MEMBER_COLUMNS = f"hk_lnk_sales_agg, sub_id, valid_from, {MEASURES}"
_HUB_REFERENCES = union_all(
    f"""SELECT '{hub}' AS hub_name, {hex_of(f"hk_{hub}")} AS hub_hash, hk_lnk_sales_agg
    FROM lnk_sales_agg""" for hub in HUB_KEYS
)
_MATCHED_REQUESTS = f"""
    FROM (
        SELECT *, md5(array_to_string(key_values, '~')) AS hub_hash FROM key_requests
        WHERE len(key_values) > 0 AND list_count(key_values) = len(key_values))
    JOIN ({_HUB_REFERENCES}) USING (hub_name, hub_hash)"""


def members_as_of_sql(requests_sql: str) -> str:
    """Build an as-of join from each requested link hash to the members valid at its ``as_of``."""
    return f"""
        SELECT a.*, {MEASURES}
        FROM (FROM ({requests_sql}) WHERE as_of IS NOT NULL) a
        ASOF JOIN (SELECT DISTINCT hk_lnk_sales_agg, valid_from FROM sat_sales_agg_metrics) v
            ON v.hk_lnk_sales_agg = a.hk_lnk_sales_agg AND v.valid_from <= a.as_of
        JOIN sat_sales_agg_metrics s
            ON s.hk_lnk_sales_agg = v.hk_lnk_sales_agg AND s.valid_from = v.valid_from
        WHERE s.valid_to IS NULL OR s.valid_to > a.as_of"""


LINK_RESOLVE = f"SELECT {LINK_HEX}, {KEYS} FROM ({LINKS})"

LINK_LOOKUP = f"SELECT hub_name, {LINK_HEX}, hub_hash, count(*) AS requests {_MATCHED_REQUESTS} GROUP BY ALL"

ACTIVE_MEMBER_MEASURES = f"""
    SELECT {LINK_HEX}, sub_id, valid_from, {MEASURES}, sales - profit AS cost_price,
        ({DISCOUNT_UNITS}::DECIMAL(27, 0) * 0.0000000001)::DECIMAL(25, 10) AS amount_discount
    FROM ({ACTIVE_MEMBERS})"""

SAT_CURRENT = f"""
    SELECT {_MEMBER_COLUMNS}, hash_diff, s_load_dts, s_load_source
    FROM ({STORED_SATELLITE}) WHERE is_active"""

SAT_LATEST_LOAD = f"""
    SELECT {_MEMBER_COLUMNS}, hash_diff, is_active, s_load_dts FROM ({STORED_SATELLITE})
    QUALIFY s_load_dts = max(s_load_dts) OVER (PARTITION BY hk_lnk_sales_agg)"""

SAT_HISTORY = f"""
    SELECT hk_lnk_sales_agg, sub_id, valid_from, version_no, {MEASURES},
        {format_utc(f"coalesce(ended, {OPEN_END_TS})")} AS valid_to, ended IS NULL AS is_active
    FROM (
        SELECT *, (dense_rank() OVER in_time)::INTEGER AS version_no,
            min(valid_from) OVER (in_time GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS ended
        FROM ({STORED_SATELLITE})
        WINDOW in_time AS (PARTITION BY hk_lnk_sales_agg ORDER BY valid_from))"""

SAT_AS_OF = f"""
    SELECT snapshot_id, {_MEMBER_COLUMNS} FROM snapshot_times JOIN ({STORED_SATELLITE})
        ON valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)"""

_LOADED_LINKS = """
    SELECT snapshot_id, as_of, hk_lnk_sales_agg
    FROM snapshot_times JOIN lnk_sales_agg ON s_load_dts <= as_of"""

PIT_TABLE = f"""
    WITH versions AS (
        SELECT snapshot_id, l.hk_lnk_sales_agg, max(valid_from) AS version_from,
            count(DISTINCT valid_from) AS versions_so_far
        FROM ({_LOADED_LINKS}) l LEFT JOIN sat_sales_agg_metrics s
            ON s.hk_lnk_sales_agg = l.hk_lnk_sales_agg AND valid_from <= as_of
        GROUP BY ALL),
    live AS (
        SELECT snapshot_id, hk_lnk_sales_agg, count(*) AS n FROM ({members_as_of_sql(_LOADED_LINKS)})
        GROUP BY ALL)
    SELECT snapshot_id, {LINK_HEX}, version_from, versions_so_far, coalesce(n, 0) AS members
    FROM versions LEFT JOIN live USING (snapshot_id, hk_lnk_sales_agg)"""

KEY_TOTALS_AS_OF = f"""
    SELECT request_id, count(DISTINCT hk_lnk_sales_agg) AS links,
        count(hk_lnk_sales_agg) AS members,
        {cast_money("sum(sales)")} AS sales, {cast_money("sum(profit)")} AS profit
    FROM key_requests
    LEFT JOIN ({members_as_of_sql(f"SELECT request_id, as_of, hk_lnk_sales_agg {_MATCHED_REQUESTS}")})
        USING (request_id)
    GROUP BY request_id"""
