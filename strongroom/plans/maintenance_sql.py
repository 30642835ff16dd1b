"""Expected results of the maintenance jobs, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    HUB_HASHES,
    HUB_KEYS,
    LINK_HEX,
    LINKS,
    MEASURES,
    EMPTY_SATELLITE,
    NUMBER_FIELDS,
    OPEN_END_TS,
    SATELLITE_COLUMNS,
    STORED_SATELLITE,
    VALID_STAGED_ROWS,
    first_hub_rows_sql,
    hashed_rows_sql,
    hex_of,
    cast_money,
    numbered_rows_sql,
    reloaded_satellite_sql,
    union_all,
    format_utc,
)

_ROLLBACK_CUTOFF = "TIMESTAMPTZ '2025-01-15 00:00:00+00'"
_ARCHIVE_BEFORE = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"
_MAINTENANCE_PAUSE = "TIMESTAMPTZ '2025-11-20 00:00:00+00'"
_MAINTENANCE_CUTOFF = "TIMESTAMPTZ '2025-11-10 00:00:00+00'"
_SAME_MEASURES = " AND ".join(
    f"e.{name} IS NOT DISTINCT FROM s.{name}" for name in NUMBER_FIELDS
)

VAULT_ROLLBACK = f"""
    WITH kept AS (FROM ({STORED_SATELLITE}) WHERE s_load_dts <= {_ROLLBACK_CUTOFF}),
    followed AS (
        SELECT *, (
            SELECT min(valid_from) FROM kept n
            WHERE n.hk_lnk_sales_agg = k.hk_lnk_sales_agg AND n.valid_from > k.valid_from) AS ended
        FROM kept k)
    SELECT {SATELLITE_COLUMNS} FROM (
        FROM followed WHERE valid_to <= {_ROLLBACK_CUTOFF}
        UNION ALL
        SELECT * REPLACE (coalesce(ended, {OPEN_END_TS}) AS valid_to, ended IS NULL AS is_active)
        FROM followed WHERE valid_to IS NULL OR valid_to > {_ROLLBACK_CUTOFF})"""

SAT_REPAIR_OVERLAPS = f"""
    WITH before AS ({STORED_SATELLITE}),
    overlapped AS (
        SELECT *, (
            SELECT min(valid_from) FROM before n
            WHERE n.hk_lnk_sales_agg = b.hk_lnk_sales_agg AND n.sub_id = b.sub_id
                AND n.valid_from > b.valid_from
                AND (b.valid_to IS NULL OR n.valid_from < b.valid_to)) AS ended
        FROM before b)
    SELECT {SATELLITE_COLUMNS} FROM (
        SELECT * REPLACE (
            coalesce(ended, valid_to) AS valid_to, is_active AND ended IS NULL AS is_active)
        FROM overlapped)"""

SAT_RESTORE_MEMBERS = f"""
    WITH stored AS ({STORED_SATELLITE}),
    past AS (
        SELECT h.*, load_ts
        FROM ({hashed_rows_sql("FROM past_agg_sales")}) h JOIN past_deliveries USING (delivery_id)
        WHERE hk_lnk_sales_agg IS NOT NULL
        QUALIFY load_ts = max(load_ts) OVER (PARTITION BY hk_lnk_sales_agg)),
    evidence AS ({numbered_rows_sql("FROM past")}),
    judged AS (
        SELECT s.*, CASE
            WHEN EXISTS (
                FROM stored o WHERE o.hk_lnk_sales_agg = s.hk_lnk_sales_agg AND o.sub_id = s.sub_id
                    AND (o.is_active OR o.valid_from > s.valid_from)) THEN NULL
            WHEN load_ts IS NULL OR valid_to > load_ts THEN 'unknown'
            WHEN EXISTS (
                FROM evidence e WHERE e.hk_lnk_sales_agg = s.hk_lnk_sales_agg
                    AND e.sub_id = s.sub_id AND {_SAME_MEASURES}) THEN 'restored'
            ELSE 'removed' END AS outcome
        FROM stored s
        LEFT JOIN (SELECT DISTINCT hk_lnk_sales_agg, load_ts FROM past) USING (hk_lnk_sales_agg))
    SELECT {SATELLITE_COLUMNS}, outcome FROM (
        SELECT * REPLACE (
            if(outcome = 'restored', {OPEN_END_TS}, valid_to) AS valid_to,
            if(outcome = 'restored', true, is_active) AS is_active)
        FROM judged)"""

SAT_ARCHIVE = f"""
    SELECT if(NOT is_active AND valid_to < {_ARCHIVE_BEFORE}, 'archive', 'live') AS tier,
        date_trunc('month', timezone('UTC', s_load_dts))::DATE AS load_month,
        count(*) AS row_count, count(DISTINCT hk_lnk_sales_agg) AS link_hashes,
        count(*) FILTER (is_active) AS active_rows, {cast_money("sum(sales)")} AS sales
    FROM sat_sales_agg_metrics GROUP BY ALL"""


def _new_hash_sql(hub: str) -> str:
    escaped = (
        rf"replace(replace({name}::VARCHAR, '\', '\\'), '~', '\~')"
        for name in HUB_KEYS[hub]
    )
    return "sha256(" + " || '~' || ".join(escaped) + ")"


_HUB_HASH_MAPPINGS = union_all(
    f"SELECT 'hub_{hub}', {hex_of(f'hk_{hub}')}, {_new_hash_sql(hub)} FROM hub_{hub}"
    for hub in HUB_KEYS
)

VAULT_REKEY = f"""
    SELECT 'lnk_sales_agg' AS table_name, {hex_of("hk_lnk_sales_agg")} AS old_hash,
        sha256({" || '~' || ".join(map(_new_hash_sql, HUB_KEYS))}) AS new_hash
    FROM ({LINKS})
    UNION ALL {_HUB_HASH_MAPPINGS}"""

_NEW_LINK_HASH = f"""sha256({" || '~' || ".join(map(_new_hash_sql, HUB_KEYS))}) AS hk_lnk_sales_agg"""
_FIRST_HUB_ROW_JOINS = " ".join(
    f"JOIN ({first_hub_rows_sql(hub, 'FROM early')}) USING (hk_{hub})"
    for hub in HUB_KEYS
)
_PASSTHROUGH_COLUMNS = f"delivery_id, load_ts, load_source, {MEASURES}, hash_diff"

VAULT_LIFECYCLE = f"""
    WITH early AS ({VALID_STAGED_ROWS} AND load_ts <= {_MAINTENANCE_CUTOFF}),
    remaining AS (
        SELECT {_NEW_LINK_HASH}, {_PASSTHROUGH_COLUMNS}
        FROM (SELECT {HUB_HASHES}, {_PASSTHROUGH_COLUMNS} FROM early) {_FIRST_HUB_ROW_JOINS}
        UNION ALL
        SELECT {_NEW_LINK_HASH}, {_PASSTHROUGH_COLUMNS} FROM ({VALID_STAGED_ROWS} AND load_ts >= {_MAINTENANCE_PAUSE}))
    SELECT hk_lnk_sales_agg, sub_id, valid_from, {MEASURES},
        {format_utc("valid_to")} AS valid_to, is_active
    FROM ({reloaded_satellite_sql("FROM remaining", EMPTY_SATELLITE)})"""

_DIMENSION_JOINS = " ".join(f"""LEFT JOIN (
        SELECT hk_{hub}, row_number() OVER (ORDER BY {", ".join(key_columns)}) AS {hub}_no FROM hub_{hub})
    USING (hk_{hub})""" for hub, key_columns in HUB_KEYS.items())

STAR_SCHEMA_EXPORT = f"""
    SELECT {LINK_HEX}, {", ".join(f"coalesce({hub}_no, 0) AS {hub}_id" for hub in HUB_KEYS)},
        count(*) AS members, {cast_money("sum(sales)")} AS sales, sum(quantity)::BIGINT AS quantity,
        {cast_money("sum(profit)")} AS profit
    FROM lnk_sales_agg JOIN sat_sales_agg_metrics USING (hk_lnk_sales_agg) {_DIMENSION_JOINS}
    WHERE is_active GROUP BY ALL"""
