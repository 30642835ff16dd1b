"""Expected results of the data quality checks, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    ACTIVE_MEMBERS,
    GRAIN,
    HASH_DIFF,
    HUB_HASHES,
    HUB_KEYS,
    KEY_COLUMNS,
    KEYS,
    LINK_HEX,
    MEASURES,
    OPEN_END_TS,
    PROFIT_TOTALS,
    hex_of,
    md5_of,
    cast_money,
    union_all,
)

_NULL_COUNTS = union_all(
    f"""SELECT delivery_id, '{name}' AS column_name, count(*) - count({name}) AS null_rows,
        count(*) AS staged_rows
    FROM stg_agg_sales GROUP BY delivery_id"""
    for name in KEY_COLUMNS
)

CHECK_NOT_NULL = f"""
    SELECT *, max(null_rows) OVER (PARTITION BY delivery_id) = 0 AS delivery_ok
    FROM ({_NULL_COUNTS})"""

_DECLARED_KEYS = [
    *((f"hub_{hub}", "primary", f"hk_{hub}") for hub in HUB_KEYS),
    *(
        (f"hub_{hub}", "business", ", ".join(key_columns))
        for hub, key_columns in HUB_KEYS.items()
    ),
    ("lnk_sales_agg", "primary", "hk_lnk_sales_agg"),
    ("lnk_sales_agg", "business", HUB_HASHES),
    ("sat_sales_agg_metrics", "primary", "hk_lnk_sales_agg, sub_id, valid_from"),
    ("sat_sales_agg_metrics", "member", "hk_lnk_sales_agg, sub_id"),
    ("stg_agg_sales", "grain", f"delivery_id, {KEYS}"),
    ("stg_agg_sales", "row", f"delivery_id, {KEYS}, {MEASURES}"),
]

CHECK_UNIQUE = union_all(
    f"""SELECT '{table}' AS table_name, '{key_name}' AS key_name,
        coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS most_copies
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key_columns})"""
    for table, key_name, key_columns in _DECLARED_KEYS
)


def _hash_collisions_sql(hub: str) -> str:
    key_columns = ", ".join(HUB_KEYS[hub])
    return f"""
        SELECT '{hub}' AS hub_name, hash_key, {key_columns}, bool_or(in_hub) AS is_stored,
            count(*) FILTER (NOT in_hub) AS staged_rows
        FROM (
            SELECT {hex_of(f"hk_{hub}")} AS hash_key, {key_columns}, true AS in_hub FROM hub_{hub}
            UNION ALL SELECT {md5_of(HUB_KEYS[hub])}, {key_columns}, false FROM stg_agg_sales)
        WHERE hash_key IS NOT NULL GROUP BY hash_key, {key_columns}
        QUALIFY count(*) OVER (PARTITION BY hash_key) > 1"""


CHECK_HASH_COLLISION = f"""
    SELECT hub_name, hash_key, country, region, state, city, postal_code, category, sub_category,
        is_stored, staged_rows
    FROM (({_hash_collisions_sql("location")}) UNION ALL BY NAME ({_hash_collisions_sql("product_category")}))"""

CHECK_ORPHANS = union_all(
    f"""SELECT '{problem}' AS problem, {hex_of(hash_key)} AS hash_key, count(*) AS row_count,
        min(s_load_dts) AS first_load
    FROM {source_table} ANTI JOIN {lookup_table} USING ({hash_key}) GROUP BY {hash_key}"""
    for problem, source_table, lookup_table, hash_key in [
        *(
            (f"missing_{hub}", "lnk_sales_agg", f"hub_{hub}", f"hk_{hub}")
            for hub in HUB_KEYS
        ),
        ("missing_link", "sat_sales_agg_metrics", "lnk_sales_agg", "hk_lnk_sales_agg"),
        ("no_members", "lnk_sales_agg", "sat_sales_agg_metrics", "hk_lnk_sales_agg"),
    ]
)

_RECOMPUTED_KEYS = union_all(
    f"SELECT '{table}', {hex_of(hash_key)}, NULL, NULL, {hex_of(hash_key)}, {md5_of(hash_inputs)} FROM {table}"
    for table, hash_key, hash_inputs in [
        *(
            (f"hub_{hub}", f"hk_{hub}", key_columns)
            for hub, key_columns in HUB_KEYS.items()
        ),
        (
            "lnk_sales_agg",
            "hk_lnk_sales_agg",
            [hex_of(f"hk_{hub}") for hub in HUB_KEYS],
        ),
    ]
)

CHECK_STORED_HASHES = f"""
    SELECT * FROM (
        SELECT 'sat_sales_agg_metrics' AS table_name, {hex_of("hk_lnk_sales_agg")} AS hash_key,
            sub_id, valid_from, {hex_of("hash_diff")} AS stored_hash, {HASH_DIFF} AS expected_hash
        FROM sat_sales_agg_metrics
        UNION ALL {_RECOMPUTED_KEYS})
    WHERE stored_hash != expected_hash"""

CHECK_MEMBER_NUMBERS = f"""
    SELECT {LINK_HEX}, sub_id, valid_from, is_active,
        row_number() OVER (
            PARTITION BY hk_lnk_sales_agg, valid_from
            ORDER BY sales NULLS LAST, quantity NULLS LAST, discount NULLS LAST, profit NULLS LAST,
                sub_id) AS expected_sub_id
    FROM sat_sales_agg_metrics QUALIFY sub_id != expected_sub_id"""

CHECK_VALIDITY_OVERLAPS = f"""
    SELECT {LINK_HEX}, sub_id, earlier_from, later_from,
        (epoch_us(first_end) - epoch_us(later_from)) // 1000000 AS overlap_seconds
    FROM (
        SELECT hk_lnk_sales_agg, sub_id, a.valid_from AS earlier_from, b.valid_from AS later_from,
            least(coalesce(a.valid_to, {OPEN_END_TS}), coalesce(b.valid_to, {OPEN_END_TS})) AS first_end
        FROM sat_sales_agg_metrics a JOIN sat_sales_agg_metrics b USING (hk_lnk_sales_agg, sub_id))
    WHERE earlier_from < later_from AND later_from < first_end"""

CHECK_LOST_MEMBERS = f"""
    SELECT {LINK_HEX}, count(*) AS positions, count(*) FILTER (is_lost) AS lost_positions,
        bool_and(is_lost) AS all_lost, {cast_money("sum(sales) FILTER (is_lost)")} AS lost_sales,
        {cast_money("sum(profit) FILTER (is_lost)")} AS lost_profit
    FROM (
        SELECT *, NOT bool_or(is_active) OVER position AS is_lost FROM sat_sales_agg_metrics
        WINDOW position AS (PARTITION BY hk_lnk_sales_agg, sub_id)
        QUALIFY valid_from = max(valid_from) OVER position)
    GROUP BY ALL HAVING lost_positions > 0"""

_UNRESOLVED = " OR ".join(f"{name} IS NULL" for name in KEY_COLUMNS)
_OVERFLOWS = " OR ".join(
    f"abs({total}) >= 1000000000000" for total in PROFIT_TOTALS.values()
)

CHECK_MART_BLOCKERS = f"""
    SELECT report_period, sum(n)::BIGINT AS members, sum(given)::BIGINT AS full_discount_members,
        sum(unresolved)::BIGINT AS unresolved_members,
        sum(incomplete)::BIGINT AS incomplete_members,
        count(*) FILTER (overflows) AS overflow_groups,
        full_discount_members = 0 AND overflow_groups = 0 AS can_publish
    FROM (
        SELECT report_period, count(*) AS n, count(sales) FILTER (discount = 1) AS given,
            count(*) FILTER ({_UNRESOLVED}) AS unresolved,
            count(*) FILTER (sales + quantity + discount + profit IS NULL) AS incomplete,
            {_OVERFLOWS} AS overflows
        FROM ({ACTIVE_MEMBERS}) GROUP BY {GRAIN})
    GROUP BY report_period"""
