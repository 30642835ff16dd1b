"""DuckDB SQL fragments shared by the expected-result queries.

The queries use the simplest approach, such as comparing full member lists or joining all pairs,
and share no logic with the jobs they validate.
"""

from collections.abc import Iterable

HUB_KEYS = {
    "location": ["country", "region", "state", "city", "postal_code"],
    "product_category": ["category", "sub_category"],
    "segment": ["segment"],
    "ship_mode": ["ship_mode"],
    "calendar": ["report_period"],
}
KEY_COLUMNS = [name for key in HUB_KEYS.values() for name in key]
KEYS = ", ".join(KEY_COLUMNS)
HUB_HASHES = ", ".join(f"hk_{hub}" for hub in HUB_KEYS)
MEASURES = "sales, quantity, discount, profit"
GRAIN = "report_period, postal_code, category, sub_category, segment, ship_mode"
TEXT_FIELDS = [
    "ship_mode",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "category",
    "sub_category",
]
NUMBER_FIELDS = {
    "sales": "DECIMAL(16, 4)",
    "quantity": "INTEGER",
    "discount": "DECIMAL(4, 2)",
    "profit": "DECIMAL(16, 4)",
}
OPEN_END_TS = "TIMESTAMPTZ '9999-12-31 23:59:59+00'"
FIRST_LOAD = (
    "TIMESTAMPTZ '2025-12-01 00:00:00+00' AS s_load_dts, 'SRC1' AS s_load_source"
)


def union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def md5_of(exprs: Iterable[str]) -> str:
    return "md5(" + " || '~' || ".join(f"({expr})::VARCHAR" for expr in exprs) + ")"


def hex_of(column: str) -> str:
    return f"lower(hex({column}))"


def format_utc(timestamp: str) -> str:
    return f"strftime(timezone('UTC', {timestamp}), '%Y-%m-%d %H:%M:%S')"


def cast_money(expr: str) -> str:
    return f"({expr})::DECIMAL(28, 4)"


def divide_half_up(dividend: str, divisor: str) -> str:
    """Build SQL that divides integers and rounds to the nearest integer, ties away from zero."""
    a, b = f"({dividend})", f"({divisor})"
    return f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0)))"


def to_scaled_int(expr: str, factor: int) -> str:
    return f"(({expr})::DECIMAL(30, 4) * {factor})::HUGEINT"


HASH_DIFF = md5_of(f"coalesce({name}::VARCHAR, '')" for name in NUMBER_FIELDS)
LINK_HEX = f"{hex_of('hk_lnk_sales_agg')} AS hk_lnk_sales_agg"

# DuckDB divides decimals as doubles, so compute the discount amount in integer units of 1e-10.
_SALES = to_scaled_int("sales", 10_000)
_KEPT = to_scaled_int("1 - discount", 100)
DISCOUNT_UNITS = divide_half_up(
    f"({_SALES} * 100 - {_SALES} * {_KEPT}) * 1000000", _KEPT
)
PROFIT_TOTALS = {
    "profit": "sum(profit)",
    "cost_price": "sum(sales - profit)",
    "sales": "sum(sales)",
    "amount_discount": f"{divide_half_up(f'sum({DISCOUNT_UNITS})', '1000000')}::DECIMAL(30, 0) * 0.0001",
}


def profit_totals_sql(money_type: str = "DECIMAL(16, 4)") -> str:
    return ", ".join(
        f"try_cast({sql} AS {money_type}) AS {n}" for n, sql in PROFIT_TOTALS.items()
    )


def mart_sql(members_sql: str, by: str = GRAIN) -> str:
    return f"SELECT {by}, {profit_totals_sql()} FROM ({members_sql}) GROUP BY {by}"


HUB_JOINS = " ".join(
    f"LEFT JOIN (SELECT hk_{hub}, {', '.join(key_columns)} FROM hub_{hub}) USING (hk_{hub})"
    for hub, key_columns in HUB_KEYS.items()
)
LINKS = f"SELECT hk_lnk_sales_agg, {HUB_HASHES}, {KEYS} FROM lnk_sales_agg {HUB_JOINS}"
ACTIVE_MEMBERS = f"""
    SELECT * FROM sat_sales_agg_metrics JOIN ({LINKS}) USING (hk_lnk_sales_agg) WHERE is_active"""
STORED_SATELLITE = f"""
    SELECT * REPLACE ({LINK_HEX}, {hex_of("hash_diff")} AS hash_diff) FROM sat_sales_agg_metrics"""
STORE_RECORDS = f"""
    SELECT *, {md5_of(HUB_KEYS["location"])} AS hk_location
    FROM store_records WHERE hk_location IS NOT NULL"""
EMPTY_SATELLITE = f"{STORED_SATELLITE} WHERE false"
SATELLITE_COLUMNS = f"""
    hk_lnk_sales_agg, sub_id, valid_from, {MEASURES}, hash_diff,
    {format_utc("valid_to")} AS valid_to, is_active, s_load_dts, s_load_source"""


def hashed_rows_sql(source_sql: str = "FROM stg_agg_sales") -> str:
    """Build SQL that adds all hashes as hex. The link hash is null iff any key column is null."""
    hub_hashes = ", ".join(
        f"{md5_of(key)} AS hk_{hub}" for hub, key in HUB_KEYS.items()
    )
    link_hash = md5_of(md5_of(key) for key in HUB_KEYS.values())
    return f"SELECT *, {hub_hashes}, {link_hash} AS hk_lnk_sales_agg, {HASH_DIFF} AS hash_diff FROM ({source_sql})"


def listed(source_sql: str = "FROM stg_agg_sales") -> str:
    return f"""
        SELECT h.*, load_ts, load_source, extracted_at
        FROM ({hashed_rows_sql(source_sql)}) h JOIN deliveries USING (delivery_id)"""


def accepted(source_sql: str = "FROM stg_agg_sales") -> str:
    """Build SQL for the rows of registered deliveries, excluding any delivery with a null key."""
    return f"""
        FROM ({listed(source_sql)})
        QUALIFY bool_and(hk_lnk_sales_agg IS NOT NULL) OVER (PARTITION BY delivery_id)"""


VALID_STAGED_ROWS = f"FROM ({listed()}) WHERE hk_lnk_sales_agg IS NOT NULL"


def numbered_rows_sql(source_sql: str, load: str = "delivery_id") -> str:
    order_by = ", ".join(f"{name} NULLS LAST" for name in NUMBER_FIELDS)
    row_number = (
        f"row_number() OVER (PARTITION BY hk_lnk_sales_agg, {load} ORDER BY {order_by})"
    )
    return f"SELECT *, ({row_number})::INTEGER AS sub_id FROM ({source_sql})"


MEMBER_SET = "list_sort(list(DISTINCT sub_id || ':' || hash_diff))"


def reloaded_satellite_sql(source_sql: str, satellite_sql: str) -> str:
    """Build SQL for the satellite after loading the deliveries in ``source_sql``.

    ``closed_by`` holds the timestamp of the load that end-dated each row.
    """
    return f"""
        WITH members AS ({numbered_rows_sql(source_sql)}),
        before AS ({satellite_sql}),
        sets AS (
            SELECT hk_lnk_sales_agg, load_ts, {MEMBER_SET} AS content FROM members GROUP BY ALL
            UNION ALL
            SELECT hk_lnk_sales_agg, NULL, {MEMBER_SET} FROM before WHERE is_active GROUP BY 1),
        changes AS (
            SELECT hk_lnk_sales_agg, load_ts FROM sets
            QUALIFY load_ts IS NOT NULL AND content IS DISTINCT FROM
                lag(content) OVER (PARTITION BY hk_lnk_sales_agg ORDER BY load_ts NULLS FIRST)),
        unclosed AS (
            FROM before
            UNION ALL BY NAME
            SELECT hk_lnk_sales_agg, sub_id, {MEASURES}, hash_diff, load_ts AS valid_from,
                {OPEN_END_TS} AS valid_to, true AS is_active,
                load_ts AS s_load_dts, load_source AS s_load_source
            FROM members JOIN changes USING (hk_lnk_sales_agg, load_ts)),
        closings AS (
            SELECT *, (
                SELECT min(load_ts) FROM changes c
                WHERE u.is_active AND c.hk_lnk_sales_agg = u.hk_lnk_sales_agg
                    AND c.load_ts > u.valid_from) AS closed_by
            FROM unclosed u)
        SELECT * REPLACE (
            coalesce(closed_by, valid_to) AS valid_to, is_active AND closed_by IS NULL AS is_active)
        FROM closings"""


def first_hub_rows_sql(hub: str, source_sql: str) -> str:
    """Build SQL that deduplicates by hub hash, keeping the earliest delivery's smallest key."""
    key_columns = ", ".join(HUB_KEYS[hub])
    return f"""
        SELECT hk_{hub}, {key_columns}, load_ts AS s_load_dts, load_source AS s_load_source
        FROM ({source_sql}) WHERE hk_{hub} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hk_{hub} ORDER BY load_ts, {key_columns}) = 1"""


def merged_hub_sql(hub: str, source_sql: str) -> str:
    hub_hash = hex_of(f"hk_{hub}")
    return f"""
        SELECT * REPLACE ({hub_hash} AS hk_{hub}) FROM hub_{hub}
        UNION ALL BY NAME
        FROM ({first_hub_rows_sql(hub, source_sql)}) WHERE hk_{hub} NOT IN (SELECT {hub_hash} FROM hub_{hub})"""


def merged_link_sql(source_sql: str) -> str:
    hub_hashes = ", ".join(f"{hex_of(f'hk_{hub}')} AS hk_{hub}" for hub in HUB_KEYS)
    return f"""
        SELECT {LINK_HEX}, {hub_hashes}, s_load_dts, s_load_source FROM lnk_sales_agg
        UNION ALL
        SELECT hk_lnk_sales_agg, {HUB_HASHES}, min(load_ts), arg_min(load_source, load_ts)
        FROM ({source_sql}) WHERE hk_lnk_sales_agg NOT IN (SELECT {LINK_HEX} FROM lnk_sales_agg)
        GROUP BY ALL"""


_FIELDS = [*TEXT_FIELDS, *NUMBER_FIELDS]
_CSV_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(_FIELDS)) + "$"
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{n}[1] = '"', replace(f.{n}[2:-2], '""', '"'), f.{n}), '') AS {n}"""
    for n in _FIELDS
)
_NUMBER_PATTERNS = {
    n: "[+-]?[0-9]+" + ("" if n == "quantity" else r"(\.[0-9]+)?")
    for n in NUMBER_FIELDS
}
_NUMBER_CASTS = {
    name: f"try_cast({name} AS {dtype})" for name, dtype in NUMBER_FIELDS.items()
}
_VALIDATION_CASES = " ".join(
    f"WHEN {condition} THEN ['{reason}', '{name}']"
    for reason, name, condition in [
        *(("too_long", n, f"length({n}) > 100") for n in TEXT_FIELDS),
        *(
            ("not_a_number", n, f"NOT regexp_full_match({n}, '{_NUMBER_PATTERNS[n]}')")
            for n in _NUMBER_PATTERNS
        ),
        *(
            ("out_of_range", n, f"{n} IS NOT NULL AND {_NUMBER_CASTS[n]} IS NULL")
            for n in _NUMBER_CASTS
        ),
    ]
)

PARSED_LINES = f"""
    WITH split AS (
        SELECT *, regexp_extract(raw_line, '{_CSV_LINE_PATTERN}', {_FIELDS}) AS f FROM delivery_lines),
    texts AS (SELECT * EXCLUDE (f), {_UNQUOTED_FIELDS} FROM split),
    judged AS (
        SELECT *, line_no != 1 AND raw_line != '' AS is_data,
            CASE WHEN NOT regexp_full_match(raw_line, '{_CSV_LINE_PATTERN}') THEN ['fields', NULL]
                {_VALIDATION_CASES} END AS fault
        FROM texts)
    SELECT * REPLACE ({", ".join(f"{sql} AS {name}" for name, sql in _NUMBER_CASTS.items())})
    FROM judged"""
