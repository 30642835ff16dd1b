"""Expected results of the staging jobs, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    HUB_HASHES,
    NUMBER_FIELDS,
    PARSED_LINES,
    TEXT_FIELDS,
    hashed_rows_sql,
    union_all,
)

STAGE_CSV_REJECTS = f"""
    SELECT file_id, line_no, delivery_id, fault[1] AS reason, fault[2] AS column_name, raw_line
    FROM ({PARSED_LINES}) WHERE is_data AND fault IS NOT NULL"""

STAGE_HASH_KEYS = f"""
    SELECT delivery_id, {HUB_HASHES}, hk_lnk_sales_agg, hash_diff,
        load_ts AS s_load_dts, load_source AS s_load_source
    FROM ({hashed_rows_sql()}) LEFT JOIN deliveries USING (delivery_id)"""


def _column_profile_sql(name: str) -> str:
    max_length, padded_count = "NULL", "NULL"
    if name in TEXT_FIELDS:
        max_length = f"max(length({name}))"
        padded_count = f"count(*) FILTER ({name} != trim({name}, ' '))"
    return f"""
        SELECT delivery_id, '{name}' AS column_name, count(*) - count({name}) AS null_rows,
            count(DISTINCT {name}) AS distinct_values,
            min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
            ({max_length})::INTEGER AS max_length, ({padded_count})::BIGINT AS padded_rows
        FROM stg_agg_sales GROUP BY delivery_id"""


STAGE_PROFILE = union_all(
    map(_column_profile_sql, [*TEXT_FIELDS, *NUMBER_FIELDS, "report_period"])
)
