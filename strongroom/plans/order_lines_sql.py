"""Expected contents of the order lines vault, in DuckDB SQL."""

VAULT_LOAD_SECOND_MODEL = """
    WITH lines AS (
        SELECT *, l_shipdate::DATE AS day,
            md5(l_orderkey::VARCHAR) AS o, md5(l_partkey::VARCHAR) AS p,
            md5(l_suppkey::VARCHAR) AS s, md5(o || '~' || p || '~' || s) AS link
        FROM lineitem
        WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL)
    SELECT 'sat_order_line' AS table_name, link AS hash_key,
        (row_number() OVER (
            PARTITION BY link
            ORDER BY l_linenumber NULLS LAST, day NULLS LAST,
                l_returnflag NULLS LAST, l_linestatus NULLS LAST))::INTEGER AS sub_id,
        md5(concat(l_linenumber, '~', day, '~', l_returnflag, '~', l_linestatus)) AS hash_diff
    FROM lines
    UNION ALL SELECT DISTINCT 'hub_order', o, 0, NULL FROM lines
    UNION ALL SELECT DISTINCT 'hub_part', p, 0, NULL FROM lines
    UNION ALL SELECT DISTINCT 'hub_supplier', s, 0, NULL FROM lines
    UNION ALL SELECT DISTINCT 'lnk_order_line', link, 0, NULL FROM lines"""
