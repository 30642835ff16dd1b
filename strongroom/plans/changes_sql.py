"""Expected results of the jobs that compare deliveries, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    ACTIVE_MEMBERS,
    KEYS,
    LINK_HEX,
    MEASURES,
    VALID_STAGED_ROWS,
    cast_money,
)

DELIVERY_CHANGE_SUMMARY = f"""
    WITH versions AS (
        SELECT delivery_id, u.load_ts, d.report_period, hk_lnk_sales_agg,
            list_sort(list(hash_diff)) AS content
        FROM ({VALID_STAGED_ROWS}) u JOIN deliveries d USING (delivery_id) GROUP BY ALL),
    compared AS (
        SELECT *, lag(content) OVER (PARTITION BY hk_lnk_sales_agg ORDER BY load_ts) AS previous,
            EXISTS (
                FROM versions e
                WHERE e.hk_lnk_sales_agg = v.hk_lnk_sales_agg AND e.load_ts < v.load_ts
                    AND e.content = v.content) AS was_seen
        FROM versions v)
    SELECT delivery_id, count(*) FILTER (previous IS NULL) AS new_links,
        count(*) FILTER (previous = content) AS unchanged_links,
        count(*) FILTER (previous != content) AS changed_links,
        count(*) FILTER (previous != content AND was_seen) AS reverted_links,
        (SELECT count(*) FROM (
            SELECT hk_lnk_sales_agg FROM versions
            WHERE report_period = c.report_period AND load_ts < c.load_ts
            EXCEPT SELECT hk_lnk_sales_agg FROM versions WHERE load_ts = c.load_ts)) AS absent_links
    FROM compared c GROUP BY delivery_id, report_period, load_ts"""

MEMBER_CHANGE_FEED = f"""
    WITH copies AS (
        SELECT delivery_id, load_ts, hk_lnk_sales_agg, hash_diff, {MEASURES}, count(*) AS n
        FROM ({VALID_STAGED_ROWS}) GROUP BY ALL),
    steps AS (
        SELECT delivery_id, hk_lnk_sales_agg,
            lag(delivery_id) OVER (PARTITION BY hk_lnk_sales_agg ORDER BY load_ts) AS previous
        FROM (SELECT DISTINCT delivery_id, load_ts, hk_lnk_sales_agg FROM copies))
    SELECT s.delivery_id, hk_lnk_sales_agg, hash_diff, {MEASURES},
        sum(if(c.delivery_id = s.delivery_id, n, -n))::BIGINT AS copies_change
    FROM steps s JOIN copies c USING (hk_lnk_sales_agg)
    WHERE c.delivery_id IN (s.delivery_id, s.previous)
    GROUP BY ALL HAVING copies_change != 0"""

DELIVERY_RESENDS = f"""
    WITH contents AS (
        SELECT delivery_id, list_sort(list(json_array({KEYS}, sales::VARCHAR, quantity, discount,
            profit::VARCHAR)::VARCHAR)) AS content
        FROM stg_agg_sales GROUP BY delivery_id),
    timed AS (FROM contents JOIN deliveries USING (delivery_id))
    SELECT delivery_id, len(content) AS staged_rows, list_unique(content)::BIGINT AS distinct_rows,
        (SELECT arg_min(e.delivery_id, e.load_ts) FROM timed e
            WHERE e.load_ts < t.load_ts AND e.content = t.content) AS resend_of
    FROM timed t"""

LINK_EFFECTIVITY = f"""
    WITH held AS (
        SELECT DISTINCT hk_lnk_sales_agg, report_period, delivery_id, load_ts FROM ({VALID_STAGED_ROWS})),
    dropped AS (
        SELECT hk_lnk_sales_agg, d.delivery_id, d.load_ts
        FROM held JOIN deliveries d USING (report_period) WHERE is_full
        EXCEPT SELECT hk_lnk_sales_agg, delivery_id, load_ts FROM held)
    SELECT h.hk_lnk_sales_agg, min(h.load_ts) AS effective_from, d.load_ts AS effective_to,
        arg_min(h.delivery_id, h.load_ts) AS opened_by, d.delivery_id AS closed_by
    FROM held h ASOF LEFT JOIN dropped d
        ON d.hk_lnk_sales_agg = h.hk_lnk_sales_agg AND d.load_ts > h.load_ts
    GROUP BY ALL"""

MART_RESTATEMENTS = f"""
    WITH totals AS (
        SELECT delivery_id, load_ts, {KEYS},
            sum(coalesce(sales, 0)) AS sales, sum(coalesce(profit, 0)) AS profit
        FROM ({VALID_STAGED_ROWS}) GROUP BY ALL)
    SELECT a.delivery_id, report_period, postal_code, count(*) AS combinations,
        {cast_money("sum(b.sales)")} AS sales_before, {cast_money("sum(a.sales)")} AS sales_after,
        {cast_money("sum(b.profit)")} AS profit_before, {cast_money("sum(a.profit)")} AS profit_after
    FROM (SELECT * REPLACE (load_ts - INTERVAL 1 MICROSECOND AS load_ts) FROM totals) a
    ASOF JOIN totals b USING ({KEYS}, load_ts)
    GROUP BY ALL HAVING sales_before != sales_after OR profit_before != profit_after"""

_CONTROL_TOTALS = "count(*) AS n, sum(coalesce(sales, 0)) AS sales, sum(coalesce(profit, 0)) AS profit"

STAGE_VAULT_RECONCILIATION = f"""
    WITH shared AS (FROM ({VALID_STAGED_ROWS}) SEMI JOIN hub_calendar USING (report_period)),
    a AS (
        SELECT hk_lnk_sales_agg, {_CONTROL_TOTALS} FROM shared GROUP BY hk_lnk_sales_agg, load_ts
        QUALIFY load_ts = max(load_ts) OVER (PARTITION BY hk_lnk_sales_agg)),
    b AS (
        SELECT {LINK_HEX}, {_CONTROL_TOTALS}
        FROM ({ACTIVE_MEMBERS}) SEMI JOIN shared USING (report_period) GROUP BY ALL)
    SELECT hk_lnk_sales_agg,
        CASE WHEN b.n IS NULL THEN 'only_staged' WHEN a.n IS NULL THEN 'only_stored'
             WHEN (a.n, a.sales, a.profit) = (b.n, b.sales, b.profit) THEN 'equal'
             ELSE 'different' END AS status,
        coalesce(a.n, 0) AS staged_rows, coalesce(b.n, 0) AS stored_rows,
        {cast_money("coalesce(a.sales, 0)")} AS staged_sales,
        {cast_money("coalesce(b.sales, 0)")} AS stored_sales,
        {cast_money("coalesce(a.profit, 0)")} AS staged_profit,
        {cast_money("coalesce(b.profit, 0)")} AS stored_profit
    FROM a FULL JOIN b USING (hk_lnk_sales_agg)"""
