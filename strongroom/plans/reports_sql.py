"""Expected results of the BI reports, in DuckDB SQL."""

from strongroom.plans.shared_sql import (
    ACTIVE_MEMBERS,
    DISCOUNT_UNITS,
    LINK_HEX,
    STORE_RECORDS,
    hex_of,
    cast_money,
    divide_half_up,
    profit_totals_sql,
    to_scaled_int,
)

_MONTH = "date_trunc('month', report_period)::DATE"
_SALES_AND_PROFIT = f"""
    {cast_money("sum(coalesce(sales, 0))")} AS sales, {cast_money("sum(coalesce(profit, 0))")} AS profit"""

PROFIT_CUBE = f"""
    SELECT grouping(report_period, category, segment, ship_mode)::INTEGER AS rolled_up,
        report_period, category, segment, ship_mode, count(*) AS members,
        {profit_totals_sql("DECIMAL(28, 4)")}
    FROM ({ACTIVE_MEMBERS})
    GROUP BY CUBE (report_period, category, segment, ship_mode) HAVING members > 0"""

PROFIT_GEO_ROLLUP = f"""
    WITH levels AS (
        SELECT report_period,
            (4 - bit_count(grouping(country, region, state, city)))::INTEGER AS geo_level,
            country, region, state, city, count(DISTINCT hk_location) AS locations,
            {_SALES_AND_PROFIT}
        FROM ({ACTIVE_MEMBERS}) GROUP BY report_period, ROLLUP (country, region, state, city))
    SELECT c.*, c.sales / nullif(p.sales, 0) AS parent_share
    FROM levels c LEFT JOIN levels p
        ON p.report_period IS NOT DISTINCT FROM c.report_period AND p.geo_level = c.geo_level - 1
        AND (p.geo_level < 1 OR p.country IS NOT DISTINCT FROM c.country)
        AND (p.geo_level < 2 OR p.region IS NOT DISTINCT FROM c.region)
        AND (p.geo_level < 3 OR p.state IS NOT DISTINCT FROM c.state)"""


def _filtered_profit_sql(condition: str) -> str:
    return cast_money(f"sum(o.profit) FILTER ({condition})")


PROFIT_MONTH_TREND = f"""
    WITH months AS (
        SELECT postal_code, category, {_MONTH} AS start, {_SALES_AND_PROFIT}
        FROM ({ACTIVE_MEMBERS}) WHERE report_period IS NOT NULL GROUP BY ALL)
    SELECT m.postal_code, m.category, m.start AS report_period, m.sales, m.profit,
        {_filtered_profit_sql("o.start = m.start - INTERVAL 1 MONTH")} AS previous_month_profit,
        {_filtered_profit_sql("o.start = m.start - INTERVAL 1 YEAR")} AS previous_year_profit,
        {_filtered_profit_sql("year(o.start) = year(m.start)")} AS ytd_profit,
        {_filtered_profit_sql("o.start >= m.start - INTERVAL 2 MONTH")} AS trailing_profit
    FROM months m JOIN months o
        ON o.postal_code IS NOT DISTINCT FROM m.postal_code
        AND o.category IS NOT DISTINCT FROM m.category AND o.start <= m.start
    GROUP BY m.postal_code, m.category, m.start, m.sales, m.profit"""

PROFIT_BRIDGE = f"""
    WITH months AS (
        SELECT category, sub_category, {_MONTH} AS start, sum(quantity) AS units,
            sum(profit) AS earned, sum(sales - profit) AS spent,
            sum({DISCOUNT_UNITS})::DECIMAL(27, 0) * 0.0000000001 AS given,
            sum(sales) + given AS listed
        FROM ({ACTIVE_MEMBERS})
        WHERE sales + quantity + profit IS NOT NULL AND discount < 1
        GROUP BY category, sub_category, start HAVING units > 0)
    SELECT category, sub_category, m.start AS report_period, {cast_money("b.earned")} AS previous_profit,
        b.earned * (m.units / b.units - 1) AS volume_effect,
        m.listed - b.listed * (m.units / b.units) AS price_effect,
        b.given * (m.units / b.units) - m.given AS discount_effect,
        b.spent * (m.units / b.units) - m.spent AS cost_effect, {cast_money("m.earned")} AS profit
    FROM months m JOIN months b USING (category, sub_category)
    WHERE b.start = m.start - INTERVAL 1 MONTH"""

TOP_LOSS_MAKERS = f"""
    SELECT report_period, country,
        (row_number() OVER (
            PARTITION BY report_period, country
            ORDER BY profit, postal_code NULLS LAST, category NULLS LAST, sub_category NULLS LAST
        ))::INTEGER AS loss_rank,
        postal_code, category, sub_category, members, sales, profit
    FROM (
        SELECT report_period, country, postal_code, category, sub_category, count(*) AS members,
            {_SALES_AND_PROFIT}
        FROM ({ACTIVE_MEMBERS}) GROUP BY ALL)
    WHERE profit < 0 QUALIFY loss_rank <= 10"""

LOSS_STREAKS = f"""
    WITH losses AS (
        SELECT postal_code, category, {_MONTH} AS start, sum(profit) AS loss
        FROM ({ACTIVE_MEMBERS})
        WHERE postal_code IS NOT NULL AND category IS NOT NULL AND report_period IS NOT NULL
        GROUP BY ALL HAVING loss < 0),
    firsts AS (
        SELECT postal_code, category, start, start AS first_month
        FROM losses ANTI JOIN (
            SELECT postal_code, category, (start + INTERVAL 1 MONTH)::DATE AS start FROM losses)
        USING (postal_code, category, start))
    SELECT postal_code, category, first_month, max(start) AS last_month,
        count(*)::INTEGER AS months, {cast_money("sum(loss)")} AS profit,
        first(start ORDER BY loss, start) AS worst_month
    FROM losses ASOF JOIN firsts USING (postal_code, category, start) GROUP BY ALL"""


def _filtered_sales_sql(sales_column: str, condition: str) -> str:
    return cast_money(f"coalesce(sum({sales_column}) FILTER ({condition}), 0)")


LIKE_FOR_LIKE_GROWTH = f"""
    WITH a AS (
        SELECT hk_location, country, region, {_MONTH} AS start, sum(coalesce(sales, 0)) AS sales
        FROM ({ACTIVE_MEMBERS}) WHERE country IS NOT NULL AND report_period IS NOT NULL
        GROUP BY ALL),
    b AS (SELECT * REPLACE ((start + INTERVAL 1 YEAR)::DATE AS start) FROM a),
    stores AS (
        SELECT start, country, region, a.sales AS present, b.sales AS past
        FROM a FULL JOIN b USING (hk_location, country, region, start))
    SELECT start AS report_period, country, region, count(present + past) AS continuing_stores,
        {_filtered_sales_sql("present", "past IS NOT NULL")} AS continuing_sales,
        {_filtered_sales_sql("past", "present IS NOT NULL")} AS continuing_prior_sales,
        {_filtered_sales_sql("present", "past IS NULL")} AS new_sales,
        {_filtered_sales_sql("past", "present IS NULL")} AS lost_sales,
        if(continuing_prior_sales > 0, continuing_sales / continuing_prior_sales, NULL)
            AS sales_ratio
    FROM stores WHERE start IN (SELECT start FROM a INTERSECT SELECT start FROM b)
    GROUP BY start, country, region"""

POSTAL_CODE_PARETO = f"""
    SELECT *,
        CASE WHEN (cumulative_sales - sales) * 100 < 80 * sum(sales) OVER () THEN 'A'
             WHEN (cumulative_sales - sales) * 100 < 95 * sum(sales) OVER () THEN 'B'
             ELSE 'C' END AS abc_class
    FROM (
        SELECT *, row_number() OVER ranking AS sales_rank,
            {cast_money("sum(sales) OVER ranking")} AS cumulative_sales
        FROM (
            SELECT postal_code, {cast_money("sum(sales)")} AS sales FROM ({ACTIVE_MEMBERS})
            WHERE postal_code IS NOT NULL GROUP BY ALL)
        WHERE sales > 0 WINDOW ranking AS (ORDER BY sales DESC, postal_code))"""

DISCOUNT_MARGINS = f"""
    WITH levels AS (
        SELECT category, sub_category, discount, count(*) AS members,
            count(*) FILTER (profit < 0) AS loss_members, {_SALES_AND_PROFIT}
        FROM ({ACTIVE_MEMBERS}) WHERE sales + discount + profit IS NOT NULL GROUP BY ALL)
    SELECT *, profit / nullif(sales, 0) AS margin,
        NOT EXISTS (
            FROM levels h
            WHERE h.category IS NOT DISTINCT FROM l.category
                AND h.sub_category IS NOT DISTINCT FROM l.sub_category
                AND h.discount >= l.discount AND h.profit >= 0) AS past_break_even
    FROM levels l"""


def _regression_stat_sql(alias: str, expr: str) -> str:
    return f"if(count(DISTINCT discount) < 2, NULL, if(abs({expr}) < 1e-9, 0, {expr})) AS {alias}"


_R_SQUARED = "if(count(DISTINCT quantity) > 1, regr_r2(quantity, discount), NULL)"

DISCOUNT_SENSITIVITY = f"""
    SELECT category, sub_category, segment, count(*) AS members,
        {_regression_stat_sql("slope", "regr_slope(quantity, discount)")},
        {_regression_stat_sql("intercept", "regr_intercept(quantity, discount)")},
        {_regression_stat_sql("r_squared", _R_SQUARED)}
    FROM ({ACTIVE_MEMBERS}) WHERE quantity > 0 AND discount IS NOT NULL GROUP BY ALL"""

_PRICE_UNITS = divide_half_up(
    f"{to_scaled_int('sales', 10_000)} * 100",
    f"{to_scaled_int('1 - discount', 100)} * quantity",
)

UNIT_PRICE_OUTLIERS = f"""
    WITH prices AS (
        SELECT {LINK_HEX}, sub_id, valid_from,
            lower(hex(hk_product_category)) AS hk_product_category,
            ({_PRICE_UNITS}::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4) AS unit_price
        FROM ({ACTIVE_MEMBERS}) WHERE sales > 0 AND quantity > 0 AND discount < 1),
    medians AS (
        SELECT hk_product_category, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
        FROM prices GROUP BY ALL)
    SELECT prices.*, median_price FROM prices JOIN medians USING (hk_product_category)
    WHERE unit_price > 4 * {cast_money("median_price")} OR 4 * {cast_money("unit_price")} < median_price"""

PROFIT_BY_STORE_FORMAT = f"""
    WITH records AS (
        SELECT *, row_number() OVER (ORDER BY load_ts, record_id) AS place FROM ({STORE_RECORDS})),
    sold AS (
        SELECT report_period, {hex_of("hk_location")} AS store,
            sum(coalesce(sales, 0)) AS sales, sum(coalesce(profit, 0)) AS profit
        FROM ({ACTIVE_MEMBERS}) WHERE report_period IS NOT NULL GROUP BY ALL),
    placed AS (
        SELECT *, (SELECT max(place) FROM records WHERE hk_location = store) AS last_place, (
            SELECT max(place) FROM records WHERE hk_location = store AND timezone('UTC', load_ts)
                < date_trunc('month', report_period) + INTERVAL 1 MONTH) AS past_place
        FROM sold)
    SELECT report_period, nullif(past.store_format, '') AS format_then,
        nullif(present.store_format, '') AS format_now, count(DISTINCT store) AS stores,
        {cast_money("sum(sales)")} AS sales, {cast_money("sum(profit)")} AS profit,
        sum(if(past.floor_area > 0, past.floor_area, 0))::DECIMAL(28, 1) AS floor_area,
        (sum(sales) FILTER (past.floor_area > 0))::DOUBLE
            / (sum(past.floor_area) FILTER (past.floor_area > 0))::DOUBLE AS sales_per_area
    FROM placed LEFT JOIN records past ON past.place = past_place
    LEFT JOIN records present ON present.place = last_place
    GROUP BY ALL"""
