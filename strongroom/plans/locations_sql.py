"""Expected results of the location jobs, in DuckDB SQL."""

from strongroom.plans.shared_sql import ACTIVE_MEMBERS, cast_money

_LOCATIONS = (
    "SELECT * REPLACE (lower(hex(hk_location)) AS hk_location) FROM hub_location"
)


def _normalize_text_sql(name: str) -> str:
    return f"regexp_replace(trim(lower(nfc_normalize({name})), ' '), ' +', ' ', 'g')"


LOCATION_SAME_AS = f"""
    SELECT hk_location,
        first(hk_location) OVER (alike ORDER BY s_load_dts, hk_location) AS master_hk_location,
        count(*) OVER alike AS group_size
    FROM ({_LOCATIONS})
    WINDOW alike AS (
        PARTITION BY {", ".join(map(_normalize_text_sql, ["country", "region", "state", "city"]))},
            ltrim({_normalize_text_sql("postal_code")}, '0'))"""

# DuckDB's levenshtein counts bytes, so each pair is first mapped to single-byte characters.
LOCATION_NEAR_MATCHES = """
    WITH cities AS (
        SELECT country, state, city, list(DISTINCT postal_code) AS codes,
            regexp_extract_all(trim(lower(city), ' '), '(?s).') AS letters
        FROM hub_location GROUP BY country, state, city),
    pairs AS (
        SELECT country, state, a.city AS city_a, b.city AS city_b, a.letters AS x, b.letters AS y,
            list_distinct(a.letters || b.letters) AS alphabet,
            len(list_intersect(a.codes, b.codes)) AS shared_postal_codes
        FROM cities a JOIN cities b USING (country, state) WHERE a.city < b.city)
    SELECT country, state, city_a, city_b,
        levenshtein(
            array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
            array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))::INTEGER AS distance,
        shared_postal_codes
    FROM pairs WHERE distance <= 2"""

LOCATION_AREAS = f"""
    WITH RECURSIVE places AS ({_LOCATIONS}),
    neighbours AS (
        SELECT a.hk_location AS near, b.hk_location AS far
        FROM places a JOIN places b USING (postal_code)
        UNION
        SELECT a.hk_location, b.hk_location
        FROM places a JOIN places b USING (country, state, city)),
    reached AS (
        SELECT hk_location, hk_location AS other FROM places
        UNION
        SELECT hk_location, far FROM reached JOIN neighbours ON near = other)
    SELECT hk_location, area_id, count(*) OVER area AS area_locations,
        count(DISTINCT postal_code) OVER area AS area_postal_codes
    FROM places
    JOIN (SELECT hk_location, min(other) AS area_id FROM reached GROUP BY ALL) USING (hk_location)
    WINDOW area AS (PARTITION BY area_id)"""

POSTAL_CODE_CONFLICTS = f"""
    SELECT postal_code, count(*) AS locations, count(DISTINCT city) AS cities,
        {cast_money("sum(own)")} AS sales,
        lower(hex(first(hk_location ORDER BY own DESC, hk_location))) AS main_hk_location,
        {cast_money("max(own)")} AS main_sales
    FROM (
        SELECT hk_location, h.postal_code, h.city, coalesce(sum(sales), 0) AS own
        FROM hub_location h LEFT JOIN ({ACTIVE_MEMBERS}) USING (hk_location) GROUP BY ALL)
    GROUP BY postal_code HAVING locations > 1"""

REPORTING_GAPS = """
    WITH reports AS (
        SELECT DISTINCT hk_location, date_trunc('month', report_period)::TIMESTAMP AS start
        FROM lnk_sales_agg JOIN hub_calendar USING (hk_calendar)),
    latest AS (SELECT date_trunc('month', max(report_period))::TIMESTAMP FROM hub_calendar),
    silent AS (
        SELECT hk_location,
            unnest(generate_series(min(start), (FROM latest), INTERVAL 1 MONTH)) AS start
        FROM reports GROUP BY hk_location
        EXCEPT FROM reports)
    SELECT lower(hex(s.hk_location)) AS hk_location, min(s.start)::DATE AS gap_start,
        max(s.start)::DATE AS gap_end, count(*)::INTEGER AS months,
        max(s.start) = (FROM latest) AS is_ongoing
    FROM silent s ASOF JOIN reports r ON r.hk_location = s.hk_location AND r.start < s.start
    GROUP BY s.hk_location, r.start"""
