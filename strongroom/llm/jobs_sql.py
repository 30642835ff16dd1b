"""DuckDB reference queries used to test the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_SPACE = r"[\x20\x09-\x0D]"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_TEXT = "coalesce(text, '')"
_WORDS = (
    rf"regexp_extract_all({_ascii_lower_sql(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_COPIES = f"""
    WITH digests AS (
        SELECT doc_id, length({_TEXT}) AS size,
            sha256(regexp_replace({_TEXT}, '{_SPACE}', '', 'g')) AS text_sha256
        FROM documents)
    SELECT doc_id, first(doc_id) OVER (copies ORDER BY size DESC, doc_id) AS keep_id,
        count(*) OVER copies AS group_size, doc_id = keep_id AS kept, text_sha256
    FROM digests WINDOW copies AS (PARTITION BY text_sha256)"""

BOILERPLATE_LINES = f"""
    WITH split AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents),
    numbered AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
    keyed AS (
        SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS key
        FROM numbered),
    judged AS (
        SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes
        FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
            AS kept_sha256
    FROM judged GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
    WITH items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size,
            unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
        FROM items WHERE size > 0),
    docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    stretches AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS onwards
        FROM placed),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
        FROM (FROM stretches, (SELECT DISTINCT size FROM windows)) s
        JOIN windows USING (size) WHERE phrase = onwards[1 : s.size])
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""
