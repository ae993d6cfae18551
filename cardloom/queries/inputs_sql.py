"""CTEs and SQL expression helpers shared by the DuckDB reference queries.

The queries favor simplicity over speed, for example by comparing all pairs or processing one card at a time.
They share no constants with the Spark code, so a bug in either implementation shows up as a mismatch.
"""

WHITE_SPACE = r"\t-\r \x{85}\p{Z}"


def joined(list_expr: str) -> str:
    return f"coalesce(array_to_string([coalesce(item, '') FOR item IN {list_expr}], ','), '')"


def unnest_with_position(
    list_expr: str, element_alias: str, position_alias: str
) -> str:
    """Return SELECT expressions that unnest a list along with each element's 1-based position."""
    return f"unnest({list_expr}) AS {element_alias}, generate_subscripts({list_expr}, 1) AS {position_alias}"


def number_key(number: str) -> str:
    trimmed = (
        f"regexp_replace({number}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
    )
    before_slash = rf"regexp_replace({trimmed}, '(?s)^(.+?)/.*$', '\1')"
    return rf"lower(regexp_replace({before_slash}, '^0*([0-9]+[A-Za-z]?)$', '\1'))"


def first_word(name: str) -> str:
    return f"lower(regexp_extract({name}, '^[^{WHITE_SPACE}]*'))"


def contains_ignoring_case(text: str, substring: str) -> str:
    return f"contains(replace(lower({text}), 'ς', 'σ'), replace(lower({substring}), 'ς', 'σ'))"


def is_special(name: str) -> str:
    markers = "reverse|cosmos|staff|prerelease|promo|stamp|jumbo|error|theme deck|deck exclusive|gold star"
    return f"regexp_matches(lower({name}), '{markers}')"


def edit_distance(left: str, right: str) -> str:
    """Return SQL for the Levenshtein distance. DuckDB counts edits in bytes, so characters are first mapped to ASCII."""
    alphabet = f"coalesce(array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), ''), '')"
    ascii_chars = "array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '')"
    return f"levenshtein(translate({left}, {alphabet}, {ascii_chars}), translate({right}, {alphabet}, {ascii_chars}))"


def _flatten_cards_sql(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (rarity), coalesce(rarity, '') AS rarity,
           coalesce(card_set.id, '') AS set_id, coalesce(card_set.name, '') AS set_name,
           coalesce(card_set.series, '') AS series, coalesce(card_set.release_date, '') AS release_date,
           lower(coalesce(card_set.id, '')) AS set_key, lower(number) AS number_text,
           coalesce(list_sort(map_keys(market.prices)), []) AS keys
    FROM {table}"""


DUMP_CTE = f"dump AS ({_flatten_cards_sql('dump_cards')})"

RECORD_CTES = f"""
records AS ({_flatten_cards_sql("catalog_cards")} QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
newest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY fetched_at DESC, record_id DESC) = 1)"""

FILE_CTES = f"""
file_texts AS (
    SELECT DISTINCT file_id, theme_id, fetched_at, regexp_replace(body, '^\\x{{FEFF}}', '') AS text FROM dump_files),
file_values AS (SELECT *, (CASE WHEN json_valid(text) THEN text ELSE 'null' END)::JSON AS value FROM file_texts),
files AS (
    SELECT file_id, theme_id, fetched_at, coalesce(json_type(value, '$.data') = 'ARRAY', false) AS good,
           json_extract(value, '$.data[*]') AS cards
    FROM file_values),
file_cards AS (
    SELECT file_id, theme_id, src_pos, card ->> 'number' AS number, card ->> 'name' AS name,
           card ->> 'rarity' AS rarity, card ->> '$.set.id' AS set_id, card ->> '$.set.name' AS set_name,
           card ->> '$.set.series' AS series, card ->> '$.set.releaseDate' AS release_date,
           coalesce(list_sort(json_keys(card, '$.market.prices')), []) AS keys
    FROM (SELECT file_id, theme_id, {unnest_with_position("cards", "card", "src_pos")} FROM files WHERE good))"""


def stored(sets_table: str) -> str:
    """Return the ``stored`` (sets) and ``listed`` (cards) CTEs for a table with the ``checklist_sets`` schema."""
    return rf"""
stored AS (
    SELECT theme_id, set_pos, coalesce(set_name, '') AS set_name, coalesce(series, '') AS series,
           coalesce(release_date, '') AS release_date, coalesce(symbol, '') AS symbol,
           regexp_extract(coalesce(symbol, ''), '(?s)^\.\./symbols/(.*)\.png$', 1) AS set_id,
           coalesce([{{'key': coalesce(c.key, ''), 'label': coalesce(c.label, '')}} FOR c IN variants], []) AS headings,
           coalesce(len(cards), 0) AS card_count, cards, notes
    FROM {sets_table}),
listed AS (
    SELECT * EXCLUDE (card), coalesce(card.num, '') AS number, coalesce(card.name, '') AS name,
           coalesce(card.rarity, '') AS rarity, coalesce([coalesce(v, '') FOR v IN card.variants], []) AS variants,
           row_number() OVER (PARTITION BY theme_id ORDER BY set_pos, card_pos) AS item_no
    FROM (SELECT * EXCLUDE (cards, notes), {unnest_with_position("cards", "card", "card_pos")} FROM stored))"""


STORED_CTES = stored("checklist_sets")

_OPTIONAL_SPACE = f"[{WHITE_SPACE}]*"
_CARD_LINE_PATTERN = rf'(?i)^{_OPTIONAL_SPACE}\{{{_OPTIONAL_SPACE}num:{_OPTIONAL_SPACE}"([^"]*)",{_OPTIONAL_SPACE}name:{_OPTIONAL_SPACE}"([^"]*)"'
SCRIPT_CARD_CTES = rf"""
set_lines AS (
    SELECT *, nullif(regexp_extract(line, '(?i)symbol:{_OPTIONAL_SPACE}"\.\./symbols/(.+?)\.png"', 1), '') AS named
    FROM checklist_lines),
carried AS (
    SELECT *, last_value(named IGNORE NULLS) OVER (PARTITION BY theme_id ORDER BY line_no) AS set_id FROM set_lines),
script_cards AS (
    SELECT theme_id, line_no, set_id, lower(set_id) AS set_key,
           regexp_extract(line, '{_CARD_LINE_PATTERN}', 1) AS number, regexp_extract(line, '{_CARD_LINE_PATTERN}', 2) AS name,
           row_number() OVER (PARTITION BY theme_id ORDER BY line_no) AS order_no
    FROM carried WHERE named IS NULL AND regexp_matches(line, '{_CARD_LINE_PATTERN}'))"""

PRODUCT_CTES = f"""
pulls AS (
    SELECT coalesce(set_name, '') AS set_name, coalesce(product_name, '') AS product_name,
           coalesce(number_raw, '') AS number_raw, pulled_at
    FROM vendor_products),
keyed_pulls AS (
    SELECT *, {number_key("number_raw")} AS number_key,
           (SELECT min(lower(set_id)) FROM set_aliases
            WHERE lower(vendor_set_name) = lower(set_name) AND set_id <> '') AS set_key
    FROM pulls),
offers AS (SELECT * FROM keyed_pulls WHERE set_key IS NOT NULL),
products AS (SELECT DISTINCT * EXCLUDE (pulled_at) FROM offers),
codes AS (SELECT lower(set_id) AS set_key, min(set_code) AS set_code FROM set_codes WHERE set_code <> '' GROUP BY 1)"""

FILLED_BOX_CTES = """
last_marks AS (
    SELECT *, lower(set_id) AS set_key FROM box_marks
    QUALIFY row_number() OVER (
        PARTITION BY collector_id, theme_id, lower(set_id), number, variant_key
        ORDER BY marked_at DESC, mark_id DESC) = 1),
filled_boxes AS (SELECT * FROM last_marks WHERE ticked),
collections AS (SELECT DISTINCT collector_id, theme_id FROM box_marks)"""
