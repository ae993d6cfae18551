"""DuckDB reference SQL for the queries in ``orders``."""

from cardloom.queries.binders_sql import binder_layout_ctes
from cardloom.queries.checklists_sql import CHECKLIST_CTES
from cardloom.queries.inputs_sql import (
    DUMP_CTE,
    FILLED_BOX_CTES,
    PRODUCT_CTES,
    SCRIPT_CARD_CTES,
    STORED_CTES,
    contains_ignoring_case,
    first_word,
    is_special,
    number_key,
)


def matches(cards_table: str) -> str:
    """Return CTEs with each card's candidate products (``options``) and its best product and order line (``matches``)."""
    return f"""
{PRODUCT_CTES},
wanted AS (SELECT DISTINCT lower(set_id) AS set_key, number, name FROM {cards_table}),
options AS (
    SELECT *, {contains_ignoring_case("product_name", first_word("name"))} AS name_agrees
    FROM (SELECT *, {number_key("number")} AS number_key FROM wanted) JOIN products USING (set_key, number_key)),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY set_key, number, name) AS candidates FROM options
    QUALIFY row_number() OVER (
        PARTITION BY set_key, number, name
        ORDER BY name_agrees DESC, {is_special("product_name")}, length(product_name), product_name, number_raw) = 1),
chosen AS (
    SELECT c.*, w.candidates IS NOT NULL AS matched, coalesce(w.candidates, 0) AS candidates, w.name_agrees,
           coalesce(w.product_name, c.name) AS product_name, coalesce(w.number_raw, c.number) AS number_raw,
           coalesce(k.set_code, concat('??', c.set_id)) AS set_code, k.set_code IS NOT NULL AS has_code
    FROM {cards_table} c
    LEFT JOIN winners w ON w.set_key = lower(c.set_id) AND w.number = c.number AND w.name = c.name
    LEFT JOIN codes k ON k.set_key = lower(nullif(c.set_id, ''))),
matches AS (SELECT *, concat('1 ', product_name, ' [', set_code, '] ', number_raw) AS order_line FROM chosen)"""


DUMP_MATCH_CTES = f"{DUMP_CTE}, {matches('dump')}"
SCRIPT_MATCH_CTES = f"{SCRIPT_CARD_CTES}, {matches('script_cards')}"
_STORED_MATCH_CTES = f"{STORED_CTES}, {matches('listed')}"

CARDS_FROM_LINES = f"WITH {SCRIPT_CARD_CTES} SELECT theme_id, line_no, set_id, number, name FROM script_cards"

KEY_BY_NUMBER = f"WITH {DUMP_CTE} SELECT theme_id, src_pos, number, set_key, {number_key('number')} AS number_key FROM dump"

RESOLVE_VENDOR_SETS = f"WITH {PRODUCT_CTES} SELECT set_name, product_name, number_raw, set_key, number_key FROM products"

INDEX_PRODUCTS = f"""
WITH {PRODUCT_CTES}
SELECT set_key, number_key, count(*) AS candidates, string_agg(product_name, '|' ORDER BY product_name) AS product_names
FROM products GROUP BY ALL"""

MATCH_PRODUCTS = f"""
WITH {DUMP_MATCH_CTES} SELECT theme_id, src_pos, matched, candidates, product_name, number_raw, name_agrees FROM matches"""

PICK_BEST_PRODUCT = f"""
WITH {DUMP_MATCH_CTES}
SELECT set_key, number, name, candidates, product_name, number_raw FROM winners"""

# The full population from which the review sample is drawn.
MATCH_STRATA = f"""
WITH {DUMP_MATCH_CTES},
judged AS (
    SELECT *, CASE WHEN NOT matched THEN 'unmatched' WHEN NOT name_agrees THEN 'name_differs'
                   WHEN candidates > 1 THEN 'contested' ELSE 'clear' END AS outcome
    FROM matches)
SELECT theme_id, src_pos, series, outcome,
       count(*) OVER (PARTITION BY series, outcome) AS stratum_size, name, product_name
FROM judged"""

ATTACH_SET_CODES = f"WITH {SCRIPT_MATCH_CTES} SELECT theme_id, order_no, set_id, set_code, has_code FROM matches"

FORMAT_ORDER_LINES = f"WITH {_STORED_MATCH_CTES} SELECT theme_id, item_no, matched, order_line FROM matches"

WRITE_ORDER_LISTS = f"WITH {_STORED_MATCH_CTES} SELECT theme_id, set_pos, card_pos, order_line FROM matches"

BUILD_ORDER_LISTS = f"""
WITH {SCRIPT_MATCH_CTES}
SELECT theme_id, order_no, set_id, set_code, matched, order_line FROM matches"""

VERIFY_ORDER_LISTS = rf"""
WITH {SCRIPT_MATCH_CTES},
read AS (
    SELECT theme_id, order_no, set_key, name, unnest(CASE WHEN regexp_matches(order_line[3:], ' \[[^][]*\] ') THEN
               regexp_extract(order_line, '(?s)^1 (.*) \[([^][]*)\] (.*)$', ['product_name', 'set_code', 'number_text'])
           END)
    FROM matches),
sold AS (
    SELECT product_name, set_code, number_raw AS number_text, list(DISTINCT set_key) AS sets
    FROM products JOIN set_codes ON lower(set_id) = set_key GROUP BY ALL)
SELECT theme_id, order_no, product_name, set_code, number_text, coalesce(len(sets), 0) AS offering_sets,
       CASE WHEN set_code IS NULL THEN 'malformed'
            WHEN set_code NOT IN (SELECT set_code FROM set_codes WHERE set_code IS NOT NULL) THEN 'unknown_code'
            WHEN offering_sets = 0 THEN 'not_sold'
            WHEN offering_sets > 1 THEN 'ambiguous'
            WHEN sets[1] IS DISTINCT FROM set_key THEN 'other_set'
            WHEN NOT {contains_ignoring_case("product_name", first_word("name"))} THEN 'other_card'
            ELSE 'ok' END AS status
FROM read LEFT JOIN sold USING (product_name, set_code, number_text)"""

UNMATCHED_CARDS = f"""
WITH {SCRIPT_MATCH_CTES}
SELECT theme_id, order_no, set_id,
       CASE WHEN set_id IS NULL THEN 'no_set' WHEN set_key IN (SELECT set_key FROM products) THEN 'number_not_listed'
            ELSE 'set_not_listed' END AS reason,
       concat(order_line, '   (set ', set_id, ', no CSV match)') AS report_line
FROM matches WHERE NOT matched"""

UNMAPPED_SETS = f"""
WITH {SCRIPT_MATCH_CTES}
SELECT theme_id, set_key, count(*) AS card_count FROM matches WHERE NOT has_code AND set_key IS NOT NULL GROUP BY ALL"""

MATCH_SUMMARY = f"""
WITH {SCRIPT_MATCH_CTES}
SELECT theme_id, count(m.matched) AS line_count, count(*) FILTER (m.matched) AS matched,
       count(*) FILTER (NOT m.matched) AS fallbacks, avg(m.matched::INTEGER) AS match_rate
FROM (SELECT DISTINCT theme_id FROM checklist_lines) LEFT JOIN matches m USING (theme_id) GROUP BY theme_id"""

CONSOLIDATED_ORDER = f"""
WITH {SCRIPT_MATCH_CTES}
SELECT coalesce(set_key, '') AS set_key, product_name, number_raw AS number_text, count(*) AS quantity,
       count(DISTINCT theme_id) AS theme_count,
       concat(count(*), ' ', product_name, ' [', min(set_code), '] ', number_raw) AS order_line
FROM matches GROUP BY 1, 2, 3"""

MISSING_CARD_ORDER_LISTS = f"""
WITH {_STORED_MATCH_CTES}, {FILLED_BOX_CTES}
SELECT collector_id, theme_id, row_number() OVER (PARTITION BY collector_id, theme_id ORDER BY item_no) AS order_no,
       item_no, matched, order_line
FROM (SELECT *, lower(set_id) AS set_key FROM collections JOIN matches USING (theme_id))
ANTI JOIN filled_boxes USING (collector_id, theme_id, set_key, number)"""

_KIT_CARDS_SQL = "SELECT *, 0 AS binder, 9 AS capacity, 7 AS min_fill FROM checklist"

BUILD_COLLECTOR_KITS = f"""
WITH RECURSIVE {CHECKLIST_CTES}, {matches("checklist")}, {binder_layout_ctes(_KIT_CARDS_SQL, "set_rank, card_rank")}
SELECT theme_id, count(*) AS cards, count(DISTINCT set_rank) AS set_count, sum(len(variants))::BIGINT AS printings,
       page_count AS pages, 9 * page_count - count(*) AS empty_pockets,
       count(*) FILTER (m.matched) AS matched, count(*) FILTER (NOT m.matched) AS fallbacks,
       count(DISTINCT lower(set_id)) FILTER (NOT has_code AND set_id <> '') AS unmapped_sets
FROM matches m JOIN (SELECT theme_id, max(page_no) AS page_count FROM sleeved GROUP BY ALL) USING (theme_id)
GROUP BY theme_id, page_count"""
