"""What the queries in ``vendor`` return, in DuckDB SQL."""

from cardloom.queries.inputs_sql import (
    PRODUCT_CTES,
    RECORD_CTES,
    WHITE_SPACE,
    edit_distance,
    first_word,
    is_special,
    number_key,
)
from cardloom.queries.orders_sql import DUMP_MATCH_CTES
from cardloom.queries.variants_sql import DETECTED_VARIANTS_CTE, patched

_TAG_PATTERN = r"\([^()\[\]]*\)|\[[^()\[\]]*\]"
_PARSED_NAMES_CTE = f"""
untagged AS (
    SELECT DISTINCT product_name,
           trim(regexp_replace(regexp_replace(product_name, '{_TAG_PATTERN}', ' ', 'g'), '[{WHITE_SPACE}]+', ' ', 'g'), ' ')
               AS rest
    FROM vendor_products WHERE product_name IS NOT NULL),
parsed AS (
    SELECT product_name, if(number_text = '', rest, left(rest, -length(number_text) - 3)) AS base_name, number_text,
           coalesce(array_to_string([tag[2:-2] FOR tag IN regexp_extract_all(product_name, '{_TAG_PATTERN}')], '|'), '')
               AS tags,
           {is_special("product_name")} AS special
    FROM (SELECT *, regexp_extract(rest, ' - ([^ ]*[0-9][^ ]*)$', 1) AS number_text FROM untagged))"""

PARSE_PRODUCT_NAMES = f"WITH {_PARSED_NAMES_CTE} SELECT * FROM parsed"

VENDOR_COVERAGE = f"""
WITH {RECORD_CTES}, {PRODUCT_CTES}
SELECT set_key, count(*) FILTER (in_catalog AND on_sale) AS in_both, count(*) FILTER (on_sale IS NULL) AS catalog_only,
       count(*) FILTER (in_catalog IS NULL) AS vendor_only, in_both / nullif(count(in_catalog), 0) AS coverage
FROM (SELECT DISTINCT set_key, {number_key("number")} AS number_key, true AS in_catalog FROM newest)
FULL JOIN (SELECT DISTINCT set_key, number_key, true AS on_sale FROM products) USING (set_key, number_key)
WHERE number_key <> '' GROUP BY set_key"""

# Each card's delay, of which the query estimates quantiles.
LISTING_DELAYS = f"""
WITH {RECORD_CTES}, {PRODUCT_CTES},
earliest AS (
    SELECT *, {number_key("number")} AS number_key FROM records
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY fetched_at, record_id) = 1)
SELECT series, min(epoch_us(pulled_at) - epoch_us(fetched_at)) / 3600000000 AS hours
FROM earliest JOIN offers USING (set_key, number_key) GROUP BY card_id, series"""

SHARED_CODE_CLASHES = f"""
WITH {PRODUCT_CTES},
coded AS (
    SELECT *, count(DISTINCT set_key) OVER (PARTITION BY set_code, number_key, lower(product_name)) AS sets_with_name
    FROM products JOIN codes USING (set_key) WHERE number_key <> '')
SELECT set_code, number_key, count(DISTINCT set_key) AS set_count, count(*) AS products,
       count(DISTINCT lower(product_name)) FILTER (sets_with_name > 1) AS clashing_names
FROM coded GROUP BY set_code, number_key HAVING set_count > 1"""

VENDOR_NUMBER_STYLES = f"""
WITH {PRODUCT_CTES},
plain AS (
    SELECT set_key, regexp_extract(number_raw, '[0-9]+') AS digits, regexp_extract(number_raw, '/[0-9]+') AS ending
    FROM products WHERE regexp_full_match(number_raw, '[{WHITE_SPACE}]*[0-9]+(/[0-9]+)?[{WHITE_SPACE}]*'))
SELECT *,
       coalesce((SELECT length(digits) FROM plain p
                 WHERE p.set_key = s.set_key AND digits LIKE '0%' AND ltrim(digits, '0') <> ''
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 1) AS pad_width,
       (SELECT ending FROM plain p WHERE p.set_key = s.set_key GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS suffix
FROM (SELECT set_key, count(*) AS products FROM plain GROUP BY ALL) s"""

SUGGEST_SET_ALIASES = f"""
WITH {RECORD_CTES}, {PRODUCT_CTES},
dropped AS (
    SELECT DISTINCT lower(set_name) AS vendor_set, set_name, product_name, number_raw, number_key
    FROM keyed_pulls WHERE set_key IS NULL AND set_name <> ''),
vendor_clues AS (SELECT DISTINCT vendor_set, number_key, {first_word("product_name")} AS word FROM dropped),
catalog_clues AS (
    SELECT *, count(*) OVER (PARTITION BY set_key) AS clues
    FROM (SELECT DISTINCT set_key, {number_key("number")} AS number_key, {first_word("name")} AS word FROM records)
    WHERE number_key <> '' AND word <> ''),
best AS (
    SELECT vendor_set, set_key, count(*) AS shared_clues FROM vendor_clues JOIN catalog_clues USING (number_key, word)
    GROUP BY vendor_set, set_key, clues HAVING count(*) >= 2 AND 2 * count(*) >= clues
    QUALIFY row_number() OVER (PARTITION BY vendor_set ORDER BY count(*) DESC, set_key) = 1)
SELECT * FROM (SELECT vendor_set, count(*) AS products FROM dropped GROUP BY ALL) LEFT JOIN best USING (vendor_set)"""

SUGGEST_PRODUCTS = f"""
WITH {DUMP_MATCH_CTES}, {_PARSED_NAMES_CTE},
pairs AS MATERIALIZED (
    SELECT *, lower(name) AS card_text, lower(coalesce(base_name, '')) AS product_text
    FROM (SELECT DISTINCT set_key, number, name FROM matches WHERE NOT matched)
    JOIN (SELECT DISTINCT set_key, product_name, number_raw FROM products) USING (set_key)
    LEFT JOIN parsed USING (product_name)
    WHERE abs(length(card_text) - length(product_text)) <= 2),
measured AS (SELECT *, {edit_distance("card_text", "product_text")} AS distance FROM pairs)
SELECT set_key, number, name,
       row_number() OVER (
           PARTITION BY set_key, number, name ORDER BY distance, length(product_name), product_name, number_raw)
           AS suggestion_no,
       product_name, number_raw, distance
FROM measured WHERE distance <= 2 QUALIFY suggestion_no <= 3"""

SUGGEST_PATCHES = f"""
WITH {DUMP_MATCH_CTES}, {DETECTED_VARIANTS_CTE}, {patched()},
hints (marker, variant_key) AS (
    VALUES ('reverse', 'reverseHolofoil'), ('cosmos', 'cosmosHolofoil'), ('theme deck', 'nonHoloDeck'),
           ('deck exclusive', 'nonHoloDeck'), ('stamp', 'stampedPromo'), ('staff', 'stampedPromo'),
           ('prerelease', 'stampedPromo'))
SELECT set_key, number_text, variant_key, min(product_name) AS evidence, count(DISTINCT theme_id) AS theme_count
FROM patched JOIN options USING (set_key, number, name) JOIN hints ON contains(lower(product_name), marker)
WHERE name_agrees AND NOT contains(lower(name), marker) AND NOT list_contains(variants, variant_key)
GROUP BY ALL"""
