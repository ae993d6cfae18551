"""DuckDB SQL reference implementations of the queries in ``audits``."""

from cardloom.queries.inputs_sql import (
    DUMP_CTE,
    RECORD_CTES,
    STORED_CTES,
    unnest_with_position,
)
from cardloom.queries.variants_sql import DETECTED_VARIANTS_CTE, patched

PATCH_AUDIT = f"""
WITH {DUMP_CTE}, {DETECTED_VARIANTS_CTE},
corrections AS (
    SELECT patch_id, lower(set_id) AS set_key, lower(number) AS number_text,
           coalesce([lower(coalesce(k, '')) FOR k IN add_keys], []) AS added,
           coalesce([lower(coalesce(k, '')) FOR k IN remove_keys], []) AS removed
    FROM variant_patches),
tried AS (
    SELECT c.*, theme_id, list_sort([lower(v) FOR v IN variants]) AS held
    FROM corrections c LEFT JOIN detected USING (set_key, number_text)),
counted AS (
    SELECT patch_id, set_key, number_text, count(theme_id) AS cards_hit, count(DISTINCT theme_id) AS themes_hit,
           count(theme_id)
               FILTER (held <> list_sort(list_distinct([v FOR v IN held || added IF NOT list_contains(removed, v)])))
               AS cards_changed
    FROM tried GROUP BY ALL)
SELECT patch_id, cards_hit, themes_hit, cards_changed,
       CASE WHEN cards_changed > 0 THEN 'effective' WHEN cards_hit > 0 THEN 'no_effect'
            WHEN EXISTS (SELECT 1 FROM dump d
                         WHERE d.set_key = c.set_key AND ltrim(d.number_text, '0') = ltrim(c.number_text, '0'))
            THEN 'padding_mismatch' ELSE 'orphan' END AS status
FROM counted c"""

SUPERSEDED_MANUAL_CARDS = f"""
WITH {DUMP_CTE}, {RECORD_CTES},
hand_cards AS (
    SELECT theme_id, set_pos, card_pos, coalesce(entry.id, '') AS set_id, coalesce(card.num, '') AS number,
           coalesce(card.name, '') AS name
    FROM (SELECT *, {unnest_with_position("entry.cards", "card", "card_pos")}
          FROM (SELECT theme_id, {unnest_with_position("manual_sets", "entry", "set_pos")} FROM themes)))
SELECT h.* EXCLUDE (name), card_id, lower(c.name) = lower(h.name) AS same_name,
       EXISTS (SELECT 1 FROM dump d
               WHERE d.theme_id = h.theme_id AND d.set_key = lower(h.set_id) AND d.number_text = lower(h.number))
                   AS in_dump
FROM hand_cards h LEFT JOIN newest c ON c.set_key = lower(h.set_id) AND c.number_text = lower(h.number)
QUALIFY row_number() OVER (PARTITION BY theme_id, set_pos, card_pos ORDER BY card_id) = 1"""

AUDIT_STORED_CHECKLISTS = f"""
WITH {STORED_CTES},
held AS (SELECT theme_id, set_pos, unnest(variants) AS key FROM listed),
headed AS (SELECT theme_id, set_pos, unnest(headings, recursive := true) FROM stored)
SELECT theme_id, set_pos, 'no_cards' AS problem FROM stored WHERE card_count = 0
UNION SELECT theme_id, set_pos, 'bad_symbol' FROM stored WHERE set_id = ''
UNION SELECT theme_id, set_pos, 'repeated_number' FROM listed GROUP BY theme_id, set_pos, number HAVING count(*) > 1
UNION SELECT theme_id, set_pos, 'no_variants' FROM listed WHERE len(variants) = 0
UNION SELECT theme_id, set_pos, 'missing_column' FROM held ANTI JOIN headed USING (theme_id, set_pos, key)
UNION SELECT theme_id, set_pos, 'unused_column' FROM headed ANTI JOIN held USING (theme_id, set_pos, key)
UNION SELECT theme_id, set_pos, 'bad_label'
      FROM headed ANTI JOIN variant_dim ON key = variant_key AND label = variant_label
UNION SELECT theme_id, set_pos, 'out_of_order' FROM stored
      QUALIFY release_date < lag(release_date) OVER (PARTITION BY theme_id ORDER BY set_pos)"""

SET_FIELD_CONFLICTS = f"""
WITH {DUMP_CTE},
fields AS (
    SELECT set_key, is_first, unnest(['id', 'name', 'series', 'release_date']) AS field_name,
           unnest([set_id, set_name, series, release_date]) AS field_value
    FROM (SELECT *, src_pos = min(src_pos) OVER (PARTITION BY theme_id, set_key) AS is_first FROM dump))
SELECT set_key, field_name, field_value, count(*) AS card_rows,
       row_number() OVER (PARTITION BY set_key, field_name ORDER BY count(*) DESC, field_value) = 1 AS is_commonest,
       count(*) FILTER (is_first) AS themes_printing
FROM fields GROUP BY set_key, field_name, field_value
QUALIFY count(*) OVER (PARTITION BY set_key, field_name) > 1"""

DUPLICATE_DUMP_CARDS = f"""
WITH {DUMP_CTE}
SELECT theme_id, set_key, number_text, count(*) AS copies, min(src_pos) AS first_pos, max(src_pos) AS last_pos,
       count(DISTINCT (name, rarity, keys)) = 1 AS copies_agree
FROM dump GROUP BY theme_id, set_key, number_text HAVING count(*) > 1"""

UNKNOWN_VARIANT_KEYS = f"""
WITH {DUMP_CTE}, {DETECTED_VARIANTS_CTE}
SELECT price_key, count(*) AS card_rows, count(DISTINCT theme_id) AS theme_count, count(DISTINCT set_key) AS set_count,
       count(*) FILTER (len(variants) = 0) AS stranded_rows
FROM (SELECT DISTINCT theme_id, src_pos, set_key, variants, lower(unnest(keys)) AS price_key FROM detected)
WHERE price_key NOT IN (SELECT lower(variant_key) FROM variant_dim) GROUP BY price_key"""

VARIANT_COVERAGE_REPORT = f"""
WITH {DUMP_CTE}, {DETECTED_VARIANTS_CTE}, {patched()},
levels AS (
    SELECT * EXCLUDE (series, rarity), unnest(['series_rarity', 'series', 'rarity', 'all']) AS level,
           unnest([series, series, '*', '*']) AS series, unnest([rarity, '*', rarity, '*']) AS rarity
    FROM patched)
SELECT level, series, rarity, count(*) AS card_rows, count(DISTINCT (set_key, number_text)) AS distinct_cards,
       count(*) FILTER (variant_rule <> 'prices') AS fallback_rows, count(*) FILTER (patch_count > 0) AS patched_rows,
       count(*) FILTER (len(variants) = 0) AS bare_rows, sum(len(variants))::BIGINT AS printings
FROM levels GROUP BY ALL"""

# Exact distinct counts, used as ground truth for the sketch estimates.
EXACT_DISTINCT_CARDS = f"""
WITH {DUMP_CTE}
SELECT level, series, count(*) AS card_rows, count(DISTINCT (set_key, number_text)) AS approx_cards,
       count(DISTINCT lower(name)) AS approx_names, count(DISTINCT theme_id) AS approx_themes
FROM (SELECT * EXCLUDE (series), unnest(['series', 'all']) AS level, unnest([series, '*']) AS series FROM dump)
GROUP BY ALL"""

FREQUENT_CARD_NAMES = """
SELECT trim(lower(name), ' ') AS name, count(*) AS approx_rows FROM dump_cards
GROUP BY 1 HAVING count(*) * 1000 >= (SELECT count(*) FROM dump_cards)"""

RECOVER_HAND_EDITS = f"""
WITH {STORED_CTES}, {RECORD_CTES},
dump AS (
    SELECT *, '' AS theme_id, record_id AS src_pos FROM records
    QUALIFY row_number() OVER (PARTITION BY set_key, number_text ORDER BY fetched_at DESC, record_id DESC) = 1),
{DETECTED_VARIANTS_CTE}, {patched()},
boxes AS (
    SELECT set_key, number_text, variant_key, l.theme_id, list_contains(p.variants, variant_key) AS rebuilt,
           bool_or(list_contains([lower(v) FOR v IN l.variants], lower(variant_key))) AS shown
    FROM listed l JOIN patched p ON lower(l.set_id) = set_key AND lower(l.number) = number_text CROSS JOIN variant_dim
    WHERE l.set_id <> '' GROUP BY ALL)
SELECT set_key, number_text, variant_key, if(rebuilt, 'remove', 'add') AS action,
       count(*) FILTER (shown <> rebuilt) AS themes_differing, min(theme_id) FILTER (shown <> rebuilt) AS first_theme,
       count(*) AS themes_listing
FROM boxes GROUP BY ALL HAVING themes_differing > 0"""
