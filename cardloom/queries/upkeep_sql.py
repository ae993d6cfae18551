"""DuckDB reference SQL for the queries in ``upkeep``."""

from cardloom.queries.inputs_sql import (
    DUMP_CTE,
    RECORD_CTES,
    STORED_CTES,
    contains_ignoring_case,
    unnest_with_position,
)

REPAIR_STORED_CHECKLISTS = f"""
WITH {STORED_CTES}, {RECORD_CTES},
icons AS (
    SELECT set_name, release_date, '' AS set_id, '../symbols/' || min(set_key) || '.png' AS icon
    FROM records WHERE set_key <> '' GROUP BY set_name, release_date HAVING count(DISTINCT set_key) = 1),
kept_sets AS (
    SELECT theme_id, set_pos, set_name, coalesce(icon, symbol) AS symbol,
           row_number() OVER (PARTITION BY theme_id ORDER BY release_date, lower(set_name), set_pos) AS set_no
    FROM stored LEFT JOIN icons USING (set_name, release_date, set_id) WHERE card_count > 0),
kept_cards AS (
    SELECT theme_id, set_pos, number, name, arg_min(rarity, card_pos) AS rarity,
           row_number() OVER (PARTITION BY theme_id, set_pos ORDER BY min(card_pos)) AS new_pos
    FROM listed GROUP BY theme_id, set_pos, number, name),
printings AS (
    SELECT *
    FROM (SELECT theme_id, set_pos, card_pos, number, name, {unnest_with_position("variants", "seen", "place")} FROM listed)
    LEFT JOIN variant_dim ON lower(variant_key) = lower(seen)
    WHERE seen <> ''
    QUALIFY row_number() OVER (PARTITION BY theme_id, set_pos, number, name, lower(seen) ORDER BY card_pos, place) = 1),
card_variants AS (
    SELECT theme_id, set_pos, number, name,
           string_agg(coalesce(variant_key, seen), ',' ORDER BY card_pos, place) AS variants
    FROM printings GROUP BY ALL),
set_columns AS (
    SELECT theme_id, set_pos, string_agg(variant_key, ',' ORDER BY variant_rank) AS column_keys
    FROM (SELECT DISTINCT theme_id, set_pos, variant_key, variant_rank FROM printings) GROUP BY ALL)
SELECT theme_id, set_no, new_pos AS card_pos, set_pos, set_name, symbol, coalesce(column_keys, '') AS column_keys,
       number, name, rarity, coalesce(variants, '') AS variants
FROM kept_sets JOIN kept_cards USING (theme_id, set_pos)
LEFT JOIN set_columns USING (theme_id, set_pos)
LEFT JOIN card_variants USING (theme_id, set_pos, number, name)"""

FIND_MISSING_THEME_CARDS = f"""
WITH {DUMP_CTE}, {RECORD_CTES},
hand_entered AS (
    SELECT theme_id, entry.id AS id, unnest(entry.cards).num AS num
    FROM (SELECT theme_id, unnest(manual_sets) AS entry FROM themes) WHERE theme_id IN (SELECT theme_id FROM dump)),
entries AS (
    SELECT theme_id, set_key, number_text FROM dump
    UNION SELECT theme_id, lower(coalesce(id, '')), lower(coalesce(num, '')) FROM hand_entered),
held AS (SELECT theme_id, card_id FROM entries JOIN newest USING (set_key, number_text)),
candidates AS (
    SELECT DISTINCT unnest(['name', 'artist', 'set']) AS rule_kind, lower(unnest([name, artist, set_id])) AS rule_value
    FROM newest),
selected AS (
    SELECT rule_kind, rule_value, card_id, count(*) OVER (PARTITION BY rule_kind, rule_value) AS rule_cards
    FROM newest JOIN candidates ON rule_value <> '' AND CASE rule_kind
        WHEN 'name' THEN {contains_ignoring_case("name", "rule_value")}
        WHEN 'artist' THEN lower(artist) = rule_value
        ELSE set_key = rule_value END),
followed AS (
    SELECT theme_id, rule_kind, rule_value, count(*) AS held_cards FROM held JOIN selected USING (card_id)
    GROUP BY ALL HAVING count(*) >= 5 AND 100 * count(*) >= 80 * min(rule_cards))
SELECT theme_id, card_id, card_set.id AS set_id, number, name, rule_kind, rule_value, held_cards, rule_cards
FROM followed JOIN selected USING (rule_kind, rule_value) JOIN newest USING (card_id)
ANTI JOIN held USING (theme_id, card_id)
QUALIFY row_number() OVER (PARTITION BY theme_id, card_id ORDER BY held_cards DESC, rule_kind, rule_value) = 1"""
