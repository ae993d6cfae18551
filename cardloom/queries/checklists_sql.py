"""DuckDB reference SQL for the queries in ``checklists``."""

from cardloom.queries.inputs_sql import (
    DUMP_CTE,
    FILE_CTES,
    joined,
    unnest_with_position,
)
from cardloom.queries.variants_sql import DETECTED_VARIANTS_CTE, SET_NOTES_CTE, patched

# Builds checklists from two upstream CTEs: ``dump`` (the cards) and ``built`` (the themes to build).
_ASSEMBLY_CTES = f"""
{DETECTED_VARIANTS_CTE}, {patched()}, {SET_NOTES_CTE},
dump_sets AS (
    SELECT theme_id, set_key, set_id, set_name, series, release_date,
           count(*) OVER (PARTITION BY theme_id, set_key) AS card_count
    FROM dump QUALIFY row_number() OVER (PARTITION BY theme_id, set_key ORDER BY src_pos) = 1),
hand_sets AS (
    SELECT theme_id, pos, coalesce(entry.id, '') AS set_id, coalesce(entry.name, '') AS set_name,
           coalesce(entry.series, '') AS series, coalesce(entry.release_date, '') AS release_date,
           coalesce(len(entry.cards), 0) AS card_count, entry.cards AS hand_cards
    FROM (SELECT theme_id, {unnest_with_position("manual_sets", "entry", "pos")} FROM themes JOIN built USING (theme_id))),
ranked_sets AS (
    SELECT *, '../symbols/' || set_id || '.png' AS symbol FROM (
        SELECT *, false AS is_manual,
               row_number() OVER (PARTITION BY theme_id ORDER BY release_date, lower(set_name), set_key) AS set_rank
        FROM dump_sets
        UNION ALL BY NAME
        SELECT *, true AS is_manual, pos + (SELECT count(*) FROM dump_sets d WHERE d.theme_id = h.theme_id) AS set_rank
        FROM hand_sets h)),
ranked_cards AS (
    SELECT *,
           row_number() OVER (PARTITION BY theme_id, set_key ORDER BY sort_number, lower(number), src_pos) AS card_rank
    FROM (SELECT *, coalesce(try_cast(regexp_extract(number, '^[A-Za-z]*([0-9]+)', 1) AS INTEGER), 999999)::BIGINT
                    AS sort_number
          FROM patched)),
checklist AS (
    SELECT s.* EXCLUDE (hand_cards), card_rank, number, name, rarity, variants
    FROM ranked_sets s JOIN ranked_cards USING (theme_id, set_key)
    UNION ALL
    SELECT * EXCLUDE (hand_cards, card), coalesce(card.num, ''), coalesce(card.name, ''), coalesce(card.rarity, ''),
           coalesce([coalesce(v, '') FOR v IN card.variants], [])
    FROM (SELECT *, {unnest_with_position("hand_cards", "card", "card_rank")} FROM ranked_sets)),
set_columns AS (
    SELECT theme_id, set_rank, row_number() OVER (PARTITION BY theme_id, set_rank ORDER BY variant_rank) AS column_no,
           variant_key, variant_label, count(*) AS card_count
    FROM (SELECT theme_id, set_rank, [lower(v) FOR v IN variants] AS held FROM checklist)
    JOIN variant_dim ON list_contains(held, lower(variant_key))
    GROUP BY theme_id, set_rank, variant_rank, variant_key, variant_label)"""

CHECKLIST_CTES = (
    f"{DUMP_CTE}, built AS (SELECT DISTINCT theme_id FROM dump), {_ASSEMBLY_CTES}"
)

FILE_CHECKLIST_CTES = f"""
{FILE_CTES},
built AS (
    SELECT theme_id, file_id, len(cards) AS total_cards FROM files WHERE good
    QUALIFY row_number() OVER (PARTITION BY theme_id ORDER BY fetched_at DESC, file_id DESC) = 1),
dump AS (
    SELECT *, lower(set_id) AS set_key, lower(number) AS number_text FROM (
        SELECT theme_id, src_pos, keys, coalesce(number, '') AS number, coalesce(name, '') AS name,
               coalesce(rarity, '') AS rarity, coalesce(set_id, '') AS set_id, coalesce(set_name, '') AS set_name,
               coalesce(series, '') AS series, coalesce(release_date, '') AS release_date
        FROM file_cards JOIN built USING (theme_id, file_id))),
{_ASSEMBLY_CTES}"""

GROUP_SETS = f"WITH {CHECKLIST_CTES} SELECT * FROM dump_sets"

RANK_CARDS = f"WITH {CHECKLIST_CTES} SELECT theme_id, src_pos, set_key, number, sort_number, card_rank FROM ranked_cards"

RANK_CHECKLIST_SETS = f"""
WITH {CHECKLIST_CTES}
SELECT theme_id, set_rank, is_manual, set_id, set_name, series, release_date, symbol, card_count FROM ranked_sets"""

APPEND_MANUAL_SETS = f"""
WITH {CHECKLIST_CTES}
SELECT theme_id, set_rank, card_rank, is_manual, set_id, number, name FROM checklist"""

SET_VARIANT_COLUMNS = f"WITH {CHECKLIST_CTES} SELECT * FROM set_columns"

THEME_TOTALS = f"""
WITH {CHECKLIST_CTES},
totals AS (
    SELECT theme_id, (sum(card_count) FILTER (NOT is_manual))::BIGINT AS dump_cards,
           count(*) FILTER (NOT is_manual) AS dump_sets, sum(card_count)::BIGINT AS total_cards, count(*) AS total_sets
    FROM ranked_sets GROUP BY ALL)
SELECT *, concat(dump_cards, ' cards across ', total_sets, ' sets') AS cover_text FROM totals"""

BUILD_CHECKLISTS = f"""
WITH {CHECKLIST_CTES}
SELECT theme_id, set_rank, card_rank, is_manual, set_id, set_name, series, release_date, number, name, rarity,
       {joined("variants")} AS variants
FROM checklist"""

# Serializes a set to JSON. The ``headings``, ``cards`` and ``notes`` list columns are null when empty.
SET_JSON = r"""
regexp_replace(
    to_json({'name': set_name, 'series': series, 'releaseDate': release_date, 'symbol': symbol,
             'variants': coalesce(headings, []), 'cards': coalesce(cards, []), 'notes': notes})::VARCHAR,
    '"(name|series|releaseDate|symbol)":null,|,"notes":null', '', 'g')"""

NESTED_SET_CTES = """
column_lists AS (
    SELECT theme_id, set_rank, list({'key': variant_key, 'label': variant_label} ORDER BY column_no) AS headings
    FROM set_columns GROUP BY ALL),
card_lists AS (
    SELECT theme_id, set_rank,
           list({'num': number, 'name': name, 'rarity': rarity, 'variants': variants} ORDER BY card_rank) AS cards
    FROM checklist GROUP BY ALL),
note_lists AS (SELECT theme_id, set_key, list(note ORDER BY note_no) AS notes FROM set_notes GROUP BY ALL),
nested_sets AS (
    SELECT * FROM ranked_sets
    LEFT JOIN column_lists USING (theme_id, set_rank)
    LEFT JOIN card_lists USING (theme_id, set_rank)
    LEFT JOIN note_lists USING (theme_id, set_key))"""

NEST_CHECKLISTS = f"WITH {CHECKLIST_CTES}, {NESTED_SET_CTES} SELECT theme_id, set_rank, {SET_JSON} AS set_json FROM nested_sets"

GENERATE_CHECKLISTS = f"""
WITH {FILE_CHECKLIST_CTES}
SELECT theme_id, set_rank, card_rank, file_id, total_cards, set_name, symbol, number, name, rarity,
       {joined("variants")} AS variants
FROM checklist JOIN built USING (theme_id)"""
