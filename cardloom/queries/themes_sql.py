"""DuckDB reference SQL for the queries in ``themes``. All pairs of themes are compared."""

from cardloom.queries.inputs_sql import DUMP_CTE

_PAIRS = f"""
{DUMP_CTE},
members AS (SELECT DISTINCT theme_id, [set_key, number_text] AS card FROM dump),
sized AS (SELECT *, count(*) OVER (PARTITION BY theme_id) AS size FROM members),
pairs AS (
    SELECT a.theme_id, b.theme_id AS other_theme_id, count(*) AS shared_cards, a.size + b.size - count(*) AS all_cards
    FROM sized a JOIN sized b USING (card) WHERE a.theme_id <> b.theme_id
    GROUP BY a.theme_id, b.theme_id, a.size, b.size)"""

THEME_OVERLAP = f"""
WITH {_PAIRS}
SELECT theme_id, row_number() OVER (PARTITION BY theme_id ORDER BY shared_cards DESC, other_theme_id) AS overlap_rank,
       other_theme_id, shared_cards, shared_cards / all_cards AS similarity
FROM pairs QUALIFY overlap_rank <= 3"""

THEME_COVER = f"""
WITH RECURSIVE {_PAIRS},
holders AS MATERIALIZED (SELECT theme_id, list(theme_id) OVER (PARTITION BY card) AS held_by FROM members),
picks (pick_no, theme_id, new_cards, covered_cards, chosen) AS (
    SELECT 0::BIGINT, '', 0::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL
    (SELECT pick_no + 1, h.theme_id, count(*), covered_cards + count(*), list_append(chosen, h.theme_id)
     FROM picks JOIN holders h ON NOT list_has_any(held_by, chosen) WHERE pick_no < 20
     GROUP BY pick_no, covered_cards, chosen, h.theme_id
     QUALIFY row_number() OVER (ORDER BY count(*) DESC, h.theme_id) = 1))
SELECT * EXCLUDE (chosen) FROM picks WHERE pick_no > 0"""

THEME_FAMILIES = f"""
WITH RECURSIVE {_PAIRS},
links AS MATERIALIZED (SELECT theme_id AS one, other_theme_id AS other FROM pairs WHERE 2 * shared_cards >= all_cards),
kin (theme_id, related) AS (
    SELECT theme_id, theme_id FROM members UNION SELECT theme_id, other FROM kin JOIN links ON related = one),
families AS (SELECT theme_id, min(related) AS family_id, count(*) AS family_size FROM kin GROUP BY ALL),
totals AS (
    SELECT family_id, count(DISTINCT card) AS family_cards FROM families JOIN members USING (theme_id) GROUP BY ALL)
SELECT * FROM families JOIN totals USING (family_id)"""

NEAR_DUPLICATE_THEMES = f"""
WITH {_PAIRS}
SELECT theme_id AS theme_a, other_theme_id AS theme_b, shared_cards, shared_cards / all_cards AS similarity
FROM pairs WHERE theme_id < other_theme_id AND 5 * shared_cards >= 4 * all_cards"""
