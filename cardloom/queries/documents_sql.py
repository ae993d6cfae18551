"""DuckDB reference SQL for the queries in ``documents``."""

from cardloom.queries.inputs_sql import (
    FILLED_BOX_CTES,
    STORED_CTES,
    joined,
    unnest_with_position,
)

_CONTENTS_CTE = """
contents AS (
    SELECT *,
           row_number() OVER (PARTITION BY theme_id ORDER BY set_pos) AS set_no, left(release_date, 4) AS release_year,
           concat(set_name, ' (', left(release_date, 4), ', ', card_count, ')') AS toc_entry,
           concat_ws('   |   ',
                     card_count || CASE WHEN card_count = 1 THEN ' card' ELSE ' cards' END,
                     CASE WHEN release_date <> '' THEN 'Released ' || replace(release_date, '/', '-') END,
                     CASE WHEN series <> '' THEN 'Series: ' || series END) AS caption
    FROM stored)"""

_ERRATA_CTE = f"""
oddities AS (
    SELECT theme_id, erratum_no, coalesce(title, '') AS title,
           concat(entry.set_name, ' #', entry.num, ' — ', entry.name) AS heading, coalesce(entry.note, '') AS note
    FROM (SELECT theme_id, title, {unnest_with_position("errata", "entry", "erratum_no")} FROM themes))"""

FLATTEN_CHECKLISTS = f"""
WITH {STORED_CTES}
SELECT theme_id, set_pos, card_pos, item_no, set_id, set_name, series, release_date, number, name, rarity,
       {joined("variants")} AS variants
FROM listed"""

SET_CAPTIONS = f"WITH {STORED_CTES}, {_CONTENTS_CTE} SELECT theme_id, set_pos, caption FROM contents"

TABLE_OF_CONTENTS = f"""
WITH {STORED_CTES}, {_CONTENTS_CTE}
SELECT theme_id, set_no, set_name, release_year, card_count, toc_entry, caption FROM contents"""

_CELLS_CTE = f"""
cells AS (
    SELECT theme_id, set_pos, card_pos, column_no, number, heading.key AS variant_key, heading.label AS variant_label,
           list_contains(variants, heading.key) AS has_variant
    FROM (SELECT *, {unnest_with_position("headings", "heading", "column_no")} FROM listed))"""

VARIANT_MATRIX = f"WITH {STORED_CTES}, {_CELLS_CTE} SELECT * FROM cells"

PIVOT_VARIANT_MATRIX = f"""
WITH {STORED_CTES}, {_CELLS_CTE}
SELECT theme_id, set_pos, card_pos, number, name, rarity,
       bool_or(has_variant) FILTER (variant_key = '1stEdition') AS first_edition,
       bool_or(has_variant) FILTER (variant_key = '1stEditionHolofoil') AS first_edition_holofoil,
       bool_or(has_variant) FILTER (variant_key = 'unlimited') AS unlimited,
       bool_or(has_variant) FILTER (variant_key = 'unlimitedHolofoil') AS unlimited_holofoil,
       bool_or(has_variant) FILTER (variant_key = 'normal') AS normal,
       bool_or(has_variant) FILTER (variant_key = 'holofoil') AS holofoil,
       bool_or(has_variant) FILTER (variant_key = 'reverseHolofoil') AS reverse_holofoil,
       bool_or(has_variant) FILTER (variant_key = 'cosmosHolofoil') AS cosmos_holofoil,
       bool_or(has_variant) FILTER (variant_key = 'nonHoloDeck') AS non_holo_deck,
       bool_or(has_variant) FILTER (variant_key = 'stampedPromo') AS stamped_promo
FROM listed LEFT JOIN cells USING (theme_id, set_pos, card_pos, number)
GROUP BY ALL"""

THEME_ERRATA = f"WITH {_ERRATA_CTE} SELECT * FROM oddities"

# Builds ``sheets`` from the sets in the ``stored`` CTE and the themes in the ``covers`` CTE.
SHEET_CTES = f"""
{_CONTENTS_CTE}, {_ERRATA_CTE},
printed (theme_id, place, kind, content) AS (
    SELECT theme_id, [1, 1], 'title', title FROM covers
    UNION ALL SELECT theme_id, [1, 2], 'subtitle', subtitle FROM covers
    UNION ALL SELECT theme_id, [1, 3], 'description', description FROM covers
    UNION ALL SELECT theme_id, [1, 4], 'stat', concat(cards, ' cards across ', set_count, ' sets') FROM covers
    UNION ALL SELECT theme_id, [2, set_pos], 'toc', toc_entry FROM contents
    UNION ALL SELECT theme_id, [3, generate_subscripts(footnotes, 1)], 'footnote', unnest(footnotes) FROM covers
    UNION ALL SELECT theme_id, [4, set_pos, 1], 'set', set_name FROM contents
    UNION ALL SELECT theme_id, [4, set_pos, 2], 'caption', caption FROM contents
    UNION ALL SELECT theme_id, [4, set_pos, 3], 'columns',
                     array_to_string(['#', 'Card', 'Rarity'] || [h.label FOR h IN headings], '|') FROM contents
    UNION ALL SELECT theme_id, [4, set_pos, 4, card_pos], 'card',
                     array_to_string([number, name, rarity]
                                     || [if(list_contains(variants, h.key), '□', '—') FOR h IN headings], '|')
              FROM listed
    UNION ALL SELECT theme_id, [4, set_pos, 5, generate_subscripts(notes, 1)], 'note', unnest(notes) FROM contents
    UNION ALL SELECT theme_id, [5, erratum_no, 1], 'erratum', heading FROM oddities SEMI JOIN covers USING (theme_id)
    UNION ALL SELECT theme_id, [5, erratum_no, 2], 'erratum_note', note FROM oddities SEMI JOIN covers USING (theme_id)
),
sheets AS (
    SELECT theme_id, row_number() OVER (PARTITION BY theme_id ORDER BY place) AS row_no,
           kind, coalesce(content, '') AS content
    FROM printed)"""

BUILD_CHECKLIST_SHEETS = f"""
WITH {STORED_CTES},
covers AS (
    SELECT * FROM (SELECT theme_id, sum(card_count) AS cards, count(*) AS set_count FROM stored GROUP BY ALL)
    LEFT JOIN themes USING (theme_id)),
{SHEET_CTES}
SELECT * FROM sheets"""


def _quote_string(expr: str) -> str:
    escaped = rf"""replace(replace(replace(replace({expr}, '\', '\\'), '"', '\"'), chr(13), ''), chr(10), '\n')"""
    return f"""('"' || {escaped} || '"')"""


WRITE_CHECKLISTS = f"""
WITH {STORED_CTES}
SELECT theme_id, item_no, symbol,
       concat('{{ num: ', {_quote_string("number")}, ', name: ', {_quote_string("name")}, ', rarity: ', {_quote_string("rarity")},
              ', variants: [', array_to_string([{_quote_string("v")} FOR v IN variants], ','), '] }}') AS card_line
FROM listed"""

CHECKLIST_PROGRESS = f"""
WITH {STORED_CTES}, {FILLED_BOX_CTES},
theme_boxes AS (
    SELECT DISTINCT theme_id, lower(set_id) AS set_key, number, unnest(variants) AS variant_key FROM listed),
per_set AS (
    SELECT collector_id, theme_id, set_key, count(*) AS set_boxes, count(mark_id) AS set_filled
    FROM collections JOIN theme_boxes USING (theme_id)
    LEFT JOIN filled_boxes USING (collector_id, theme_id, set_key, number, variant_key)
    GROUP BY ALL),
per_theme AS (
    SELECT collector_id, theme_id, coalesce(sum(set_boxes), 0)::BIGINT AS boxes,
           coalesce(sum(set_filled), 0)::BIGINT AS filled, count(*) FILTER (set_boxes = set_filled) AS complete_sets
    FROM collections LEFT JOIN per_set USING (collector_id, theme_id) GROUP BY ALL)
SELECT collector_id, theme_id, boxes, filled,
       (SELECT count(*) FROM filled_boxes f WHERE f.collector_id = t.collector_id AND f.theme_id = t.theme_id) - filled
           AS stray,
       filled / nullif(boxes, 0) AS completion, complete_sets
FROM per_theme t"""
