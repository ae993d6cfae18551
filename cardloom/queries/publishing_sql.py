"""DuckDB reference SQL for the query in ``publishing``."""

from cardloom.queries.binders_sql import binder_layout_ctes
from cardloom.queries.checklists_sql import FILE_CHECKLIST_CTES, NESTED_SET_CTES
from cardloom.queries.documents_sql import SHEET_CTES
from cardloom.queries.inputs_sql import stored
from cardloom.queries.orders_sql import matches

PUBLISH_COLLECTIONS = f"""
WITH RECURSIVE {FILE_CHECKLIST_CTES}, {NESTED_SET_CTES},
{stored("(SELECT *, set_rank AS set_pos, headings AS variants FROM nested_sets)")},
covers AS (
    SELECT *, total_cards AS cards, (SELECT count(*) FROM stored s WHERE s.theme_id = built.theme_id) AS set_count
    FROM built LEFT JOIN themes USING (theme_id)),
{SHEET_CTES}, {matches("listed")}, {binder_layout_ctes("SELECT *, 0 AS binder, 9 AS capacity, 7 AS min_fill FROM listed")},
entries (theme_id, output, entry_no, kind, content) AS (
    SELECT theme_id, 'sheet', row_no, kind, content FROM sheets
    UNION ALL
    SELECT theme_id, 'binder', row_number() OVER (PARTITION BY theme_id ORDER BY page_no, pocket_no),
           if(seq IS NULL, 'empty', 'card'), concat_ws('|', page_no, pocket_no, seq, set_name, number, name, rarity)
    FROM (SELECT DISTINCT theme_id, page_no, unnest(range(1, 10)) AS pocket_no FROM sleeved)
    LEFT JOIN sleeved USING (theme_id, page_no, pocket_no)
    UNION ALL
    SELECT theme_id, 'order', item_no, if(matched, 'matched', 'fallback'), order_line FROM matches)
SELECT theme_id, output, entry_no, file_id, kind, content FROM entries JOIN built USING (theme_id)"""
