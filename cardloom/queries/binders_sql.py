"""DuckDB reference SQL for the queries in ``binders``. Pagination is recursive, one card at a time."""

from cardloom.queries.checklists_sql import CHECKLIST_CTES
from cardloom.queries.inputs_sql import STORED_CTES

_NINE_POCKET_FORMAT = "9 AS capacity, 7 AS min_fill"


def binder_layout_ctes(items_sql: str, order_by: str = "set_pos, card_pos") -> str:
    """Return CTEs that assign a page and pocket to each row of ``items_sql``.

    Rows must include ``binder``, which identifies a binder within a theme, and the page format
    columns ``capacity`` and ``min_fill``.
    """
    return f"""
items AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY theme_id, binder ORDER BY release_date, lower(set_name), {order_by}) AS seq
    FROM ({items_sql})),
walk AS (
    SELECT theme_id, binder, seq, series, 1::BIGINT AS first_page, 1::BIGINT AS first_pocket FROM items WHERE seq = 1
    UNION ALL
    SELECT theme_id, binder, seq, series, if(turns, first_page + 1, first_page), if(turns, 1, first_pocket + 1)
    FROM (SELECT i.theme_id, i.binder, i.seq, i.series, first_page, first_pocket,
                 first_pocket = capacity OR (first_pocket >= min_fill AND i.series <> w.series) AS turns
          FROM walk w JOIN items i ON i.theme_id = w.theme_id AND i.binder = w.binder AND i.seq = w.seq + 1)),
walked AS (
    SELECT *, lag(first_pocket) OVER in_order AS pocket_before, lead(seq) OVER in_order IS NULL AS is_last
    FROM items JOIN walk USING (theme_id, binder, seq, series)
    WINDOW in_order AS (PARTITION BY theme_id, binder ORDER BY seq)),
sleeved AS (
    SELECT *, coalesce(is_last AND first_pocket = 1 AND pocket_before < capacity, false) AS moved,
           if(moved, first_page - 1, first_page) AS page_no, if(moved, pocket_before + 1, first_pocket) AS pocket_no
    FROM walked)"""


_BINDER_CTES = f"""
{STORED_CTES}, {binder_layout_ctes(f"SELECT *, 0 AS binder, {_NINE_POCKET_FORMAT} FROM listed")},
grid (pocket_no, grid_row, grid_col) AS (
    SELECT unnest(range(1, 10)), unnest([1, 1, 1, 2, 2, 2, 3, 3, 3])::BIGINT,
           unnest([1, 2, 3, 1, 2, 3, 1, 2, 3])::BIGINT),
pockets AS (
    SELECT * FROM (SELECT DISTINCT theme_id, page_no FROM sleeved) CROSS JOIN grid
    LEFT JOIN sleeved USING (theme_id, page_no, pocket_no)),
page_series AS (SELECT theme_id, page_no, series, min(seq) AS seq, count(*) AS cards FROM sleeved GROUP BY ALL),
binder_pages AS (
    SELECT theme_id, page_no, string_agg(series, '  ·  ' ORDER BY seq) AS eras,
           max(page_no) OVER (PARTITION BY theme_id) AS page_total,
           concat('Page ', page_no, ' / ', max(page_no) OVER (PARTITION BY theme_id)) AS page_label,
           sum(cards)::BIGINT AS card_count, min(seq) AS first_seq
    FROM page_series GROUP BY theme_id, page_no)"""

RANK_BINDER_SETS = f"""
WITH RECURSIVE {_BINDER_CTES}
SELECT theme_id, set_pos, row_number() OVER (PARTITION BY theme_id ORDER BY seq) AS binder_set_rank,
       set_name, release_date, seq AS first_seq
FROM items WHERE card_pos = 1"""

SEQUENCE_SLOTS = f"WITH RECURSIVE {_BINDER_CTES} SELECT theme_id, seq, set_pos, card_pos, number, name FROM items"

PAGINATE_BINDER = f"""
WITH RECURSIVE {_BINDER_CTES}
SELECT theme_id, seq, set_pos, card_pos, first_page AS page_no, first_pocket AS pocket_no FROM walked"""

MERGE_TRAILING_CARD = f"""
WITH RECURSIVE {_BINDER_CTES}
SELECT theme_id, seq, set_pos, card_pos, page_no, pocket_no FROM sleeved"""

PAD_POCKETS = f"""
WITH RECURSIVE {_BINDER_CTES}
SELECT theme_id, page_no, pocket_no, grid_row, grid_col, seq, set_pos, card_pos FROM pockets"""

BUILD_BINDERS = f"""
WITH RECURSIVE {_BINDER_CTES}
SELECT theme_id, page_no, pocket_no, grid_row, grid_col, seq, set_name, symbol, series, number, name, rarity
FROM pockets"""

WRITE_BINDERS = f"WITH RECURSIVE {_BINDER_CTES} SELECT * FROM binder_pages"

PAGE_HEADERS = f"""
WITH RECURSIVE {_BINDER_CTES}
SELECT theme_id, page_no, coalesce(title, '') AS title, eras, page_total, page_label, card_count, first_seq
FROM binder_pages LEFT JOIN themes USING (theme_id)"""

_PRINTING_ITEMS = """
    SELECT *, 0 AS binder, 12 AS capacity, 10 AS min_fill
    FROM listed JOIN variant_dim ON list_contains(variants, variant_key)"""

MASTER_SET_BINDERS = f"""
WITH RECURSIVE {STORED_CTES}, {binder_layout_ctes(_PRINTING_ITEMS, "set_pos, card_pos, variant_rank")}
SELECT theme_id, seq, set_pos, card_pos, variant_key, page_no, pocket_no FROM sleeved"""

_ITEMS_PER_FORMAT = """
    SELECT *, capacity AS binder
    FROM listed, (VALUES (4, 3), (9, 7), (12, 10), (16, 13)) formats (capacity, min_fill)"""

BINDER_FORMAT_COMPARISON = f"""
WITH RECURSIVE {STORED_CTES}, {binder_layout_ctes(_ITEMS_PER_FORMAT)},
page_fills AS (
    SELECT theme_id, capacity, page_no, count(*) AS cards, bool_or(is_last) AS is_last, bool_or(moved) AS moved
    FROM sleeved GROUP BY ALL)
SELECT theme_id, capacity::BIGINT AS capacity, count(*) AS pages,
       count(*) FILTER (cards < capacity AND NOT is_last) AS short_pages,
       sum(capacity - cards)::BIGINT AS empty_pockets, bool_or(moved) AS merged
FROM page_fills GROUP BY theme_id, capacity"""

_OLD_AND_NEW_ITEMS = f"""
    SELECT *, 'old' AS binder, {_NINE_POCKET_FORMAT} FROM checklist WHERE NOT is_manual
    UNION ALL SELECT *, 'new', {_NINE_POCKET_FORMAT} FROM checklist"""

BINDER_MOVES = f"""
WITH RECURSIVE {CHECKLIST_CTES}, {binder_layout_ctes(_OLD_AND_NEW_ITEMS, "set_rank, card_rank")}
SELECT theme_id, set_rank, card_rank, o.number, o.name,
       o.page_no AS old_page, o.pocket_no AS old_pocket, n.page_no AS new_page, n.pocket_no AS new_pocket
FROM sleeved o JOIN sleeved n USING (theme_id, set_rank, card_rank)
WHERE o.binder = 'old' AND n.binder = 'new' AND (o.page_no <> n.page_no OR o.pocket_no <> n.pocket_no)"""
