"""DuckDB reference SQL for the results of the queries in ``streams`` once each feed is fully consumed."""

from cardloom.queries.catalog_sql import rule_match_ctes
from cardloom.queries.checklists_sql import FILE_CHECKLIST_CTES
from cardloom.queries.inputs_sql import (
    FILLED_BOX_CTES,
    PRODUCT_CTES,
    RECORD_CTES,
    number_key,
)
from cardloom.queries.orders_sql import SCRIPT_MATCH_CTES

STREAM_CHECKLIST_REFRESH = f"""
WITH {FILE_CHECKLIST_CTES},
seen AS (
    SELECT theme_id, count(*) FILTER (good) AS good_files, count(*) FILTER (NOT good) AS bad_files
    FROM files GROUP BY ALL),
kept AS (
    SELECT *, (SELECT count(*) FROM ranked_sets s WHERE s.theme_id = b.theme_id) AS set_count,
           (SELECT coalesce(sum(len(variants)), 0)::BIGINT FROM checklist c WHERE c.theme_id = b.theme_id) AS printings
    FROM built b)
SELECT * FROM seen LEFT JOIN kept USING (theme_id)"""

STREAM_THEME_ADDITIONS = f"""
WITH {RECORD_CTES}, {rule_match_ctes("records")}
SELECT theme_id, card_id, fetched_at AS first_seen, record_id, name FROM fitting
QUALIFY row_number() OVER (PARTITION BY theme_id, card_id ORDER BY fetched_at, record_id) = 1"""

STREAM_NEW_PRINTINGS = f"""
WITH {RECORD_CTES}
SELECT card_id, variant_key, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       min(card_first_seen) < min(fetched_at) AS added_later
FROM (SELECT *, unnest(keys) AS key
      FROM (SELECT *, min(fetched_at) OVER (PARTITION BY card_id) AS card_first_seen FROM records))
JOIN variant_dim ON lower(key) = lower(variant_key) GROUP BY card_id, variant_key"""

STREAM_FEED_QUALITY = f"""
WITH {RECORD_CTES}
SELECT to_timestamp((floor(epoch(fetched_at) / 86400) - days_back) * 86400) AS window_start, series,
       count(*) AS records,
       count(*) FILTER (len(keys) = 0) AS no_prices, count(*) FILTER (rarity = '') AS no_rarity,
       count(*) FILTER (coalesce(artist, '') = '') AS no_artist
FROM (SELECT *, unnest(range(7)) AS days_back FROM records) GROUP BY 1, 2"""

STREAM_PRODUCT_MATCHES = f"""
WITH {SCRIPT_MATCH_CTES}
SELECT set_key, number, name, product_name, number_raw,
       (SELECT min(pulled_at)
       FROM offers o WHERE o.set_key = w.set_key AND o.number_key = w.number_key) AS first_offered
FROM winners w"""

STREAM_CARD_LISTINGS = f"""
WITH {RECORD_CTES}, {PRODUCT_CTES}
SELECT DISTINCT record_id, product_name, number_raw, pulled_at, card_id,
       trunc((epoch_us(pulled_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS lag_seconds
FROM (SELECT *, {number_key("number")} AS number_key FROM records) JOIN offers USING (set_key, number_key)
WHERE abs(epoch_us(pulled_at) - epoch_us(fetched_at)) <= 168 * 3600000000"""

STREAM_BOX_STATE = f"""
WITH {FILLED_BOX_CTES} SELECT collector_id, theme_id, set_key, number, variant_key, mark_id, marked_at FROM filled_boxes"""
