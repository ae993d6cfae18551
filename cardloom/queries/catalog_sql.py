"""DuckDB reference SQL for the queries in ``catalog``."""

from cardloom.queries.inputs_sql import (
    DUMP_CTE,
    FILE_CTES,
    RECORD_CTES,
    contains_ignoring_case,
    edit_distance,
    joined,
)


def rule_match_ctes(records_table: str) -> str:
    """Return CTEs that join each record in ``records_table`` to every theme rule it matches."""
    return f"""
theme_rules AS (
    SELECT theme_id, entry.kind AS kind, lower(entry.value) AS wanted, lower(entry.number) AS wanted_number
    FROM (SELECT theme_id, unnest(rules) AS entry FROM themes) WHERE entry.value <> ''),
fitting AS (
    SELECT * FROM {records_table} JOIN theme_rules ON CASE kind
        WHEN 'name' THEN {contains_ignoring_case("name", "wanted")}
        WHEN 'artist' THEN lower(artist) = wanted
        WHEN 'set' THEN set_key = wanted
        WHEN 'card' THEN set_key = wanted AND number_text = wanted_number END)"""


UPSERT_CATALOG = f"""
SELECT card_id, record_id, fetched_at, card_set.id AS set_id, card_set.name AS set_name, number, name, rarity, artist,
       {joined("list_sort(map_keys(market.prices))")} AS price_keys
FROM catalog_cards QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY fetched_at DESC, record_id DESC) = 1"""

CATALOG_HISTORY = f"""
WITH {RECORD_CTES},
states AS (
    SELECT card_id, fetched_at, name, rarity, coalesce(artist, '') AS artist, {joined("keys")} AS price_keys,
           row_number() OVER (PARTITION BY card_id ORDER BY fetched_at, record_id) AS place
    FROM records),
islands AS (
    SELECT *,
           place - row_number() OVER (PARTITION BY card_id, name, rarity, artist, price_keys ORDER BY place) AS island
    FROM states),
runs AS (
    SELECT card_id, name, rarity, artist, price_keys, island, min(place) AS place, min(fetched_at) AS valid_from,
           count(*) AS run_length
    FROM islands GROUP BY ALL)
SELECT card_id, row_number() OVER in_order AS version_no, name, rarity, artist, price_keys, valid_from,
       lead(valid_from) OVER in_order AS valid_to, run_length AS records
FROM runs WINDOW in_order AS (PARTITION BY card_id ORDER BY place)"""

SELECT_THEME_CARDS = f"""
WITH {RECORD_CTES}, {rule_match_ctes("newest")}
SELECT theme_id, card_id, card_set.id AS set_id, number, name, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
FROM fitting GROUP BY ALL"""

EXPORT_THEME_DUMPS = f"""
WITH {RECORD_CTES}, {rule_match_ctes("newest")},
selected AS (SELECT * FROM newest JOIN (SELECT DISTINCT theme_id, card_id FROM fitting) USING (card_id))
SELECT theme_id, count(card_id) OVER (PARTITION BY theme_id ORDER BY card_id) AS src_pos,
       if(card_id IS NULL, 'empty', 'ok') AS status, card_id, number, name,
       (SELECT any_value(rarity) FROM catalog_cards c WHERE c.record_id = selected.record_id) AS rarity,
       card_set.id AS set_id, card_set.name AS set_name, card_set.series AS series,
       card_set.release_date AS release_date, CASE WHEN card_id IS NOT NULL THEN {joined("keys")} END AS price_keys
FROM themes LEFT JOIN selected USING (theme_id) WHERE len(rules) > 0"""

DUMP_CHANGES = f"""
WITH {FILE_CTES},
pulls AS (
    SELECT theme_id, file_id AS new_file_id,
           lag(file_id) OVER (PARTITION BY theme_id ORDER BY fetched_at, file_id) AS old_file_id
    FROM files WHERE good QUALIFY old_file_id IS NOT NULL),
firsts AS (
    SELECT file_id, lower(coalesce(set_id, '')) AS set_key, lower(coalesce(number, '')) AS number_text,
           coalesce(name, '') AS name, coalesce(rarity, '') AS rarity, keys
    FROM file_cards QUALIFY row_number() OVER (PARTITION BY file_id, set_key, number_text ORDER BY src_pos) = 1)
SELECT new_file_id, set_key, number_text, theme_id, old_file_id,
       CASE WHEN o.file_id IS NULL THEN 'added' WHEN n.file_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       concat_ws(',', CASE WHEN o.name <> n.name THEN 'name' END, CASE WHEN o.rarity <> n.rarity THEN 'rarity' END,
                 CASE WHEN o.keys <> n.keys THEN 'price_keys' END) AS changed_fields
FROM (SELECT * FROM pulls JOIN firsts ON file_id = old_file_id) o
FULL JOIN (SELECT * FROM pulls JOIN firsts ON file_id = new_file_id) n
    USING (theme_id, new_file_id, old_file_id, set_key, number_text)
WHERE change <> 'changed' OR changed_fields <> ''"""

STALE_DUMP_CARDS = f"""
WITH {DUMP_CTE}, {RECORD_CTES},
latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY set_key, number_text ORDER BY fetched_at DESC, record_id DESC) = 1),
fields AS (
    SELECT theme_id, src_pos, unnest(['name', 'rarity', 'price_keys']) AS field_name,
           unnest([d.name, d.rarity, {joined("d.keys")}]) AS dump_value,
           unnest([c.name, c.rarity, {joined("c.keys")}]) AS catalog_value
    FROM dump d JOIN latest c USING (set_key, number_text))
SELECT * FROM fields WHERE dump_value <> catalog_value
UNION ALL
SELECT theme_id, src_pos, 'card', NULL, NULL FROM dump ANTI JOIN latest USING (set_key, number_text)"""

SET_NUMBER_GAPS = f"""
WITH {RECORD_CTES},
taken AS (
    SELECT DISTINCT set_key, lower(regexp_extract(number, '^[A-Za-z]*')) AS prefix,
           unnest([0, try_cast(regexp_extract(number, '[0-9]+') AS BIGINT)]) AS place
    FROM records WHERE regexp_matches(number, '^[A-Za-z]*[0-9]{{1,6}}([^0-9]|$)'))
SELECT set_key, prefix, a.place + 1 AS gap_start, min(b.place) - 1 AS gap_end
FROM taken a JOIN taken b USING (set_key, prefix) WHERE b.place > a.place
GROUP BY set_key, prefix, a.place HAVING min(b.place) > a.place + 1"""

EVOLUTION_FAMILIES = f"""
WITH RECURSIVE {RECORD_CTES},
lineages AS (SELECT trim(lower(name), ' ') AS child, trim(lower(evolves_from), ' ') AS parent FROM newest),
creatures AS (
    SELECT child AS name FROM lineages WHERE child <> '' UNION SELECT parent FROM lineages WHERE parent <> ''),
links AS (SELECT DISTINCT * FROM lineages WHERE child <> '' AND parent <> '' AND child <> parent),
neighbors (one, other) AS (SELECT child, parent FROM links UNION SELECT parent, child FROM links),
kin (name, related) AS (
    SELECT name, name FROM creatures UNION SELECT name, other FROM kin JOIN neighbors ON related = one),
families AS (SELECT name, min(related) AS family, count(*) AS family_size FROM kin GROUP BY name),
descents (name, steps) AS (
    SELECT name, 0::BIGINT FROM creatures WHERE name NOT IN (SELECT child FROM links)
    UNION
    SELECT child, steps + 1
    FROM descents JOIN families USING (name) JOIN links ON parent = name WHERE steps < family_size)
SELECT *, (SELECT min(steps) FROM descents d WHERE d.name = f.name) AS stage,
       (SELECT count(*) FROM lineages WHERE child = f.name) AS cards
FROM families f"""

_CREDIT_CTES = f"""
{RECORD_CTES},
credits AS (
    SELECT * FROM (
        SELECT DISTINCT card_id, set_key, release_date, lower(trim(unnest(string_split(artist, '/')), ' '))
                   AS illustrator
        FROM newest)
    WHERE illustrator <> '')"""

ILLUSTRATOR_CREDITS = f"""
WITH {_CREDIT_CTES}
SELECT illustrator, count(*) AS cards, count(*) FILTER (credited > 1) AS joint_cards,
       count(DISTINCT set_key) AS set_count,
       min(dated) AS first_release, max(dated) AS last_release
FROM (SELECT *, count(*) OVER (PARTITION BY card_id) AS credited,
             CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN release_date END
                 AS dated
      FROM credits)
GROUP BY illustrator"""

ILLUSTRATOR_SPELLINGS = f"""
WITH {_CREDIT_CTES},
totals AS (SELECT illustrator, count(*) AS cards FROM credits GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT a.*, b.illustrator AS suggestion, b.cards AS suggestion_cards
    FROM totals a JOIN totals b ON b.cards > a.cards AND abs(length(a.illustrator) - length(b.illustrator)) <= 1)
SELECT * FROM pairs WHERE {edit_distance("illustrator", "suggestion")} = 1
QUALIFY row_number() OVER (PARTITION BY illustrator ORDER BY suggestion_cards DESC, suggestion) = 1"""
