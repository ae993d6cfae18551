"""DuckDB reference SQL for the queries in ``ingest``."""

from cardloom.queries.checklists_sql import SET_JSON
from cardloom.queries.inputs_sql import (
    FILE_CTES,
    WHITE_SPACE,
    joined,
    unnest_with_position,
)

READ_CARD_DUMPS = f"""
WITH {FILE_CTES}
SELECT file_id, coalesce(src_pos, 0) AS src_pos, theme_id,
       CASE WHEN NOT good THEN 'bad' WHEN len(cards) = 0 THEN 'empty' ELSE 'ok' END AS status,
       number, name, rarity, set_id, set_name, series, release_date,
       CASE WHEN keys IS NOT NULL THEN {joined("keys")} END AS price_keys
FROM files LEFT JOIN file_cards USING (file_id, theme_id)"""

PROFILE_DUMP_FIELDS = f"""
WITH RECURSIVE {FILE_CTES},
nodes AS (
    SELECT file_id, theme_id, fetched_at, '$' AS path, value FROM file_values WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT file_id, theme_id, fetched_at,
           path || if(json_type(value) = 'ARRAY', '[]', '.' || key), member
    FROM (SELECT *, unnest(json_keys(value)) AS key,
                 unnest(if(json_type(value) = 'ARRAY', (value -> '$[*]'), (value -> '$.*'))) AS member
          FROM nodes))
SELECT path,
       CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       path IN ('$', '$.data', '$.data[]', '$.data[].number', '$.data[].name', '$.data[].rarity', '$.data[].set',
                '$.data[].set.id', '$.data[].set.name', '$.data[].set.series', '$.data[].set.releaseDate',
                '$.data[].market', '$.data[].market.prices')
           OR starts_with(path, '$.data[].market.prices.') AS declared,
       count(*) AS value_count, count(DISTINCT file_id) AS file_count, count(DISTINCT theme_id) AS theme_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes GROUP BY ALL"""

_STRING_PATTERN = r'"(?:[^"\\]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'


def _line(template: str) -> str:
    """Build a full-line regex. In ``template``, a space matches optional whitespace and ``$`` a string literal."""
    return (
        "^"
        + f" {template} ,? ".replace(" ", f"[{WHITE_SPACE}]*").replace(
            "$", _STRING_PATTERN
        )
        + "$"
    )


def _unescape_string(literal: str) -> str:
    return rf"(replace(nullif({literal}, ''), chr(9), '\t')::JSON ->> '$')"


def _extract_group(template: str, group: int = 1) -> str:
    return _unescape_string(f"regexp_extract(line, '{_line(template)}', {group})")


def _extract_field(key: str) -> str:
    return f"arg_max({_extract_group(f'{key} : ($)')}, line_no)"


_CARD_PATTERN = (
    r"\{ num : ($) , name : ($) , rarity : ($) , variants : \[((?: $ (?:, $ )*)?) \] \}"
)
_COLUMN_PATTERN = r"\{ key : ($) , label : ($) \}"
_VARIANT_LIST = f"regexp_extract(line, '{_line(_CARD_PATTERN)}', 4)"
_VARIANTS = f"""[{_unescape_string("v")} FOR v IN regexp_extract_all({_VARIANT_LIST}, '{_STRING_PATTERN}')]"""

_SCRIPT_CTES = rf"""
counting AS (SELECT * FROM checklist_lines WHERE NOT regexp_matches(line, '^[{WHITE_SPACE}]*(//|$)')),
scripts AS (
    SELECT theme_id, {_extract_field("title")} AS title,
           arg_max(try_cast(regexp_extract(line, '{_line("totalCards : (-?[0-9]+)")}', 1) AS BIGINT), line_no)
               AS total_cards
    FROM counting GROUP BY theme_id
    HAVING regexp_replace(arg_max(line, line_no), '[{WHITE_SPACE}]', '', 'g') = '}};'),
braces AS (
    SELECT *, CASE WHEN regexp_matches(line, '{_line(r"\{")}') THEN 1
                   WHEN regexp_matches(line, '{_line(r"(\} ;?|errata : \[)")}') THEN 0 END AS opens
    FROM counting SEMI JOIN scripts USING (theme_id)),
set_lines AS (
    SELECT *, (sum(opens) OVER so_far)::BIGINT AS set_no FROM braces
    WINDOW so_far AS (PARTITION BY theme_id ORDER BY line_no)
    QUALIFY last_value(opens IGNORE NULLS) OVER so_far = 1),
script_sets AS (
    SELECT theme_id, set_no, {_extract_field("name")} AS set_name, {_extract_field("series")} AS series,
           {_extract_field("releaseDate")} AS release_date, {_extract_field("symbol")} AS symbol,
           list({{'key': {_extract_group(_COLUMN_PATTERN, 1)}, 'label': {_extract_group(_COLUMN_PATTERN, 2)}}} ORDER BY line_no)
               FILTER (regexp_matches(line, '{_line(_COLUMN_PATTERN)}')) AS headings,
           list({{'num': {_extract_group(_CARD_PATTERN, 1)}, 'name': {_extract_group(_CARD_PATTERN, 2)}, 'rarity': {_extract_group(_CARD_PATTERN, 3)},
                 'variants': {_VARIANTS}}} ORDER BY line_no) FILTER (regexp_matches(line, '{_line(_CARD_PATTERN)}')) AS cards,
           list({_extract_group("($)")} ORDER BY line_no) FILTER (regexp_matches(line, '{_line("$")}')) AS notes
    FROM set_lines GROUP BY theme_id, set_no)"""

READ_CHECKLISTS = f"""
WITH {_SCRIPT_CTES}
SELECT theme_id, set_no, card_pos, title, total_cards, set_name, series, release_date, symbol,
       card.num AS number, card.name AS name, card.rarity AS rarity, {joined("card.variants")} AS variants
FROM (SELECT *, {unnest_with_position("cards", "card", "card_pos")} FROM script_sets) JOIN scripts USING (theme_id)"""

IMPORT_CHECKLIST_SCRIPTS = f"""
WITH {_SCRIPT_CTES}
SELECT theme_id, set_no AS set_pos, {SET_JSON} AS set_json FROM script_sets"""

_PATCH_RULE_CTES = f"""
patch_entries AS (
    SELECT patch_id, 'add' AS action, {unnest_with_position("add_keys", "key", "pos")}, NULL AS source_text FROM variant_patches
    UNION ALL
    SELECT patch_id, 'remove', {unnest_with_position("remove_keys", "key", "pos")}, NULL FROM variant_patches
    UNION ALL
    SELECT patch_id, 'source', entry.key,
           row_number() OVER (PARTITION BY patch_id ORDER BY entry.key), coalesce(entry.value, '')
    FROM (SELECT patch_id, unnest(map_entries(sources)) AS entry FROM variant_patches)),
patch_rules AS (
    SELECT patch_id, action, pos, lower(set_id) AS set_key, number, coalesce(d.variant_key, key, '') AS variant_key,
           d.variant_key IS NOT NULL AS known, source_text
    FROM patch_entries JOIN variant_patches USING (patch_id)
    LEFT JOIN variant_dim d ON lower(d.variant_key) = lower(key))"""

LOAD_RULE_TABLES = f"WITH {_PATCH_RULE_CTES} SELECT * FROM patch_rules"

VALIDATE_RULE_TABLES = f"""
WITH {_PATCH_RULE_CTES},
rule_rows (rule_table, rule_key, set_id, target, patch_id) AS (
    SELECT 'set_aliases', lower(vendor_set_name), set_id, coalesce(set_id, ''), NULL FROM set_aliases
    UNION ALL SELECT 'set_codes', lower(set_id), set_id, coalesce(set_code, ''), NULL FROM set_codes
    UNION ALL SELECT 'variant_patches', lower(set_id || '|' || number), set_id, NULL, patch_id FROM variant_patches
    UNION ALL SELECT 'themes', lower(theme_id), NULL, NULL, NULL FROM themes),
problems (rule_table, rule_key, problem) AS (
    SELECT rule_table, rule_key, 'duplicate' FROM rule_rows GROUP BY 1, 2 HAVING count(*) > 1
    UNION SELECT rule_table, rule_key, 'conflict' FROM rule_rows WHERE target <> ''
          GROUP BY 1, 2 HAVING count(DISTINCT lower(target)) > 1
    UNION SELECT rule_table, rule_key, 'blank' FROM rule_rows WHERE target = ''
    UNION SELECT rule_table, rule_key, 'unknown_set' FROM rule_rows
          WHERE set_id <> '' AND NOT EXISTS (SELECT 1 FROM catalog_cards WHERE lower(card_set.id) = lower(set_id))
    UNION SELECT rule_table, rule_key, 'unknown_variant'
          FROM rule_rows JOIN patch_rules USING (patch_id) WHERE NOT known
    UNION SELECT 'themes', lower(theme_id), 'bad_rule' FROM (SELECT theme_id, unnest(rules) AS entry FROM themes)
          WHERE coalesce(entry.value, '') = '' OR coalesce(entry.kind, '') NOT IN ('name', 'artist', 'set', 'card'))
SELECT rule_table, rule_key, problem, count(*) AS row_count
FROM problems JOIN rule_rows USING (rule_table, rule_key) GROUP BY ALL"""
