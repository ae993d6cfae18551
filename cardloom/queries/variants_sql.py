"""DuckDB SQL equivalents of the queries in ``variants``."""

from cardloom.queries.inputs_sql import DUMP_CTE, joined, unnest_with_position

DETECTED_VARIANTS_CTE = """
ruled AS (
    SELECT *, CASE WHEN len(keys) > 0 THEN 'prices'
                   WHEN contains(lower(set_name), 'mcdonald') THEN 'meal_promo'
                   WHEN contains(lower(rarity), 'holo') THEN 'holo_rarity'
                   WHEN contains(lower(set_name), 'trainer kit') THEN 'trainer_kit'
                   ELSE 'default' END AS variant_rule,
           CASE WHEN variant_rule IN ('meal_promo', 'holo_rarity') THEN ['holofoil']
                WHEN variant_rule <> 'prices' THEN ['normal'] END AS inferred
    FROM dump),
attested AS (
    SELECT theme_id, src_pos, list_sort(list_distinct(list(variant_key))) AS known,
           count(*) - count(variant_key) AS dropped
    FROM (SELECT theme_id, src_pos, unnest(keys) AS key FROM dump)
    LEFT JOIN variant_dim ON lower(key) = lower(variant_key)
    GROUP BY ALL),
detected AS (
    SELECT *, coalesce(inferred, known) AS variants, coalesce(dropped, 0) AS dropped_keys
    FROM ruled LEFT JOIN attested USING (theme_id, src_pos))"""

_PATCH_JOIN_CONDITION = (
    "lower(p.set_id) = d.set_key AND lower(p.number) = d.number_text"
)


def patched(cte_name: str = "patched", patches_table: str = "variant_patches") -> str:
    """Build a CTE that applies the patches in ``patches_table`` to the rows of ``detected``."""
    return f"""
{cte_name} AS (
    WITH applying AS (SELECT d.theme_id, d.src_pos, p.* FROM detected d JOIN {patches_table} p ON {_PATCH_JOIN_CONDITION}),
    mentioned AS (
        SELECT theme_id, src_pos, 0 AS added, 0 AS patch_id, {unnest_with_position("variants", "key", "pos")} FROM detected
        UNION ALL
        SELECT theme_id, src_pos, 1, patch_id, {unnest_with_position("add_keys", "key", "pos")} FROM applying),
    first_mentions AS (
        SELECT theme_id, src_pos, added, patch_id, pos, coalesce(variant_key, key, '') AS variant
        FROM mentioned LEFT JOIN variant_dim ON lower(key) = lower(variant_key)
        QUALIFY row_number() OVER (PARTITION BY theme_id, src_pos, lower(variant) ORDER BY added, patch_id, pos) = 1),
    removals AS (SELECT theme_id, src_pos, lower(coalesce(unnest(remove_keys), '')) AS removed FROM applying),
    remaining AS (
        SELECT m.theme_id, m.src_pos, list(variant ORDER BY added, patch_id, pos) AS kept
        FROM first_mentions m
        ANTI JOIN removals r ON m.theme_id = r.theme_id AND m.src_pos = r.src_pos AND lower(variant) = removed
        GROUP BY ALL),
    counts AS (SELECT theme_id, src_pos, count(*) AS patches FROM applying GROUP BY ALL)
    SELECT d.* EXCLUDE (variants), coalesce(kept, []) AS variants, coalesce(patches, 0) AS patch_count
    FROM detected d LEFT JOIN remaining USING (theme_id, src_pos) LEFT JOIN counts USING (theme_id, src_pos))"""


SET_NOTES_CTE = f"""
set_notes AS (
    SELECT theme_id, set_key,
           row_number() OVER (
               PARTITION BY theme_id, set_key
               ORDER BY src_pos, patch_id, variant_rank NULLS LAST, entry.key) AS note_no,
           src_pos, patch_id,
           concat(variant_label, ' (#', d.number, ' ', d.name, '): ', entry.value) AS note
    FROM dump d
    JOIN (SELECT *, unnest(map_entries(sources)) AS entry FROM variant_patches) p ON {_PATCH_JOIN_CONDITION}
    LEFT JOIN variant_dim ON lower(variant_key) = lower(entry.key))"""

PROJECT_CARDS = f"""
WITH {DUMP_CTE}
SELECT theme_id, src_pos, set_id, set_name, series,
       CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') AND release_date >= '0001'
            THEN try_strptime(release_date, '%Y/%m/%d')::DATE END AS released,
       '../symbols/' || set_id || '.png' AS symbol, number, name, rarity
FROM dump"""

INFER_MISSING_VARIANTS = f"""
WITH {DUMP_CTE}, {DETECTED_VARIANTS_CTE}
SELECT theme_id, src_pos, {joined("coalesce(inferred, keys)")} AS variants, variant_rule FROM ruled"""

KEEP_KNOWN_VARIANTS = f"""
WITH {DUMP_CTE}, {DETECTED_VARIANTS_CTE}
SELECT theme_id, src_pos, {joined("known")} AS variants, dropped_keys FROM detected"""

DETECT_VARIANTS = f"""
WITH {DUMP_CTE}, {DETECTED_VARIANTS_CTE}
SELECT theme_id, src_pos, {joined("variants")} AS variants, variant_rule, dropped_keys FROM detected"""

APPLY_VARIANT_PATCHES = f"""
WITH {DUMP_CTE}, {DETECTED_VARIANTS_CTE}, {patched()}
SELECT theme_id, src_pos, {joined("variants")} AS variants, patch_count FROM patched"""

PATCH_NOTES = f"WITH {DUMP_CTE}, {SET_NOTES_CTE} SELECT * FROM set_notes"
