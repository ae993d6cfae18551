"""Explicit schemas for the input tables and file formats.

Schema inference is never used. It would read card numbers as integers and turn prices into a struct
with the same fields on every card, hiding which keys each card actually has.
"""

_CARD_SET_SCHEMA = (
    "STRUCT<id: STRING, name: STRING, series: STRING, release_date: STRING>"
)
_MARKET_SCHEMA = "STRUCT<prices: MAP<STRING, STRING>>"
_ERRATUM_SCHEMA = "STRUCT<set_name: STRING, num: STRING, name: STRING, note: STRING>"

LISTED_CARD_SCHEMA = (
    "STRUCT<num: STRING, name: STRING, rarity: STRING, variants: ARRAY<STRING>>"
)
VARIANT_COLUMN_SCHEMA = "STRUCT<key: STRING, label: STRING>"
ERRATA_SCHEMA = f"ARRAY<{_ERRATUM_SCHEMA}>"

TABLE_SCHEMAS = {
    "dump_cards": f"""
        theme_id STRING, src_pos BIGINT, number STRING, name STRING, rarity STRING,
        card_set {_CARD_SET_SCHEMA}, market {_MARKET_SCHEMA}""",
    "dump_files": "file_id BIGINT, theme_id STRING, fetched_at TIMESTAMP, body STRING",
    "catalog_cards": f"""
        record_id BIGINT, fetched_at TIMESTAMP, card_id STRING, number STRING, name STRING, rarity STRING,
        artist STRING, evolves_from STRING, card_set {_CARD_SET_SCHEMA}, market {_MARKET_SCHEMA}""",
    "themes": f"""
        theme_id STRING, title STRING, subtitle STRING, description STRING, footnotes ARRAY<STRING>,
        rules ARRAY<STRUCT<kind: STRING, value: STRING, number: STRING>>,
        manual_sets ARRAY<STRUCT<
            id: STRING, name: STRING, series: STRING, release_date: STRING, cards: ARRAY<{LISTED_CARD_SCHEMA}>>>,
        errata {ERRATA_SCHEMA}""",
    "variant_dim": "variant_key STRING, variant_label STRING, variant_rank INT",
    "variant_patches": """
        patch_id BIGINT, set_id STRING, number STRING, add_keys ARRAY<STRING>, remove_keys ARRAY<STRING>,
        sources MAP<STRING, STRING>, edited_at TIMESTAMP""",
    "checklist_sets": f"""
        theme_id STRING, set_pos BIGINT, set_name STRING, series STRING, release_date STRING, symbol STRING,
        variants ARRAY<{VARIANT_COLUMN_SCHEMA}>, cards ARRAY<{LISTED_CARD_SCHEMA}>, notes ARRAY<STRING>""",
    "checklist_lines": "theme_id STRING, line_no BIGINT, line STRING",
    "vendor_products": "set_name STRING, product_name STRING, number_raw STRING, pulled_at TIMESTAMP",
    "set_aliases": "vendor_set_name STRING, set_id STRING",
    "set_codes": "set_id STRING, set_code STRING",
    "box_marks": """
        mark_id BIGINT, marked_at TIMESTAMP, collector_id BIGINT, theme_id STRING, set_id STRING,
        number STRING, variant_key STRING, ticked BOOLEAN""",
}

# Cards parsed from checklist scripts.
SCRIPT_CARDS_SCHEMA = """
    theme_id STRING, set_no BIGINT, card_pos BIGINT, title STRING, total_cards BIGINT,
    set_name STRING, series STRING, release_date STRING, symbol STRING,
    number STRING, name STRING, rarity STRING, variants ARRAY<STRING>"""

# Checklist documents, in either JSON or script format.
DOCUMENT_ERRATUM_SCHEMA = (
    "STRUCT<setName: STRING, num: STRING, name: STRING, note: STRING>"
)
DOCUMENT_COVER_SCHEMA = f"""
    generated DATE, title STRING, subtitle STRING, description STRING, totalCards BIGINT,
    footnotes ARRAY<STRING>, errata ARRAY<{DOCUMENT_ERRATUM_SCHEMA}>"""
DOCUMENT_SET_SCHEMA = f"""
    name STRING, series STRING, releaseDate STRING, symbol STRING,
    variants ARRAY<{VARIANT_COLUMN_SCHEMA}>, cards ARRAY<{LISTED_CARD_SCHEMA}>, notes ARRAY<STRING>"""


def dump_body(market_field: str) -> str:
    """Return the DDL fields of a raw dump. ``market_field`` is the card API's name for the object holding the prices.

    Leaf fields are VARIANT because Spark would silently coerce any JSON value to STRING.
    """
    return f"""data: ARRAY<STRUCT<
        number: VARIANT, name: VARIANT, rarity: VARIANT,
        set: STRUCT<id: VARIANT, name: VARIANT, series: VARIANT, releaseDate: VARIANT>,
        `{market_field}`: {_MARKET_SCHEMA}>>"""


# A raw dump card, using the field names of the ``dump_cards`` table.
DUMP_CARD_SCHEMA = f"STRUCT<number: STRING, name: STRING, rarity: STRING, card_set: {_CARD_SET_SCHEMA}, market: {_MARKET_SCHEMA}>"

# A card in a dump exported from the catalog.
WRITTEN_DUMP_CARD_SCHEMA = f"""STRUCT<
    id: STRING, number: STRING, name: STRING, rarity: STRING,
    set: STRUCT<id: STRING, name: STRING, series: STRING, releaseDate: STRING>, market: {_MARKET_SCHEMA}>"""
