"""Write stored checklists as the scripts loaded by the checklist web page.

A script assigns one object literal to ``window.CHECKLIST``, with unquoted keys and one field or
list item per line.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import ColumnOrName, entries, format_template, or_empty
from cardloom.operators.documents import get_theme_groups
from cardloom.operators.scans import lead_value, running_sum
from cardloom.sources.theme_files import write_documents
from cardloom.workspace import checkpointed

# The file name the web page expects.
SCRIPT_FILE = "data.js"

# Script templates. Each %s is a placeholder for a literal or for the lines of a list.
_HEADER_TEMPLATE = """// Generated checklist. Hand edits are lost when it is generated again.
// Generated: %s
window.CHECKLIST = {
  title: %s,
  subtitle: %s,
  description: %s,
  totalCards: %s,
%s,
  sets: ["""
_SET_TEMPLATE = """  {
    name: %s,
    series: %s,
    releaseDate: %s,
    symbol: %s,
%s
  }%s"""
_FOOTER_TEMPLATE = "%s\n};"
_COLUMN_TEMPLATE = "{ key: %s, label: %s }"
_CARD_TEMPLATE = "{ num: %s, name: %s, rarity: %s, variants: [%s] }"
_ERRATUM_TEMPLATE = "{ setName: %s, num: %s, name: %s, note: %s }"

# Replacements applied inside string literals. All other characters are left as is.
_ESCAPES = {"\\": "\\\\", '"': '\\"', "\r": "", "\n": "\\n"}


def write_scripts(
    sets_df: DataFrame, covers_df: DataFrame, path: str, as_of: datetime.date
) -> DataFrame:
    """Write a script dated ``as_of`` for each row of ``covers_df``, leaving other themes' scripts untouched.

    Returns the card lines written, numbered within their theme (``item_no``).
    """
    theme_groups = get_theme_groups(sets_df)
    formatted_df = sets_df.withColumn(
        "card_lines", F.transform(entries("cards"), _format_card)
    ).drop("cards")
    scanned_df = checkpointed(
        theme_groups.scan(
            formatted_df,
            ["set_pos"],
            through=running_sum("card_count"),
            next_set=lead_value("set_pos"),
        )
    )
    write_documents(
        covers_df,
        _format_header(as_of),
        _format_footer(),
        scanned_df,
        _set(),
        path,
        SCRIPT_FILE,
    )

    card_offset = (F.col("through") - F.col("card_count")).alias("before")
    lines_df = scanned_df.select(
        "theme_id",
        "symbol",
        card_offset,
        F.posexplode("card_lines").alias("index", "card_line"),
    )
    return lines_df.select(
        "theme_id",
        (F.col("before") + F.col("index") + 1).alias("item_no"),
        "symbol",
        "card_line",
    )


def _format_string_literal(text: ColumnOrName) -> Column:
    escaped = or_empty(text)
    for character, replacement in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(replacement))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def _format_list(name: str, items: ColumnOrName, depth: int) -> Column:
    indent = "  " * depth
    lines = F.concat(F.lit(f"{indent}  "), F.array_join(items, f",\n{indent}  "))
    return F.concat_ws(
        "\n",
        F.lit(f"{indent}{name}: ["),
        F.nullif(lines, F.lit(f"{indent}  ")),
        F.lit(f"{indent}]"),
    )


def _format_card(card: Column) -> Column:
    variants = F.array_join(
        F.transform(entries(card["variants"]), _format_string_literal), ","
    )
    return format_template(
        _CARD_TEMPLATE,
        _format_string_literal(card["num"]),
        _format_string_literal(card["name"]),
        _format_string_literal(card["rarity"]),
        variants,
    )


def _format_header(as_of: datetime.date) -> Column:
    text_fields = [
        _format_string_literal(name) for name in ("title", "subtitle", "description")
    ]
    footnotes = _format_list(
        "footnotes", F.transform("footnotes", _format_string_literal), 1
    )
    return format_template(
        _HEADER_TEMPLATE,
        F.lit(as_of.isoformat()),
        *text_fields,
        "total_cards",
        footnotes,
    )


def _set() -> Column:
    def format_variant_column(entry: Column) -> Column:
        return format_template(
            _COLUMN_TEMPLATE,
            _format_string_literal(entry["key"]),
            _format_string_literal(entry["label"]),
        )

    list_fields = F.concat_ws(
        ",\n",
        _format_list("variants", F.transform("columns", format_variant_column), 2),
        _format_list("cards", "card_lines", 2),
        F.when(
            F.size("notes") > 0,
            _format_list("notes", F.transform("notes", _format_string_literal), 2),
        ),
    )
    text_fields = [
        _format_string_literal(name)
        for name in ("set_name", "series", "release_date", "symbol")
    ]
    return format_template(
        _SET_TEMPLATE,
        *text_fields,
        list_fields,
        F.nvl2("next_set", F.lit(","), F.lit("")),
    )


def _format_footer() -> Column:
    def format_erratum(entry: Column) -> Column:
        return format_template(
            _ERRATUM_TEMPLATE,
            *(
                _format_string_literal(entry[name])
                for name in ("set_name", "num", "name", "note")
            ),
        )

    errata = F.when(
        F.size("errata") > 0,
        _format_list("errata", F.transform("errata", format_erratum), 1),
    )
    return format_template(_FOOTER_TEMPLATE, F.concat_ws(",\n", F.lit("  ]"), errata))
