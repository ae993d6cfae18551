"""Build the content of printed checklists as ordered, renderer-independent rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions import wording
from cardloom.functions.text import ColumnOrName, entries, or_empty
from cardloom.operators.documents import get_theme_groups
from cardloom.operators.scans import Groups, row_number, running_sum

CELL_SEPARATOR = "|"

# Checklist sections, in print order.
_COVER, _CONTENTS, _FOOTNOTES, _SETS, _ERRATA = range(5)
# Each set table starts with three header rows: name, caption and column headings.
_SET_HEADER_ROWS = 3


def add_set_captions(sets: DataFrame) -> DataFrame:
    """Add the ``caption`` printed under each set's name."""
    return sets.withColumn(
        "caption", wording.format_set_caption("card_count", "release_date", "series")
    )


def add_toc_entries(sets: DataFrame) -> DataFrame:
    """Add each set's ``release_year`` and table of contents entry (``toc_entry``)."""
    return sets.withColumns(
        {
            "release_year": wording.release_year("release_date"),
            "toc_entry": wording.format_contents_entry(
                "set_name", "release_date", "card_count"
            ),
        }
    )


def build_table_of_contents(sets: DataFrame) -> DataFrame:
    """Number the stored sets within each theme and add their table of contents entries and captions."""
    sets = sets.select(
        "theme_id", "set_pos", "set_name", "series", "release_date", "card_count"
    )
    numbered_sets = Groups.of(sets, "theme_id").scan(
        sets, ["set_pos"], set_no=row_number()
    )
    return add_set_captions(add_toc_entries(numbered_sets)).select(
        "theme_id",
        "set_no",
        "set_name",
        "release_year",
        "card_count",
        "toc_entry",
        "caption",
    )


def build_sheet_rows(sets: DataFrame, covers: DataFrame) -> DataFrame:
    """Return one row per printed entry of each stored checklist, with ``row_no``, ``kind`` and ``content``.

    Each theme and set is first converted to a few blocks of entries. Row numbers come from a running sum of the block
    sizes, so only blocks need sorting. The output is range-partitioned and sorted by theme and row, ready to be written.
    Set tables are formatted only after that shuffle.
    """
    toc_blocks = _explode_sections(
        add_toc_entries(sets), {_CONTENTS: F.array(_make_entry("toc", "toc_entry"))}
    )
    formatted_blocks = (
        _build_theme_blocks(covers)
        .unionByName(toc_blocks)
        .withColumn("size", F.size("entries"))
    )
    table_blocks = sets.withColumns(
        {
            "section": F.lit(_SETS),
            "size": F.col("card_count") + F.size("notes") + _SET_HEADER_ROWS,
        }
    )
    blocks = formatted_blocks.unionByName(table_blocks, allowMissingColumns=True)
    blocks_with_offsets = get_theme_groups(sets).scan(
        blocks, ["section", "set_pos"], through=running_sum("size")
    )
    sorted_blocks = blocks_with_offsets.repartitionByRange(
        "theme_id", "through"
    ).sortWithinPartitions("theme_id", "through")
    start_offset = (F.col("through") - F.col("size")).alias("before")
    return (
        add_set_captions(sorted_blocks)
        .select(
            "theme_id",
            start_offset,
            F.posexplode(F.ifnull("entries", _set_table_entries())),
        )
        .select(
            "theme_id",
            (F.col("before") + F.col("pos") + 1).alias("row_no"),
            "col.kind",
            "col.content",
        )
    )


def _build_theme_blocks(covers: DataFrame) -> DataFrame:
    def make_erratum_entries(erratum: Column) -> Column:
        return F.array(
            _make_entry("erratum", wording.format_erratum_heading(erratum)),
            _make_entry("erratum_note", erratum["note"]),
        )

    cover_entries = F.array(
        *(_make_entry(kind, kind) for kind in ("title", "subtitle", "description")),
        _make_entry("stat", wording.format_cover_line("total_cards", "set_count")),
    )
    sections = {
        _COVER: cover_entries,
        _FOOTNOTES: F.transform(
            "footnotes", lambda footnote: _make_entry("footnote", footnote)
        ),
        _ERRATA: F.flatten(F.transform("errata", make_erratum_entries)),
    }
    return _explode_sections(covers.withColumn("set_pos", F.lit(0)), sections)


def _set_table_entries() -> Column:
    def make_card_entry(card: Column) -> Column:
        def format_variant_cell(variant_key: Column) -> Column:
            has_variant = F.exists(
                card["variants"], lambda variant: or_empty(variant) == variant_key
            )
            return F.when(has_variant, wording.CHECKBOX).otherwise(
                wording.NO_PRINTING_PLACEHOLDER
            )

        fields = [or_empty(card[field]) for field in ("num", "name", "rarity")]
        return _make_entry(
            "card",
            F.concat_ws(
                CELL_SEPARATOR, *fields, F.transform("columns.key", format_variant_cell)
            ),
        )

    headings = F.concat_ws(
        CELL_SEPARATOR, F.lit(list(wording.CARD_HEADINGS)), "columns.label"
    )
    return F.concat(
        F.array(
            _make_entry("set", "set_name"),
            _make_entry("caption", "caption"),
            _make_entry("columns", headings),
        ),
        F.transform(entries("cards"), make_card_entry),
        F.transform("notes", lambda note: _make_entry("note", note)),
    )


def _make_entry(kind: str, content: ColumnOrName) -> Column:
    return F.named_struct(F.lit("kind"), F.lit(kind), F.lit("content"), content)


def _explode_sections(df: DataFrame, sections: dict[int, Column]) -> DataFrame:
    blocks = [
        F.struct(F.lit(section).alias("section"), items.alias("entries"))
        for section, items in sections.items()
    ]
    return df.select("theme_id", "set_pos", F.inline(F.array(*blocks)))
