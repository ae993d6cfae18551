"""Text templates and formatters for printed checklists and binder pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.functions.text import (
    ColumnOrName,
    format_template,
    or_empty,
    null_if_empty,
)

# Templates and static text for printed pages.
COVER_FORMAT = "%s cards across %s sets"
CONTENTS_FORMAT = "%s (%s, %s)"
NOTE_FORMAT = "%s (#%s %s): %s"
ERRATUM_FORMAT = "%s #%s — %s"
PAGE_FORMAT = "Page %s / %s"
CAPTION_SEPARATOR = "   |   "
SERIES_SEPARATOR = "  ·  "
CARD_HEADINGS = ("#", "Card", "Rarity")
CHECKBOX = "□"
NO_PRINTING_PLACEHOLDER = "—"


def format_cover_line(card_count: ColumnOrName, set_count: ColumnOrName) -> Column:
    return format_template(COVER_FORMAT, card_count, set_count)


def release_year(release_date: ColumnOrName) -> Column:
    return F.substring(release_date, 1, 4)


def format_contents_entry(
    set_name: ColumnOrName, release_date: ColumnOrName, card_count: ColumnOrName
) -> Column:
    return format_template(
        CONTENTS_FORMAT, set_name, release_year(release_date), card_count
    )


def format_set_caption(
    card_count: str, release_date: ColumnOrName, series: ColumnOrName
) -> Column:
    """Format the caption shown below a set's name, omitting an empty date or series."""
    return F.concat_ws(
        CAPTION_SEPARATOR,
        F.when(F.col(card_count) == 1, "1 card").otherwise(
            format_template("%s cards", card_count)
        ),
        F.concat(
            F.lit("Released "), F.translate(null_if_empty(release_date), "/", "-")
        ),
        F.concat(F.lit("Series: "), null_if_empty(series)),
    )


def format_source_note(
    label: ColumnOrName, number: ColumnOrName, name: ColumnOrName, source: ColumnOrName
) -> Column:
    return format_template(NOTE_FORMAT, label, number, name, source)


def format_erratum_heading(erratum: Column) -> Column:
    return format_template(
        ERRATUM_FORMAT,
        *(or_empty(erratum[field]) for field in ("set_name", "num", "name"))
    )


def page_label(page_number: ColumnOrName, total_pages: ColumnOrName) -> Column:
    return format_template(PAGE_FORMAT, page_number, total_pages)
