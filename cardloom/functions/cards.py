"""Column expressions for card numbers, sets and prices.

Card numbers are strings, from which three different keys are derived. Corrections match on the raw
value, ignoring case; checklists sort by ``sort_number``; vendor products join on ``number_key``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.functions.text import (
    ColumnOrName,
    entries,
    format_template,
    or_empty,
    trim_white_space,
)

# Sort value for card numbers that have no parsable integer.
UNNUMBERED_SORT_VALUE = 999_999

# Template for a set's icon path, and the regex that extracts the set id from it.
SYMBOL_FORMAT = "../symbols/%s.png"
SYMBOL_PATTERN = r"(?s)^\.\./symbols/(.*)\.png\z"

# Release dates are formatted as yyyy/MM/dd.
RELEASE_DATE_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def sort_number(number: ColumnOrName) -> Column:
    """Extract the integer after any leading letters, giving the sort order 1, H1, ZC12, 14, 100, X."""
    digits = F.regexp_extract(number, r"^[A-Za-z]*([0-9]+)", 1)
    return F.ifnull(digits.try_cast("int"), F.lit(UNNUMBERED_SORT_VALUE)).cast("long")


def number_prefix(number: ColumnOrName) -> Column:
    """Extract the lowercased leading letters, which distinguish numbering sequences within a set."""
    return F.lower(F.regexp_extract(number, r"^[A-Za-z]*", 0))


def number_key(number: ColumnOrName) -> Column:
    """Build a join key without the set total or zero padding: ``050a/147`` -> ``50a``, ``SG04/70`` -> ``sg04``."""
    without_total = F.regexp_extract(trim_white_space(or_empty(number)), r"^/?[^/]*", 0)
    return F.lower(F.regexp_replace(without_total, r"^0+(?=[0-9]+[A-Za-z]?\z)", ""))


def symbol_path(set_id: ColumnOrName) -> Column:
    return format_template(SYMBOL_FORMAT, or_empty(set_id))


def symbol_set_id(symbol: ColumnOrName) -> Column:
    """Extract the set id from an icon path, or return an empty string if the path does not match."""
    return F.regexp_extract(or_empty(symbol), SYMBOL_PATTERN, 1)


def is_valid_release_date(release_date: ColumnOrName) -> Column:
    """Check whether the string matches the release date format, rejecting values such as blanks or ``TBA``."""
    return F.rlike(release_date, F.lit(RELEASE_DATE_PATTERN))


def release_day(release_date: ColumnOrName) -> Column:
    """Parse the release date, returning null if it is not a valid calendar date."""
    has_valid_year = ~F.startswith(release_date, F.lit("0000"))
    return F.when(
        is_valid_release_date(release_date) & has_valid_year,
        F.translate(release_date, "/", "-").try_cast("date"),
    )


def price_keys(prices: ColumnOrName) -> Column:
    """Return the sorted raw keys of a price map, which identify the print variants on sale."""
    return entries(F.sort_array(F.map_keys(prices)))


def illustrators(artist: ColumnOrName) -> Column:
    """Split a slash-separated artist credit into distinct lowercased names."""
    names = F.transform(
        F.split(F.lower(or_empty(artist)), "/"), lambda name: F.trim(name)
    )
    return F.array_remove(F.array_distinct(names), "")
