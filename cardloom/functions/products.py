"""Column expressions for parsing vendor product names and formatting bulk-order lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.functions.text import ColumnOrName, format_template

# Keywords that identify a product as a special print rather than the standard card.
SPECIAL_MARKERS = (
    "Reverse",
    "Cosmos",
    "Staff",
    "Prerelease",
    "Promo",
    "Stamp",
    "Jumbo",
    "Error",
    "Theme Deck",
    "Deck Exclusive",
    "Gold Star",
)

# Bulk-order line format: quantity, product name, set code, number.
ORDER_LINE_FORMAT = "%s %s [%s] %s"

_TAG_PATTERN = r"\([^()\[\]]*\)|\[[^()\[\]]*\]"
_NUMBER_SUFFIX_PATTERN = r" - ([^ 0-9]*[0-9][^ ]*)\z"


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a literal substring, ignoring case."""
    if not keywords:
        return F.lit(False)
    return F.lower(text).rlike(
        "|".join(re.escape(keyword.lower()) for keyword in keywords)
    )


def order_line(
    quantity: ColumnOrName,
    product_name: ColumnOrName,
    set_code: ColumnOrName,
    number: ColumnOrName,
) -> Column:
    return format_template(ORDER_LINE_FORMAT, quantity, product_name, set_code, number)


def extract_name_tags(product_name: ColumnOrName) -> Column:
    """Extract the contents of the innermost brackets, in order: ``Wide Art`` from ``Zibbet (Wide Art)``."""
    tags = F.regexp_extract_all(product_name, F.lit(_TAG_PATTERN), 0)
    return F.transform(tags, lambda tag: F.substring(tag, 2, F.length(tag) - 2))


def base_name(product_name: ColumnOrName) -> Column:
    """Extract the card name from a product name: ``Zibbet`` from ``Zibbet - 012/080 (Wide Art)``."""
    return F.regexp_replace(_strip_tags(product_name), _NUMBER_SUFFIX_PATTERN, "")


def extract_card_number(product_name: ColumnOrName) -> Column:
    """Extract the card number, or an empty string if absent: ``012/080`` from ``Zibbet - 012/080 (Wide Art)``."""
    return F.regexp_extract(_strip_tags(product_name), _NUMBER_SUFFIX_PATTERN, 1)


def _strip_tags(product_name: ColumnOrName) -> Column:
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(product_name, _TAG_PATTERN, " "), r"(?U)\s+", " "
        )
    )
