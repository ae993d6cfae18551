"""String and array helpers. Null strings and null arrays are treated as empty throughout the library."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def or_empty(text: ColumnOrName) -> Column:
    return F.ifnull(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def zero_if_null(count: ColumnOrName) -> Column:
    return F.ifnull(count, F.lit(0))


def folded(text: ColumnOrName) -> Column:
    """Normalize a string for case-insensitive comparison. Accents are preserved."""
    return F.lower(or_empty(text))


def fold_case(text: ColumnOrName) -> Column:
    """Case-fold a string for case-insensitive substring search.

    Lowercasing alone is not enough: it maps a Greek capital sigma to ς at the end of a word and σ elsewhere.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def first_word(text: ColumnOrName) -> Column:
    """Return the lowercased text before the first whitespace; empty if the text starts with whitespace."""
    return F.lower(F.regexp_extract(text, r"(?U)^\S*", 0))


def percent_decode(path: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes in a path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute a value for each ``%s`` placeholder. This is several times faster than ``format_string``."""
    first, *rest = template.split("%s")
    parts = [F.lit(first)]
    for value, text in zip(values, rest, strict=True):
        parts += [value, F.lit(text)]
    return F.concat_ws("", *parts)


def entries(items: ColumnOrName) -> Column:
    """Coalesce a null array to an empty array."""
    return F.ifnull(items, F.array())


def texts(items: ColumnOrName) -> Column:
    """Replace null elements with empty strings, treating a null array as empty."""
    return F.transform(entries(items), or_empty)


def array_size_or_zero(items: ColumnOrName) -> Column:
    return zero_if_null(F.array_size(items)).cast("long")


def join_with_commas(items: ColumnOrName) -> Column:
    return or_empty(F.array_join(items, ",", ""))


def to_one_based(index_col: str) -> Column:
    """Convert a 0-based ``posexplode`` index to a 1-based position."""
    return F.col(index_col).cast("long") + 1


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Perform integer division, staying exact for values beyond double precision."""
    return F.call_function(
        "div", dividend, F.lit(divisor) if isinstance(divisor, int) else divisor
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``, avoiding per-element recomputation in higher-order functions."""
    return F.transform(F.array(value), func)[0]


def matching_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true, in argument order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
