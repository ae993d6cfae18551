"""Parse checklist scripts from a table of their lines (``theme_id``, ``line_no``, ``line``).

Each line is classified independently and assigned to its set by ordered scans, so a document never
has to be assembled in a single task, regardless of its size.

There are two parsers. ``parse_card_lines`` is the lenient one used for order lists: it extracts
anything that looks like a card, even from a malformed document. ``ParsedScripts`` is lossless and
separates out malformed documents.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import null_if_empty
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import (
    Groups,
    last_seen,
    running_sum,
    get_shuffle_partitions,
)
from cardloom.sources import schemas
from cardloom.workspace import staged

# The lenient parser's patterns for the symbol line that identifies a set, and for a card line.
_SYMBOL_LINE_PATTERN = r'(?idU)symbol:\s*"\.\./symbols/(.+?)\.png"'
_CARD_LINE_PATTERN = r'(?idU)^\s*\{\s*num:\s*"([^"]*)",\s*name:\s*"([^"]*)"'

# A JSON string. Quantifiers are possessive because backtracking would overflow the stack on long strings.
_STRING_PATTERN = r'"(?:[^"\\]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

# Patterns for each kind of line, matched after stripping whitespace outside strings and any trailing comma.
_LINE_PATTERNS = {
    "card": rf"\{{num:{_STRING_PATTERN},name:{_STRING_PATTERN},rarity:{_STRING_PATTERN},variants:\[(?:{_STRING_PATTERN}(?:,{_STRING_PATTERN})*+)?\]\}}",
    "column": rf"\{{key:{_STRING_PATTERN},label:{_STRING_PATTERN}\}}",
    "field": rf"(?:name|series|releaseDate|symbol|title|subtitle|description):{_STRING_PATTERN}|totalCards:-?[0-9]+",
    "set_start": r"\{",
    "set_end": r"\}|errata:\[",
    "text": _STRING_PATTERN,
    "erratum": rf"\{{setName:{_STRING_PATTERN},num:{_STRING_PATTERN},name:{_STRING_PATTERN},note:{_STRING_PATTERN}\}}",
    "end": r"\};",
}
_SCRIPT_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowUnquotedControlChars": "true",
}

_SET_KEY = ["theme_id", "set_no"]
_SET_FIELDS = {
    "name": "set_name",
    "series": "series",
    "releaseDate": "release_date",
    "symbol": "symbol",
}
_LINES_PER_TASK = 200_000


def parse_card_lines(lines_df: DataFrame) -> DataFrame:
    """Extract card lines, forward-filling ``set_id`` from the preceding symbol path and numbering them (``order_no``).

    Values are not unescaped, and a name ends at its first quote. Cards before any symbol path get a null ``set_id``.
    """
    # Prefilter with substring checks, which are much faster than the regexes and eliminate most lines.
    may_be_symbol = F.contains("line", F.lit('"../'))
    may_be_card = F.contains(F.lower("line"), F.lit("num:"))
    candidates_df = lines_df.filter(may_be_card | may_be_symbol).select(
        "theme_id",
        "line_no",
        F.when(
            may_be_symbol,
            null_if_empty(F.regexp_extract("line", _SYMBOL_LINE_PATTERN, 1)),
        ).alias("named_set"),
        F.rlike("line", F.lit(_CARD_LINE_PATTERN)).alias("fits_card"),
        F.regexp_extract("line", _CARD_LINE_PATTERN, 1).alias("number"),
        F.regexp_extract("line", _CARD_LINE_PATTERN, 2).alias("name"),
    )
    is_card = F.col("fits_card") & F.isnull("named_set")
    scanned_df = Groups.of(lines_df, "theme_id").scan(
        candidates_df,
        ["line_no"],
        set_id=last_seen("named_set"),
        order_no=running_sum(is_card.cast("int")),
    )
    return scanned_df.filter(is_card).select(
        "theme_id", "line_no", "order_no", "set_id", "number", "name"
    )


@dataclass(frozen=True)
class ParsedScripts:
    """The fully parsed contents of the scripts in ``lines``. Unrecognized lines are skipped."""

    lines: DataFrame

    def cards(self) -> DataFrame:
        """Return one row per card in the complete documents, including set-level and document-level fields."""
        set_headers_df = _spread(
            self._in_sets.filter(F.col("kind").isin("set_start", "field"))
        )
        sets_df = set_headers_df.groupBy(*_SET_KEY).agg(
            *self._set_fields(), F.min("cards_so_far").alias("cards_before")
        )
        sets_df = skew_safe_join(
            sets_df,
            self._complete.select("theme_id", "title", "total_cards"),
            ["theme_id"],
            "inner",
        )
        cards_df = self._in_sets.filter("kind = 'card'").select(
            *_SET_KEY,
            "cards_so_far",
            _parse_item(schemas.LISTED_CARD_SCHEMA).alias("card"),
        )
        return skew_safe_join(cards_df, sets_df, _SET_KEY, "inner").select(
            *_SET_KEY,
            (F.col("cards_so_far") - F.col("cards_before")).alias("card_pos"),
            "title",
            "total_cards",
            *_SET_FIELDS.values(),
            F.col("card.num").alias("number"),
            "card.name",
            "card.rarity",
            "card.variants",
        )

    def sets(self) -> DataFrame:
        """Return the sets of the complete documents in the ``checklist_sets`` schema."""
        sets_df = (
            _spread(self._in_sets)
            .withColumnRenamed("set_no", "set_pos")
            .groupBy("theme_id", "set_pos")
            .agg(
                *self._set_fields(),
                _collect_items(
                    "column", _parse_item(schemas.VARIANT_COLUMN_SCHEMA)
                ).alias("variants"),
                _collect_items("card", _parse_item(schemas.LISTED_CARD_SCHEMA)).alias(
                    "cards"
                ),
                _collect_items("text", _unescape_literal(F.col("text"))).alias("notes"),
            )
        )
        return skew_safe_join(sets_df, self._complete, ["theme_id"], "left_semi")

    def covers(self) -> DataFrame:
        """Return one row per complete document with its text fields, errata and declared card total."""
        erratum = _parse_item(schemas.DOCUMENT_ERRATUM_SCHEMA)
        list_fields_df = (
            self._tokens.filter("NOT in_set")
            .groupBy("theme_id")
            .agg(
                _collect_items("text", _unescape_literal(F.col("text"))).alias(
                    "footnotes"
                ),
                _collect_items("erratum", erratum)
                .cast(schemas.ERRATA_SCHEMA)
                .alias("errata"),
            )
        )
        return self._complete.join(list_fields_df, "theme_id").select(
            "theme_id",
            "title",
            "subtitle",
            "description",
            "footnotes",
            "errata",
            "total_cards",
        )

    def cut_off_lines(self) -> DataFrame:
        """Return all lines of truncated documents, meaning those that do not end with the script terminator."""
        return skew_safe_join(self.lines, self._complete, ["theme_id"], "left_anti")

    @cached_property
    def _tokens(self) -> DataFrame:
        """The non-blank, non-comment lines, each with its ``kind``, normalized ``text`` and position in the document."""
        text, kind = F.col("text"), F.col("kind")
        normalized_line = F.regexp_replace(
            "line", rf"(?U)({_STRING_PATTERN})|\s+|(?<!;),\s*\z", "$1"
        )
        matched_kind = F.coalesce(
            *(
                F.when(text.rlike(rf"^(?:{pattern})\z"), name)
                for name, pattern in _LINE_PATTERNS.items()
            )
        )
        tokens_df = (
            self.lines.filter(~F.col("line").rlike(r"(?U)^\s*+(//|\z)"))
            .select("theme_id", "line_no", normalized_line.alias("text"))
            .withColumn("kind", matched_kind)
        )
        scanned_df = Groups.of(self.lines, "theme_id").scan(
            tokens_df,
            ["line_no"],
            set_no=running_sum(kind.eqNullSafe("set_start").cast("int")),
            cards_so_far=running_sum(kind.eqNullSafe("card").cast("int")),
            boundary=last_seen(F.when(kind.isin("set_start", "set_end", "end"), kind)),
        )
        return staged(
            scanned_df.withColumn(
                "in_set", F.col("boundary").eqNullSafe("set_start")
            ).drop("boundary")
        )

    @property
    def _in_sets(self) -> DataFrame:
        return self._tokens.filter("in_set")

    @cached_property
    def _complete(self) -> DataFrame:
        completeness_df = self._tokens.groupBy("theme_id").agg(
            (
                F.max(F.when(F.col("kind") == "end", F.col("line_no")))
                == F.max("line_no")
            ).alias("complete")
        )
        # Aggregating strings forces a sort-based aggregate, so filter to the few required lines first.
        field_lines_df = self._tokens.filter("kind = 'field'").filter(
            ~F.substring_index("text", ":", 1).isin(*_SET_FIELDS)
        )
        document_fields_df = field_lines_df.groupBy("theme_id").agg(
            *(
                _unescape_literal(_last_field_literal(name)).alias(name)
                for name in ("title", "subtitle", "description")
            ),
            _last_field_literal("totalCards").try_cast("long").alias("total_cards"),
        )
        return staged(
            completeness_df.filter("complete")
            .drop("complete")
            .join(document_fields_df, "theme_id", "left")
        )

    @staticmethod
    def _set_fields() -> list[Column]:
        return [
            _unescape_literal(_last_field_literal(key)).alias(name)
            for key, name in _SET_FIELDS.items()
        ]


def _spread(lines_df: DataFrame) -> DataFrame:
    """Repartition by set, sized by row count. Stored lines compress so well that byte size is a poor estimate."""
    spark = lines_df.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return lines_df.repartition(
        max(min_partitions, math.ceil(lines_df.count() / _LINES_PER_TASK)), *_SET_KEY
    )


def _last_field_literal(key: str) -> Column:
    """Return the literal assigned to ``key`` within a group of lines. As in JavaScript, the last duplicate key wins."""
    text = F.col("text")
    has_key = (F.col("kind") == "field") & text.startswith(f"{key}:")
    return F.substr(
        F.max_by(text, F.when(has_key, F.col("line_no"))), F.lit(len(key) + 2)
    )


def _unescape_literal(literal: Column) -> Column:
    return F.get(
        F.from_json(
            F.concat(F.lit("["), literal, F.lit("]")),
            "ARRAY<STRING>",
            _SCRIPT_JSON_OPTIONS,
        ),
        0,
    )


def _parse_item(schema: str) -> Column:
    return F.from_json("text", schema, _SCRIPT_JSON_OPTIONS)


def _collect_items(kind: str, value: Column) -> Column:
    return F.sort_array(
        F.collect_list(
            F.when(F.col("kind") == kind, F.struct("line_no", value.alias("item")))
        )
    )["item"]
