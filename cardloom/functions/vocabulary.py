"""Lookup of the print variants that can appear as checklist columns."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import ColumnOrName

# Each variant is a column on a printed sheet, so exceeding this limit suggests the wrong table was loaded.
MAX_VARIANTS_SETTING = "spark.cardloom.maxVariants"
DEFAULT_MAX_VARIANTS = 200


@dataclass(frozen=True)
class Vocabulary:
    """Variant keys and labels in column order, inlined into query plans as literals to avoid a join."""

    keys: tuple[str, ...]
    labels: tuple[str, ...]

    @classmethod
    def load(cls, variant_dim: DataFrame) -> "Vocabulary":
        limit = int(
            variant_dim.sparkSession.conf.get(
                MAX_VARIANTS_SETTING, str(DEFAULT_MAX_VARIANTS)
            )
        )
        rows = variant_dim.orderBy("variant_rank", "variant_key").take(limit + 1)
        if len(rows) > limit:
            raise ValueError(
                f"variant_dim has more than {limit} rows; raise {MAX_VARIANTS_SETTING} if that is meant"
            )
        return cls(
            tuple(row.variant_key for row in rows),
            tuple(row.variant_label for row in rows),
        )

    @cached_property
    def key_list(self) -> Column:
        return F.lit(list(self.keys)).cast("array<string>")

    @cached_property
    def columns(self) -> Column:
        """Return all variants as an array of ``(key, label)`` structs."""
        labels = F.lit(list(self.labels)).cast("array<string>")
        return F.arrays_zip(self.key_list, labels).cast(
            "array<struct<key: string, label: string>>"
        )

    @cached_property
    def _spellings(self) -> Column:
        return F.map_from_arrays(
            F.lit([key.lower() for key in self.keys]).cast("array<string>"),
            self.key_list,
        )

    def spelling(self, key: ColumnOrName) -> Column:
        """Look up the canonical form of a key, ignoring case. Return null if it is unknown."""
        return F.try_element_at(self._spellings, F.lower(key))

    def knows(self, key: ColumnOrName) -> Column:
        return F.isnotnull(self.spelling(key))

    def rank(self, key: ColumnOrName) -> Column:
        """Return the key's 1-based position in column order, or null if it is unknown."""
        return F.array_position(self.key_list, self.spelling(key)).cast("int")

    def label(self, key: ColumnOrName) -> Column:
        """Return the key's display label, or null if it is unknown."""
        return F.element_at(self.columns["label"], self.rank(key))

    def known_spellings(self, keys: ColumnOrName) -> Column:
        """Canonicalize an array of keys, dropping unknown keys and keeping duplicates."""
        return F.array_compact(F.transform(keys, self.spelling))

    def columns_for(self, keys: ColumnOrName) -> Column:
        """Return the ``(key, label)`` structs for the distinct known keys in an array, in column order."""
        known_keys = F.array_intersect(
            self.key_list, F.transform(F.array_distinct(keys), self.spelling)
        )
        columns_by_key = F.map_from_arrays(self.key_list, self.columns)
        return F.transform(
            known_keys, lambda key: F.try_element_at(columns_by_key, key)
        )
