"""Character shingling, MinHash LSH banding and exact Jaccard verification for lines, as native Spark expressions."""

import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.scratch import ScratchSpace
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import top_n_per_group

# Spark has to scan a UTF-8 string to find a character position. In UTF-16, a shingle is a fixed-width byte slice.
_ENCODING, _CHAR_BYTES = "UTF-16LE", 2
# Each row holds several shingle hashes and reduces them first, which is cheaper than one aggregate update per shingle.
_HASH_COLUMNS = [f"hash_{step}" for step in range(24)]

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]
# The per-line columns that a join needs to prune candidate pairs.
SKETCH_COLUMNS = ["line_id", "root", "size", *_BITMAP_COLUMNS]
# The preceding shingles in a prefix. A pair that shares one of them was already generated for that shingle.
_PREVIOUS_SHINGLE_COLUMNS = ["last_shingle", "shingle_before_last"]
_SMALL_BUCKET_LINES = 48


def prefix_for_self_join(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns except the join keys with ``its_``, for use as the right side of a self-join."""
    return df.toDF(
        *(name if name in join_keys else f"its_{name}" for name in df.columns)
    )


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity settings and candidate search for near-duplicate lines.

    A line's shingles are its substrings of ``shingle_chars`` UTF-16 code units; a shorter line is a single shingle.
    Two lines are similar if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A signature is a grid of MinHash values with ``band_rows`` rows and a prime number of ``columns``. Each of the
    ``bands`` is a straight line through the grid, so any two bands share at most one value. This needs half as much
    hashing as disjoint bands. With the defaults, a pair shares a band with probability 99.5% at a similarity of 0.8,
    and 99.99% at 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 18
    band_rows: int = 4
    columns: int = 5

    def banded(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Return the row count (``copies``) and LSH ``buckets`` of each distinct ``line``, identified by ``keys``.

        The hash functions XOR a single shingle hash with different masks. Only signatures are shuffled, not text.
        """
        minhashes = [
            f"min(least({', '.join(f'{name} ^ {mask}L' for name in _HASH_COLUMNS)}))"
            for mask in self._masks()
        ]
        buckets = [
            F.expr(
                f"xxhash64({band}, {', '.join(minhashes[index] for index in self._places(band))})"
            )
            for band in range(self.bands)
        ]
        copies = F.count_if(F.col("first") == 1).alias("copies")
        return (
            self._shingled(lines, *keys)
            .groupBy(*keys)
            .agg(copies, F.array(*buckets).alias("buckets"))
        )

    def verified(
        self, pairs: DataFrame, lines: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the (``one``, ``other``) pairs that meet the threshold. ``lines`` maps ``line_id`` to ``line``."""
        for side in ("one", "other"):
            pairs = pairs.join(
                lines.select(
                    F.col("line_id").alias(side), F.col("line").alias(f"{side}_line")
                ),
                side,
            )
        shingled = pairs.select(
            "one",
            "other",
            self._hashes("one_line").alias("a"),
            self._hashes("other_line").alias("b"),
        )
        shingled = shingled.withColumn("either", F.size(F.array_union("a", "b")))
        # Shingle counts including repeats give an upper bound on the overlap. Only intersect pairs that pass the bound.
        union_size = F.col("either")
        total_size = F.size("a") + F.size("b")
        overlap = F.when(
            self._suffices(total_size - union_size, total_size),
            F.size(F.array_intersect("a", "b")),
        )
        # Materialize first, or Spark would push the filter below the projection and recompute the shingles for it.
        scored = scratch.table(
            shingled.select("one", "other", overlap.alias("shared"), "either")
        )
        return scored.filter(
            self._suffices(F.col("shared"), F.col("shared") + union_size)
        ).select("one", "other")

    def sketched(self, lines: DataFrame) -> DataFrame:
        """Compute the ``SKETCH_COLUMNS`` for each row of ``line_id``, ``root`` and ``line``.

        Each shingle flips one bit of a bitmap. Shared shingles cancel out regardless of line length, so the Hamming
        distance between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et al.,
        "Bitmap Filter", 2020).
        """
        # Build the sets in a separate projection so that the explode and aggregation use code generation.
        sets = lines.select("line_id", "root", self._set("line").alias("shingles"))
        shingles = sets.select(
            "line_id", "root", F.explode_outer("shingles").alias("shingle")
        )
        bits = shingles.selectExpr(
            "*",
            f"shiftright(shingle, 6) & {len(_BITMAP_COLUMNS) - 1} AS word",
            "shiftleft(1L, int(shingle & 63)) AS bit",
        )
        words = [
            F.expr(f"bit_xor(bit & -bigint(word = {word}))").alias(name)
            for word, name in enumerate(_BITMAP_COLUMNS)
        ]
        return bits.groupBy("line_id", "root").agg(F.count("*").alias("size"), *words)

    def plausible(self, sketch_pairs: DataFrame) -> DataFrame:
        """Keep the sketch pairs that are in different components and pass the bitmap filter.

        Returns the smaller id as ``one`` and the larger as ``other``.
        """
        hamming_distance = F.expr(
            " + ".join(f"bit_count({name} ^ its_{name})" for name in _BITMAP_COLUMNS)
        )
        total_size = F.col("size") + F.col("its_size")
        id_columns = ["line_id", "its_line_id"]
        candidates = sketch_pairs.filter("root != its_root").filter(
            self._suffices(total_size - hamming_distance, 2 * total_size)
        )
        return candidates.select(F.least(*id_columns), F.greatest(*id_columns)).toDF(
            "one", "other"
        )

    def prefixed(
        self,
        lines: DataFrame,
        scratch: ScratchSpace,
        max_rare_frequency: int = _SMALL_BUCKET_LINES,
    ) -> DataFrame:
        """Replace each ``line`` with its shingle ``prefix`` for prefix filtering, keeping the sketch columns.

        Shingles that occur in at most ``max_rare_frequency`` lines sort first. Two similar sets must share a shingle
        early enough that the rest of each set can still reach the required overlap (Xiao et al., WWW 2008). Lines
        generated from one template therefore become candidates only if their variable parts also overlap.
        """
        sketches = scratch.table(
            lines.select(*SKETCH_COLUMNS, self._set("line").alias("shingles"))
        )
        # Repartition before exploding, since the number of lines is a poor estimate of the work.
        postings = sketches.repartition("line_id").select(
            "line_id", F.explode("shingles").alias("shingle")
        )
        rare_by_line = (
            top_n_per_group(
                postings, ["shingle"], ["line_id"], max_rare_frequency + 1, "rank"
            )
            .groupBy("shingle")
            .agg(
                F.collect_list("line_id").alias("lines"), F.count("*").alias("holders")
            )
            .filter(F.col("holders") <= max_rare_frequency)
            .select(F.explode("lines").alias("line_id"), "holders", "shingle")
            .groupBy("line_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
                    "shingle"
                ].alias("rare"),
                F.count_if(F.col("holders") == 1).alias("unshared"),
            )
        )
        rare_shingles = F.ifnull("rare", F.array())
        ordered_shingles = F.concat(
            rare_shingles, F.sort_array(F.array_except("shingles", rare_shingles))
        )
        prefix = F.slice(
            ordered_shingles, 1, (F.col("size") * (1 - self.threshold)).cast("int") + 2
        )
        return scratch.table(
            sketches.join(rare_by_line, "line_id", "left").select(
                *SKETCH_COLUMNS, "unshared", prefix.alias("prefix")
            )
        )

    def prefix_pairs(
        self,
        prefixes: DataFrame,
        is_host: Column,
        group_threshold: int = _SMALL_BUCKET_LINES,
    ) -> DataFrame:
        """Return ``plausible`` candidate pairs whose smaller line is a host, including all such pairs that are similar.

        For each shingle, a component with more than ``group_threshold`` hosts gets its own group (``party``), and the
        remaining hosts share one group. A line skips its own component's group, and any group in which even the
        best-case host would fail the size and positional filters.
        """
        size, position = F.col("size"), F.col("place")
        previous_shingles = [
            F.get("prefix", position - lag).alias(name)
            for lag, name in enumerate(_PREVIOUS_SHINGLE_COLUMNS, 1)
        ]
        postings = (
            prefixes.select("*", F.posexplode_outer("prefix").alias("place", "shingle"))
            .filter(position >= F.zeroifnull("unshared"))
            .select(
                "shingle",
                *SKETCH_COLUMNS,
                (size - position).alias("left"),
                *previous_shingles,
            )
        )
        # Positional filter: the smaller set of a pair needs enough remaining shingles to match an equal-sized set.
        hosts = postings.filter(is_host & self._suffices(F.col("left"), 2 * size))
        can_match = (size >= F.col("its_size")) & self._suffices(
            F.least("left", "its_left"), size + F.col("its_size")
        )
        group_id = F.when(F.count("*") > group_threshold, F.col("root")).alias("party")
        hosts = skew_safe_join(
            hosts,
            hosts.groupBy("shingle", "root").agg(group_id),
            ["shingle", "root"],
            "inner",
        )
        hosts = prefix_for_self_join(
            hosts.withColumn("meeting", F.xxhash64("shingle", "party")),
            "shingle",
            "meeting",
        )
        group_bounds = hosts.groupBy("shingle", "meeting", "its_party").agg(
            F.min("its_size").alias("its_size"), F.max("its_left").alias("its_left")
        )
        probes = skew_safe_join(postings, group_bounds, ["shingle"], "inner").filter(
            can_match & ~F.equal_null("root", "its_party")
        )
        already_paired = " OR ".join(
            f"ifnull({left} = its_{right}, false)"
            for left in _PREVIOUS_SHINGLE_COLUMNS
            for right in _PREVIOUS_SHINGLE_COLUMNS
        )
        pairs = probes.select(*postings.columns, "meeting").join(
            hosts.drop("shingle"), "meeting"
        )
        return self.plausible(pairs.filter(f"NOT ({already_paired})").filter(can_match))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets with combined size ``total_size`` and ``overlap`` shared shingles are similar."""
        ratio = Fraction(str(self.threshold))
        return (
            overlap.cast("long") * (ratio.numerator + ratio.denominator)
            >= total_size.cast("long") * ratio.numerator
        )

    def _masks(self) -> list[int]:
        """Generate random XOR masks with evenly spaced high bits, so they select different shingles where possible."""
        num_masks = self.band_rows * self.columns
        rng = random.Random(0)
        step = 2**64 // num_masks
        return [
            index * step + rng.randrange(step) - 2**63 for index in range(num_masks)
        ]

    def _places(self, band: int) -> list[int]:
        slope, start = divmod(band, self.columns)
        return [
            row * self.columns + (start + slope * row) % self.columns
            for row in range(self.band_rows)
        ]

    def _shingled(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Explode lines into rows of shingle hashes. Unlike higher-order array functions, this uses code generation."""
        units = F.col("units")
        last_start = self._last_start(F.col("units"))
        chunk_starts = F.sequence(
            F.lit(1), last_start, F.lit(_CHAR_BYTES * len(_HASH_COLUMNS))
        )
        starts = [
            F.least(F.col("first") + _CHAR_BYTES * step, last_start)
            for step in range(len(_HASH_COLUMNS))
        ]
        return (
            lines.select(*keys, F.encode("line", _ENCODING).alias("units"))
            .withColumn("first", F.explode(chunk_starts))
            .withColumns(
                {
                    name: self._hash(units, start)
                    for name, start in zip(_HASH_COLUMNS, starts)
                }
            )
        )

    def _last_start(self, units: Column) -> Column:
        return F.greatest(
            F.length(units) - _CHAR_BYTES * self.shingle_chars + 1, F.lit(1)
        )

    def _hash(self, units: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(units, start, _CHAR_BYTES * self.shingle_chars))

    def _set(self, line_column: str) -> Column:
        return F.array_distinct(self._hashes(line_column))

    def _hashes(self, line_column: str) -> Column:
        def hash_shingles(units: Column) -> Column:
            starts = F.sequence(F.lit(1), self._last_start(units), F.lit(_CHAR_BYTES))
            return F.transform(starts, lambda start: self._hash(units, start))

        # Bind the encoded line to a lambda argument so that it is encoded once, not once per shingle.
        return F.transform(F.array(F.encode(line_column, _ENCODING)), hash_shingles)[0]
