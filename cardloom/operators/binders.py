"""Binder pagination: assign cards to pages and pockets.

Cards fill pockets in release order. When the series changes on a page that is nearly full, an
early page break is inserted. Series is a set-level attribute, so the layout is computed on one
row per set, and each card's pocket is then derived from its set's offset with a join.

Pocket offsets are zero-based and span the whole binder. Each layout row holds the offset of the
set's first card (``start``) and the number of empty pockets immediately before it (``gap``).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.text import (
    entries,
    array_size_or_zero,
    or_empty,
    integer_divide,
)
from cardloom.functions.vocabulary import Vocabulary
from cardloom.functions.wording import SERIES_SEPARATOR, page_label
from cardloom.operators.cards import THEME_SET_KEY
from cardloom.operators.checklists import Checklists, rank_cards, set_sort_keys
from cardloom.operators.joins import skew_safe_join
from cardloom.operators.scans import (
    Groups,
    lead_value,
    hot_group_rows,
    lag_value,
    row_number,
    running_sum,
)
from cardloom.workspace import checkpointed, staged

SET_COLUMNS = [
    "theme_id",
    "set_pos",
    "set_name",
    "series",
    "release_date",
    "card_count",
]
_SET = ["theme_id", "set_pos"]
_FORMAT_LIST = "array<struct<capacity: bigint, min_fill: bigint>>"

# Approximate cap on the steps folded in a single row, since the fold is quadratic in the step count.
_STEPS_PER_FOLD = 256


@dataclass(frozen=True)
class PageFormat:
    """A grid of ``rows`` by ``columns`` pockets. A new series triggers a page break once ``min_fill`` are used."""

    rows: int
    columns: int
    min_fill: int

    def __post_init__(self) -> None:
        if min(self.rows, self.columns) < 1 or not 1 <= self.min_fill <= self.capacity:
            raise ValueError(f"not a usable page format: {self}")

    @property
    def capacity(self) -> int:
        return self.rows * self.columns


FOUR_POCKETS = PageFormat(2, 2, min_fill=3)
NINE_POCKETS = PageFormat(3, 3, min_fill=7)
TWELVE_POCKETS = PageFormat(3, 4, min_fill=10)
SIXTEEN_POCKETS = PageFormat(4, 4, min_fill=13)
COMMON_FORMATS = (FOUR_POCKETS, NINE_POCKETS, TWELVE_POCKETS, SIXTEEN_POCKETS)


def rank_binder_sets(sets: DataFrame, binders: Groups) -> DataFrame:
    """Rank non-empty sets by release date and name, regardless of their checklist position.

    Adds ``binder_set_rank``, the sequence number of the set's first card in the binder (``first_seq``),
    whether its series differs from the previous set's (``opens_series``), and ``is_last``.
    """
    ranked_sets = binders.scan(
        sets.select(*dict.fromkeys([*binders.by, *SET_COLUMNS])).filter(
            "card_count > 0"
        ),
        [*set_sort_keys(sets), "set_pos"],
        binder_set_rank=row_number(),
        through=running_sum("card_count"),
        series_before=lag_value("series"),
        next_set=lead_value("set_pos"),
    )
    return ranked_sets.withColumns(
        {
            "first_seq": F.col("through") - F.col("card_count") + 1,
            "opens_series": ~F.equal_null("series", "series_before"),
            "is_last": F.isnull("next_set"),
        }
    ).drop("through", "series_before", "next_set")


def paginate(
    sets: DataFrame,
    formats: Sequence[PageFormat] = (NINE_POCKETS,),
    by: Sequence[str] = ("theme_id",),
) -> DataFrame:
    """Compute ``start`` and ``gap`` for every set and page format. The ``by`` columns identify a binder."""
    binders = Groups.of(sets, *by)
    format_array = F.array(
        *(F.struct(F.lit(page.capacity), F.lit(page.min_fill)) for page in formats)
    )
    ranked_sets = rank_binder_sets(sets, binders).select(
        "*", F.inline(format_array.cast(_FORMAT_LIST))
    )

    def compute_gap(fill: Column) -> Column:
        return F.when(
            F.col("opens_series") & (fill >= F.col("min_fill")),
            F.col("capacity") - fill,
        ).otherwise(0)

    steps = ranked_sets.withColumns(
        {
            "step": F.col("binder_set_rank") - 1,
            "uses": _map_fill_levels(
                lambda fill: compute_gap(fill) + F.col("card_count")
            ),
        }
    )
    fan_in = max(2, min(_STEPS_PER_FOLD, binders.limit))
    levels = math.ceil(math.log(max(binders.largest, 2), fan_in))
    return (
        _add_pocket_offsets(steps, [*by, "capacity", "min_fill"], fan_in, levels)
        .withColumn("gap", compute_gap(F.col("before") % F.col("capacity")))
        .withColumn("start", F.col("before") + F.col("gap"))
        .drop("step", "uses", "before")
    )


def _map_fill_levels(value: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), F.col("capacity") - 1), value)


def _add_pocket_offsets(
    steps: DataFrame, binder_keys: list[str], fan_in: int, levels: int
) -> DataFrame:
    """Add each step's pocket offset (``before``). A step consumes ``uses[fill]`` pockets at page fill level ``fill``.

    Every early page break shifts all later cards, so this is a sequential fold. However, a step depends
    only on the current page's fill level, and a block of steps composes into a single step. Long binders
    therefore use a parallel prefix scan: fold each block for every possible fill level, compute the block
    offsets recursively, then rescan each block from its actual offset (Ladner and Fischer,
    "Parallel Prefix Computation", JACM 1980).
    """

    def advance_offset(offset: Column, step: Column) -> Column:
        return offset + step["uses"][(offset % F.col("capacity")).cast("int")]

    step_fields = [
        "step",
        *(name for name in steps.columns if name not in (*binder_keys, "step")),
    ]
    block_keys = [integer_divide("step", fan_in).alias("step")] if levels > 1 else []
    blocks = steps.groupBy(*binder_keys, *block_keys).agg(
        F.sort_array(F.collect_list(F.struct(*step_fields))).alias("steps")
    )
    if block_keys:
        blocks = checkpointed(blocks)
        pockets_used = _map_fill_levels(
            lambda fill: F.aggregate("steps", fill, advance_offset) - fill
        )
        # A partial block is always the last one, so no offset depends on its pocket usage.
        pockets_used = F.when(F.size("steps") == fan_in, pockets_used)
        block_offsets = _add_pocket_offsets(
            blocks.select(*binder_keys, "step", pockets_used.alias("uses")),
            binder_keys,
            fan_in,
            levels - 1,
        )
        blocks = blocks.join(block_offsets.drop("uses"), [*binder_keys, "step"])
    else:
        blocks = blocks.withColumn("before", F.lit(0).cast("long"))

    step_offsets = F.aggregate(
        "steps",
        F.array("before"),
        lambda acc, step: F.concat(
            acc, F.array(advance_offset(F.element_at(acc, -1), step))
        ),
    )
    scanned_blocks = blocks.withColumn(
        "before", F.slice(step_offsets, 1, F.size("steps"))
    )
    return scanned_blocks.select(
        *binder_keys, F.inline(F.arrays_zip("steps", "before"))
    ).select(*binder_keys, "steps.*", "before")


def merge_trailing_card(layout: DataFrame) -> DataFrame:
    """Move a lone card on the last page to the previous page if it has room, and flag its set as ``merged``.

    The previous page only has room if this card triggered an early page break, so the move undoes that break.
    """
    should_merge = F.col("is_last") & (F.col("card_count") == 1) & (F.col("gap") > 0)
    removed_gap = F.when(should_merge, F.col("gap")).otherwise(0)
    return layout.withColumns(
        {
            "merged": should_merge,
            "start": F.col("start") - removed_gap,
            "gap": F.col("gap") - removed_gap,
        }
    )


def lay_out(
    sets: DataFrame,
    formats: Sequence[PageFormat] = (NINE_POCKETS,),
    by: Sequence[str] = ("theme_id",),
) -> DataFrame:
    """Compute the final binder layout. ``sets`` must contain ``SET_COLUMNS``."""
    return merge_trailing_card(paginate(sets, formats, by))


def sequence_slots(cards: DataFrame, ranked_sets: DataFrame) -> DataFrame:
    """Add set columns and the sequence number ``seq`` to cards keyed by theme, ``set_pos`` and ``card_pos``."""
    overlapping_columns = [
        name
        for name in cards.columns
        if name in ranked_sets.columns and name not in _SET
    ]
    cards_with_sets = skew_safe_join(
        cards, ranked_sets.drop(*overlapping_columns), _SET
    )
    return cards_with_sets.withColumn("seq", F.col("first_seq") + F.col("card_pos") - 1)


def place_cards(cards: DataFrame, layout: DataFrame) -> DataFrame:
    """Assign each card its ``seq``, ``page_no`` and ``pocket_no``.

    ``empty_before`` and ``empty_after`` count the adjacent empty pockets. Each empty pocket is counted once.
    """
    card_pos = F.col("card_pos")
    pocket = F.col("pocket")
    capacity = F.col("capacity")
    is_last_card = F.col("is_last") & (card_pos == F.col("card_count"))
    return (
        sequence_slots(cards, layout)
        .withColumn("pocket", F.col("start") + card_pos - 1)
        .withColumns(
            {
                **_page_and_pocket_columns(pocket),
                "empty_before": F.when(card_pos == 1, F.col("gap")).otherwise(0),
                "empty_after": F.when(
                    is_last_card, capacity - 1 - pocket % capacity
                ).otherwise(0),
            }
        )
    )


def _page_and_pocket_columns(pocket: Column) -> dict[str, Column]:
    return {
        "page_no": _page_number(pocket),
        "pocket_no": pocket % F.col("capacity") + 1,
    }


def _page_number(pocket: Column) -> Column:
    return integer_divide(pocket, "capacity") + 1


def _last_page_number() -> Column:
    return _page_number(F.col("start") + F.col("card_count") - 1)


def pad_pockets(
    placed_cards: DataFrame,
    card_columns: Sequence[str],
    page: PageFormat = NINE_POCKETS,
) -> DataFrame:
    """Return one row per pocket of every page, with its grid position. Empty pockets have null card columns."""
    pocket = F.col("pocket")
    pocket_range = F.sequence(
        pocket - F.col("empty_before"), pocket + F.col("empty_after")
    )
    is_filled = F.col("nearby") == pocket
    pocket_index = F.col("pocket_no") - 1
    return (
        placed_cards.withColumn("nearby", F.explode(pocket_range))
        .withColumns(_page_and_pocket_columns(F.col("nearby")))
        .select(
            "theme_id",
            "page_no",
            "pocket_no",
            (integer_divide(pocket_index, page.columns) + 1).alias("grid_row"),
            (pocket_index % page.columns + 1).alias("grid_col"),
            *(
                F.when(is_filled, F.col(name)).alias(name)
                for name in ("seq", *card_columns)
            ),
        )
    )


def binder_pages(layout: DataFrame) -> DataFrame:
    """Return one row per page of a single-format layout, with its series in first-seen order (``eras``)."""
    start = F.col("start")
    page_no = F.col("page_no")
    capacity = F.col("capacity")
    segment_start = F.greatest(start, (page_no - 1) * capacity)
    segment_end = F.least(start + F.col("card_count"), page_no * capacity)
    segments = _explode_set_pages(layout).select(
        "theme_id",
        "page_no",
        "series",
        (F.col("first_seq") + segment_start - start).alias("seq"),
        (segment_end - segment_start).alias("cards"),
    )
    series_in_order = F.sort_array(F.collect_list(F.struct("seq", "series")))["series"]
    pages = segments.groupBy("theme_id", "page_no").agg(
        F.array_join(F.array_distinct(series_in_order), SERIES_SEPARATOR).alias("eras"),
        F.sum("cards").alias("card_count"),
        F.min("seq").alias("first_seq"),
    )
    page_totals = layout.filter("is_last").select(
        "theme_id", _last_page_number().alias("page_total")
    )
    return skew_safe_join(pages, page_totals, ["theme_id"]).select(
        "theme_id",
        "page_no",
        "eras",
        "page_total",
        page_label("page_no", "page_total").alias("page_label"),
        "card_count",
        "first_seq",
    )


def _explode_set_pages(layout: DataFrame) -> DataFrame:
    """Explode each set into one row per ``page_no``. Large sets are first chunked and repartitioned to avoid skew."""
    chunk_size = hot_group_rows(layout.sparkSession)
    first_page = F.col("first_page")
    chunks = layout.withColumn(
        "first_page",
        F.explode(
            F.sequence(
                _page_number(F.col("start")), _last_page_number(), F.lit(chunk_size)
            )
        ),
    )
    page_numbers = F.sequence(
        first_page, F.least(first_page + chunk_size - 1, _last_page_number())
    )
    return chunks.repartition("theme_id", first_page).withColumn(
        "page_no", F.explode(page_numbers)
    )


def add_page_headers(pages: DataFrame, themes: DataFrame) -> DataFrame:
    """Add the theme's ``title`` to its pages."""
    return skew_safe_join(
        pages, themes.select("theme_id", "title"), ["theme_id"]
    ).withColumn("title", or_empty("title"))


def summarize_binder_sizes(layout: DataFrame) -> DataFrame:
    """Count pages, early page breaks and empty pockets per theme and format, and flag trailing-card merges."""
    page_count = F.max(_last_page_number())
    return layout.groupBy("theme_id", "capacity", "min_fill").agg(
        page_count.alias("pages"),
        F.count_if(F.col("gap") > 0).alias("short_pages"),
        (page_count * F.col("capacity") - F.sum("card_count")).alias("empty_pockets"),
        F.bool_or("merged").alias("merged"),
    )


def master_set_binders(
    sets: DataFrame, vocabulary: Vocabulary, page: PageFormat = TWELVE_POCKETS
) -> DataFrame:
    """Lay out stored sets with one pocket per known printing of a card instead of one per card."""

    def build_printings(variants: Column, index: Column) -> Column:
        known_keys = F.array_intersect(vocabulary.key_list, entries(variants))
        return F.transform(
            known_keys,
            lambda key: F.struct(
                (index.cast("long") + 1).alias("card_pos"), key.alias("key")
            ),
        )

    sets = sets.withColumn(
        "printings", F.flatten(F.transform("cards.variants", build_printings))
    )
    sets = sets.withColumn("card_count", array_size_or_zero("printings"))
    sets = checkpointed(sets.select(*SET_COLUMNS, "printings"))
    printings = sets.select(*_SET, F.posexplode("printings").alias("index", "printing"))
    return place_cards(
        printings.withColumn("card_pos", F.col("index") + 1), lay_out(sets, [page])
    ).select(
        "theme_id",
        "seq",
        "set_pos",
        "printing.card_pos",
        F.col("printing.key").alias("variant_key"),
        "page_no",
        "pocket_no",
    )


def binder_moves(checklists: Checklists, page: PageFormat = NINE_POCKETS) -> DataFrame:
    """Return the dump cards whose pocket changes when manual sets are inserted in release order."""
    ranked_sets = checklists.sets.withColumnRenamed("set_rank", "set_pos").select(
        *SET_COLUMNS, "set_key", "is_manual"
    )
    affected_themes = staged(
        ranked_sets.filter("is_manual AND card_count > 0").select("theme_id").distinct()
    )
    # Repartition and stage: the layout reads these sets several times, and they may be skewed toward one theme.
    affected_sets = staged(
        skew_safe_join(
            ranked_sets, affected_themes, ["theme_id"], "left_semi"
        ).repartition(*_SET)
    )
    versioned_sets = affected_sets.withColumn(
        "extended", F.explode(F.lit([False, True]))
    ).filter("extended OR NOT is_manual")
    is_extended = F.col("extended")
    start = F.col("start")
    shifted_sets = (
        lay_out(versioned_sets, [page], by=["theme_id", "extended"])
        .groupBy(*_SET, "capacity")
        .agg(
            F.max(F.when(~is_extended, start)).alias("old_start"),
            F.max(F.when(is_extended, start)).alias("new_start"),
        )
        .filter("old_start != new_start")
        .join(affected_sets.select(*_SET, "set_key"), _SET)
        .withColumnRenamed("set_pos", "set_rank")
    )
    old_position, new_position = (
        _page_and_pocket_columns(F.col(name) + F.col("card_rank") - 1)
        for name in ("old_start", "new_start")
    )
    shifted_cards = checklists.dump_cards.join(staged(shifted_sets), THEME_SET_KEY)
    return rank_cards(shifted_cards, checklists.set_sizes).select(
        "theme_id",
        "set_rank",
        "card_rank",
        "number",
        "name",
        old_position["page_no"].alias("old_page"),
        old_position["pocket_no"].alias("old_pocket"),
        new_position["page_no"].alias("new_page"),
        new_position["pocket_no"].alias("new_pocket"),
    )
