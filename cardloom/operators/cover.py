"""Greedy maximum coverage: select the few themes that cover the most cards, to prioritize manual review."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import skew_safe_join
from cardloom.workspace import staged

# Shortlisted themes must fit in a 64-bit bitmask. The table of card counts per bitmask is capped in size.
_SHORTLIST = 62
_MAX_COMBINATIONS = 200_000
_COVER_SCHEMA = pa.schema(
    [
        ("pick_no", pa.int64()),
        ("theme_id", pa.string()),
        ("new_cards", pa.int64()),
        ("covered_cards", pa.int64()),
    ]
)


def greedy_theme_cover(memberships: DataFrame, max_picks: int = 20) -> DataFrame:
    """Greedily select the theme that covers the most new cards at each step, breaking ties by smallest id.

    Each pass over the data can yield multiple picks. It shortlists the themes with the most uncovered cards
    and collects a size-bounded table of card counts per combination of shortlisted themes. Marginal gains
    never increase, so a pick from that table is exact as long as it beats the best theme outside the shortlist.
    """
    uncovered = memberships
    selected_gains: dict[str, int] = {}
    while len(selected_gains) < max_picks:
        if selected_gains:
            covered = (
                uncovered.filter(F.col("theme_id").isin(list(selected_gains)))
                .select("card")
                .distinct()
            )
            uncovered = staged(
                skew_safe_join(uncovered, covered, ["card"], "left_anti")
            )
        candidates = (
            uncovered.groupBy("theme_id")
            .count()
            .orderBy(F.desc("count"), "theme_id")
            .take(_SHORTLIST + 1)
        )
        if not candidates:
            break
        selected_gains.update(
            _get_guaranteed_picks(
                uncovered, candidates, max_picks - len(selected_gains)
            )
        )

    columns = [
        range(1, len(selected_gains) + 1),
        selected_gains.keys(),
        selected_gains.values(),
        accumulate(selected_gains.values()),
    ]
    return memberships.sparkSession.createDataFrame(
        pa.table([list(column) for column in columns], schema=_COVER_SCHEMA)
    )


def _get_guaranteed_picks(
    memberships: DataFrame,
    candidates: list[tuple[str, int]],
    max_picks: int,
    length: int = _SHORTLIST,
) -> list[tuple[str, int]]:
    """Return the next greedy picks that are guaranteed to come from the first ``length`` candidates.

    ``candidates`` holds (theme, gain) pairs in descending order of gain.
    """
    shortlist = sorted(theme for theme, _ in candidates[:length])
    bit_index = F.array_position(F.lit(shortlist), F.col("theme_id")).cast("int") - 1
    theme_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    combinations = (
        memberships.filter(F.col("theme_id").isin(shortlist))
        .groupBy("card")
        .agg(F.bit_or(theme_bit).alias("themes"))
        .groupBy("themes")
        .count()
        .limit(_MAX_COMBINATIONS + 1)
        .toArrow()
    )
    if len(combinations) > _MAX_COMBINATIONS:
        return _get_guaranteed_picks(memberships, candidates, max_picks, length // 2)

    incidence_matrix = (
        combinations["themes"].to_numpy()[None, :] >> np.arange(len(shortlist))[:, None]
    ) & 1
    uncovered_counts = combinations["count"].to_numpy()
    picks: list[tuple[str, int]] = []
    while len(picks) < max_picks and uncovered_counts.any():
        gains = incidence_matrix @ uncovered_counts
        best_index = int(gains.argmax())
        theme, gain = shortlist[best_index], int(gains[best_index])
        if any(
            (-upper_bound, excluded_theme) < (-gain, theme)
            for excluded_theme, upper_bound in candidates[length:]
        ):
            break
        picks.append((theme, gain))
        uncovered_counts = uncovered_counts * (1 - incidence_matrix[best_index])
    return picks
