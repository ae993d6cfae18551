import random
from collections import defaultdict

import pytest

from cardloom.operators import binders
from cardloom.operators.documents import normalize_stored_sets
from cardloom.plans.binders import build_binders, require_layouts
from cardloom.queries import binders as queries
from cardloom.queries import binders_sql
from tests.support import (
    assert_same_rows,
    make_df,
    make_tables,
    run_sql,
    to_sorted_tuples,
)

# Maps a binder's set sizes to the expected card count per page. Consecutive sets belong to different series.
EXPECTED_PAGINATIONS = {
    (1,): [1],
    (10,): [9, 1],
    (6, 4): [9, 1],
    (7, 2): [7, 2],
    (8, 2): [8, 2],
    (7, 1): [8],
    (8, 1): [9],
    (9, 1): [9, 1],
    (6, 1, 3): [7, 3],
    (7, 0, 2): [9],
    (7, 1, 0): [8],
    (3, 130, 2): [9] * 14 + [7, 2],
    (16, 17, 1, 1): [9, 7, 9, 8, 2],
}


def make_alternating_sets(theme_id: str, sizes) -> list[dict]:
    return [
        {
            "theme_id": theme_id,
            "set_pos": index,
            "series": "aA"[index % 2],
            "cards": [{"num": "1"}] * size,
        }
        for index, size in enumerate(sizes)
    ]


def test_pagination_breaks_early_on_new_series_and_backfills_single_trailing_card(
    either_spark,
):
    rows = [
        row
        for sizes in [*EXPECTED_PAGINATIONS, (0,)]
        for row in make_alternating_sets(str(sizes), sizes)
    ]
    pages = binders.binder_pages(
        binders.lay_out(
            normalize_stored_sets(make_df(either_spark, "checklist_sets", rows))
        )
    )
    actual = defaultdict(list)
    for theme_id, _, card_count in to_sorted_tuples(
        pages, "theme_id", "page_no", "card_count"
    ):
        actual[theme_id].append(card_count)
    assert actual == {
        str(sizes): card_counts for sizes, card_counts in EXPECTED_PAGINATIONS.items()
    }


def test_multilevel_fold_matches_sequential_layout(skewed_spark, tmp_path):
    sizes = random.Random(2).choices([1, 1, 2, 3, 7], k=400)
    tables = make_tables(
        skewed_spark, tmp_path, checklist_sets=make_alternating_sets("long", sizes)
    )
    expected = run_sql(tables.folder, binders_sql.PAD_POCKETS)
    assert_same_rows(queries.pad_pockets(skewed_spark, tables.folder), expected)


def test_rerun_overwrites_layouts_and_pads_selected_grid(spark, tmp_path):
    build_binders(
        make_df(spark, "checklist_sets", make_alternating_sets("gone", [3])),
        str(tmp_path),
    )
    pockets, pages = build_binders(
        make_df(spark, "checklist_sets", make_alternating_sets("t", [1, 2, 2])),
        str(tmp_path),
        binders.FOUR_POCKETS,
    )
    assert to_sorted_tuples(pages, "theme_id", "page_label", "eras") == [
        ("t", "Page 1 / 2", "a  ·  A"),
        ("t", "Page 2 / 2", "a"),
    ]
    assert to_sorted_tuples(pockets, "page_no", "grid_row", "grid_col", "seq") == [
        (1, 1, 1, 1),
        (1, 1, 2, 2),
        (1, 2, 1, 3),
        (1, 2, 2, None),
        (2, 1, 1, 4),
        (2, 1, 2, 5),
        (2, 2, 1, None),
        (2, 2, 2, None),
    ]
    with pytest.raises(RuntimeError, match="gone"):
        require_layouts(
            normalize_stored_sets(
                make_df(spark, "checklist_sets", make_alternating_sets("gone", [3]))
            ),
            pockets,
        )


def test_page_format_rejects_min_fill_above_capacity():
    with pytest.raises(ValueError):
        binders.PageFormat(2, 2, min_fill=5)


def test_binder_moves_materializes_sets_of_growing_themes_once_before_layout(
    spark, awkward_dir, monkeypatch
):
    plans, original_lay_out = [], binders.lay_out

    def lay_out_spy(sets, *args, **kwargs):
        plans.append(sets._jdf.queryExecution().optimizedPlan().toString())
        return original_lay_out(sets, *args, **kwargs)

    monkeypatch.setattr(binders, "lay_out", lay_out_spy)
    assert_same_rows(
        queries.binder_moves(spark, awkward_dir),
        run_sql(awkward_dir, binders_sql.BINDER_MOVES),
    )
    assert len(plans) == 1 and "Join" not in plans[0]
