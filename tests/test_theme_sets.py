"""Test overlap, similarity and set cover on skewed data: cards shared by most themes, and many duplicate themes."""

import random

import pyarrow as pa
import pytest

from cardloom.operators import cover, set_tiles
from cardloom.queries import themes, themes_sql, vendor, vendor_sql
from tests.support import (
    assert_same_rows,
    day,
    dump,
    make_tables,
    make_raw_card,
    run_ahead,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(7)
    zipf_weights = [1 / rank for rank in range(1, 301)]
    card_sets = [
        {0, *rng.choices(range(300), zipf_weights, k=rng.randint(0, 25))}
        for _ in range(120)
    ]
    card_sets += [set(range(1000, 1020))] * 30
    card_sets += [set(rng.sample(range(2000, 2030), 27)) for _ in range(30)]
    card_sets += [set(range(3000 + 4 * step, 3012 + 4 * step)) for step in range(25)]
    card_sets += [{0, 1, 4000 + offset} for offset in range(20)] + [{5000}]
    rng.shuffle(card_sets)
    rows = [
        row
        for index, cards in enumerate(card_sets)
        for row in dump(f"t{index}", *(make_raw_card(str(card)) for card in cards))
    ]
    return make_tables(
        spark, tmp_path_factory.mktemp("crowded"), dump_cards=rows
    ).folder


@pytest.fixture(scope="module")
def results(request, spark, skewed_spark, crowded_dir):
    def run_query(name: str, limits: str):
        return getattr(themes, name)(
            spark if limits == "usual" else skewed_spark, crowded_dir
        ).toArrow()

    with run_ahead(
        request, test_results_equal_a_comparison_of_all_pairs, run_query
    ) as wait_for:
        yield wait_for


@pytest.mark.parametrize("limits", ["usual", "low"])
@pytest.mark.parametrize(
    "name", ["theme_overlap", "theme_families", "near_duplicate_themes"]
)
def test_results_equal_a_comparison_of_all_pairs(results, crowded_dir, name, limits):
    assert_same_rows(
        results(name=name, limits=limits),
        run_sql(crowded_dir, getattr(themes_sql, name.upper())),
    )


@pytest.fixture
def tile_sizes(tmp_path, monkeypatch):
    """Return a function that reports the number of pairs compared per tile since its previous call."""
    original_compare = set_tiles._compare
    log_dir = tmp_path / "tiles"
    seen_entries = set()
    log_dir.mkdir()

    def log_and_compare(tile, selector):
        left_count = sum(tile["is_left"].to_pylist())
        (
            log_dir
            / f"{left_count * (len(tile) - left_count)}-{tile['left_block'][0]}-{tile['right_block'][0]}"
        ).touch()
        return original_compare(tile, selector)

    def get_new_tile_sizes() -> list[int]:
        new_entries = set(log_dir.iterdir()) - seen_entries
        seen_entries.update(new_entries)
        return [int(entry.name.partition("-")[0]) for entry in new_entries]

    monkeypatch.setattr(set_tiles, "_compare", log_and_compare)
    return get_new_tile_sizes


@pytest.mark.parametrize(
    ("name", "share_compared", "growth"),
    [
        ("near_duplicate_themes", 0.02, 4),
        ("theme_families", 0.3, 3),
        ("theme_overlap", 1, 4.1),
    ],
)
def test_dense_themes_are_compared_in_bounded_tiles(
    spark, tmp_path, tile_sizes, name, share_compared, growth
):
    rng, comparison_counts = random.Random(3), []
    for theme_count in (800, 1_600):
        card_sets = [rng.sample(range(40), 20) for _ in range(theme_count - 2)]
        card_sets += [card_sets[0][:16], [*card_sets[1][:18], 40, 41]]
        rows = [
            row
            for index, cards in enumerate(card_sets)
            for row in dump(f"t{index}", *(make_raw_card(str(card)) for card in cards))
        ]
        data_dir = make_tables(
            spark, tmp_path / str(theme_count), dump_cards=rows
        ).folder
        assert_same_rows(
            getattr(themes, name)(spark, data_dir),
            run_sql(data_dir, getattr(themes_sql, name.upper())),
        )
        pairs_per_tile = tile_sizes()
        assert max(pairs_per_tile) <= 300**2
        comparison_counts.append(sum(pairs_per_tile))
    assert comparison_counts[1] <= min(
        share_compared * 1_600**2, growth * comparison_counts[0]
    )


def test_overlap_prunes_candidates_that_cannot_rank_in_top_three(
    spark, tmp_path, tile_sizes
):
    rng = random.Random(5)
    card_sets = [
        rng.sample(range(80), size) for size in (4, 16, 70) for _ in range(300)
    ]
    rows = [
        row
        for index, cards in enumerate(card_sets)
        for row in dump(f"t{index}", *(make_raw_card(str(card)) for card in cards))
    ]
    data_dir = make_tables(spark, tmp_path, dump_cards=rows).folder
    assert_same_rows(
        themes.theme_overlap(spark, data_dir),
        run_sql(data_dir, themes_sql.THEME_OVERLAP),
    )
    assert sum(tile_sizes()) <= 0.4 * len(card_sets) ** 2


@pytest.mark.parametrize("is_left", [True, False])
def test_tile_with_one_empty_side_returns_no_pairs(is_left):
    tile = pa.table(
        {"is_left": [is_left], "set": ["a"], "need": [1.0], "items": [["1", "2"]]}
    )
    for selector in (
        set_tiles.every_pair,
        set_tiles.make_top_k_selector(3),
        set_tiles.spanning_pairs,
    ):
        assert len(set_tiles._compare(tile, selector)) == 0


@pytest.mark.parametrize("name", ["theme_overlap", "near_duplicate_themes"])
def test_oversized_themes_fall_back_to_per_card_counting(
    skewed_spark, crowded_dir, monkeypatch, name
):
    monkeypatch.setattr(set_tiles, "LISTED_ITEMS", 12)
    assert_same_rows(
        getattr(themes, name)(skewed_spark, crowded_dir),
        run_sql(crowded_dir, getattr(themes_sql, name.upper())),
    )


def test_alias_suggestions_use_tiles_for_shared_match_keys(spark, tmp_path, tile_sizes):
    rng = random.Random(4)
    set_card_pairs = [
        (index, str(number))
        for index in range(600)
        for number in rng.sample(range(40), 12)
    ]
    records = [
        {
            "record_id": record_id,
            "fetched_at": day(0),
            "card_id": str(record_id),
            **make_raw_card(number, set_id=f"s{index}"),
        }
        for record_id, (index, number) in enumerate(set_card_pairs[:3_600])
    ]
    products = [
        {
            "set_name": f"V{index}",
            "product_name": "Zibbet",
            "number_raw": number,
            "pulled_at": day(0),
        }
        for index, number in set_card_pairs[3_600:]
    ]
    data_dir = make_tables(
        spark, tmp_path, catalog_cards=records, vendor_products=products
    ).folder
    assert_same_rows(
        vendor.suggest_set_aliases(spark, data_dir),
        run_sql(data_dir, vendor_sql.SUGGEST_SET_ALIASES),
    )
    assert len(tile_sizes()) > 1


def test_theme_cover_matches_reference_when_candidate_list_shrinks(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(cover, "_MAX_COMBINATIONS", 60)
    assert_same_rows(
        themes.theme_cover(spark, crowded_dir),
        run_sql(crowded_dir, themes_sql.THEME_COVER),
    )


def test_theme_cover_stops_when_no_theme_adds_a_card(spark, tmp_path):
    cards = dump(
        "b", make_raw_card("1", set_id="a1"), make_raw_card("11", set_id="a")
    ) + dump("a", make_raw_card("1"), make_raw_card("1"))
    assert to_sorted_tuples(
        themes.theme_cover(spark, make_tables(spark, tmp_path, dump_cards=cards).folder)
    ) == [(1, "b", 2, 2)]
