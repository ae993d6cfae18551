"""Tests for the models: held-out accuracy, plus label leakage, coverage and determinism on edge-case data."""

import re
from collections import Counter, defaultdict

import pytest

from cardloom.learning import votes
from cardloom.learning.set_codes import predict_code_schemes
from cardloom.learning.votes import VotingContext, predict_by_vote
from cardloom.queries import predictions
from cardloom.sources.tables import Tables
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    day,
    make_tables,
    make_raw_card,
    run_sql,
    sample_dir,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    ("query", "share_of_baseline_errors"),
    [
        (predictions.learn_missing_variants, 0.35),
        (predictions.learn_missing_rarity, 0.35),
        (predictions.attribute_illustrators, 0.6),
    ],
)
def test_card_models_outperform_majority_class_baseline(
    spark, query, share_of_baseline_errors
):
    labeled = [
        row
        for row in to_sorted_tuples(query(spark, sample_dir("sf0.01")))
        if row[1] is not None
    ]
    baseline_errors = len(labeled) - max(
        Counter(label for _, label, _, _ in labeled).values()
    )
    assert (
        sum(label != predicted for _, label, predicted, _ in labeled)
        <= share_of_baseline_errors * baseline_errors
    )


@pytest.mark.parametrize(
    ("query", "other_label"),
    [
        (
            predictions.learn_missing_variants,
            {"market": {"prices": [("cosmosHolofoil", "{}")]}},
        ),
        (predictions.learn_missing_rarity, {"rarity": "Unheard Of"}),
        (predictions.attribute_illustrators, {"artist": "Nobody Else"}),
    ],
)
def test_predicts_every_card_without_label_leakage(
    spark, skewed_spark, awkward_dir, tmp_path, query, other_label
):
    records = generate_edge_case_tables()["catalog_cards"]
    relabeled = [
        record | other_label if record["card_id"] == "hot" else record
        for record in records
    ]
    before = {
        card_id: rest for card_id, *rest in to_sorted_tuples(query(spark, awkward_dir))
    }
    after = {
        card_id: rest
        for card_id, *rest in to_sorted_tuples(
            query(
                skewed_spark,
                make_tables(spark, tmp_path, catalog_cards=relabeled).folder,
            )
        )
    }

    assert before.keys() == {record["card_id"] for record in records}
    assert all(
        predicted and 0 <= confidence <= 1
        for _, predicted, confidence in before.values()
    )
    assert before["hot"][0] != after["hot"][0] and before["hot"][1:] == after["hot"][1:]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ("'a', NULL", [None, "a"]),
        ("'a', 'b'", ["b", "a"]),
        ("'b', 'b', 'a'", ["a", "a", "b"]),
        ("'a', 'a', 'b'", ["a", "a", "a"]),
    ],
)
def test_falls_back_to_leave_one_out_majority_label_without_votes(
    spark, labels, expected
):
    examples_df = spark.sql(f"SELECT posexplode(array({labels})) AS (id, color)")
    assert [
        row[2]
        for row in to_sorted_tuples(
            predict_by_vote(examples_df, ["id"], "color", [VotingContext(1, ["id"])])
        )
    ] == expected


def test_product_matcher_outperforms_product_name_baseline(spark):
    rows = to_sorted_tuples(
        predictions.learn_product_matcher(spark, sample_dir("sf0.01")),
        "known_name",
        "predicted_name",
        "product_name",
    )
    labeled = [row for row in rows if row[0] is not None]
    assert sum(label != predicted for label, predicted, _ in labeled) <= 0.15 * sum(
        label != name for label, _, name in labeled
    )


def test_product_matcher_uses_names_and_ignores_card_number(spark, tmp_path):
    names = ["Zérneval", "Owl (A)", "Owl (B)", "Mottle", "Mottla", "Kettle", "Kettle"]
    records = [
        {
            "record_id": index,
            "card_id": f"c{index}",
            "fetched_at": day(0),
            **make_raw_card(str(index), name),
        }
        for index, name in enumerate(names)
    ]

    def predict(subdir, mottl_number):
        numbers_by_name = {
            "ZERNEVAL - 000/007 [Staff]": "000",
            "Owl (B) (Promo)": "2",
            "Mottl": mottl_number,
            "Ketle": None,
            None: "5",
        }
        products = [
            {
                "set_name": "s",
                "product_name": name,
                "number_raw": number_raw,
                "pulled_at": day(0),
            }
            for name, number_raw in numbers_by_name.items()
        ]
        products.append(
            {
                "set_name": "elsewhere",
                "product_name": "Owl",
                "number_raw": "1",
                "pulled_at": day(0),
            }
        )
        aliases = [
            {"vendor_set_name": "s", "set_id": "A1"},
            {"vendor_set_name": "elsewhere", "set_id": "z9"},
        ]
        tables = make_tables(
            spark,
            tmp_path / subdir,
            catalog_cards=records,
            vendor_products=products * 2,
            set_aliases=aliases,
        )
        return to_sorted_tuples(
            predictions.learn_product_matcher(spark, tables.folder),
            "product_name",
            "predicted_name",
            "confidence",
        )

    predicted = predict("one", "3")
    assert [name for _, name, _ in predicted] == [
        "Kettle",
        "Kettle",
        "Mottla",
        "Owl (B)",
        "Zérneval",
    ]
    assert predict("other", "No. 0")[2] == predicted[2]


def test_predicts_shared_codes_for_held_out_sets(spark):
    tables = Tables(spark, sample_dir("sf0.1"))
    labeled_sets_df = predict_code_schemes(
        tables["catalog_cards"], tables["set_aliases"], tables["set_codes"]
    ).filter("set_code IS NOT NULL")
    confident_rows = to_sorted_tuples(
        labeled_sets_df.filter("confidence > 0.5"), "set_code", "guessed_code"
    )
    assert len(confident_rows) > 100
    assert sum(code == predicted for code, predicted in confident_rows) >= 0.9 * len(
        confident_rows
    )


def test_predicts_codes_using_scheme_of_similar_sets(spark, tmp_path):
    codes_by_set = {
        "p1": "PX",
        "p2": "PX",
        "p3": "PX",
        "p4": "",
        "sw1": "SW01",
        "sw2": "SW02",
        "sw3": None,
    }
    records = [
        {
            "card_id": set_id,
            **make_raw_card(
                set_id=set_id,
                set_name=f"{set_id} Club Promos" if "p" in set_id else set_id,
            ),
        }
        for set_id in codes_by_set
    ]
    codes = [
        {"set_id": set_id.upper(), "set_code": code}
        for set_id, code in codes_by_set.items()
    ]
    aliases = [{"vendor_set_name": "New Club Promos", "set_id": "p5"}]
    tables = make_tables(
        spark,
        tmp_path,
        catalog_cards=[*records, make_raw_card(set_id=None)],
        set_codes=codes,
        set_aliases=aliases,
    )
    assert to_sorted_tuples(
        predictions.guess_set_codes(spark, tables.folder),
        "set_key",
        "guessed_code",
        "scheme",
    ) == [
        ("p4", "PX", "shared_code"),
        ("p5", "PX", "shared_code"),
        ("sw3", "SW03", "padded_id"),
    ]


def recommendations(spark, data_dir):
    """Return each collector's ranked recommendations, held-out theme and training themes."""
    ranked_themes = defaultdict(list)
    scores = defaultdict(list)
    held_out_themes = {}
    training_themes = defaultdict(set)
    for collector, rank, theme_id, score, held_out in to_sorted_tuples(
        predictions.recommend_themes(spark, data_dir)
    ):
        ranked_themes[collector].append(theme_id)
        scores[collector].append(score)
        held_out_themes[collector] = held_out
        assert rank == len(ranked_themes[collector]) and score == min(scores[collector])
    started_themes = defaultdict(list)
    for collector, _, theme_id in to_sorted_tuples(
        run_sql(
            data_dir,
            "SELECT collector_id, min(marked_at), theme_id FROM box_marks GROUP BY ALL",
        )
    ):
        started_themes[collector].append(theme_id)
    for collector, theme_ids in started_themes.items():
        expected_held_out = theme_ids[-1] if len(theme_ids) >= 3 else None
        assert held_out_themes.get(collector, expected_held_out) == expected_held_out
        training_themes[collector] = set(theme_ids) - {expected_held_out}
    return ranked_themes, held_out_themes, training_themes


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark):
    ranked_themes, held_out_themes, training_themes = recommendations(
        spark, sample_dir("sf0.01")
    )
    collector_counts = Counter(
        theme_id for theme_ids in training_themes.values() for theme_id in theme_ids
    )
    popular_themes = sorted(
        collector_counts, key=lambda theme_id: (-collector_counts[theme_id], theme_id)
    )
    eval_collectors = [
        collector for collector in held_out_themes if held_out_themes[collector]
    ]
    hits = sum(
        held_out_themes[collector] in ranked_themes[collector]
        for collector in eval_collectors
    )
    baseline_hits = sum(
        held_out_themes[collector]
        in [t for t in popular_themes if t not in training_themes[collector]][:5]
        for collector in eval_collectors
    )
    assert len(eval_collectors) >= 30 and hits - baseline_hits >= 0.3 * len(
        eval_collectors
    )


def test_recommends_up_to_five_unseen_themes_per_collector(
    spark, skewed_spark, awkward_dir
):
    ranked_themes, _, training_themes = recommendations(spark, awkward_dir)
    known_themes = set().union(*training_themes.values())
    for collector, theme_ids in training_themes.items():
        assert set(ranked_themes[collector]) <= known_themes - theme_ids
        assert len(set(ranked_themes[collector])) == min(
            5, len(known_themes - theme_ids)
        )
    skewed_ranked_themes, _, _ = recommendations(skewed_spark, awkward_dir)
    assert all(
        skewed_ranked_themes[collector] == ranked_themes[collector]
        for collector in training_themes
    )


def test_context_member_rows_have_no_string_columns(spark, monkeypatch):
    dtypes, original_ballots = set(), votes._ballots

    def capture_dtypes(members, contexts):
        dtypes.update(dtype for _, dtype in members.dtypes)
        return original_ballots(members, contexts)

    monkeypatch.setattr(votes, "_ballots", capture_dtypes)
    examples_df = spark.sql(
        "SELECT posexplode(array('é', 'z', NULL)) AS (id, color), 1 AS shape"
    )
    predicted = to_sorted_tuples(
        predict_by_vote(examples_df, ["id"], "color", [VotingContext(1, ["shape"])])
    )
    assert predicted == [
        (0, "é", "z", 0.5),
        (1, "z", "é", 0.5),
        (2, None, "z", 0.333333),
    ]
    assert dtypes and not any("string" in dtype for dtype in dtypes)


@pytest.mark.parametrize(
    "query", [predictions.learn_missing_variants, predictions.learn_missing_rarity]
)
def test_vote_aggregation_partitions_scale_with_card_count(
    spark, awkward_dir, monkeypatch, query
):
    expected = to_sorted_tuples(query(spark, awkward_dir))
    partition_counts = []
    original_winners = votes._winners
    monkeypatch.setattr(votes, "_MEMBERS_PER_TASK", len(expected) / 4)
    monkeypatch.setattr(
        votes,
        "_winners",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_winners(df),
    )
    assert to_sorted_tuples(query(spark, awkward_dir)) == expected
    assert partition_counts[0] >= 20


def test_uses_shuffled_hash_join_unless_contexts_exceed_limit(
    spark, awkward_dir, monkeypatch, capsys
):
    original_ballots = votes._ballots
    results = []
    join_strategies = []
    monkeypatch.setattr(
        votes,
        "_ballots",
        lambda members, contexts: members.explain()
        or original_ballots(members, contexts),
    )
    for limit in (1_000_000, 0):
        monkeypatch.setattr(votes, "_HASHED_CONTEXTS", limit)
        results.append(
            to_sorted_tuples(predictions.learn_missing_rarity(spark, awkward_dir))
        )
        join_strategies.append(
            re.findall(r"(\w+Join) \[context#", capsys.readouterr().out)
        )
    assert join_strategies == [["ShuffledHashJoin"], ["SortMergeJoin"]]
    assert results[0] == results[1]
