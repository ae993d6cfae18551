"""Validate approximate and sampling queries against exact results."""

from collections import Counter, defaultdict

import pytest

from cardloom.queries import audits, audits_sql, orders, orders_sql, vendor, vendor_sql
from tests.support import run_sql, sample_dir, to_sorted_tuples


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = to_sorted_tuples(run_sql(data_dir, audits_sql.EXACT_DISTINCT_CARDS))
    estimated = to_sorted_tuples(audits.approx_distinct_cards(spark, data_dir))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_delay_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    delays = defaultdict(list)
    for series, hours in to_sorted_tuples(run_sql(data_dir, vendor_sql.LISTING_DELAYS)):
        delays[series].append(hours)
    actual = to_sorted_tuples(vendor.approx_listing_delay(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (series, len(hours)) for series, hours in delays.items()
    ]
    for series, card_count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays[series]
            assert (
                sum(hours < value for hours in delays[series]) / card_count
                <= probability + 0.01
            )
            assert (
                sum(hours <= value for hours in delays[series]) / card_count
                >= probability - 0.01
            )


def test_review_sample_is_deterministic_subset_with_expected_stratum_sizes(
    spark, skewed_spark, data_dir
):
    population = to_sorted_tuples(run_sql(data_dir, orders_sql.MATCH_STRATA))
    sample = to_sorted_tuples(orders.match_review_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[2:4] for row in sample) == {
        row[2:4]: min(25, row[4]) for row in population
    }
    assert (
        to_sorted_tuples(orders.match_review_sample(skewed_spark, data_dir)) == sample
    )
