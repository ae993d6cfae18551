"""Compare built-in queries that have exact results with their reference SQL, and check all physical plans."""

import importlib
import importlib.util
import json
import re
import time

import pytest

from cardloom.cli import get_named_queries
from tests.support import assert_same_rows, run_ahead, run_sql, sample_dir

QUERIES = get_named_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def earlier_events() -> float:
    """Return the cutoff in epoch milliseconds for excluding other modules' plans from the event log."""
    return time.time() * 1000


@pytest.fixture(scope="module")
def results(request, spark, skewed_spark, awkward_dir, earlier_events):
    datasets = {
        "sample": (spark, sample_dir("sf0.01")),
        "awkward": (skewed_spark, awkward_dir),
    }

    def run_query_and_reference(name: str, data: str):
        session, data_dir = datasets[data]
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            data_dir, get_reference_sql(name)
        )

    with run_ahead(
        request, test_query_matches_sql, run_query_and_reference
    ) as wait_for_result:
        yield wait_for_result


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(results, name, data):
    actual, expected = results(name=name, data=data)
    assert len(expected) > 0
    assert_same_rows(actual, expected)


def test_only_approximate_sampling_and_model_queries_lack_reference_sql():
    assert {name for name in QUERIES if name not in QUERIES_WITH_SQL} == {
        "approx_distinct_cards",
        "approx_listing_delay",
        "match_review_sample",
        "learn_missing_variants",
        "learn_missing_rarity",
        "attribute_illustrators",
        "learn_product_matcher",
        "guess_set_codes",
        "recommend_themes",
    }


def test_plans_avoid_cross_joins_unexpected_python_udfs_and_single_partition_sorts(
    spark, earlier_events, results, event_log_dir
):
    QUERIES["build_collector_kits"](spark, sample_dir("sf0.001"))
    with next(event_log_dir.glob("[!.]*")).open(encoding="utf-8") as log:
        start_events = [
            json.loads(line)
            for line in log
            if "SQLExecutionStart" in line[:100] and line.endswith("\n")
        ]
    start_events = [event for event in start_events if event["time"] >= earlier_events]
    assert start_events
    for event in start_events:
        plan = event["physicalPlanDescription"]
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|InPandas", plan
        )
        for python_node in re.findall("(?:EvalPython|InArrow).*", plan):
            assert re.search("_line#|_count_values|left_block#", python_node)
        assert not has_single_partition_sort(event["sparkPlanInfo"])


def has_single_partition_sort(node: dict) -> bool:
    has_single_partition_input = any(
        child["simpleString"].startswith("Exchange SinglePartition")
        for child in node["children"]
    )
    return (node["nodeName"] == "Sort" and has_single_partition_input) or any(
        has_single_partition_sort(child) for child in node["children"]
    )
