import random
import re
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import queries
from cardloom.llm.lyndon import lyndon_groups
from cardloom.llm.periodic_runs import find_runs, find_runs_in_batch
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sha256,
)
from tests.support import to_sorted_tuples

# Repeat blocks recursively to generate overlapping and nested runs.
REPETITIVE_TEXTS = st.recursive(
    st.lists(st.sampled_from(["a ", "b\t", "A\r\n", "é\xa0 "]), max_size=3).map(
        "".join
    ),
    lambda inner: st.tuples(
        st.lists(inner, max_size=3).map("".join), st.integers(1, 5)
    ).map(lambda p: p[0] * p[1]),
    max_leaves=6,
).filter(lambda text: len(text) < 800)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_periodic_runs(
    words: Sequence[str], min_words: int = 6, min_exponent: int = 4
) -> list[tuple[int, int, int]]:
    """Find (start, length, period) runs by brute force, keeping the smallest period for each span."""
    periods = {}
    for period in range(1, len(words) // min_exponent + 1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda pos: words[pos] == words[pos + period]
        ):
            positions = list(positions)
            if is_match and len(positions) + period >= max(
                min_words, min_exponent * period
            ):
                periods.setdefault((positions[0], len(positions) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: Sequence[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def reference_report(words: Sequence[str]) -> tuple:
    runs = reference_periodic_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    return (
        len(runs),
        *([*longest, 1000 * longest[1] // longest[2]] if runs else [None] * 4),
        sha256(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256(collapsed(words, runs)),
    )


@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | REPETITIVE_TEXTS.map(lambda text: [ord(w[0]) for w in words_of(text)])
)
def test_lyndon_groups_finds_longest_words_and_groups_duplicates(symbols):
    lengths, groups = lyndon_groups(np.array(symbols, int))
    ends = [
        next(
            end
            for end in range(start + 1, len(symbols) + 1)
            if symbols[end:] < symbols[start:]
        )
        for start in range(len(symbols))
    ]
    roots = [tuple(symbols[start:end]) for start, end in enumerate(ends)]
    assert lengths.tolist() == list(map(len, roots))
    assert len(set(groups)) == len(set(roots)) == len(set(zip(groups, roots)))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(REPETITIVE_TEXTS, max_size=4),
    st.sampled_from([(2, 2), (3, 3), (6, 4), (9, 2)]),
)
def test_finds_all_runs_without_crossing_document_boundaries(texts, thresholds):
    actual = find_runs_in_batch(
        pa.array(texts, pa.string()),
        min_words=thresholds[0],
        min_exponent=thresholds[1],
    ).to_pylist()
    expected = [
        (reference_periodic_runs(words, *thresholds), words)
        for words in map(words_of, texts)
    ]
    assert [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in actual
    ] == [(runs, collapsed(words, runs)) for runs, words in expected]


def test_finds_all_squares_in_fibonacci_word():
    previous, words = ["a"], ["a", "b"]
    while len(words) < 600:
        previous, words = words, words + previous
    (actual,) = find_runs_in_batch(
        pa.array([" ".join(words)]), min_words=2, min_exponent=2
    ).to_pylist()
    assert [tuple(run.values()) for run in actual["runs"]] == reference_periodic_runs(
        words, 2, 2
    )


def test_find_runs_handles_edge_cases_and_preserves_columns(session):
    block = " ".join(map(str, range(30_000)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, f"x {' '.join([block] * 4)} 0 y"),
        (8, "ha " * 200_000),
        *[(9, "a b " * 4)] * 2,
    ]
    docs = documents(session, rows).withColumnRenamed("score", "runs")
    result_df = find_runs(docs)
    assert result_df.columns == [*docs.columns, "collapsed"]
    assert sorted(
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed)
        for row in result_df.collect()
    ) == [
        *(
            (doc_id, [], " ".join(words_of(text)))
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (7, [(1, 120_001, 30_000)], f"x {block} y"),
        (8, [(0, 200_000, 1)], "ha"),
        *[(9, [(0, 8, 2)], "a b")] * 2,
    ]
    assert set(
        to_sorted_tuples(result_df, "row", "found", CONFLICTING_COLUMN_NAMES[-1])
    ) == {("own",) * 3}
    assert find_runs(documents(session, [])).collect() == []
    with pytest.raises(ValueError, match="two periods"):
        find_runs(docs, min_exponent=1)


def test_summary_reports_first_longest_run(session):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 4 + "c " * 8,
        ("x " * 7 + "y ") * 5,
        "a a a a a",
    ]
    texts += [
        f"{random_text(rng, 9)} " + f"{random_text(rng, size)} " * rng.randint(3, 7)
        for size in range(1, 40)
    ]
    assert to_sorted_tuples(
        queries.summarize_periodic_runs(documents(session, enumerate(texts)))
    ) == [
        (doc_id, *reference_report(words_of(text))) for doc_id, text in enumerate(texts)
    ]
