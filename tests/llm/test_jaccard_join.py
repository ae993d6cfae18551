import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import jaccard_join
from cardloom.llm.arrays import lengths_to_offsets
from cardloom.llm.jaccard_join import jaccard_components
from cardloom.llm.sparse_product import overlap_counts
from cardloom.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import to_sorted_tuples


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"aAbÉé\0 \v\x1c ", " a ", "long" * 4])).map(
            "".join
        )
    ),
    st.integers(1, 5),
)
def test_shingle_hashes_preserve_set_and_intersection_sizes(texts, width):
    hashes, offsets = Words.of(pa.array(texts, pa.string())).shingle_sets(width)
    actual = [hashes[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    expected = [shingles(text, width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert [len({*left} & {*right}) for left in actual for right in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_overlap_counts_sum_dense_and_sparse_columns():
    rng = random.Random(1)
    sets = [
        {*rng.sample(range(20), 10), *rng.sample(range(20, 3_000), 40)}
        for _ in range(150)
    ]
    shingle_ids = np.concatenate([list(ids) for ids in sets])
    offsets = lengths_to_offsets(list(map(len, sets)))
    counts = overlap_counts(shingle_ids, offsets, slice(0, 70), slice(70, 150))
    assert counts.tolist() == [
        [len(left & right) for right in sets[70:]] for left in sets[:70]
    ]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50)])
def test_components_and_link_counts_match_brute_force(session, width, percent):
    rng = random.Random(2)
    original = random_text(rng, 100)
    boilerplate = random_text(rng, 40)
    long_text = random_text(rng, 20_000)
    chain = [random_text(rng, 70)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # Sharing 17 of 20 shingles exactly meets the 85% threshold; sharing 16 does not.
    borderline = [
        " ".join(f"w{word_id}" for word_id in word_ids)
        for word_ids in (range(23), range(20), range(4, 23))
    ]
    texts = [
        *chain,
        *borderline,
        *[original] * 20,
        *(apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(50)),
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(30)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        "Two\twords",
        "two WORDS",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, original)]

    sets = [shingles(text, width) for _, text in rows]
    expected = {
        (doc_id, len(shingle_set), component_id, num_links, doc_id == component_id)
        for (doc_id, _), shingle_set, component_id, num_links in zip(
            rows, sets, *components(sets, percent)
        )
    }
    docs_df = documents(session, rows + rows[:3])
    actual = jaccard_components(
        docs_df, width, percent / 100, block_rows=16, shard_bytes=50_000
    )
    actual = to_sorted_tuples(
        actual, "doc_id", "n_shingles", "component_id", "n_links", "is_first"
    )
    assert len(actual) == len(rows) and set(actual) == expected


def test_counts_links_in_large_near_duplicate_cluster_without_block_multiplication(
    spark, monkeypatch
):
    def tile_members_spy(*args):
        members_df = original_tile_members(*args)
        tile_row_counts.append(members_df.count())
        return members_df

    rng = random.Random(3)
    original_tile_members = jaccard_join._tile_members
    tile_row_counts = []
    monkeypatch.setattr(jaccard_join, "_tile_members", tile_members_spy)
    original = random_text(rng, 200)
    result_df = jaccard_components(
        documents(
            spark,
            (
                (doc_id, apply_random_edits(rng, original, 1))
                for doc_id in range(16_000)
            ),
        )
    )
    assert to_sorted_tuples(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 15_999, 16_000)
    ]
    # Comparing every pair of blocks would replicate each document to 16 tiles.
    assert tile_row_counts[0] < 2 * 16_000
