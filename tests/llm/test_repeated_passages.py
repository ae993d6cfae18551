import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm.arrays import unpack_binary
from cardloom.llm.minimizers import split_by_minimizers
from cardloom.llm.repeated_passages import remove_repeats
from cardloom.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, random_text
from tests.support import to_sorted_tuples

BYTE_STRINGS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=80).map(bytes)


@settings(deadline=None, database=None, max_examples=300)
@given(BYTE_STRINGS, st.integers(1, 100), st.randoms(use_true_random=True))
def test_suffix_order_and_common_prefix_lengths_match_brute_force(text, depth, rng):
    data = np.frombuffer(text, np.uint8)
    sample_rate = rng.choice([0.3, 1])
    mask = np.array([rng.random() < sample_rate for _ in text], bool)
    order = sort_suffixes(data, mask, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == np.flatnonzero(mask).tolist() and prefixes == sorted(
        prefixes
    )
    expected_lengths = [
        sum(left[:size] == right[:size] for size in range(1, len(left) + 1))
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert common_prefix_lengths(data, order, depth).tolist() == expected_lengths


@settings(deadline=None, database=None)
@given(st.lists(BYTE_STRINGS, min_size=1), st.integers(1, 14), st.integers(0, 8))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, seed_bytes, extra_bytes
):
    window, (data, offsets) = seed_bytes + extra_bytes, unpack_binary(
        pa.array(texts * 2)
    )
    anchors, covered = {}, []
    for _, start, size, anchor, _ in zip(
        *split_by_minimizers(data, offsets, window, seed_bytes)
    ):
        for pos in range(start, start + size - window + 1):
            covered.append(pos)
            assert (
                anchors.setdefault(data[pos : pos + window].tobytes(), anchor) == anchor
            )
    assert covered == [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - window + 1)
    ]


def test_removes_exactly_the_repeated_windows_with_skewed_anchors(session):
    rng, window = random.Random(1), 60
    passage = random_text(rng, 25)
    original = random_text(rng, 200)
    full_window = "0123456789" * 6
    too_short = "9876543210" * 5 + "987654321"
    texts = [
        f"{random_text(rng, 15)} {passage} {random_text(rng, 15)}" for _ in range(40)
    ]
    texts += [
        original,
        original,
        *(apply_random_edits(rng, original, 12) for _ in range(5)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{too_short}>",
        f"[{too_short}]",
        "Z" * 60,
        "Y" * 61,
        "é" * 3_000,
        f"x{'word ' * 40}x",
    ]
    texts += [
        passage[:45],
        passage[45:90],
        f"{random_text(rng, 15_000)} {original[:100]}",
    ]
    rows = [
        *enumerate(texts),
        (None, original[50:]),
        (0, random_text(rng, 30)),
        *[(99, random_text(rng, 30))] * 2,
    ]

    encoded = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), data in zip(rows, encoded):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected[
            doc_id,
            tuple(run.span() for run in re.finditer(b"x+", duplicate_mask)),
            deduped,
            "own",
        ] += 1

    actual = remove_repeats(
        documents(session, rows), window, anchor_bytes=1_000
    ).collect()
    assert (
        Counter(
            (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept), row.cut)
            for row in actual
        )
        == expected
    )


def test_whole_characters_option_preserves_valid_utf8(session):
    # The characters before the digits share their last UTF-8 byte; those after share their first.
    docs = documents(session, [(1, "aé0123456789éa"), (2, "bũ0123456789èb")])
    assert to_sorted_tuples(
        remove_repeats(docs, 10, whole_characters=True), "kept"
    ) == [(b"aa",), (b"bb",)]
