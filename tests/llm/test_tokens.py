"""Tests for tokenization, token files and sequence packing."""

import io
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardloom.llm.arrays import concat_ranges, unpack_binary
from cardloom.llm.bit_packing import TokenFileReader, pack_bits, unpack_bits
from cardloom.llm.packing import assemble_sequences, pack_documents
from cardloom.llm.packing_plan import (
    least_squares_patterns,
    non_negative_least_squares,
    plan_packing,
)
from cardloom.llm.token_files import read_token_files, write_token_files
from cardloom.llm.tokens import TextEncoder, WordCache, get_tokenizer_path
from tests.llm.corpus import FRAGMENTS, EDGE_CASE_TEXTS, documents, listed, random_text
from tests.support import mounted, to_sorted_tuples


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_encoder = TextEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json"), end_id=49_407
    )
    expected = (
        Tokenizer.from_str(word_bpe_encoder.definition)
        .encode(EDGE_CASE_TEXTS[-1], add_special_tokens=False)
        .ids
    )
    assert word_bpe_encoder(pa.array([EDGE_CASE_TEXTS[-1], None]))[0].tolist() == [
        *expected,
        49_407,
        49_407,
    ]


def test_full_cache_evicts_least_frequently_used_words():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        data, offsets = unpack_binary(words)
        return data.astype(np.int32), offsets

    cache = WordCache(encode_words, capacity=2)
    for words in ([b"x", b"a", b"a", b"bc", b"bc"], [b"bc", b"x", b"a"]):
        assert bytes(cache(pa.array(words))[0].tolist()) == b"".join(words)
    assert cache_misses == [b"x", b"a", b"bc", b"x"]


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 32])
@pytest.mark.parametrize("count", [0, 1, 8, 61])
def test_bit_packing_uses_exact_width_and_round_trips(width, count):
    ids = np.random.default_rng(width).integers(0, 2**width, count)
    packed = pack_bits(ids, width)
    assert packed == sum(
        int(token_id) << pos * width for pos, token_id in enumerate(ids)
    ).to_bytes(-(-count * width // 8), "little")
    assert unpack_bits(packed, width, count).tolist() == ids.tolist()


def test_rejects_oversized_id_and_truncated_file():
    with pytest.raises(ValueError, match="4 bits"):
        pack_bits(np.array([16]), 4)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(io.BytesIO(b"TOKBITS"))


def test_token_files_roll_over_on_session_configured_filesystem(
    session, encoder, plain_ids, tmp_path
):
    mounted_session, root = mounted(session, tmp_path)
    texts = [random_text(random.Random(seed), 20) for seed in range(100)]
    write_token_files(
        documents(mounted_session, enumerate(texts)),
        f"{root}/tokens",
        encoder,
        files=1,
        file_tokens=500,
    )
    assert sorted(file.name for file in tmp_path.glob("tokens/[!.]*")) == [
        "manifest",
        *(f"tokens-00000000-00000{index}.bin" for index in range(4)),
    ]
    stored = to_sorted_tuples(
        read_token_files(mounted_session, f"{root}/tokens"), "start", "ids"
    )
    assert [listed(ids) for _, ids in stored] == list(map(plain_ids, texts))

    (tmp_path / "tokens/tokens-00000000-000001.bin").write_bytes(b"")
    with pytest.raises(FileNotFoundError):
        read_token_files(mounted_session, f"{root}/tokens")


def test_token_files_support_sequential_and_random_access(
    session, encoder, plain_ids, tmp_path
):
    rng = random.Random(1)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 9_000),
                *(random_text(rng, 20) for _ in range(90)),
            ],
            -3,
        ),
        *[(200, "twice")] * 2,
    ]
    rows.append((None, "no id"))
    write_token_files(
        documents(session, rng.sample(rows, len(rows))),
        str(tmp_path),
        encoder,
        files=3,
        block_ids=101,
    )

    expected = [plain_ids(text) for _, text in rows]
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    stored = to_sorted_tuples(
        read_token_files(session, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    assert [(*row[:3], listed(row[3])) for row in stored] == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(starts, rows, expected)
    ]
    files = sorted(tmp_path.glob("*.bin"))
    with files[0].open("rb") as stream:
        reader = TokenFileReader(stream)
        assert len(files) == 3 and reader.width == 16
        assert (
            reader.document(2).tolist() == expected[5]
            and reader.tokens(100, 303).tolist() == sum(expected, [])[100:303]
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(session, rows), str(tmp_path), encoder)
    write_token_files(documents(session, []), str(tmp_path / "none"), encoder)
    assert read_token_files(session, str(tmp_path / "none")).isEmpty()


def test_non_negative_least_squares_converges_to_optimum():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.standard_normal(20) + 1
    weights = non_negative_least_squares(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ weights)
    assert (
        weights.min() == 0
        and neg_gradient.max() < 1e-8
        and np.abs(neg_gradient[weights > 0]).max() < 1e-8
    )


def test_least_squares_patterns_cover_most_of_large_histogram():
    remaining = np.append(
        0, np.random.default_rng(1).poisson(np.linspace(1_500, 500, 128))
    )
    total = remaining.sum()
    assert all(
        sum(lengths) == 128 and len(lengths) <= 3
        for lengths, _ in least_squares_patterns(remaining)
    )
    assert 0 <= remaining.min() and remaining.sum() < total / 100


@pytest.mark.parametrize("window", [1, 7, 64, 300])
@pytest.mark.parametrize("shape", ["even", "tiny", "just over half"])
def test_packing_plan_has_no_gaps_and_bounded_padding(window, shape):
    lengths = {
        "even": np.random.default_rng(2).integers(1, window + 1, 900),
        "tiny": [1] * 700,
        "just over half": [window // 2 + 1] * 90,
    }
    histogram = np.bincount(lengths[shape], minlength=window + 1)
    sorted_lengths = np.sort(lengths[shape])
    coverage = np.bincount(
        concat_ranges(
            plan_packing(histogram, window // 64).positions(
                sorted_lengths, concat_ranges(0, histogram)
            ),
            sorted_lengths,
        )
    )
    sequences = np.pad(coverage, (0, -len(coverage) % window)).reshape(-1, window)
    assert sequences.max() == 1 and (np.diff(sequences) <= 0).all()
    assert sequences[:-1].sum(axis=1).min() >= window - window // 64


def test_every_token_is_packed_once(session, encoder, plain_ids):
    rng = random.Random(3)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 3_000),
                *(random_text(rng, rng.randint(9, 14)) for _ in range(150)),
            ]
        ),
        (None, "no id"),
    ]
    packed_df = pack_documents(documents(session, [*rows, rows[3]]), encoder, window=64)

    token_counts = Counter()
    sequences = defaultdict(list)
    for segment in sorted(packed_df.collect(), key=lambda segment: segment.offset):
        ids = listed(segment.ids)
        assert (segment.offset, segment.length) == (
            len(sequences[segment.sequence_id]),
            len(ids),
        )
        sequences[segment.sequence_id] += ids
        token_counts.update(
            (segment.doc_id, segment.doc_tokens, *token)
            for token in enumerate(ids, segment.start)
        )
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, text in [*rows, rows[3]]
        for ids in [plain_ids(text)]
        for token in enumerate(ids)
    )
    assert all(
        63 <= len(sequences[sequence_id]) <= 64
        for sequence_id in range(len(sequences) - 1)
    )
    assembled = to_sorted_tuples(
        assemble_sequences(packed_df, 64, pad_id=7), "sequence_id", "ids"
    )
    assert all(
        listed(ids) == (sequences[sequence_id] + [7])[:64]
        for sequence_id, ids in assembled[:-1]
    )


def test_power_of_two_length_sequence_is_not_padded(session, encoder, plain_ids):
    packed_df = pack_documents(documents(session, [(1, "a b c")]), encoder, window=16)
    assert listed(assemble_sequences(packed_df, 16).first().ids) == plain_ids("a b c")
