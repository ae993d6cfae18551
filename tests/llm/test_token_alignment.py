import random
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardloom.llm import queries
from cardloom.llm.arrays import lengths_to_offsets
from cardloom.llm.byte_pairs import read_tokenizer_json
from cardloom.llm.csr import Csr
from cardloom.llm.token_alignment import align_tokens, count_links, add_link_support
from cardloom.llm.token_links import align_texts
from cardloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    documents,
    listed,
    random_text,
    load_sample_texts,
    sha256,
    write_documents_table,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def files():
    return get_tokenizer_path("byte_bpe_50k.json"), get_tokenizer_path(
        "piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def definitions(files):
    return read_tokenizer_json(files[0]), files[1].read_bytes()


@pytest.fixture(scope="module")
def plain_tokens(files):
    """Provide a reference encoder that returns each library's token IDs and end byte offsets for a full text."""
    a_tokenizer = Tokenizer.from_file(str(files[0]))
    b_tokenizer = SentencePieceProcessor(model_file=str(files[1]))
    a_tokenizer.encode_special_tokens = True

    def get_piece_bytes(piece_id: int) -> bytes:
        piece = b_tokenizer.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def encode(text: str | None):
        piece_ids = b_tokenizer.encode(text or "")
        if b"".join(map(get_piece_bytes, piece_ids)) != f" {text}".encode():
            return [], [], [], []
        encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ends = accumulate(map(len, encoding.tokens))
        b_ends = accumulate(len(get_piece_bytes(piece_id)) for piece_id in piece_ids)
        return encoding.ids, list(a_ends), piece_ids, list(b_ends)

    return encode


def aligned_group_ranges(
    a_ends: list[int], b_ends: list[int]
) -> list[tuple[range, range]]:
    b_pos_by_end = {end: pos for pos, end in enumerate(b_ends, 1)}
    boundaries = [
        (0, 0),
        *(
            (pos, b_pos_by_end[end])
            for pos, end in enumerate(a_ends, 1)
            if end in b_pos_by_end
        ),
    ]
    return [
        (range(start[0], stop[0]), range(start[1], stop[1]))
        for start, stop in pairwise(boundaries)
    ]


def dense_to_csr(dense: np.ndarray) -> Csr:
    return Csr(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense > 0],
        dense.shape[1],
    )


@pytest.mark.parametrize(
    "shape", [(0, 0, 0), (1, 1, 1), (3, 0, 2), (7, 5, 9), (20, 30, 4)]
)
def test_csr_matmul_and_transpose_match_dense(shape):
    rng = np.random.default_rng(0)
    for density in (0, 0.1, 0.5, 1):
        left, right = (
            rng.integers(1, 5, size) * (rng.random(size) < density)
            for size in pairwise(shape)
        )
        actual, expected = dense_to_csr(left) @ dense_to_csr(
            right.T
        ).transposed, dense_to_csr(left @ right)
        assert all(
            np.array_equal(*pair)
            for pair in zip(vars(actual).values(), vars(expected).values())
        )


@settings(deadline=None, database=None, max_examples=250)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "<s>", "<0x41>", "▁", "unbelievably"])
            | st.text(max_size=2)
        )
    ),
    st.sampled_from(["overlap", "group", "end"]),
)
def test_links_match_brute_force_alignment(
    definitions, plain_tokens, fragments, link_type
):
    texts = ["".join(parts) for parts in fragments]
    batches = align_texts(pa.array(texts, pa.string()), *definitions, link_type)
    for text, actual in zip(
        texts, (row for batch in batches for row in batch.to_pylist()), strict=True
    ):
        a_ids, a_ends, b_ids, b_ends = plain_tokens(text)
        groups, pairs = aligned_group_ranges(a_ends, b_ends), list(
            product(range(len(a_ids)), range(len(b_ids)))
        )
        links = {
            "overlap": [
                (a, b)
                for a, b in pairs
                if max([0, *a_ends][a], [0, *b_ends][b]) < min(a_ends[a], b_ends[b])
            ],
            "group": [pair for group in groups for pair in product(*group)],
            "end": [(a, b) for a, b in pairs if a_ends[a] == b_ends[b]],
        }[link_type]
        assert (actual["a_ids"], actual["b_ids"]) == (a_ids, b_ids)
        assert actual["groups"] == [{"a": a[-1], "b": b[-1]} for a, b in groups]
        assert actual["links"] == [{"a": a, "b": b} for a, b in links]
        assert listed(actual["id_pairs"]) == [
            token_id for a, b in links for token_id in (a_ids[a], b_ids[b])
        ]


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_link_support_is_identical_with_and_without_broadcast(session, broadcast_pairs):
    pairs = {1: [1, 7, 2, 7, 1, 7], 2: [2, 7, 3, 7, 3, 70_000], 3: [], 4: None}
    rows = [
        (doc_id, ids if ids is None else np.array(ids, "<u4").tobytes(), "own")
        for doc_id, ids in pairs.items()
    ]
    links_df = session.createDataFrame(
        rows * 2, "doc_id long, id_pairs binary, row_no string"
    )
    assert to_sorted_tuples(count_links(links_df).drop("pair")) == [
        (1, 7, 4, True),
        (2, 7, 4, True),
        (3, 7, 2, False),
        (3, 70_000, 2, True),
    ]
    assert to_sorted_tuples(
        add_link_support(links_df, broadcast_pairs).drop("id_pairs")
    ) == sorted(
        [(1, "own", 3, 12), (2, "own", 2, 8), (3, "own", 0, 0), (4, "own", 0, 0)] * 2
    )


def test_alignment_preserves_columns_and_handles_empty_input(session, files, tmp_path):
    docs = documents(session, [(1, "Zibbets"), (2, None)]).withColumnRenamed(
        "score", "alignment"
    )
    aligned_df = align_tokens(docs, *files)
    assert aligned_df.columns == docs.columns
    assert [
        bool(row.alignment.links) for row in aligned_df.orderBy("doc_id").collect()
    ] == [True, False]
    assert (
        queries.token_alignment(
            session, write_documents_table(session, tmp_path, [])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="links must be"):
        align_tokens(docs, *files, "start")


def test_alignment_query_counts_links_across_corpus(session, plain_tokens, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        " ",
        "end ",
        "twice",
        "twice",
        random_text(random.Random(1), 30_000),
        *load_sample_texts(),
    ]
    groups_by_doc = [
        [
            (a_ids[a.start : a.stop], b_ids[b.start : b.stop])
            for a, b in aligned_group_ranges(a_ends, b_ends)
        ]
        for a_ids, a_ends, b_ids, b_ends in map(plain_tokens, texts)
    ]
    counts = Counter((a[-1], b[-1]) for groups in groups_by_doc for a, b in groups)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}

    def build_expected_row(groups) -> tuple:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        return (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            serialized and sha256(serialized),
        )

    result_df = queries.token_alignment(
        session, write_documents_table(session, tmp_path, enumerate(texts))
    )
    assert to_sorted_tuples(result_df) == [
        (doc_id, *build_expected_row(groups))
        for doc_id, groups in enumerate(groups_by_doc)
    ]
