import itertools
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardloom.llm.piece_chunks import load_segmenter, max_plus_product
from cardloom.llm.sentence_pieces import decode_pieces, encode_pieces
from cardloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def bpe_file():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(bpe_file):
    return SentencePieceProcessor(model_file=str(bpe_file))


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model containing <unk> followed by the given pieces."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        body = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(body)]) + body

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(
        st.sampled_from([*" \né🌙梦=", " " * 19, "the", "international", "a" * 21]),
        max_size=25,
    ).map("".join),
    st.integers(16, 40),
)
def test_encoding_matches_sentencepiece_regardless_of_chunk_size_and_grouping(
    bpe_file, library, text, chunk_size
):
    segmenter = load_segmenter(bpe_file.read_bytes())
    chunks = segmenter.chunks(text, chunk_size)
    matrices = segmenter.transfer_matrices(chunks)
    best_path = max(
        max_plus_product(
            [max_plus_product(batch) for batch in itertools.batched(matrices, 3)]
        )
    )
    assert best_path == max(max_plus_product(matrices))
    assert segmenter.backtrace(
        chunks, [best_path.entry, *best_path.exits], best_path.exits
    ).flatten().to_pylist() == library.encode(text)


def test_short_and_long_texts_match_sentencepiece_and_round_trip(
    session, bpe_file, library
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 3_000),
        random_text(rng, 200).replace(" ", ""),
        " " * 300,
        "🌙" * 70,
        "  short",
    ]
    rows = [(None, texts[6]), *enumerate(texts), (9, texts[9])]
    decoded_df = decode_pieces(
        encode_pieces(documents(session, rows), bpe_file, chunk_chars=50), bpe_file
    )
    assert to_sorted_tuples(
        decoded_df, "doc_id", "ids", "text", "is_lossless", "number"
    ) == [
        (doc_id, library.encode(text or ""), text or "", True, "own")
        for doc_id, text in rows
    ]
    assert encode_pieces(documents(session, []), bpe_file).isEmpty()


def test_unigram_encoding_finds_highest_scoring_segmentation(session, tmp_path):
    rng = random.Random(2)
    # Synthetic vocabulary with random scores.
    pieces = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product("▁abc", repeat=size)
    ]
    scores = {
        piece: -rng.randint(64, 640) / 64
        for piece in pieces
        if len(piece) == 1 or rng.random() < 0.4
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    processor = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    texts = [
        "".join(rng.choices(["a", "b", "c", " ", "??"], [9, 9, 9, 3, 1], k=size))
        for size in (1, 9, 100, 400)
    ]

    for doc_id, ids in to_sorted_tuples(
        encode_pieces(
            documents(session, enumerate(texts)), tmp_path / "unigram.model", 11
        ),
        "doc_id",
        "ids",
    ):
        expected_ids = processor.encode(texts[doc_id])
        assert (processor.decode(ids), sum(processor.get_score(ids))) == (
            processor.decode(expected_ids),
            sum(processor.get_score(expected_ids)),
        )
