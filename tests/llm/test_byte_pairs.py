import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardloom.llm import queries
from cardloom.llm.arrays import to_list_array
from cardloom.llm.byte_pairs import (
    BytePairCodec,
    decode_byte_pairs,
    encode_byte_pairs,
    load_codec,
    read_tokenizer_json,
)
from cardloom.llm.merge_automaton import MergeAutomaton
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

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def codec(vocabulary) -> BytePairCodec:
    return load_codec(read_tokenizer_json(vocabulary))


def random_merges(
    rng: random.Random, alphabet: bytes, count: int
) -> tuple[list[bytes], list[tuple[int, int, int]]]:
    vocab = list(BYTE_TOKENS)
    merges = []
    candidate_ids = list(alphabet)
    while len(merges) < count:
        left, right = rng.choices(candidate_ids, k=2)
        if (token := vocab[left] + vocab[right]) not in vocab and len(token) < 8:
            merges.append((left, right, len(vocab)))
            candidate_ids.append(len(vocab))
            vocab.append(token)
    return vocab, merges


def reference_bpe_merge(word: bytes, merges) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for index in range(len(tokens)):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc"])
def test_automaton_accepts_exactly_the_reference_bpe_tokenizations(letters):
    rng = random.Random(0)
    for _ in range(25):
        vocab, merges = random_merges(rng, letters, 4 * len(letters))
        automaton = MergeAutomaton(vocab, merges)
        for word in (bytes(rng.choices(letters, k=size)) for size in range(60)):
            assert automaton.path(word) == reference_bpe_merge(word, merges)
        for tokens in itertools.product([*letters, *range(256, len(vocab))], repeat=3):
            word = b"".join(vocab[token] for token in tokens)
            assert automaton.accepts(tokens) == (
                list(tokens) == reference_bpe_merge(word, merges)
            )


def test_rejects_out_of_order_merges_and_unsupported_vocabularies():
    with pytest.raises(ValueError, match="before one of its parts"):
        MergeAutomaton([*BYTE_TOKENS, b"aa", b"aaa"], [(256, 97, 257), (97, 97, 256)])
    with pytest.raises(ValueError, match="each byte"):
        MergeAutomaton(BYTE_TOKENS[1:], [])
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_tokenizer_json(get_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_codec_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert to_list_array(*ids).to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(*ids).to_pylist() == [text.encode() for text in texts]


def test_whitespace_before_added_token_or_text_boundary_is_not_split(vocabulary):
    config = json.loads(read_tokenizer_json(vocabulary))
    config["model"]["vocab"] |= {"<|endoftext|>": 50_256, "ĠĠ": 50_257}
    config["model"]["merges"].append(["Ġ", "Ġ"])
    tokenizer_json = json.dumps(config)
    texts = ["a  ", "b  <|endoftext|>  c<|endof", "text|>"]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(texts)
    ]
    assert (
        to_list_array(
            *BytePairCodec(tokenizer_json).encode(pa.array(texts))
        ).to_pylist()
        == expected
    )


def test_round_trips_edge_case_long_and_duplicate_rows(session, vocabulary, library):
    rng = random.Random(1)
    long_texts = [
        random_text(rng, 30_000),
        "a" * 50_001,
        "-" * 20_000,
        random_text(rng, 5_000).replace(" ", ""),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), *[(50, "twice")] * 2]
    encoded_df = encode_byte_pairs(documents(session, rows), vocabulary)
    assert encoded_df.columns == documents(session, []).columns
    actual = to_sorted_tuples(
        decode_byte_pairs(encoded_df.drop("text"), vocabulary),
        "doc_id",
        "ids",
        "text",
        "a.b",
    )
    assert [(doc_id, listed(ids), *rest) for doc_id, ids, *rest in actual] == [
        (doc_id, library.encode(text or "").ids, text or "", "own")
        for doc_id, text in rows
    ]
    assert (
        decode_byte_pairs(
            encode_byte_pairs(documents(session, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_added_tokens_can_be_encoded_as_plain_text(session, vocabulary):
    encoded_df = encode_byte_pairs(
        documents(session, [(1, "<|endoftext|>")]), vocabulary, find_added_tokens=False
    )
    assert listed(encoded_df.first().ids) == [27, 91, 437, 1659, 5239, 91, 29]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    session, vocabulary, library
):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(256), *range(50_240, 50_270)], k=size) for size in range(80)
    ]
    rows = [
        *enumerate(np.array(ids, "<u4").tobytes() for ids in id_lists),
        (len(id_lists), None),
    ]
    decoded_df = decode_byte_pairs(
        session.createDataFrame(rows, "doc_id long, ids binary"), vocabulary
    )
    texts = library.decode_batch([*id_lists, []], skip_special_tokens=False)
    assert to_sorted_tuples(decoded_df, "doc_id", "text") == list(enumerate(texts))


def test_query_hashes_match_reference_tokenizer(session, library, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts()]
    id_lists = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert to_sorted_tuples(
        queries.byte_pair_encoding(
            session, write_documents_table(session, tmp_path, enumerate(texts))
        )
    ) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in enumerate(id_lists)
    ]
