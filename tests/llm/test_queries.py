"""Test the predefined queries and their fixed settings against Python reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardloom.llm import queries
from cardloom.llm.quality import score_quality
from cardloom.llm.rule_ensemble import Condition, Rule, RuleEnsemble
from cardloom.llm.text_statistics import text_statistics
from cardloom.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sha256,
    write_documents_table,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    repeats = [rng.randbytes(200).hex()[:size] for size in (399, 400)] + [
        "é" * 150 + random_text(rng, 40)
    ]
    wrapped = [
        f"{random_text(rng, 9)}{prefix}{repeat}{suffix}"
        for repeat in repeats
        for prefix, suffix in ("<é", ">ê")
    ]
    return [
        *EDGE_CASE_TEXTS,
        *repeats[:2],
        *wrapped,
        random_text(rng, 8_000),
        *(random_text(rng, 10 * size) for size in range(40)),
    ]


@pytest.fixture(scope="module")
def folder(session, texts, tmp_path_factory) -> str:
    return write_documents_table(
        session, tmp_path_factory.mktemp("corpus"), enumerate(texts)
    )


@pytest.fixture(scope="module")
def token_ids(texts) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for text in texts
    ]


def test_token_files_report_offset_and_checksum_per_document(
    session, folder, token_ids
):
    starts = accumulate(map(len, token_ids), initial=0)
    assert to_sorted_tuples(queries.token_files(session, folder)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, (ids, start) in enumerate(zip(token_ids, starts))
    ]


def test_packs_each_token_once_into_1024_token_sequences(session, folder, token_ids):
    packed_counts = Counter()
    sequences = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in to_sorted_tuples(queries.packing(session, folder)):
        ids = token_ids[doc_id]
        assert (start, checksum, doc_tokens) == (
            packed_counts[doc_id],
            zlib.crc32(ids[start : start + length]),
            len(ids),
        )
        packed_counts[doc_id] += length
        sequences[sequence_id] += range(offset, offset + length)
    assert packed_counts == dict(enumerate(map(len, token_ids)))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in sequences.values()
    )
    assert (
        max(map(len, sequences.values())) == 1024
        and len(sequences) <= packed_counts.total() / 1008 + 1
    )


def test_sentence_pieces_query_matches_reference_library(session, folder, texts):
    processor = SentencePieceProcessor(
        model_file=str(get_tokenizer_path("piece_bpe_32k.model"))
    )
    expected_ids = processor.encode([text or "" for text in texts])
    assert to_sorted_tuples(queries.sentence_pieces(session, folder)) == [
        (doc_id, ids, True, len(ids)) for doc_id, ids in enumerate(expected_ids)
    ]


def test_suffix_array_dedup_removes_repeated_400_byte_substrings(
    session, folder, texts
):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + 400]
        for data in encoded
        for start in range(len(data) - 399)
    )

    def build_expected_row(data: bytes) -> tuple:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - 399):
            is_duplicate[start : start + 400] |= (
                window_counts[data[start : start + 400]] > 1
            )
        deduped = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        return (
            len(data),
            is_duplicate.sum(),
            sum(flag for flag, _ in groupby(is_duplicate)),
            sha256(deduped),
            deduped.decode(errors="replace"),
        )

    assert to_sorted_tuples(
        queries.suffix_array_dedup(session, folder).drop("spans")
    ) == [(doc_id, *build_expected_row(data)) for doc_id, data in enumerate(encoded)]


def test_held_out_labels_do_not_affect_scores(session, tmp_path):
    rng, scores = random.Random(1), []
    # Uppercase text simulates low-quality documents.
    rows = [
        (doc_id, random_text(rng, 40) if doc_id % 2 else random_text(rng, 40).upper())
        for doc_id in range(100)
    ]
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in rows]
    for flip in (0, 1):
        labels = [
            (doc_id, (doc_id + flip * is_held_out[doc_id]) % 2) for doc_id, _ in rows
        ]
        data_dir = write_documents_table(session, tmp_path / str(flip), rows)
        session.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            f"{data_dir}/labels.parquet"
        )
        scores.append(to_sorted_tuples(queries.quality_classifier(session, data_dir)))
    assert scores[0] == scores[1]
    assert [(row[1], row[3]) for row in scores[0]] == [
        (held_out, doc_id % 2) for doc_id, held_out in enumerate(is_held_out)
    ]


def test_statistics_and_compiled_rules_match_hand_computed_values(session):
    docs = documents(session, [(1, "Ox ox ox ox, 12.\nhéllo!")])
    assert docs.select(text_statistics(F.col("text"))).first()[0] == pytest.approx(
        (
            *(count / 23 for count in (12, 1, 2, 1, 1, 1, 4, 1)),
            6,
            19 / 6,
            5 / 6,
            0,
            4 / 6,
            1,
        )
    )
    is_short = Condition("words", False, 6)
    has_uppercase = Condition("capital_share", True, 0)
    model = RuleEnsemble(
        0.5,
        (
            Rule((is_short, has_uppercase), -2),
            Rule((is_short, Condition("digit_share", True, 0.1)), 7),
        ),
    )
    assert to_sorted_tuples(score_quality(docs, model), "score", "predicted") == [
        (pytest.approx(1 / (1 + math.exp(1.5))), 0)
    ]
