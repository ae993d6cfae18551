"""Load a SentencePiece model into the lookup tables needed for max-plus (Viterbi) search.

A unigram model encodes text as the sequence of pieces with the highest total score. The same search works for BPE:
its encoding is the unique path in which every adjacent pair of pieces is also the encoding of that pair's own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). BPE transitions therefore have a weight of either
0 or negative infinity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cardloom.llm.arrays import to_binary_array, unpack_binary, unpack_list

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
CODE_POINT_BITS = 21

# Field numbers and enum values from the SentencePiece model protobuf.
_TRAINER_FIELD, _TYPE_FIELD, _USER_SYMBOLS_FIELD = 2, 3, 31
_UNIGRAM, _BPE = 1, 2
# Normalizer spec that disables the dummy prefix and whitespace removal. Append it to a model to override its settings.
_KEEP_SPACES_PROTO = bytes.fromhex("1a 04 18 00 20 00")

_PAIR_SLOT_BITS = 22


class PieceModel:
    """A parsed SentencePiece ``.model`` file. The unknown id doubles as the sentinel for "no previous piece"."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        trainer_spec = dict(
            _iter_protobuf_fields(
                dict(_iter_protobuf_fields(model_proto)).get(_TRAINER_FIELD, b"")
            )
        )
        if (
            trainer_spec.get(_TYPE_FIELD, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or _USER_SYMBOLS_FIELD in trainer_spec
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined symbols are supported"
            )
        self.is_bpe = trainer_spec.get(_TYPE_FIELD) == _BPE
        self.unknown = processor.unk_id()
        self.size = len(processor)

        piece_ids = list(range(self.size))
        self._pieces = processor.id_to_piece(piece_ids)
        is_byte = processor.is_byte(piece_ids)
        is_control = processor.is_control(piece_ids)
        is_special = np.logical_or.reduce(
            [
                is_byte,
                is_control,
                processor.is_unknown(piece_ids),
                processor.is_unused(piece_ids),
            ]
        )
        self.ids = {
            self._pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~is_special).tolist()
        }
        self.lengths = np.where(is_special, 1, list(map(len, self._pieces)))
        self.reach = int(self.lengths.max())
        self.levels = list(_build_trie_levels(self.ids, self.reach))
        self.splits_at_spaces = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ids
        )
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self.byte_ids = (
            np.array(processor.piece_to_id(byte_pieces)) if any(is_byte) else None
        )

        # Quantize scores to integers so that sums are exact and the best path does not depend on chunk boundaries.
        scores = np.array(processor.get_score(piece_ids))
        scores[self.unknown] = scores[~is_special].min() - 10
        self.weights = np.zeros(self.size) if self.is_bpe else np.round(scores * 2**16)

        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if byte
                else b"" if control else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, byte, control in zip(self._pieces, is_byte, is_control)
        ]
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        self._surfaces = pa.array(surfaces)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_proto + _KEEP_SPACES_PROTO
        )
        self._known_pairs = np.full(2**_PAIR_SLOT_BITS, -1)

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text)

    def may_follow(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent under BPE. Results are cached in a fixed-size table."""
        pair_keys = prev_ids.astype(np.int64) * self.size + next_ids
        cached = self._known_pairs[self._slots(pair_keys)]
        cache_misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            expected = [
                [
                    piece_id
                    for piece_id in divmod(key, self.size)
                    if piece_id != self.unknown
                ]
                for key in new_keys.tolist()
            ]
            texts = [
                "".join(self._pieces[piece_id] for piece_id in pair)
                for pair in expected
            ]
            encoded = self._verbatim.encode(texts, num_threads=1)
            new_entries = new_keys << 1 | [
                pair == ids for pair, ids in zip(expected, encoded)
            ]
            self._known_pairs[self._slots(new_keys)] = new_entries
            cached[cache_misses] = new_entries[inverse]
        return (cached & 1).astype(bool)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space (dummy prefix) added by the model."""
        ids, offsets = unpack_list(id_lists)
        data, piece_offsets = unpack_binary(self._surfaces.take(ids))
        offsets = piece_offsets[offsets]
        if self.normalize("a").startswith(SPACE_MARK):
            text_starts = offsets[:-1][np.diff(offsets) > 0]
            prefix_positions = text_starts[data[text_starts] == ord(" ")]
            data = np.delete(data, prefix_positions)
            offsets = offsets - np.searchsorted(prefix_positions, offsets)
        return to_binary_array(data, offsets)

    def _slots(self, pair_keys: np.ndarray) -> np.ndarray:
        return pair_keys * 0x1E3779B97F4A7C15 >> 64 - _PAIR_SLOT_BITS


def _build_trie_levels(
    vocab: dict[str, int], depth: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each prefix length, yield the trie keys (parent index and last code point) and the matching piece ids.

    Prefixes that are not pieces map to -1, as does an extra trailing entry that serves as the "not found" sentinel.
    """
    parent_indices = {"": 0}
    for length in range(1, depth + 1):
        prefixes = list(
            {piece[:length]: None for piece in vocab if len(piece) >= length}
        )
        keys = [
            parent_indices[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1])
            for prefix in prefixes
        ]
        yield pa.array(keys, pa.int64()), np.array(
            [*(vocab.get(prefix, -1) for prefix in prefixes), -1], np.int32
        )
        parent_indices = {prefix: idx for idx, prefix in enumerate(prefixes)}


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
