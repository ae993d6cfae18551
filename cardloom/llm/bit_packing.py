"""The token file format, which bit-packs token ids at the smallest sufficient fixed width.

All integers are little-endian, and ids are packed least significant bit first. The file layout is:

- blocks with a fixed number of token ids (the last may be shorter), each padded to a byte boundary;
- the document ids in ascending order, as 64-bit integers;
- the start token offset of each document, followed by the end offset of the last;
- the start byte offset of each block, followed by the end offset of the last;
- a trailer with the document count, block count, ids per block, bit width and the magic bytes ``TOKBITS1``.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np

from cardloom.llm.arrays import lengths_to_offsets, sliding_byte_view

_TRAILER = struct.Struct("<QQII8s")
MAGIC_BYTES = b"TOKBITS1"


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack each id into ``bit_width`` bits.

    A group of eight ids fills exactly ``bit_width`` bytes, so each position in a group has a fixed bit offset.
    """
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bit_width:
        raise ValueError(f"an id does not fit into {bit_width} bits")
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((bit_width, len(groups)), np.uint8)
    for position in range(8):
        first_byte, shift = divmod(position * bit_width, 8)
        shifted = groups[:, position] << shift
        for byte in range(-(-(shift + bit_width) // 8)):
            packed[first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(data: bytes, bit_width: int, count: int) -> np.ndarray:
    windows = sliding_byte_view(np.frombuffer(data, np.uint8), "<u8")
    ids = np.empty(count, "<u4")
    for position in range(8):
        first_byte, shift = divmod(position * bit_width, 8)
        ids[position::8] = windows[first_byte::bit_width][
            : len(ids[position::8])
        ] >> shift & (2**bit_width - 1)
    return ids


def write_token_file(
    stream: BinaryIO,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    bit_width: int,
    ids_per_block: int,
) -> tuple[np.ndarray, int]:
    """Write batches of document ids, token ids and token offsets. Returns all document ids and the token count."""
    doc_ids = []
    lengths = []
    block_sizes = []
    pending = np.empty(0, np.int32)
    for batch_doc_ids, token_ids, offsets in batches:
        doc_ids.append(batch_doc_ids.copy())
        lengths.append(np.diff(offsets))
        pending = np.concatenate([pending, token_ids])
        while len(pending) >= ids_per_block:
            block_sizes.append(
                stream.write(pack_bits(pending[:ids_per_block], bit_width))
            )
            pending = pending[ids_per_block:]
    block_sizes.append(stream.write(pack_bits(pending, bit_width)))

    doc_ids = np.concatenate(doc_ids)
    token_offsets = lengths_to_offsets(np.concatenate(lengths))
    for index in (doc_ids, token_offsets, lengths_to_offsets(block_sizes)):
        stream.write(index.astype("<i8").tobytes())
    stream.write(
        _TRAILER.pack(
            len(doc_ids), len(block_sizes), ids_per_block, bit_width, MAGIC_BYTES
        )
    )
    return doc_ids, int(token_offsets[-1])


class TokenFileReader:
    """Random-access reader for an open token file. Reads only the index and the requested blocks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_offset = max(0, stream.seek(0, 2) - _TRAILER.size)
        trailer = self._read(trailer_offset, _TRAILER.size)
        if len(trailer) < _TRAILER.size or not trailer.endswith(MAGIC_BYTES):
            raise ValueError("not a complete token file")
        num_docs, num_blocks, self._block_ids, self.width, _ = _TRAILER.unpack(trailer)
        index_size = 8 * (2 * num_docs + num_blocks + 2)
        index = np.frombuffer(
            self._read(trailer_offset - index_size, index_size), "<i8"
        )
        self.doc_ids, self.token_offsets, self._block_offsets = np.split(
            index, [num_docs, 2 * num_docs + 1]
        )

    def __len__(self) -> int:
        return int(self.token_offsets[-1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``, which may span documents."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"tokens {start} to {stop} of {len(self)}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(i)
            for i in range(
                first_block, max(first_block, (stop - 1) // self._block_ids) + 1
            )
        ]
        return np.concatenate(blocks)[offset : offset + stop - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        position = np.searchsorted(self.doc_ids, doc_id)
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(*self.token_offsets[position : position + 2].tolist())

    def _block(self, block_index: int) -> np.ndarray:
        start, stop = self._block_offsets[block_index : block_index + 2].tolist()
        count = min(self._block_ids, len(self) - block_index * self._block_ids)
        return unpack_bits(self._read(start, stop - start), self.width, count)

    def _read(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)
