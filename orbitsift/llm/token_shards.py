"""Token shard file format, based on directly addressable codes (DACs).

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Token ids are remapped to codes by their frequency in the shard and split into bytes. Level 0
stores the low byte of every code, level 1 the next byte of the codes that need one, and so on.
Every level except the last has a continuation bitmap and a rank directory over it, which locates
a chunk in the next level with a popcount over at most 512 bits.

A file contains ``MAGIC``, the number of arrays, the byte size of each, and then the arrays, each
padded to a multiple of 8 bytes. All numbers are little-endian:

==============  ======  ==========================================================
doc_ids         int64   Id of each document
doc_has_id      uint8   Validity flag: 0 where the id is null
doc_bounds      int64   Token offset of each document, then the total token count
symbols         uint32  Token id of each code
chunks          uint8   Per level: one byte of each code that reaches it
continues       uint64  Per non-final level: continuation bitmap, 512-bit blocks
ranks           uint64  Per non-final level: count of set bits before each block
==============  ======  ==========================================================
"""

from collections.abc import Iterator
from itertools import chain, cycle

import numpy as np
import pyarrow as pa

from orbitsift.llm import arrays

MAGIC = b"TOKDAC01"
BLOCK_WORDS = 8

_HEADER_DTYPES = ("<i8", "u1", "<i8", "<u4")
_LEVEL_DTYPES = ("u1", "<u8", "<u8")


def serialise_shard(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
) -> Iterator[bytes]:
    """Serialise the documents as a shard, yielding its bytes incrementally."""
    frequencies = np.bincount(token_ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    token_to_code = np.zeros(len(frequencies), np.uint32)
    token_to_code[symbols] = np.arange(len(symbols))
    header_arrays = [doc_ids.fill_null(0), doc_ids.is_valid(), doc_offsets, symbols]
    sections = [
        np.asarray(values).astype(dtype, copy=False).tobytes()
        for values, dtype in zip(
            chain(header_arrays, _encode_levels(token_to_code[token_ids])),
            _iter_section_dtypes(),
        )
    ]
    yield MAGIC + np.array([len(sections), *map(len, sections)], "<i8").tobytes()
    for section in sections:
        yield section
        yield bytes(-len(section) % 8)


def _iter_section_dtypes() -> Iterator[str]:
    return chain(_HEADER_DTYPES, cycle(_LEVEL_DTYPES))


def _encode_levels(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each level's chunks, plus a bitmap and rank directory for all but the last level."""
    yield codes.astype(np.uint8)
    while (has_next_byte := codes > 0xFF).any():
        packed = np.packbits(has_next_byte, bitorder="little")
        bitmap = np.pad(packed, (0, -len(packed) % (8 * BLOCK_WORDS))).view("<u8")
        yield bitmap
        yield arrays.lengths_to_offsets(
            np.bitwise_count(bitmap).reshape(-1, BLOCK_WORDS).sum(axis=1)
        )[:-1]
        codes = codes[has_next_byte] >> 8
        yield codes.astype(np.uint8)


class TokenShard:
    """A view over a serialised shard. With a memory-mapped file, data is read only on access."""

    def __init__(self, content: pa.Buffer | bytes):
        data = np.frombuffer(content, np.uint8)
        if data[:8].tobytes() != MAGIC:
            raise ValueError("This is not a token shard.")
        header_end = 16 + 8 * int(data[8:16].view("<i8")[0])
        sizes = data[16:header_end].view("<i8")
        starts = header_end + arrays.lengths_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(data):
            raise ValueError(
                f"The token shard has {len(data)} bytes instead of {starts[-1]}."
            )
        doc_ids, has_id, self.doc_bounds, self._symbols, *levels = (
            data[start : start + size].view(dtype)
            for start, size, dtype in zip(starts, sizes, _iter_section_dtypes())
        )
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self._chunks = levels[::3]
        self._bitmaps = levels[1::3]
        self._ranks = levels[2::3]

    def __len__(self) -> int:
        return len(self._chunks[0])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Look up the token id at each position in constant time, without decoding other tokens."""
        chunk_idx = np.asarray(positions, np.uint64)
        codes = self._chunks[0][chunk_idx].astype(np.uint32)
        pending_idx = np.arange(len(chunk_idx))
        for level, bitmap in enumerate(self._bitmaps):
            has_next_byte = bitmap[chunk_idx // 64] >> chunk_idx % 64 & 1 == 1
            pending_idx = pending_idx[has_next_byte]
            chunk_idx = self._rank(level, chunk_idx[has_next_byte])
            codes[pending_idx] |= (
                self._chunks[level + 1][chunk_idx].astype(np.uint32) << 8 * level + 8
            )
        return self._symbols[codes]

    def decode(self) -> np.ndarray:
        """Decode all token ids in order, without using the rank directories."""
        codes = self._chunks[-1].astype(np.uint32)
        for chunks, bitmap in zip(self._chunks[-2::-1], self._bitmaps[::-1]):
            has_next_byte = np.unpackbits(
                bitmap.view(np.uint8), count=len(chunks), bitorder="little"
            )
            high_bits = codes << 8
            codes = chunks.astype(np.uint32)
            codes[np.flatnonzero(has_next_byte.view(bool))] |= high_bits
        return self._symbols[codes]

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in a level's continuation bitmap."""
        bitmap = self._bitmaps[level]
        word_idx = positions // 64
        block_idx = word_idx // BLOCK_WORDS
        is_earlier_word = np.arange(BLOCK_WORDS) < (word_idx % BLOCK_WORDS)[:, None]
        block_popcounts = (
            np.bitwise_count(bitmap.reshape(-1, BLOCK_WORDS)[block_idx])
            * is_earlier_word
        )
        word_popcounts = np.bitwise_count(bitmap[word_idx] & (1 << positions % 64) - 1)
        return (
            self._ranks[level][block_idx] + block_popcounts.sum(axis=1) + word_popcounts
        )
