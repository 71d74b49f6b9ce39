"""Cache expensive computations so they run once per distinct word instead of once per occurrence.

Texts are split into *pieces*, typically a word with its leading space, at boundaries that common
pre-tokenisers also use. Results are then cached per piece.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orbitsift.llm import arrays
from orbitsift.llm.words import hash_spans

CACHE_MAX_BYTES = 48 * 2**20
CACHE_SLOTS = 2**22

_VISIBLE, _LETTER, _NEVER = 1, 2, 3


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat binary array of pieces and per-text offsets.

    A new piece starts at ASCII whitespace following a non-whitespace character, or at ASCII
    punctuation (except an apostrophe) following a letter. Null text produces no pieces.
    """
    data, text_offsets = arrays.from_binary(texts)
    char_classes, required_classes = _build_split_tables()
    candidate_offsets = np.flatnonzero(data[2:] < ord("@"))
    preceding_byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)[
        candidate_offsets
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:][candidate_offsets] = char_classes.take(
        preceding_byte_pairs
    ) >= required_classes.take(data[2:].take(candidate_offsets))
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


@cache
def _build_split_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the two lookup tables used to detect piece boundaries.

    The first maps a byte pair to the class of the character ending there. The second maps a byte
    to the minimum class the preceding character must have for a split before that byte.
    """
    char_classes = np.full((256, 256), _VISIBLE, np.uint8)
    for character in map(chr, range(0x3001)):
        *leading_bytes, last_byte = character.encode()
        # A dotted capital I lowercases to end in a combining mark, which groups with punctuation.
        is_letter = character.lower().isalpha() and len(leading_bytes) < 2
        if is_letter or character.isspace():
            char_classes[
                last_byte, leading_bytes[-1] if leading_bytes else slice(None)
            ] = (_LETTER * is_letter)
    required_classes = np.full(256, _NEVER, np.uint8)
    required_classes[list(b" \t\n\v\f\r")] = _VISIBLE
    required_classes[list(b'!"#$%&()*+,-./:;<=>?')] = _LETTER
    return char_classes.ravel(), required_classes


def decoded(pieces: pa.Array) -> list[str]:
    """Decode pieces as UTF-8, substituting the replacement character for invalid bytes."""
    return [
        piece.decode(errors="replace")
        for piece in pieces.to_numpy(zero_copy_only=False)
    ]


class PieceCache:
    """Cache the results of ``compute``, which maps distinct pieces to one value each.

    Pieces and values are stored in Arrow arrays, using a fraction of the memory of a dict. The
    hash only selects the slot; a cache hit requires an exact byte match. The cache is cleared
    when it exceeds ``max_bytes``.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_MAX_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(CACHE_SLOTS, np.int32)
        self._pieces = pa.array([b""], pa.large_binary())
        self._values = self._compute(self._pieces)

    def lookup(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct pieces and each input piece's index into them."""
        if self._pieces.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        encoded = pieces.dictionary_encode()
        distinct_pieces = encoded.dictionary
        data, offsets = arrays.from_binary(distinct_pieces)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) % CACHE_SLOTS).astype(
            np.int64
        )
        entry_indices = self._slots[slots]
        is_miss = pc.not_equal(
            self._pieces.take(entry_indices), distinct_pieces
        ).to_numpy(zero_copy_only=False)
        if is_miss.any():
            uncached_pieces = distinct_pieces.filter(is_miss)
            self._values = pa.concat_arrays(
                [self._values, self._compute(uncached_pieces)]
            )
            entry_indices[is_miss] = len(self._pieces) + np.arange(len(uncached_pieces))
            self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
            self._slots[slots[is_miss]] = entry_indices[is_miss]
        return self._values.take(entry_indices), encoded.indices.to_numpy()

    def concatenate(self, texts: pa.Array) -> pa.Array:
        """Split each text into pieces and concatenate their cached binary values."""
        pieces, text_offsets = split_into_pieces(texts)
        values, value_indices = self.lookup(pieces)
        data, value_offsets = arrays.from_binary(values.take(value_indices))
        return arrays.to_binary(data, value_offsets[text_offsets])
