"""Words: the stretches of a text between ASCII white space, as columns and as NumPy arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from orbitsift.llm import arrays

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column | str) -> Column:
    """The array of a text's words, which is empty for a null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def normalise_whitespace(text: Column | str) -> Column:
    """A text's words joined by one space, which is empty for a null."""
    other_space = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), other_space, " "))


class WordSpans:
    """Where the words of a batch of texts lie, found without making a string of any of them.

    Word ``n`` is ``data[starts[n]:ends[n]]``. ``bounds`` divides the words among the texts, and
    ``text_bounds`` the bytes. ``fold`` is a table that each byte is translated by beforehand.
    """

    def __init__(self, texts: pa.Array, fold: bytes | None = None):
        self.data, self.text_bounds = arrays.from_binary(texts)
        if fold:
            self.data = np.frombuffer(self.data.tobytes().translate(fold), np.uint8)
        inside = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.text_bounds] = False
        self.starts = np.flatnonzero(inside & ~joined[:-1])
        self.ends = np.flatnonzero(inside & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span of ``data``, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def load(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        return arrays.hash_with_salt(
            eight_bytes[places] & _LOW_BYTE_MASKS.take(left, mode="clip"), left
        )

    lengths = ends - starts
    hashes = load(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * arrays.concat_ranges(1, further)
    np.add.at(hashes, span, load(starts[span] + skipped, lengths[span] - skipped))
    return hashes
