"""Byte-level BPE encoding by longest-match backtracking, and the corresponding decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding the pair in isolation yields the same two tokens. So instead of merging
pairs, the encoder takes the longest Aho-Corasick match at each position and falls back to shorter
tokens when a pair is incompatible. Only one valid sequence can end at a given position, so dead-end
positions are never retried and encoding runs in linear time.

Bytes are represented as Latin-1 strings, which have one character per byte.
"""

import base64
from array import array
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from orbitsift.llm import arrays, tasks
from orbitsift.llm.pieces import PieceCache, decoded
from orbitsift.llm.tokenizing import TOKEN_ID_DTYPE

# GPT-2 pre-tokenizer pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 2**18

_ENCODED_SCHEMA = "ids binary, n_tokens bigint"
_DECODED_SCHEMA = "decoded binary"


def bpe_encode(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each text, adding ``ids`` (packed little-endian uint32) and ``n_tokens`` columns.

    ``ranks_file`` has a Base64 token and its rank on each line, and must be readable on every
    executor. Each match of ``pattern`` (Oniguruma syntax) is encoded separately, without special
    tokens. Null or empty text yields no tokens. Rows are processed independently, so document IDs
    and duplicates have no effect, and empty input produces empty output.

    Texts are never truncated. Input columns pass through unless an output column has the same
    name, in which case they are overwritten.
    """
    encode = partial(_encode, ranks_file, pattern)
    return tasks.with_computed_columns(docs, lambda: encode, _ENCODED_SCHEMA, "text")


def bpe_decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``ids`` to bytes, adding a ``decoded`` column.

    The column is binary because a token sequence may end mid-character. Null ``ids`` decode to
    empty bytes, as do out-of-vocabulary IDs such as an EOS token.
    """
    decode = partial(_decode, ranks_file)
    return tasks.with_computed_columns(
        encoded_df, lambda: decode, _DECODED_SCHEMA, "ids"
    )


def bpe_encode_and_decode(
    docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single pass, for checking that the round trip is lossless.

    Equivalent to ``bpe_encode`` then ``bpe_decode``, but uses one Python worker per task, not two.
    """

    def round_trip(texts: pa.Array) -> tasks.Columns:
        ids, n_tokens = _encode(ranks_file, pattern, texts)
        return ids, n_tokens, *_decode(ranks_file, ids)

    return tasks.with_computed_columns(
        docs, lambda: round_trip, f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}", "text"
    )


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping. A token's rank is also its ID."""
    with open(ranks_file, "rb") as lines:
        pairs = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _encode(ranks_file: str, pattern: str, texts: pa.Array) -> tasks.Columns:
    ids = _load_encoder(ranks_file, pattern).encode_texts(texts)
    return ids, pc.divide(pc.binary_length(ids), TOKEN_ID_DTYPE.itemsize)


def _decode(ranks_file: str, sequences: pa.Array) -> tasks.Columns:
    decode_table = _load_decode_table(ranks_file)
    data, offsets = arrays.from_binary(sequences)
    tokens = decode_table.take(
        np.minimum(data.view(TOKEN_ID_DTYPE), len(decode_table) - 1)
    )
    data, token_offsets = arrays.from_binary(tokens)
    return [arrays.to_binary(data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])]


@lru_cache(maxsize=1)
def _load_encoder(ranks_file: str, pattern: str) -> "BacktrackingEncoder":
    return BacktrackingEncoder(read_ranks(ranks_file), pattern)


@lru_cache(maxsize=1)
def _load_decode_table(ranks_file: str) -> pa.Array:
    """Load the ID-to-bytes lookup table, with a trailing empty entry for out-of-range IDs."""
    tokens = {rank: token for token, rank in read_ranks(ranks_file).items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.large_binary()
    )


class BacktrackingEncoder:
    """BPE encoder equivalent to repeatedly merging the lowest-ranked adjacent pair."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for token in self._ranks:
            self._automaton.add_word(token, (token, len(token) - 1))
            prefixes = (token[:length] for length in reversed(range(1, len(token))))
            self._shorter[token] = next((p for p in prefixes if p in self._ranks), None)
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        # This regex engine uses Unicode 16 letter and digit classes, matching tiktoken. An engine
        # with newer tables would split recently assigned characters differently.
        self._matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        # Cache pieces only for the default pattern, which is known not to match across them.
        self._memo = PieceCache(self._encode_each) if pattern == SPLIT_PATTERN else None

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text into one binary value of packed token IDs."""
        return self._memo.concatenate(texts) if self._memo else self._encode_each(texts)

    def encode(self, data: bytes) -> list[int]:
        """Encode a single pre-tokenizer match into token IDs."""
        word = data.decode("latin-1")
        if word in self._ranks:
            return [self._ranks[word]]
        longest_matches: list[str | None] = [None] * (len(word) + 1)
        for end_pos, (token, end_offset) in self._automaton.iter(word):
            longest_matches[end_pos - end_offset] = token

        # The empty start sentinel is compatible with any token reachable through BPE merges.
        tokens = [""]
        pos, token, dead_ends = 0, longest_matches[0], set()
        while pos < len(word):
            if token is None:
                dead_ends.add(pos)
                pos -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
            elif pos + len(token) in dead_ends or not self._compatible(
                tokens[-1], token
            ):
                token = self._shorter[token]
            else:
                tokens.append(token)
                pos += len(token)
                token = longest_matches[pos]
        return [self._ranks[token] for token in tokens[1:]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding the concatenated tokens yields the same two tokens."""
        parts = list(left + right)
        while merges := [
            (self._ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, pos = min(merges)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == ([left, right] if left else [right])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids, offsets = array("I"), [0]
        for text in decoded(texts.cast(pa.large_binary()).fill_null(b"")):
            for match, _ in self._matches(text):
                ids.extend(self.encode(match.encode()))
            offsets.append(len(ids))
        return arrays.to_binary(np.asarray(ids, TOKEN_ID_DTYPE), np.array(offsets))
