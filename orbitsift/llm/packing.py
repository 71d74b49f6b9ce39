"""Pack tokenised documents into training sequences using bounded-space best-fit bin packing.

Each task keeps a bounded number of sequences (bins) open and adds each piece to the one with the
least free space that still fits it. This needs no shuffle, and memory does not grow with the input.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    substring,
    transform,
)

from orbitsift.llm import arrays, tasks
from orbitsift.llm.tokenizing import TOKEN_ID_DTYPE, encode

TOKENS_PER_BATCH = 2**19

_SEQUENCES_SCHEMA = (
    "ids binary, "
    "pieces array<struct<"
    "doc_id: bigint, piece: int, start: bigint, length: bigint, offset: bigint>>"
)


class DocumentPiece(NamedTuple):
    """A slice of a tokenised document, with piece index ``number`` and token offset ``start``."""

    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    open_bins: int = 8_192,
    lookahead: int = 8_192,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence, with ``sequence_id``, ``ids`` and ``pieces``. ``end_id`` is
    appended to each document's token ids. A document is split only if it exceeds the capacity,
    and only its first piece may be shorter than that. ``pieces`` lists each piece's ``doc_id``,
    ``piece`` index, ``start`` in the document, ``length`` and ``offset`` in the sequence.

    Each task keeps at most ``open_bins`` sequences open and closes the fullest on overflow.
    Pieces are buffered in groups of ``lookahead`` and placed longest first, which greatly reduces
    unused space. A lookahead of 1 places them in arrival order. Ties go to the earlier document.

    Null or empty text encodes to just ``end_id``. Every row is packed, including those with null
    or duplicate ids, and empty input returns no rows. ``tokenizer_file`` must be readable on
    executors.

    Columns other than ``doc_id`` and ``text`` are ignored, regardless of their names.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError(
            "The capacity, the open bins and the lookahead must be at least 1."
        )
    tokenise_and_split = partial(
        _pieces, tokenizer_file=tokenizer_file, end_id=end_id, capacity=capacity
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        sequences = pack_best_fit(
            tokenise_and_split(batches), capacity, open_bins, lookahead
        )
        while sequence_batch := list(
            islice(sequences, max(TOKENS_PER_BATCH // capacity, 1))
        ):
            yield _sequences_to_columns(sequence_batch)

    # Sort within partitions so that task retries produce the same sequences and sequence ids.
    texts_df = docs.select(col("doc_id").cast("bigint"), "text").toDF("doc_id", "text")
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    packed_df = tasks.map_partitions(sorted_df, pack_partition, _SEQUENCES_SCHEMA)
    return packed_df.select(
        monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position and token ``ids``."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    pieces_with_ids = transform(
        "pieces",
        lambda piece: piece.withField(
            "ids",
            substring(
                "ids",
                piece["offset"] * bytes_per_token + 1,
                piece["length"] * bytes_per_token,
            ),
        ),
    )
    return sequences.select("sequence_id", inline(pieces_with_ids))


def pack_best_fit(
    pieces: Iterable[DocumentPiece], capacity: int, open_bins: int, lookahead: int
) -> Iterator[list[DocumentPiece]]:
    """Pack pieces by best fit, yielding each bin's contents when it is closed."""
    bins, buffer = OpenBins(capacity, open_bins), []

    def flush_buffer() -> Iterator[list[DocumentPiece]]:
        buffer.sort(key=lambda piece: -len(piece.ids))
        yield from filter(None, map(bins.place, buffer))
        buffer.clear()

    for piece in pieces:
        if len(piece.ids) == capacity:
            yield [piece]
        else:
            buffer.append(piece)
            if len(buffer) == lookahead:
                yield from flush_buffer()
    yield from flush_buffer()
    while bins.count:
        yield bins.close_fullest()


class OpenBins:
    """Up to ``max_bins`` partially filled sequences, indexed by free space using a bitset."""

    def __init__(self, capacity: int, max_bins: int):
        self.count = 0
        self._capacity, self._limit = capacity, max_bins
        self._by_free_space: dict[int, list[list[DocumentPiece]]] = defaultdict(list)
        self._free_spaces = 0

    def place(self, piece: DocumentPiece) -> list[DocumentPiece] | None:
        """Add a piece to the best-fit bin and return the sequence closed as a result, if any."""
        free_space, contents = self._take_tightest(len(piece.ids))
        contents.append(piece)
        free_space -= len(piece.ids)
        if not free_space:
            return contents
        self._by_free_space[free_space].append(contents)
        self._free_spaces |= 1 << free_space
        self.count += 1
        return self.close_fullest() if self.count > self._limit else None

    def close_fullest(self) -> list[DocumentPiece]:
        return self._take_tightest(0)[1]

    def _take_tightest(self, required_space: int) -> tuple[int, list[DocumentPiece]]:
        """Pop the fullest bin with at least ``required_space`` free, or return a new empty bin."""
        candidate_mask = self._free_spaces >> required_space
        if not candidate_mask:
            return self._capacity, []
        free_space = (
            required_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        contents = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self.count -= 1
        return free_space, contents


def _pieces(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, capacity: int
) -> Iterator[DocumentPiece]:
    for batch in tasks.rebatch(batches):
        token_ids, offsets = encode(batch["text"], tokenizer_file, end_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            ends = reversed(range(len(doc_tokens), 0, -capacity))
            for piece_index, end in enumerate(ends):
                start = max(end - capacity, 0)
                # Copy so that a buffered piece does not keep the whole batch's token array alive.
                yield DocumentPiece(
                    doc_id, piece_index, start, doc_tokens[start:end].copy()
                )


def _sequences_to_columns(sequences: list[list[DocumentPiece]]) -> tasks.Columns:
    piece_metadata, lengths = [], []
    for pieces in sequences:
        *offsets, length = accumulate((len(piece.ids) for piece in pieces), initial=0)
        lengths.append(length)
        piece_metadata.append(
            [
                (p.doc_id, p.number, p.start, len(p.ids), offset)
                for p, offset in zip(pieces, offsets)
            ]
        )
    token_ids = np.concatenate([piece.ids for pieces in sequences for piece in pieces])
    return (
        arrays.to_binary(token_ids, arrays.lengths_to_offsets(lengths)),
        piece_metadata,
    )
