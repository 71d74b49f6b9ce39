"""Encode text to token IDs using a ``tokenizers`` tokenizer file.

Throughout this package, a token ID sequence is stored as a single binary value of little-endian
unsigned 32-bit integers, the format that training data loaders read.
"""

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orbitsift.llm import arrays
from orbitsift.llm.pieces import PieceCache, decoded

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_SIZE = 64

_PROBE_TEXT = (
    "It's 3.14, isn't it?!\nA  (so-called) été:\r\n\n\tend. x.y <|b|> 日本語   z "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def encode(
    texts: pa.Array, tokenizer_file: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text, append ``end_id``, and return the flat token IDs and their offsets.

    Nulls are treated as empty strings. No other special tokens are added, and special token
    literals are encoded as plain text so that the input cannot inject a document boundary.
    """
    data, byte_offsets = arrays.from_binary(_load_encoder(tokenizer_file)(texts))
    offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
    return np.insert(
        data.view(TOKEN_ID_DTYPE), offsets[1:], end_id
    ), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts to token IDs, cached per Python worker across tasks.

    Each distinct piece is tokenized only once. Falls back to encoding full texts if the tokenizer
    is context-dependent, for example if it marks the start of a text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        strings = decoded(texts.cast(pa.large_binary()).fill_null(b""))
        ids, offsets = array("I"), [0]
        for start in range(0, len(strings), ENCODE_BATCH_SIZE):
            batch = strings[start : start + ENCODE_BATCH_SIZE]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return arrays.to_binary(np.asarray(ids, TOKEN_ID_DTYPE), np.array(offsets))

    encode_cached = PieceCache(encode_texts).concatenate
    probe = pa.array([_PROBE_TEXT])
    return (
        encode_cached if encode_cached(probe) == encode_texts(probe) else encode_texts
    )
