"""Common interface to byte-level BPE and SentencePiece: encode space-prefixed texts and decode token ids to bytes."""

import os
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from epitally.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    chunk_rows,
    iter_values,
)
from epitally.llm.chunks import ChunkCache, Chunker, read_tokenizer

_TOKEN_ID_DTYPE = np.dtype(np.int32)
_SPACE_MARK = "▁"
_CHUNK_BATCH_SIZE = 4096


class Encoder(NamedTuple):
    """Per-task tokenizer with a cache of token ids by chunk and a ``token_bytes`` lookup table indexed by id."""

    cache: ChunkCache
    token_bytes: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Nulls become empty lists."""
        batches = (
            pa.LargeListArray.from_arrays(
                offsets // _TOKEN_ID_DTYPE.itemsize, data.view(_TOKEN_ID_DTYPE)
            )
            for data, offsets in self.cache.expand(texts)
        )
        return pa.concat_arrays([pa.array([], pa.large_list(pa.int32())), *batches])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        data, offsets = flatten_bytes(self.token_bytes.take(ids.flatten()))
        return binary_column(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )


def make_encoder_factory(path: str) -> Callable[[], Encoder]:
    """Return a per-task encoder factory for a SentencePiece ``.model`` or a byte-level BPE ``tokenizers`` JSON file.

    Relative paths resolve against ``TOKENIZER_DIR``. Raises ``ValueError`` if tokens can span words.
    """
    if not path.endswith(".model"):
        return partial(_build_byte_level_encoder, read_tokenizer(path))
    model = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
    if any(
        b" " in piece.lstrip(b" ")
        for piece in _piece_bytes(SentencePieceProcessor(model_proto=model))
    ):
        raise ValueError(f"{path} has pieces that span words")
    return partial(_build_sentencepiece_encoder, model)


def _build_byte_level_encoder(definition: str) -> Encoder:
    chunker = Chunker(definition)
    tokenizer = chunker.tokenizer
    tokenizer.encode_special_tokens = True

    def encode(chunks: list[str]) -> list[list[int]]:
        return [
            tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in chunks
        ]

    # Byte-level BPE maps visible characters to themselves and all other bytes to consecutive code points from U+0100.
    code_points = count(256)
    byte_decoder = {
        next(code_points): byte
        for byte in range(256)
        if byte == ord(" ") or not chr(byte).isprintable()
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]
    return Encoder(
        ChunkCache(chunker, partial(_encode_chunks, encode)),
        pa.array(token_bytes, pa.binary()),
    )


def _build_sentencepiece_encoder(model: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=model)

    def encode(chunks: pa.Array) -> pa.Array:
        """Encode each chunk without its leading space, which the model adds back."""
        return _encode_chunks(
            partial(processor.encode, num_threads=1), pc.utf8_slice_codeunits(chunks, 1)
        )

    return Encoder(
        ChunkCache(_WordChunker(), encode),
        pa.array(_piece_bytes(processor), pa.binary()),
    )


class _WordChunker:
    """Splits texts like ``Chunker``, but only before runs of spaces. A single trailing space stays with its word."""

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_text_boundary[text_offsets] = True
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1] & ~is_text_boundary[2:]
        chunk_offsets = np.flatnonzero(is_boundary)
        return binary_column(data, chunk_offsets).view(pa.string()), np.searchsorted(
            chunk_offsets, text_offsets
        )


def _piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes of every vocabulary piece. Byte-fallback pieces have the form ``<0x0A>``."""
    pieces = enumerate(processor.id_to_piece(list(range(processor.get_piece_size()))))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in pieces
    ]


def _encode_chunks(
    encode: Callable[[list[str]], Iterable[Sequence[int]]], chunks: pa.Array
) -> pa.Array:
    """Encode chunks in batches and pack each chunk's token ids as raw bytes."""
    packed = [pa.array([], pa.binary())]
    for batch_ids in map(encode, chunk_rows(iter_values(chunks), _CHUNK_BATCH_SIZE)):
        packed.append(
            binary_column(
                np.fromiter(chain.from_iterable(batch_ids), _TOKEN_ID_DTYPE),
                lengths_to_offsets(list(map(len, batch_ids))),
            )
        )
    return pa.concat_arrays(packed)
