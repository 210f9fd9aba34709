"""Split texts at guaranteed token boundaries so that each distinct chunk is tokenised only once."""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Hashable, Iterator
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from epitally.llm.arrays import (
    BATCH_BYTES,
    binary_column,
    flatten_bytes,
    release_memory,
    slice_bounds,
)

# Character classes. _JOINING covers apostrophes and symbols used in special tokens, which may share a pre-token with
# letters. _MARK covers marks that normalisation never composes with a letter, such as Thai vowels. No assumptions are
# made about accents or any other characters.
_LETTER, _DIGIT, _SIGN, _JOINING, _BLANK, _BREAK, _MARK, _OTHER, _UNSEEN = range(9)
_KIND_OF_CATEGORY = {"L": _LETTER, "N": _DIGIT, "P": _SIGN, "S": _SIGN}

_SINGLE_RUN_PATTERN = re.compile(f"{_LETTER}+|{_SIGN}+")

_MAX_CACHE_ENTRIES = 400_000

_VALIDATION_TEXT = "They're 42%  sure:\nÉtude no. 1234,\n\n«naïve» x=y\t(東京)!\n"


def read_tokenizer(path: str) -> str:
    """Read and validate a ``tokenizers`` JSON file. Relative paths resolve against ``TOKENIZER_DIR``, if set.

    The file must define a byte-level BPE tokenizer whose tokens do not cross the boundaries between letters, digits,
    symbols and trailing whitespace.
    """
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    config = json.loads(definition)
    chunker = Chunker(definition)
    chunks = chunker.cut(pa.array([_VALIDATION_TEXT]))[0].to_pylist()
    chunked_encoding = chunker.tokenizer.encode(
        chunks, is_pretokenized=True, add_special_tokens=False
    )
    full_encoding = chunker.tokenizer.encode(_VALIDATION_TEXT, add_special_tokens=False)
    is_byte_level_bpe = config["model"]["type"] == "BPE" and "ByteLevel" in str(
        config["pre_tokenizer"]
    )
    if not is_byte_level_bpe or chunked_encoding.ids != full_encoding.ids:
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that splits texts into words"
        )
    return definition


class BoundedCache(dict):
    """Memoises a single-argument function, clearing all entries when the cache is full."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


class Chunker:
    """Splits texts where the character class changes and before whitespace that follows a word."""

    def __init__(self, definition: str) -> None:
        release_memory()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._joining = {"'"} | {
            char for token in special_tokens for char in token if not char.isalpha()
        }
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._kind_digits = BoundedCache(
            lambda code_point: str(self._kind(chr(code_point)))
        )
        self.spellings = BoundedCache(
            lambda code_point: "".join(self.words(chr(code_point)))
        )

    def words(self, text: str) -> list[str]:
        """Normalise and pre-tokenise the text into the model's alphabet. Special tokens become empty strings."""
        normalizer, words = self.tokenizer.normalizer, []
        for part in self._special.split(text):
            normalised = part if normalizer is None else normalizer.normalize_str(part)
            words += [
                *(
                    word
                    for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                        normalised
                    )
                ),
                "",
            ]
        return words[:-1]

    def as_one_word(self, chunk: str) -> str | None:
        """Pre-tokenise a chunk character by character, or return None if this fast path for ``words`` does not apply.

        It covers the common case in which every prefix of the chunk is a single pre-token.
        """
        is_single_run = _SINGLE_RUN_PATTERN.fullmatch(
            chunk.removeprefix(" ").translate(self._kind_digits)
        )
        return (
            chunk.translate(self.spellings)
            if is_single_run and unicodedata.is_normalized("NFC", chunk)
            else None
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts without changing their tokens. Return the chunks and per-text offsets; nulls have no chunks."""
        data, text_offsets = flatten_bytes(texts)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        for code_point in np.flatnonzero(
            np.bincount(code_points[self._kinds[code_points] == _UNSEEN])
        ):
            self._kinds[code_point] = self._kind(chr(code_point))
        kinds = self._kinds[code_points]

        is_plain = kinds <= _SIGN
        is_visible = kinds <= _JOINING
        is_break = kinds == _BREAK
        is_space = is_break | (kinds == _BLANK)
        is_chunk_start = np.zeros(len(kinds), bool)
        is_chunk_start[1:] = is_plain[:-1] & is_plain[1:] & (kinds[1:] != kinds[:-1])
        is_chunk_start[1:] |= is_visible[:-1] & is_space[1:]
        is_chunk_start[1:] |= (kinds == _MARK)[:-1] & ((kinds <= _DIGIT) | is_space)[1:]
        is_chunk_start[2:] |= is_visible[:-2] & is_break[1:-1] & is_plain[2:]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][data & 0xC0 != 0x80] = is_chunk_start
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return binary_column(data, chunk_offsets).view(pa.string()), np.searchsorted(
            chunk_offsets, text_offsets
        )

    def _kind(self, character: str) -> int:
        if character in self._joining:
            return _OTHER if character.isspace() else _JOINING
        if len(unicodedata.normalize("NFC", character).lower()) > 1:
            return _OTHER
        if character in " \t\n\r":
            return _BLANK if character == " " else _BREAK
        category = unicodedata.category(character)[0]
        if category == "M" and _get_combining_characters().isdisjoint(
            unicodedata.normalize("NFD", character)
        ):
            return _MARK
        return _KIND_OF_CATEGORY.get(category, _OTHER)


@cache
def _get_combining_characters() -> frozenset[str]:
    """Return the characters that normalisation may compose with the preceding character.

    All of them lie in the first two Unicode planes.
    """
    return frozenset(
        char
        for code_point in range(0x20000)
        for char in unicodedata.normalize("NFD", chr(code_point))[1:]
    )


class ChunkCache:
    """Maps each chunk of a text to bytes using ``compute``, caching the results across batches."""

    def __init__(
        self, chunker: Chunker, compute: Callable[[pa.Array], pa.Array]
    ) -> None:
        self._chunker, self._compute = chunker, compute
        self._known = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    def expand(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated chunk results and per-text byte offsets for each slice of the texts."""
        for start, stop in slice_bounds(texts, 2 * BATCH_BYTES):
            chunks, text_offsets = self._chunker.cut(texts[start:stop])
            encoded = chunks.dictionary_encode()
            data, chunk_offsets = flatten_bytes(
                self._results_of(encoded.dictionary).take(encoded.indices)
            )
            yield data, chunk_offsets[text_offsets]

    def _results_of(self, distinct_chunks: pa.Array) -> pa.Array:
        """Look up the result for each chunk, computing any cache misses.

        A full cache retains its oldest entries, which include all the frequent chunks.
        """
        self._known, self._results = (
            self._known[:_MAX_CACHE_ENTRIES],
            self._results[:_MAX_CACHE_ENTRIES],
        )
        input_indices = (
            pc.index_in(self._known, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        cache_misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._results = pa.concat_arrays([self._results, self._compute(cache_misses)])
        return self._results.take(cache_indices)
