"""64-bit hashes of words and word n-grams. Text is tokenised on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from epitally.llm.arrays import lengths_to_offsets

WHITESPACE = " \t\n\v\f\r"

# Must be odd so that it has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it. Null texts are treated as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    token_offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[token_offsets],
    )


class NgramHasher:
    """Computes the polynomial rolling hash of any word n-gram in constant time, as a difference of prefix sums."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=self._sums[1:])
        self._shifts = _powers(pow(_HASH_BASE, -1, 1 << 64), len(hashes))

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the n-grams of ``length`` words that begin at ``starts``."""
        return (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts]

    def every(self, length: int) -> np.ndarray:
        """Return the hashes of all n-grams of ``length`` words, including those that cross text boundaries."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._shifts[: len(differences)]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
