"""Word shingle sets, bitmap signatures and Jaccard similarity checks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.words import NgramHasher, hash_words

# With fewer bits, collisions cancel out so many differences that the overlap bound admits many false positives.
_BITS_PER_SHINGLE = 4
_MIN_BITMAP_BITS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in words, and the minimum Jaccard similarity (``percent``) for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any similar set."""
        return -(-self.percent * size // 100)

    def holds(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, after lowercasing ASCII letters.

    A non-empty text with fewer than ``shingle_words`` words becomes a single shingle.
    """
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    hasher = NgramHasher(hashes)
    shingles = hasher.every(shingle_words).view(np.int64)
    shingle_sets = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if stop - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            shingle_sets.append(
                hasher.at(np.arange(start, min(start + 1, stop)), stop - start).view(
                    np.int64
                )
            )
    return shingle_sets


def build_bitmap(shingles: np.ndarray) -> bytes:
    """Build a signature in which each shingle flips one bit (Sandes et al., 2020). Its width is a power of two."""
    n_bits = max(
        _MIN_BITMAP_BITS, 1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length()
    )
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def stack_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """Stack signatures as rows of 64-bit words, XOR-folding wider ones down to the narrowest width."""
    width = min(map(len, bitmaps)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width))
            for bitmap in bitmaps
        ]
    )


def overlap_upper_bound(
    signature: np.ndarray, size: int, signatures: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Return an upper bound on one set's overlap with each of the other sets.

    Each differing signature bit implies at least one shingle that is in only one of the two sets.
    """
    hamming_distances = np.bitwise_count(signatures ^ signature).sum(
        axis=-1, dtype=np.int64
    )
    return np.minimum((size + sizes - hamming_distances) // 2, np.minimum(size, sizes))


def count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted shingle sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
