"""DataFrame expressions that compute SimHash fingerprints of word windows and search them by Hamming distance."""

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BLOCKS = 4
_BLOCK_BITS = 16

# Up to this window width, votes are counted by unrolled code, which grows with the width. Wider windows use loops.
MAX_UNROLLED_WIDTH = 31

# Vote counts for this many words fit in four bits without setting the sign bit of a packed sum.
CHUNK_WORDS = 7


def with_fingerprint(windows: DataFrame, hashes: Column, widest: int) -> DataFrame:
    """Add a ``fingerprint`` column holding the bitwise majority of the 64-bit ``hashes`` (Charikar, 2002).

    Layers of full adders count all 64 bit positions in parallel: each layer reduces 2n + 1 inputs to n carries, and the
    final carry is the majority. Windows with fewer than ``widest`` words are padded with votes that cancel out.
    """
    input_columns = windows.columns
    count = 2 ** widest.bit_length() - 1
    layer = windows.withColumn("votes", hashes).selectExpr(
        *input_columns,
        *(
            f"coalesce(get(votes, {index}), {-(index % 2)}L) AS v{index}"
            for index in range(count)
        ),
    )
    while count := count // 2:
        # Arrange the adders as a tree: Spark takes exponential time in the length of a chain of shared subexpressions.
        sums, carries = deque(f"v{index}" for index in range(2 * count + 1)), []
        for index in range(count):
            a, b, c = (sums.popleft() for _ in range(3))
            carries.append(f"({a} & {b}) | ({c} & ({a} | {b})) AS v{index}")
            sums.append(f"({a} ^ {b} ^ {c})")
        layer = layer.selectExpr(*input_columns, *carries)
    return layer.withColumnRenamed("v0", "fingerprint")


def chunk_votes_sql(hashes: str) -> str:
    """Build SQL that counts the per-bit votes in each chunk of ``CHUNK_WORDS`` hashes.

    The expression returns four arrays of longs, with sixteen 4-bit counters packed into each long.
    """
    chunk_sql = f"slice({hashes}, chunk * {CHUNK_WORDS} + 1, {CHUNK_WORDS})"
    low_bit_mask = _repeat_across_lanes(1, 4)
    sums = (
        f"""transform(sequence(0, int(size({hashes}) DIV {CHUNK_WORDS})), chunk ->
                      aggregate({chunk_sql}, 0L, (sum, hash) -> sum + (shiftrightunsigned(hash, {bit}) & {low_bit_mask})))"""
        for bit in range(4)
    )
    return f"array({', '.join(sums)})"


def fingerprint_from_votes_sql(votes: str, first_chunk: str, width: int) -> str:
    """Build SQL for the fingerprint of whole chunks from ``chunk_votes_sql``, without unrolling over the chunks.

    Counters are unpacked into lanes large enough to count to ``width``. Each lane starts with a bias so that a majority
    carries into a known bit.
    """
    lane_bits = next(bits for bits in (8, 16, 32) if width < 2 ** (bits - 1))
    bias, nibble_mask, low_bit_mask = (
        _repeat_across_lanes(value, lane_bits)
        for value in (2 ** (lane_bits - 2) - width // 2 - 1, 15, 1)
    )
    sums = (
        f"""aggregate(slice({votes}[{bit % 4}], {first_chunk} + 1, {width // CHUNK_WORDS}), {bias},
                      (sum, counters) -> sum + (shiftrightunsigned(counters, {bit - bit % 4}) & {nibble_mask}))"""
        for bit in range(lane_bits)
    )
    majority_bits = (
        f"shiftleft(shiftright({total}, {lane_bits - 2}) & {low_bit_mask}, {bit})"
        for bit, total in enumerate(sums)
    )
    return " | ".join(majority_bits)


def with_block_keys(windows: DataFrame) -> DataFrame:
    """Return one row per ``fingerprint`` block, with a ``block_key`` encoding ``width``, block index and block bits."""
    block_bits = (
        f"shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    )
    return (
        windows.withColumn("block", F.explode(F.lit(list(range(_NUM_BLOCKS)))))
        .withColumn(
            "block_key",
            F.expr(
                f"shiftleft(bigint(width * {_NUM_BLOCKS} + block), {_BLOCK_BITS}) | ({block_bits})"
            ),
        )
        .drop("block")
    )


def with_nearby_block_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Extend ``with_block_keys`` with every probe key needed to find fingerprints within the Hamming ``radius``.

    If two fingerprints differ in at most ``radius`` bits, at least one block differs in at most ``radius // 4`` bits
    (Norouzi et al., 2012). An equi-join of these keys with the exact block keys therefore has no false negatives.
    """
    flip_mask = F.expr(
        f"explode(array({', '.join(map(str, _bit_flip_masks(radius)))}))"
    )
    probes = with_block_keys(windows).withColumn("flip", flip_mask)
    return probes.withColumn("block_key", F.expr("block_key ^ flip")).drop("flip")


def nearby_key_count(radius: int) -> int:
    """Return the number of rows ``with_nearby_block_keys`` produces per input row."""
    return _NUM_BLOCKS * len(_bit_flip_masks(radius))


def _repeat_across_lanes(value: int, bits: int) -> str:
    return f"{sum(value << shift for shift in range(0, 64, bits))}L"


def _bit_flip_masks(radius: int) -> list[int]:
    return [
        mask
        for mask in range(2**_BLOCK_BITS)
        if mask.bit_count() <= radius // _NUM_BLOCKS
    ]
