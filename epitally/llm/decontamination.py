"""Detect benchmark items in training documents using only built-in DataFrame functions.

Items are bucketed by length into as many window classes as the benchmark needs, each with a window size suited to its
items. Documents are fingerprinted with strided windows and items at every offset, so a copy of an item always contains
a window aligned with one of the item's windows. Fingerprints within a Hamming radius identify a candidate passage of
the item's length, which is then verified by computing the exact similarity.

An edit in the middle of an item affects all of its windows. However, the similarity threshold bounds the number of
edits, so some run of words must remain intact. Items are therefore also indexed by *anchors*: windows of the class for
that run length, matched at radius 0.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import require_columns
from epitally.joins import join_lookup, join_salted
from epitally.llm import simhash
from epitally.llm.carrying import ROW_KEY, add_row_keys, restore_columns
from epitally.llm.workspace import Workspace, workspace

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"[a-z0-9[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}&&[{_UNSPACED_SCRIPT_RANGES}]]\p{{M}}*+"


class _WindowClass(NamedTuple):
    """Window width and stride chosen so that any run of ``shortest`` words contains a complete window."""

    shortest: int
    width: int
    stride: int

    @classmethod
    def of(cls, min_words: int) -> "_WindowClass":
        stride = max(1, min_words // 3)
        alignment = (
            1
            if min_words - stride + 1 <= simhash.MAX_UNROLLED_WIDTH
            else simhash.CHUNK_WORDS
        )
        stride -= stride % alignment
        return cls(min_words, (min_words - stride + 1) // alignment * alignment, stride)


# From 32 words up to the maximum text length, there are two classes per doubling in length.
_LONG_CLASS_LENGTHS = takewhile(
    lambda length: length < 2**31, (int(2 ** (step / 2)) for step in count(10))
)
_WINDOW_CLASSES = [
    _WindowClass.of(min_words)
    for min_words in (1, 2, 3, 4, 5, 6, 8, 12, 16, 24, *_LONG_CLASS_LENGTHS)
]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for benchmark leak detection.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. A passage leaks an
    item if the weighted Jaccard similarity of their shingles is at least ``min_similarity``. An item shorter than
    ``shingle_words`` counts as a single shingle. A shingle shared by n distinct items, such as question boilerplate,
    has weight 1 / (1 + ln n); all others have weight 1. A passage is a candidate if one of its 64-bit window
    fingerprints is within Hamming distance ``radius`` of one of the item's, or equals an anchor. Candidates include
    every exact copy, and every edited copy of an item whose shingles are neither repeated nor shared with other items.

    At most roughly ``keys_per_pass`` index rows, of about 60 bytes each, are broadcast at a time; a larger benchmark
    takes multiple passes over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    keys_per_pass: int = 2_000_000


NEAR_VERBATIM = LeakSearchConfig()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = NEAR_VERBATIM
) -> DataFrame:
    """Return ``doc_id, item_id, first_word, similarity`` for the best match of each item found in each document.

    Ties resolve to the earliest passage. ``benchmark`` must have ``item_id`` and ``text`` columns. Items with identical
    words are deduplicated to the smallest id. Items and documents that are null or have no words never match. Texts may
    be of any length. Rows with a null id are still searched, duplicate rows are reported once, other columns are
    dropped, and empty input yields no leaks.
    """
    with workspace(docs.sparkSession) as ws:
        return ws.keep(
            _find_keyed_leaks(add_row_keys(docs), benchmark, config, ws).drop(*ROW_KEY)
        )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = NEAR_VERBATIM
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``item_id`` (the most similar item), preserving all rows and columns.

    Ties resolve to the smallest ``item_id``. Nulls, duplicates and empty input are handled as in ``find_leaks``.
    """
    keyed_docs = add_row_keys(docs)
    with workspace(docs.sparkSession) as ws:
        leak_summary = ws.keep(
            _find_keyed_leaks(keyed_docs, benchmark, config, ws)
            .groupBy(*ROW_KEY)
            .agg(
                F.expr("count(*) AS n_items"),
                F.expr("min(struct(-similarity, item_id)).item_id AS item_id"),
            )
        )
    return restore_columns(
        keyed_docs.join(leak_summary, ROW_KEY, "left"),
        docs.columns,
        text=F.col("text"),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("item_id"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = NEAR_VERBATIM
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, leaving all columns unchanged."""
    keyed_docs = add_row_keys(docs)
    with workspace(docs.sparkSession) as ws:
        contaminated_keys = ws.keep(
            _find_keyed_leaks(keyed_docs, benchmark, config, ws).select(*ROW_KEY)
        )
    return restore_columns(
        keyed_docs.join(contaminated_keys, ROW_KEY, "left_anti"),
        docs.columns,
        text=F.col("text"),
    )


def _find_keyed_leaks(
    keyed_docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig, ws: Workspace
) -> DataFrame:
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    items = ws.store(_prepare_benchmark_items(benchmark, config))
    item_classes = items.selectExpr(
        "item",
        "words",
        f"stack(2, own, {config.radius}, anchors, 0) AS (class, radius)",
    )
    item_classes = item_classes.filter("class IS NOT NULL").select(
        "item", "words", "radius", "class.*"
    )
    keys_per_window = f"IF(radius > 0, {simhash.nearby_key_count(config.radius)}, {simhash.nearby_key_count(0)})"
    class_lengths, n_keys = item_classes.selectExpr(
        "collect_set(shortest)",
        f"sum({keys_per_window} * bigint(size(words) - width + 1))",
    ).first()
    classes = [
        spec for spec in _WINDOW_CLASSES if spec.shortest in class_lengths
    ] or _WINDOW_CLASSES[:1]
    n_passes = max(1, math.ceil((n_keys or 0) / config.keys_per_pass))

    probes = simhash.with_block_keys(
        _explode_windows(
            keyed_docs.select("doc_id", *ROW_KEY, _words().alias("words")), classes
        )
    )
    item_windows = ws.store(_build_item_windows(item_classes, classes))
    bucket = F.pmod(F.xxhash64("item", "offset"), F.lit(n_passes))
    candidates = (
        _find_candidate_passages(
            probes, item_windows.filter(bucket == i), config.radius
        )
        for i in range(n_passes)
    )
    passages = reduce(DataFrame.union, map(ws.store, candidates))
    item_shingles = ws.store(_weighted_shingles(items, config.shingle_words))
    return (
        join_lookup(passages, item_shingles, ["item"], "inner")
        .withColumn("found", _build_shingles(F.col("passage"), config.shingle_words))
        .withColumn("shared", _shared_weight())
        .withColumn(
            "similarity",
            F.expr("round(shared / (weight + size(array_except(found, shingles))), 9)"),
        )
        .groupBy("doc_id", *ROW_KEY, "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            F.expr("min(struct(-similarity, first_word)) AS best"),
        )
        .filter(F.col("similarity") >= config.min_similarity)
        .select("doc_id", *ROW_KEY, "item_id", "best.first_word", "similarity")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Deduplicate items and add a surrogate key, their ``own`` window class and, if different, an ``anchors`` class.

    The similarity threshold bounds how many of an item's shingles a leak can lose, and each break in the word sequence
    loses at least ``shingle_words - 1``. The mean run length between breaks is a lower bound on the longest intact run.
    """
    overlap = config.shingle_words - 1
    classes_sql = f"array({_window_classes_sql(_WINDOW_CLASSES)})"
    n_shingles = f"greatest(size(words) - {overlap}, 1)"
    max_missing = f"floor({n_shingles} * {1 - config.min_similarity!r}D + 1e-9)"
    run_length = f"ceil(({n_shingles} - {max_missing}) / ({max_missing} DIV {max(overlap, 1)} + 1)) + {overlap}"
    anchor_class = f"array_max(filter({classes_sql}, one -> one.shortest <= least({run_length}, size(words))))"
    return (
        benchmark.select("item_id", _words().alias("words"))
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .filter("size(words) > 0")
        .withColumn(
            "own",
            F.expr(
                f"array_max(filter({classes_sql}, one -> one.shortest <= size(words)))"
            ),
        )
        .withColumn("anchors", F.expr(f"nullif({anchor_class}, own)"))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _build_item_windows(
    item_classes: DataFrame, classes: list[_WindowClass]
) -> DataFrame:
    """Fingerprint each item's windows at every offset.

    Wide windows advance a chunk at a time, so they are generated once per word offset in the first chunk.
    """
    dense_classes = [
        spec._replace(stride=simhash.CHUNK_WORDS if _is_wide(spec) else 1)
        for spec in classes
    ]
    phase_sql = f"explode(sequence(0, IF(width > {simhash.MAX_UNROLLED_WIDTH}, {simhash.CHUNK_WORDS - 1}, 0))) AS phase"
    shifted = item_classes.selectExpr(
        "item", "radius", "width AS wanted", "size(words) AS length", "words", phase_sql
    )
    windows = _explode_windows(
        shifted.withColumn("words", F.expr("slice(words, phase + 1, length)")),
        dense_classes,
        "width = wanted",
    )
    return windows.selectExpr(
        "item", "radius", "length", "width", "phase + start AS offset", "fingerprint"
    )


def _explode_windows(
    texts: DataFrame, classes: list[_WindowClass], predicate: str = "true"
) -> DataFrame:
    """Explode ``words`` into one row per window of each class, with its ``width``, ``start`` and ``fingerprint``.

    Exploded rows share their text's arrays within a single whole-stage codegen stage, which for documents extends past
    the join. A higher-order function would break the stage, so wide-window fingerprints are precomputed as one array
    per class.
    """
    hashed = texts.withColumn("hashes", _hash_words())
    fingerprint_sql = "fingerprint"
    if wide_classes := list(filter(_is_wide, classes)):
        votes = hashed.withColumn("votes", F.expr(simhash.chunk_votes_sql("hashes")))
        hashed = votes.withColumns(
            {f"wide_{spec.width}": _wide_fingerprints(spec) for spec in wide_classes}
        ).drop("votes")
        # Keep fingerprints non-nullable, or Spark would add a null check with every adder layer inlined.
        cases = (
            f"WHEN {spec.width} THEN coalesce(wide_{spec.width}[int(start DIV {spec.stride})], 0L)"
            for spec in wide_classes
        )
        fingerprint_sql = f"CASE width {' '.join(cases)} ELSE fingerprint END"
    windows = (
        hashed.selectExpr("*", f"inline(array({_window_classes_sql(classes)}))")
        .filter(f"size(hashes) >= width AND {predicate}")
        .withColumn(
            "start", F.expr("explode(sequence(0, size(hashes) - width, stride))")
        )
    )
    max_width = min(classes[-1].width, simhash.MAX_UNROLLED_WIDTH)
    fingerprinted = simhash.with_fingerprint(
        windows,
        F.expr(f"slice(hashes, start + 1, least(width, {max_width}))"),
        max_width,
    )
    return fingerprinted.selectExpr(
        *texts.columns, "width", "start", f"{fingerprint_sql} AS fingerprint"
    )


def _wide_fingerprints(windows: _WindowClass) -> Column:
    last_start = (
        f"greatest(int((size(hashes) - {windows.width}) DIV {simhash.CHUNK_WORDS}), 0)"
    )
    starts = f"sequence(0, {last_start}, {windows.stride // simhash.CHUNK_WORDS})"
    return F.expr(
        f"transform({starts}, first -> {simhash.fingerprint_from_votes_sql('votes', 'first', windows.width)})"
    )


def _is_wide(windows: _WindowClass) -> bool:
    return windows.width > simhash.MAX_UNROLLED_WIDTH


def _window_classes_sql(classes: list[_WindowClass]) -> str:
    return ", ".join(
        "struct({} AS shortest, {} AS width, {} AS stride)".format(*spec)
        for spec in classes
    )


def _find_candidate_passages(
    probes: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Return the distinct passages aligned to an item by a fingerprint match within the Hamming radius."""
    fuzzy_index = simhash.with_nearby_block_keys(
        item_windows.filter("radius > 0"), radius
    )
    index = fuzzy_index.unionByName(
        simhash.with_block_keys(item_windows.filter("radius = 0"))
    ).selectExpr(
        "block_key",
        "fingerprint AS item_fingerprint",
        "radius",
        "item",
        "offset",
        "length",
    )
    return (
        probes.join(F.broadcast(index), "block_key")
        .filter("bit_count(fingerprint ^ item_fingerprint) <= radius")
        .withColumn("first_word", F.expr("greatest(start - offset, 0)"))
        .withColumn(
            "passage",
            F.expr(
                "slice(words, first_word + 1, start - offset + length - first_word)"
            ),
        )
        .select("doc_id", *ROW_KEY, "item", "first_word", "passage")
        .distinct()
    )


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's ``shingles``, their total ``weight``, and the shingles weighted below 1 (``light``)."""
    exploded = items.select(
        "item",
        "item_id",
        F.explode(_build_shingles(F.col("words"), shingle_words)).alias("shingle"),
    )
    shingle_counts = exploded.groupBy("shingle").agg(F.count("*").alias("n_items"))
    return (
        join_salted(
            exploded, shingle_counts, ["shingle"], "inner", counted_in="n_items"
        )
        .withColumn("weight", 1 / (1 + F.ln("n_items")))
        .groupBy("item", "item_id")
        .agg(
            F.collect_list("shingle").alias("shingles"),
            F.expr(
                "collect_list(IF(n_items > 1, struct(shingle, weight), NULL)) AS light"
            ),
            F.sum("weight").alias("weight"),
        )
    )


def _shared_weight() -> Column:
    discount = "IF(array_contains(found, one.shingle), 1 - one.weight, 0)"
    return F.expr(
        f"size(array_intersect(found, shingles)) - aggregate(light, 0D, (sum, one) -> sum + {discount})"
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _hash_words() -> Column:
    return F.transform("words", lambda word: F.xxhash64(word))


def _build_shingles(words: Column, length: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))
    shingles = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + i) for i in range(length))
        ),
    )
    return F.array_distinct(shingles)
