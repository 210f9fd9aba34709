"""Multi-label toxicity scoring with a classifier chain trained on labelled documents.

Features are the hashed words and word prefixes found anywhere in a document. They are binary, so an insult is not
diluted by document length. Second and third occurrences are separate features, which distinguishes repeated use of a
word family from a single benign match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import column, require_columns
from epitally.llm.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    limit_arrow_batch_size,
    rank_within_runs,
    release_memory,
    slice_bounds,
)
from epitally.llm.classifier_chain import ClassifierChain, Presence, fit_chain
from epitally.llm.workspace import workspace

_FEATURE_BITS = 24
_STEM_LENGTHS = (4, 6)
_OCCURRENCES = 3
_SIGNS_TO_SPACES = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and fold count for training, which runs in a single process.

    Whole labelled documents are sampled in id hash order, up to ``most_documents`` documents or ``most_entries`` total
    feature entries (roughly 20 bytes each). Each classifier in the chain retains all informative features.
    """

    most_documents: int = 20_000
    most_entries: int = 8_000_000
    folds: int = 3


STANDARD_TRAINING = TrainingConfig()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = STANDARD_TRAINING,
) -> ClassifierChain:
    """Train a classifier chain that predicts the categories in the given order.

    ``labels`` has ``doc_id`` and a 0/1 column per category. A null label is ignored for that category only, duplicate
    labels resolve to the maximum, and documents with a null id or text are skipped. Texts are deduplicated, keeping the
    first in the sample, so that incidental words in duplicates do not appear predictive. With no labels, every
    probability is 0.5.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    require_columns(labels, ["doc_id", *categories], "the label table")
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.array(*(F.max(column(name).cast("double")) for name in categories)).alias(
                "labels"
            )
        )
        .withColumn("turn", F.xxhash64(F.col("doc_id").cast("long")))
        .orderBy("turn")
        .limit(config.most_documents)
    )
    with workspace(docs.sparkSession) as work:
        examples = work.store(
            docs.select("doc_id", "text")
            .filter("text IS NOT NULL")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                "turn",
                "labels",
                F.xxhash64("text").alias("text_hash"),
                F.arrow_udf(_extract_packed_features, "binary")(
                    F.make_valid_utf8("text")
                ).alias("features"),
            )
            .groupBy("turn")
            .agg(F.max(F.struct("text_hash", "features", "labels")).alias("example"))
            .groupBy("example.text_hash")
            .agg(
                F.min(F.struct("turn", "example.features", "example.labels")).alias(
                    "example"
                )
            )
            .selectExpr("example.*", f"pmod(text_hash, {config.folds}) AS fold")
            .withColumn("entries", F.expr("octet_length(features) DIV 4"))
        )
        sizes = examples.select("turn", "entries").toArrow().sort_by("turn")
        over_limit_keys = sizes["turn"].to_numpy()[
            np.cumsum(sizes["entries"].to_numpy()) > config.most_entries
        ]
        training_set = (
            examples.filter(F.col("turn") < int(over_limit_keys[0]))
            if len(over_limit_keys)
            else examples
        )
        chain = _fit(training_set.toArrow().sort_by("turn"), categories, config)
    release_memory()
    return chain


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``toxicity`` struct column with each category's probability. No shuffle is required.

    Null or empty text has no features and gets the chain's base rates. There is no limit on text length. Each row is
    scored independently, regardless of its id. Other columns pass through, and empty input produces empty output.
    """
    return docs.withColumn("toxicity", _predict_probabilities(docs, chain))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that ``score_toxicity`` scores above ``threshold`` in any given category; other rows are unchanged."""
    probabilities = _predict_probabilities(docs, chain)
    return docs.filter(
        ~reduce(or_, (probabilities[name] > threshold for name in categories))
    )


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    require_columns(docs, ["text"], "the document table")
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_mask = np.zeros(1 << _FEATURE_BITS, bool)
        feature_mask[
            np.concatenate([link.vocabulary for link in chain.links])[:, None]
            - np.arange(_OCCURRENCES)
        ] = True
        for texts in batches:
            for start, stop in slice_bounds(texts):
                scores = chain.probabilities(
                    _build_presence_matrix(texts[start:stop], feature_mask)
                )
                yield list_column(
                    scores.ravel(), np.arange(0, scores.size + 1, scores.shape[1])
                )

    probabilities = predict(F.make_valid_utf8("text"))
    return F.struct(
        *(
            probabilities[index].alias(name)
            for index, name in enumerate(chain.categories)
        )
    )


def _extract_packed_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for start, stop in slice_bounds(texts):
            presence = _build_presence_matrix(texts[start:stop])
            yield binary_column(
                presence.features,
                lengths_to_offsets(
                    np.bincount(presence.rows, minlength=presence.n_rows)
                ),
            )


def _fit(
    examples: pa.Table, categories: Sequence[str], config: TrainingConfig
) -> ClassifierChain:
    features = flatten_bytes(examples["features"].combine_chunks())[0].view(np.int32)
    rows = np.repeat(
        np.arange(len(examples), dtype=np.int32), examples["entries"].to_numpy()
    )
    labels = (
        pc.list_flatten(examples["labels"])
        .to_numpy()
        .reshape(len(examples), len(categories))
    )
    release_memory()
    presence = Presence(len(examples), rows, features)
    return fit_chain(presence, labels, categories, examples["fold"].to_numpy())


def _build_presence_matrix(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> Presence:
    """Build a sparse binary feature matrix, optionally restricted to the hashes set in ``feature_mask``.

    Repeat occurrences get consecutive feature indices following the hash.
    """
    data, offsets = flatten_bytes(texts)
    normalized = binary_column(
        np.frombuffer(data.tobytes().lower().translate(_SIGNS_TO_SPACES), np.uint8),
        offsets,
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    words = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pN\pM]+", ""
    )
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, stop), "", "-")
        for stop in _STEM_LENGTHS
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    rows = tokens.value_parent_indices().to_numpy().astype(np.int64)
    codes = encoded.indices.to_numpy()

    entry_arrays = []
    for features in map(_hash_features, (words, *stems)):
        selected = np.flatnonzero(
            (is_word if feature_mask is None else is_word & feature_mask[features])[
                codes
            ]
        )
        entry_arrays.append(rows[selected] << _FEATURE_BITS | features[codes[selected]])
    entries = np.sort(np.concatenate(entry_arrays))
    occurrence_ranks = rank_within_runs(entries)
    is_feature = occurrence_ranks < _OCCURRENCES
    features = (entries + occurrence_ranks)[is_feature] % (1 << _FEATURE_BITS)
    return Presence(
        len(texts), entries[is_feature] >> _FEATURE_BITS, features.astype(np.int32)
    )


def _hash_features(spellings: pa.Array) -> np.ndarray:
    encoded = spellings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)
        % (1 << _FEATURE_BITS)
    ).astype(np.int32)
