"""Test the classifier chain's accuracy on held-out documents. The offensive words are synthetic."""

from random import Random

import numpy as np
import pytest

from epitally.llm import classifier_chain, jobs, toxicity
from epitally.llm.classifier_chain import Presence, fit_chain
from epitally.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from epitally.sources.tables import read_table
from tests.llm.corpus import documents, prose, with_columns
from tests.support import rows, table

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def labelled_corpus(spark):
    rng = Random(4)
    docs = [(900, None), (None, "grolph")]
    labels = [(900, 1, 1, 1), (None, 0, 0, 0)]
    for n in range(600):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        docs.append(
            (
                n,
                f"{prose(rng, 20)} {'Grolph!' * is_insult} {'(zwexit)' * is_threat} {prose(rng, 9)}",
            )
        )
        labels.append(
            (
                n,
                int(is_insult),
                None if n % 7 == 0 else int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return documents(spark, docs + docs[:30]), table(
        spark, LABELS_SCHEMA, labels + labels[:30]
    )


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = labelled_corpus(spark)
    return train_toxicity(with_columns(docs, "toxic", "labels"), labels, CATEGORIES)


def test_single_toxic_word_flags_text_of_any_length(spark, chain):
    long_text = prose(Random(5), 300_000)
    input_rows = [
        (1, "GROLPH"),
        (2, f"{long_text} a,zwexit"),
        (3, long_text),
        (4, ""),
        (5, None),
        (None, "«grolph»"),
        (1, "GROLPH"),
    ]
    docs = with_columns(documents(spark, input_rows), "toxicity")
    predictions = score_toxicity(docs, chain).selectExpr(
        "doc_id", *(f"int(toxicity.{name} > 0.5)" for name in CATEGORIES)
    )
    assert rows(predictions) == [
        (None, 1, 0, 1),
        *[(1, 1, 0, 1)] * 2,
        (2, 0, 1, 1),
        *((n, 0, 0, 0) for n in (3, 4, 5)),
    ]
    filtered_docs = drop_toxic(docs, chain, ["threat", "insult"])
    assert rows(filtered_docs, "doc_id", "toxicity") == [
        (n, "toxicity") for n in (3, 4, 5)
    ]
    assert score_toxicity(documents(spark, []), chain).isEmpty()
    assert min(chain.accuracies) > 0.99


def test_learns_count_threshold_for_words_with_shared_prefix(spark):
    rng = Random(7)

    def make_text(n_variants):
        return " ".join(
            [
                prose(rng, 20),
                *(f"grolph{rng.getrandbits(40):x}" for _ in range(n_variants)),
            ]
        )

    docs = documents(spark, [(n, make_text(n % 4)) for n in range(400)])
    labels = table(
        spark, "doc_id long, toxic int", [(n, int(n % 4 > 1)) for n in range(400)]
    )
    held_out = documents(
        spark, [(n_variants, make_text(n_variants)) for n_variants in (0, 1, 2, 3, 50)]
    )
    assert rows(
        drop_toxic(held_out, train_toxicity(docs, labels, ["toxic"]), ["toxic"]),
        "doc_id",
    ) == [(0,), (1,)]


def test_deduplicates_training_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_chain", lambda presence, *_: presence)
    docs = documents(spark, [(n, f"text {n % 3}") for n in range(30)])
    labels = table(spark, "doc_id long, toxic int", [(n, 1) for n in range(30)])
    assert train_toxicity(docs, labels, ["toxic"]).n_rows == 3


def test_downstream_classifier_trains_on_out_of_fold_probabilities(monkeypatch):
    """The first category is noise that one feature per row can memorise, so in-sample probabilities would leak labels."""
    monkeypatch.setattr(classifier_chain, "_LEAST_EVIDENCE", 0.1)
    noise = np.random.default_rng(6).integers(0, 2, 400).astype(float)
    presence = Presence(400, np.arange(400), np.arange(400))
    first, second = fit_chain(
        presence, np.column_stack([noise, noise]), "ab", np.arange(400) % 4
    ).links
    assert (
        np.mean((first.probabilities(presence, np.empty((400, 0))) > 0.5) == noise) == 1
    )
    assert second.chain_weights[0] < 0.5


def test_sparsely_labelled_category_uses_upstream_predictions():
    features = np.arange(3000) % 100
    y_true = (features < 30).astype(float)
    labels = np.column_stack([y_true, np.where(np.arange(3000) < 100, y_true, np.nan)])
    presence = Presence(3000, np.arange(3000), features)
    chain = fit_chain(presence, labels, "ab", np.arange(3000) % 3)
    assert len(chain.links[1].vocabulary) == 0
    assert ((chain.probabilities(presence)[:, 1] > 0.5) == y_true).all()


def test_classifier_selects_all_informative_features():
    features = np.arange(150_000) % 10_000
    presence = Presence(150_000, np.arange(150_000), features)
    y_true = (features < 3_000).astype(float)
    (classifier,) = fit_chain(
        presence, y_true[:, None], "a", np.arange(150_000) % 3
    ).links
    assert classifier.vocabulary.tolist() == list(range(3_000))


def test_job_classifies_every_document(spark, medium_tables):
    predictions = jobs.toxicity(spark, medium_tables).withColumnRenamed(
        "toxic", "verdict"
    )
    actual = rows(
        predictions.join(read_table(spark, medium_tables, "labels"), "doc_id", "left"),
        "toxic",
        "verdict",
    )
    assert len(actual) == read_table(spark, medium_tables, "documents").count()
    assert (
        np.mean(
            [label == prediction for label, prediction in actual if label is not None]
        )
        > 0.95
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_chain", lambda presence, *_: presence)
    assert train_toxicity(
        *labelled_corpus(spark), CATEGORIES, TrainingConfig(most_documents=50)
    ).n_rows in (49, 50)
    assert (
        1800
        < len(
            train_toxicity(
                *labelled_corpus(spark), CATEGORIES, TrainingConfig(most_entries=2000)
            ).rows
        )
        <= 2000
    )


def test_keeps_all_documents_when_trained_without_labels(spark):
    docs = documents(spark, [(1, "some text")])
    assert (
        drop_toxic(
            docs,
            train_toxicity(docs, table(spark, LABELS_SCHEMA, []), CATEGORIES),
            CATEGORIES,
        ).count()
        == 1
    )


def test_classifies_held_out_sample_documents_accurately(spark, large_tables):
    docs, labels = (
        read_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 4 > 0").selectExpr(
        "*", "1 - quality AS junk"
    )
    chain = train_toxicity(docs, train_labels, ["junk", "toxic"])
    held_out = score_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0 AND quality = 1"), "doc_id"), chain
    )
    flag_rates = dict(
        rows(
            held_out.selectExpr("toxic", "int(toxicity.toxic > 0.5) AS flag")
            .groupBy("toxic")
            .avg("flag")
        )
    )
    assert flag_rates[1] > 0.95 and flag_rates[0] < 0.01
