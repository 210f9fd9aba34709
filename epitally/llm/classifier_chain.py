"""Classifier chain (Read et al., 2011) of logistic regressions, each using earlier probabilities as extra features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from epitally.llm.optimise import minimise

_PENALTY = 0.2

# Log-likelihood ratio threshold for feature selection. About one feature in ten thousand reaches it by chance.
_LEAST_EVIDENCE = 7.0


@dataclass(frozen=True)
class Presence:
    """Sparse binary feature matrix in COO format: ``features[i]`` is present in row ``rows[i]``."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray

    def among(self, vocabulary: np.ndarray) -> "Presence":
        """Keep only the features in the sorted vocabulary, reindexed by their position in it."""
        in_vocabulary = np.zeros(
            max(self.features.max(initial=0), vocabulary.max(initial=0)) + 1, bool
        )
        in_vocabulary[vocabulary] = True
        is_known = in_vocabulary[self.features]
        return Presence(
            self.n_rows,
            self.rows[is_known],
            np.searchsorted(vocabulary, self.features[is_known]),
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """Binary classifier for one category. ``chain_weights`` holds a weight per earlier category, then the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray

    def probabilities(self, features: Presence, earlier: np.ndarray) -> np.ndarray:
        """Predict each row's probability, given one column of probabilities per earlier category."""
        return _logistic(
            _compute_logits(
                features.among(self.vocabulary),
                self.weights,
                earlier,
                self.chain_weights,
            )
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers in chain order, with their out-of-fold accuracies."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]
    accuracies: tuple[float, ...]

    def probabilities(self, features: Presence) -> np.ndarray:
        """Predict probabilities, returning one column per category."""
        probs = np.empty((features.n_rows, len(self.links)))
        for i, classifier in enumerate(self.links):
            probs[:, i] = classifier.probabilities(features, probs[:, :i])
        return probs


def fit_chain(
    features: Presence, labels: np.ndarray, categories: Sequence[str], folds: np.ndarray
) -> ClassifierChain:
    """Train a chain on one label column per category: 0, 1, or NaN if unlabelled. ``folds`` gives each row's fold.

    Later classifiers train on out-of-fold probabilities, with each row held out of both feature selection and fitting.
    Their chain weights therefore reflect how well the earlier classifiers generalise to unseen texts.
    """
    oof_probs = np.zeros(labels.shape)
    classifiers, accuracies = [], []
    for i, y_true in enumerate(labels.T):
        earlier = oof_probs[:, :i]
        is_labelled = ~np.isnan(y_true)
        for fold in np.unique(folds):
            classifier = _fit_category_classifier(
                features, earlier, y_true, is_labelled & (folds != fold)
            )
            oof_probs[folds == fold, i] = classifier.probabilities(features, earlier)[
                folds == fold
            ]
        classifiers.append(
            _fit_category_classifier(features, earlier, y_true, is_labelled)
        )
        accuracies.append(
            float(np.sum((oof_probs[:, i] > 0.5) == y_true) / max(1, is_labelled.sum()))
        )
    return ClassifierChain(tuple(categories), tuple(classifiers), tuple(accuracies))


def _fit_category_classifier(
    features: Presence, earlier: np.ndarray, y_true: np.ndarray, train_mask: np.ndarray
) -> CategoryClassifier:
    """Fit an L2-regularised logistic regression for one category.

    Features with a higher log-likelihood ratio are penalised less, so one highly predictive word can classify a text.
    """
    is_positive = train_mask & (y_true == 1)
    vocabulary, llr = _select_features(features, is_positive, train_mask)
    selected = features.among(vocabulary)
    n_features = len(vocabulary)
    scales = np.append(llr / _LEAST_EVIDENCE, np.ones(earlier.shape[1] + 1))

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        logits = _compute_logits(
            selected, weights[:n_features], earlier, weights[n_features:]
        )
        errors = train_mask * _logistic(logits) - is_positive
        gradient = [
            np.bincount(selected.features, errors[selected.rows], n_features),
            errors @ earlier,
            [errors.sum()],
        ]
        value = (
            train_mask @ np.logaddexp(0, logits)
            - is_positive @ logits
            + _PENALTY * (params @ params) / 2
        )
        return value, np.concatenate(gradient) * scales + _PENALTY * params

    weights = minimise(loss, len(scales)) * scales
    return CategoryClassifier(vocabulary, weights[:n_features], weights[n_features:])


def _select_features(
    features: Presence, is_positive: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features whose positive rate is significantly above the base rate, and their log-likelihood ratios."""
    label_codes = (train_mask.astype(np.int8) + is_positive)[features.rows]
    candidates, positives = np.unique(
        features.features[label_codes == 2], return_counts=True
    )
    negative_ids = np.sort(features.features[label_codes == 1])
    negatives = np.searchsorted(negative_ids, candidates, "right") - np.searchsorted(
        negative_ids, candidates
    )
    rate = positives / (positives + negatives)
    base_rate = (is_positive.sum() + 0.5) / (train_mask.sum() + 1)
    llr = positives * np.log(rate / base_rate) + negatives * np.log(
        np.maximum(1 - rate, 1e-12) / (1 - base_rate)
    )
    is_significant = (rate > base_rate) & (llr >= _LEAST_EVIDENCE)
    return candidates[is_significant], llr[is_significant]


def _compute_logits(
    selected: Presence,
    weights: np.ndarray,
    earlier: np.ndarray,
    chain_weights: np.ndarray,
) -> np.ndarray:
    feature_logits = np.bincount(
        selected.rows, weights[selected.features], selected.n_rows
    )
    return feature_logits + earlier @ chain_weights[:-1] + chain_weights[-1]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
