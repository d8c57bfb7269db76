"""Train a classifier from votes: a label model based on Dawid and Skene (1979), followed by logistic regression."""

import re
import zlib
from dataclasses import dataclass

import numpy as np

from eventlake.llm.pii.labellers import Mention, extract_words

# Prior probability that a candidate is PII.
BASE_RATE = 0.25
# Each labeller's prior accuracy and its pseudo-count. These stabilise the estimate when votes are sparse.
PRIOR_RELIABILITY = 0.9
PRIOR_VOTES = 50

FEATURE_BUCKETS = 2**16
FEATURES = 6

_EM_STEPS = 1000
_GRADIENT_STEPS = 300
_L2_PENALTY = 2.0


def features(mention: Mention) -> list[int]:
    """Hash a candidate's shape, length, first word and context words into feature ids, used alongside the votes."""
    shape = re.sub(r"\d+", "9", re.sub(r"[^\W\d_]+", "a", mention.value))
    values = (
        shape[:12],
        len(mention.value),
        extract_words(mention.value)[:1],
        mention.before[-1:],
        mention.before[-2:],
        mention.after[:1],
    )
    return [
        zlib.crc32(f"{mention.kind} {i} {value}".encode()) % FEATURE_BUCKETS
        for i, value in enumerate(values)
    ]


def estimate_reliabilities(vote_patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeller's accuracy, excluding abstentions, by expectation-maximisation over the vote patterns.

    Only candidates with multiple votes are used. A single vote carries no information about agreement, so it would
    only measure how far the corpus deviates from the base rate.
    """
    counts = counts * (np.count_nonzero(vote_patterns, axis=1) > 1)
    reliabilities = np.full(vote_patterns.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        posterior = compute_soft_labels(vote_patterns, reliabilities)[:, None]
        n_correct = counts @ (
            (vote_patterns > 0) * posterior + (vote_patterns < 0) * (1 - posterior)
        )
        prev_reliabilities = reliabilities
        reliabilities = (n_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (vote_patterns != 0) + PRIOR_VOTES
        )
        # Assume no labeller is worse than random, since a reliability below 0.5 would invert its votes.
        reliabilities = reliabilities.clip(min=0.5)
        if np.allclose(prev_reliabilities, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each candidate is PII, given its votes."""
    return _sigmoid(_logit(BASE_RATE) + votes @ _logit(reliabilities))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a candidate's votes and `features`."""

    vote_weights: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def train(
        cls, votes: np.ndarray, feature_ids: np.ndarray, reliabilities: np.ndarray
    ) -> "SpanClassifier":
        """Fit to the soft labels, with weights initialised from and regularised towards the label model.

        Each example is duplicated with its votes masked. This forces the features to predict the label on their own,
        so the classifier also recognises candidates on which every labeller abstains.
        """
        labels = np.tile(compute_soft_labels(votes, reliabilities), 2)
        votes = np.vstack([votes, np.zeros_like(votes)])
        feature_ids = np.vstack([feature_ids, feature_ids])
        initial_weights = _logit(reliabilities)
        # Dividing the gradients by these curvature bounds guarantees that no step increases the loss.
        curvature_scale = (FEATURES + len(initial_weights)) / 4
        vote_bound = curvature_scale * np.abs(votes).sum(axis=0) + _L2_PENALTY
        feature_bound = (
            curvature_scale
            * np.bincount(feature_ids.ravel(), minlength=FEATURE_BUCKETS)
            + _L2_PENALTY
        )
        model = cls(initial_weights, np.zeros(FEATURE_BUCKETS))
        for _ in range(_GRADIENT_STEPS):
            errors = model.chances(votes, feature_ids) - labels
            vote_grad = errors @ votes + _L2_PENALTY * (
                model.vote_weights - initial_weights
            )
            feature_grad = np.bincount(
                feature_ids.ravel(), np.repeat(errors, FEATURES), FEATURE_BUCKETS
            )
            feature_grad = feature_grad + _L2_PENALTY * model.feature_weights
            model = cls(
                model.vote_weights - vote_grad / vote_bound,
                model.feature_weights - feature_grad / feature_bound,
            )
        return model

    def chances(self, votes: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Predict the probability that each candidate is PII."""
        return _sigmoid(
            _logit(BASE_RATE)
            + votes @ self.vote_weights
            + self.feature_weights[feature_ids].sum(axis=1)
        )


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + np.tanh(logits / 2) / 2
