"""A binary linear-chain conditional random field (CRF) over concatenated token sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

TRAINING_ITERATIONS = 120
# Untagged tokens further than this from any feature are equivalent, so training collapses them into one weighted token.
CONTEXT_TOKENS = 2


@dataclass(frozen=True)
class TokenSequences:
    """A batch of token sequences stored in flat arrays.

    Attributes:
        features: one row of 64-bit feature keys per distinct word. The first key identifies the word; 0 is padding.
        words: each token's row index in ``features``.
        opens: boolean mask marking the first token of each sequence.
    """

    features: np.ndarray
    words: np.ndarray
    opens: np.ndarray

    @staticmethod
    def concatenate(parts: list[TokenSequences]) -> TokenSequences:
        """Concatenate the parts in order, merging their vocabularies."""
        features = np.concatenate([part.features for part in parts])
        word_keys, rows = np.unique(features[:, 0], return_index=True)
        words = [
            np.searchsorted(word_keys, part.features[:, 0])[part.words]
            for part in parts
        ]
        return TokenSequences(
            features[rows],
            np.concatenate(words),
            np.concatenate([part.opens for part in parts]),
        )


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores tag 1 as its feature ``weights`` plus ``transitions[previous tag]``. The start state is 0."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        scores = np.append(self.weights, 0)[
            _lookup_feature_indices(self.features, batch)
        ].sum(axis=1)[batch.words]
        forward, backward = forward_backward(
            compute_potentials(scores, batch.opens, self.transitions)
        )
        joint = forward * backward
        return joint[1] / joint.sum(axis=0)


def fit_crf(
    batch: TokenSequences,
    tags: np.ndarray,
    penalty: float = 0.1,
    min_positive_rate: float = 0.05,
) -> ChainCrf:
    """Fit a CRF to boolean ``tags`` by maximum likelihood with an L2 ``penalty``, using Rprop.

    A feature is selected if the fraction of its tokens that are tagged is at least ``min_positive_rate``.
    """
    features = _select_features(batch, tags, min_positive_rate)
    if not len(features):
        return ChainCrf(features, np.zeros(0), np.full(2, -30.0))
    feature_ids = _lookup_feature_indices(features, batch)
    mask = (feature_ids >= 0).any(axis=1)[batch.words] | tags | batch.opens
    train_idx = np.flatnonzero(
        np.convolve(mask, np.ones(2 * CONTEXT_TOKENS + 1, bool))[
            CONTEXT_TOKENS:-CONTEXT_TOKENS
        ]
    )
    token_weights = np.diff(train_idx, append=len(tags))
    feature_ids, is_start, tags = (
        feature_ids[batch.words[train_idx]],
        batch.opens[train_idx],
        tags[train_idx],
    )
    observed = np.bincount((np.roll(tags, 1) & ~is_start)[tags], minlength=2)
    token_idx, column_idx = np.nonzero(feature_ids >= 0)
    feature_idx = feature_ids[token_idx, column_idx]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        scores = np.bincount(token_idx, parameters[feature_idx], len(train_idx))
        potentials = compute_potentials(scores, is_start, parameters[-2:])
        forward, backward = forward_backward(potentials)
        prev_forward = np.where(is_start, [[1.0], [0.0]], np.roll(forward, 1, axis=1))
        pairwise_joint = prev_forward[:, None] * potentials * backward
        expected = pairwise_joint[:, 1] * (
            token_weights / pairwise_joint.sum(axis=(0, 1))
        )
        weight_gradient = np.bincount(
            feature_idx, (tags - expected.sum(axis=0))[token_idx], len(features)
        )
        return (
            np.append(weight_gradient, observed - expected.sum(axis=1))
            - penalty * parameters
        )

    parameters, prev_signs = np.zeros((2, len(features) + 2))
    step_sizes = np.full(len(parameters), 0.1)
    for _ in range(TRAINING_ITERATIONS):
        signs = np.sign(compute_gradient(parameters))
        sign_agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        parameters += step_sizes * prev_signs
    return ChainCrf(features, parameters[:-2], parameters[-2:])


def compute_potentials(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute potentials indexed by ``[previous tag, tag, token]``. Sequence starts ignore the previous tag."""
    potentials = np.ones((2, 2, len(scores)))
    potentials[:, 1] = np.exp(transitions)[:, None] * np.exp(scores)
    potentials[1, 1, is_start] = potentials[0, 1, is_start]
    return potentials


def forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute forward and backward messages indexed by ``[tag, token]``, each up to a per-token scale factor."""
    backward = np.ones(potentials.shape[1:])
    backward[:, :-1] = _propagate_messages(potentials[:, :, :0:-1].transpose(1, 0, 2))[
        :, ::-1
    ]
    return _propagate_messages(potentials), backward


def _propagate_messages(potentials: np.ndarray) -> np.ndarray:
    """Multiply a vector of ones by each prefix product of the potential matrices and normalise the results.

    Uses a parallel prefix scan: multiply adjacent pairs, then recurse on the half-length chain. This takes O(n) work
    in O(log n) array operations, regardless of the length of any single sequence.
    """
    messages = np.empty(potentials.shape[1:])
    messages[:, :1] = potentials[:, :, :1].sum(axis=0)
    if potentials.shape[2] > 1:
        even = potentials[:, :, :-1:2]
        odd = potentials[:, :, 1::2]
        pair_products = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        messages[:, 1::2] = _propagate_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        messages[:, 2::2] = (
            messages[0, 1:-1:2] * potentials[0, :, 2::2]
            + messages[1, 1:-1:2] * potentials[1, :, 2::2]
        )
    return messages / messages.sum(axis=0)


def _lookup_feature_indices(features: np.ndarray, batch: TokenSequences) -> np.ndarray:
    """Map each word's feature keys to their indices in ``features``, or -1 if not found."""
    return (
        pd.Index(features)
        .get_indexer(batch.features.ravel())
        .reshape(batch.features.shape)
    )


def _select_features(
    batch: TokenSequences, tags: np.ndarray, min_positive_rate: float
) -> np.ndarray:
    candidates = np.setdiff1d(batch.features[batch.words[tags]], np.zeros(1, np.uint64))
    feature_ids = _lookup_feature_indices(candidates, batch)
    word_idx, column_idx = np.nonzero(feature_ids >= 0)
    excess_positives = np.bincount(
        batch.words, tags - min_positive_rate, len(feature_ids)
    )
    return candidates[
        np.bincount(
            feature_ids[word_idx, column_idx],
            excess_positives[word_idx],
            len(candidates),
        )
        >= 0
    ]
