"""A linear-chain conditional random field over hashed features (Lafferty, McCallum and Pereira, 2001).

Each token has one feature index per template, below `N_FEATURE_SLOTS`. Tag 0 is the background tag of most tokens.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

N_FEATURE_SLOTS = 1 << 16


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF model with parameters `weights[template, feature, tag]` and `transitions[previous tag, next tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return sum(
            table.take(indices, axis=0)
            for table, indices in zip(self.weights, features, strict=True)
        )

    def decode(
        self, emissions: np.ndarray, is_sequence_start: np.ndarray
    ) -> np.ndarray:
        """Return the most likely tags for concatenated sequences, assuming a background tag before and after each.

        If a token's background score leads by more than any transitions could offset, it has that tag on the best path.
        These tokens split the sequences into short segments, which are decoded in one vectorized Viterbi pass.
        """
        context_scores = self.transitions.T[:, :, None] + self.transitions[:, None, :]
        max_gain = (context_scores - context_scores[0]).max(axis=(1, 2))
        is_candidate = np.zeros(len(emissions), bool)
        for tag in range(1, len(max_gain)):
            is_candidate |= emissions[:, tag] + max_gain[tag] >= emissions[:, 0]
        positions = np.flatnonzero(is_candidate)
        segment_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | is_sequence_start[positions]
        )
        lengths = np.diff(segment_starts, append=len(positions))
        longest_first = np.argsort(-lengths)
        return self._viterbi(
            emissions, positions[segment_starts][longest_first], lengths[longest_first]
        )

    def _viterbi(
        self, emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        scores = self.transitions[0] + emissions[starts]
        backpointers = []
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0))), 1
        ):
            candidate_scores = scores[:n_active, :, None] + self.transitions
            backpointers.append(candidate_scores.argmax(axis=1))
            scores[:n_active] = (
                candidate_scores.max(axis=1) + emissions[starts[:n_active] + step]
            )
        tags = np.zeros(len(emissions), np.int8)
        current_tags = (scores + self.transitions[:, 0]).argmax(axis=1)
        for step, previous_tags in reversed(list(enumerate(backpointers, 1))):
            active = np.arange(len(previous_tags))
            tags[starts[active] + step] = current_tags[active]
            current_tags[active] = previous_tags[active, current_tags[active]]
        tags[starts] = current_tags
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    epochs: int = 3,
    batch_size: int = 128,
    learning_rate: float = 0.3,
) -> LinearChainCRF:
    """Fit a CRF with AdaGrad, maximising the likelihood of `tags[sequence, token]` given `features[template, sequence, token]`."""
    slots = (
        features
        + np.arange(len(features), dtype=np.int32)[:, None, None] * N_FEATURE_SLOTS
    )
    is_used = np.zeros(len(features) * N_FEATURE_SLOTS, bool)
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)
    dense_indices = (np.cumsum(is_used, dtype=np.int32) - 1)[slots]
    weights = np.zeros((len(used_slots), n_tags))
    transitions = np.zeros((n_tags, n_tags))
    grad_sq_sums = [np.ones_like(weights), np.ones_like(transitions)]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(tags)), -(-len(tags) // batch_size)
        ):
            indices, targets = dense_indices[:, batch], np.eye(n_tags)[tags[batch]]
            tag_probs, expected_transitions = _compute_marginals(
                weights[indices].sum(axis=0), transitions
            )
            errors = np.broadcast_to(
                tag_probs - targets, (*indices.shape, n_tags)
            ).reshape(-1, n_tags)
            weight_grad = np.stack(
                [
                    np.bincount(indices.ravel(), column, len(used_slots))
                    for column in errors.T
                ],
                axis=1,
            )
            transition_grad = expected_transitions - np.einsum(
                "sta,stb->ab", targets[:, :-1], targets[:, 1:]
            )
            for params, gradient, grad_sq_sum in zip(
                (weights, transitions), (weight_grad, transition_grad), grad_sq_sums
            ):
                grad_sq_sum += gradient * gradient
                params -= learning_rate * gradient / np.sqrt(grad_sq_sum)
    table = np.zeros((len(features) * N_FEATURE_SLOTS, n_tags), np.float32)
    table[used_slots] = weights
    return LinearChainCRF(
        table.reshape(len(features), N_FEATURE_SLOTS, n_tags),
        transitions.astype(np.float32),
    )


def _compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""

    def normalize(scores: np.ndarray, axis: int | tuple = -1) -> np.ndarray:
        return scores / scores.sum(axis=axis, keepdims=True)

    exp_emissions = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    for step in range(1, exp_emissions.shape[1]):
        forward[:, step] = normalize(
            forward[:, step - 1] @ exp_transitions * exp_emissions[:, step]
        )
        backward[:, -step - 1] = normalize(
            (backward[:, -step] * exp_emissions[:, -step]) @ exp_transitions.T
        )
    pair_scores = (
        forward[:, :-1, :, None]
        * exp_transitions
        * (exp_emissions * backward)[:, 1:, None, :]
    )
    return normalize(forward * backward), normalize(pair_scores, (2, 3)).sum(
        axis=(0, 1)
    )
