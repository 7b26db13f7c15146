"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized across sequences.

Tokens use BIO tagging: the beginning of a span, inside a span, or outside. Every sequence is
implicitly padded with an `OUTSIDE` token at both ends.
"""

from dataclasses import dataclass

import numpy as np

from ballast.llm.batches import counts_to_offsets, offsets_to_segment_ids

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


def _indices_by_time_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return, for each time step, the token indices of all sequences long enough to reach it."""
    by_length = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[by_length], -np.arange(lengths.max(initial=0))
    )
    sorted_starts = starts[by_length]
    return [sorted_starts[:count] + step for step, count in enumerate(active_counts)]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for each sequence from per-token tag scores.

    If a token's `OUTSIDE` score leads by more than its two transitions could offset, it must be
    `OUTSIDE` on the best path. This prunes nearly all of a text, so only the segments between such
    tokens are decoded, in parallel.
    """
    two_step_scores = transitions[:, :, None] + transitions[None]
    max_gain = (two_step_scores - two_step_scores[:, OUTSIDE, None]).max(axis=(0, 2))
    span_upper_bound = np.maximum(
        scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
    )
    candidates = np.flatnonzero(span_upper_bound >= scores[:, OUTSIDE])
    is_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
    starts = np.flatnonzero(is_start)
    steps = _indices_by_time_step(starts, np.diff(starts, append=len(candidates)))[1:]

    best_scores = scores[candidates].astype(float)
    best_scores[starts] += transitions[OUTSIDE]
    backpointers = np.zeros(best_scores.shape, np.int8)
    for idx in steps:
        path_scores = best_scores[idx - 1, :, None] + transitions
        backpointers[idx] = path_scores.argmax(axis=1)
        best_scores[idx] += path_scores.max(axis=1)
    best_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(steps):
        best_tags[idx - 1] = backpointers[idx, best_tags[idx]]
    tags = np.full(len(scores), OUTSIDE, np.int8)
    tags[candidates] = best_tags
    return tags


def compute_marginals(scores, transitions, offsets) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token tag marginals and expected transition counts, using forward-backward."""

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)

    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    first_idx, *steps = _indices_by_time_step(offsets[:-1], np.diff(offsets))
    forward = np.zeros_like(exp_scores)
    forward[first_idx, OUTSIDE] = 1
    backward = np.tile(exp_transitions[:, OUTSIDE], (len(exp_scores), 1))
    for idx in steps:
        forward[idx] = normalise(
            forward[idx - 1] @ exp_transitions * exp_scores[idx - 1]
        )
    for idx in reversed(steps):
        backward[idx - 1] = normalise(
            (backward[idx] * exp_scores[idx]) @ exp_transitions.T
        )
    pair_marginals = normalise(
        forward[:, :, None] * exp_transitions * (exp_scores * backward)[:, None]
    )
    marginals = pair_marginals.sum(axis=1)
    expected = pair_marginals.sum(axis=0)
    expected[:, OUTSIDE] += marginals[offsets[1:] - 1].sum(axis=0)
    return marginals, expected


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: `weights[tag, feature]` (fixed at 0 for `OUTSIDE`) and `transitions[from, to]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each token's score for each tag. `features` has one column per token."""
        scores = np.zeros((len(TAGS), features.shape[1]), np.float32)
        for template in features:
            for tag in (BEGIN, INSIDE):
                scores[tag] += self.weights[tag].take(template)
        return scores.T

    def tag(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return viterbi(self.scores(features), self.transitions, offsets)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    num_features: int,
    epochs: int = 8,
    batch_size: int = 200,
    learning_rate: float = 0.4,
    l2_penalty: float = 0.005,
) -> LinearChainCRF:
    """Maximise the L2-regularised log-likelihood of `tags` with `epochs` passes of AdaGrad."""
    model = LinearChainCRF(
        np.zeros((len(TAGS), num_features), np.float32), np.zeros((len(TAGS),) * 2)
    )
    squared_grad_sums = [
        np.full(param.shape, 0.1) for param in (model.weights, model.transitions)
    ]
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    for order in (rng.permutation(np.flatnonzero(lengths)) for _ in range(epochs)):
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            batch_offsets = counts_to_offsets(lengths[batch])
            token_idx = (
                np.arange(batch_offsets[-1])
                + (offsets[batch] - batch_offsets[:-1])[
                    offsets_to_segment_ids(batch_offsets)
                ]
            )
            batch_features = features[:, token_idx]
            batch_tags = tags[token_idx]
            marginals, expected = compute_marginals(
                model.scores(batch_features).astype(float),
                model.transitions,
                batch_offsets,
            )
            weight_grad = np.zeros(model.weights.shape)
            observed = np.zeros(expected.shape)
            for tag in (BEGIN, INSIDE):
                residuals = np.tile(
                    (batch_tags == tag) - marginals[:, tag], len(batch_features)
                )
                weight_grad[tag] = np.bincount(
                    batch_features.ravel(), residuals, num_features
                )
            prev_tags = np.roll(batch_tags, 1)
            prev_tags[batch_offsets[:-1]] = OUTSIDE
            np.add.at(observed, (prev_tags, batch_tags), 1)
            np.add.at(observed, (batch_tags[batch_offsets[1:] - 1], OUTSIDE), 1)
            updates = zip(
                (model.weights, model.transitions),
                (weight_grad, observed - expected),
                squared_grad_sums,
            )
            for param, gradient, squared_grad_sum in updates:
                gradient -= l2_penalty * param
                squared_grad_sum += gradient**2
                param += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model
