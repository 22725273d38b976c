"""A binary linear-chain conditional random field (CRF), vectorised over many chains.

With two labels, each forward-backward message is a single log-odds value. Chains are
concatenated: chain ``i`` occupies rows ``bounds[i]:bounds[i + 1]``.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 200
_FIRST_STEP = 0.05
_LARGEST_STEP = 0.5
_FASTER = 1.2
_SLOWER = 0.5


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _forward_messages(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each row's log-odds for label 1 contributed by the preceding rows of its chain."""
    messages = np.zeros(len(scores))
    rows, stops = bounds[:-1] + 1, bounds[1:]
    while (active := rows < stops).any():
        rows, stops = rows[active], stops[active]
        prev_log_odds = (messages[rows - 1] + scores[rows - 1])[:, None]
        label_scores = np.logaddexp(transitions[0], prev_log_odds + transitions[1])
        messages[rows] = label_scores[:, 1] - label_scores[:, 0]
        rows = rows + 1
    return messages


@dataclass(frozen=True)
class ChainModel:
    """A CRF where ``features @ weights`` scores label 1 and ``transitions[a, b]`` scores label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def _forward_backward(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = features @ self.weights
        backward = _forward_messages(
            scores[::-1], self.transitions.T, len(scores) - bounds[::-1]
        )[::-1]
        return _forward_messages(scores, self.transitions, bounds), scores, backward

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each row, given its whole chain."""
        return _sigmoid(sum(self._forward_backward(features, bounds)))

    def gradient(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts) for the weights, then the transitions."""
        forward, scores, backward = self._forward_backward(features, bounds)
        next_rows = np.delete(np.arange(len(labels) + 1), bounds)
        joint = (
            self.transitions.ravel()
            + np.outer((forward + scores)[next_rows - 1], [0, 0, 1, 1])
            + np.outer((scores + backward)[next_rows], [0, 1, 0, 1])
        )
        joint = np.exp(joint - joint.max(axis=1, keepdims=True))
        expected = (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0)
        observed = np.bincount(
            2 * labels[next_rows - 1] + labels[next_rows], minlength=4
        )
        return np.concatenate(
            [
                (labels - _sigmoid(forward + scores + backward)) @ features,
                observed - expected,
            ]
        )


def fit_chain_model(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> ChainModel:
    """Maximise the conditional log-likelihood with an L2 ``penalty``, using resilient propagation (Rprop).

    Rprop uses only the sign of each derivative, so features do not need scaling.
    """

    def build_model(parameters: np.ndarray) -> ChainModel:
        return ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))

    parameters = np.zeros(features.shape[1] + 4)
    steps = np.full_like(parameters, _FIRST_STEP)
    last_direction = np.zeros_like(parameters)
    for _ in range(_ITERATIONS):
        direction = np.sign(
            build_model(parameters).gradient(features, bounds, labels)
            - penalty * parameters
        )
        agreement = direction * last_direction
        steps = np.minimum(
            steps * np.select([agreement > 0, agreement < 0], [_FASTER, _SLOWER], 1),
            _LARGEST_STEP,
        )
        last_direction = np.where(agreement < 0, 0, direction)
        parameters = parameters + last_direction * steps
    return build_model(parameters)
