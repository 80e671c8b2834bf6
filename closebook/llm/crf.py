"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array and delimited by `offsets`. A position's emission score
depends on its own features and those of the previous and next positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Cap on the absolute log odds of one position, so that products do not overflow or underflow.
_MAX_EVIDENCE = 30.0
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with `weights` for previous, current and next features, and `transitions` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        ridge: float = 0.3,
    ) -> LinearChainCRF:
        """Fit to 0/1 `labels` by maximising the conditional likelihood with a ridge penalty."""
        features, has_prev = np.asfortranarray(features), _has_predecessor(offsets)
        observed = np.bincount(
            (2 * labels[:-1] + labels[1:])[has_prev[1:]], minlength=4
        )

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(params[4:].reshape(-1, 3), params[:4].reshape(2, 2))

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            logits = model._evidence(features, has_prev)
            marginals, expected, log_partition = model._forward_backward(
                logits, offsets
            )
            # Avoid `@` for large products: its threads would busy-wait on every core between calls.
            nll = log_partition - (logits * labels).sum() - params[:4] @ observed
            error = marginals - labels
            shifted_errors = [
                np.roll(error * has_prev, -1),
                error,
                np.roll(error, 1) * has_prev,
            ]
            weight_grad = np.einsum("pf,wp->fw", features, np.stack(shifted_errors))
            grad = np.append(expected.ravel() - observed, weight_grad)
            return nll + ridge * params @ params / 2, grad + ridge * params

        return build_model(
            _minimise_lbfgs(loss_and_grad, np.zeros(4 + 3 * features.shape[1]))
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given its entire sequence."""
        return self._forward_backward(
            self._evidence(features, _has_predecessor(offsets)), offsets
        )[0]

    def _evidence(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        prev_scores, scores, next_scores = np.einsum(
            "pf,fw->wp", features, self.weights
        )
        logits = (
            np.roll(prev_scores, 1) * has_prev
            + scores
            + np.roll(next_scores * has_prev, -1)
        )
        return np.clip(logits, -_MAX_EVIDENCE, _MAX_EVIDENCE)

    def _forward_backward(
        self, logits: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, the expected transition counts and the log partition function."""
        has_prev = _has_predecessor(offsets)
        max_length = np.diff(offsets).max(initial=0)
        transitions = np.exp(self.transitions)
        emissions = np.stack([np.ones_like(logits), np.exp(logits)])
        forward = _forward_filter(emissions, transitions, has_prev, max_length)
        has_next = np.roll(has_prev, -1)
        backward = _forward_filter(
            emissions[:, ::-1], transitions.T, has_next[::-1], max_length
        )[:, ::-1]

        prev_forward = np.roll(forward, 1, axis=1)
        prior = np.where(has_prev, np.einsum("ap,ab->bp", prev_forward, transitions), 1)
        norm = (prior * backward).sum(axis=0)
        expected = transitions * np.einsum(
            "ap,bp->ab", prev_forward * has_prev / norm, backward
        )
        return (
            prior[1] * backward[1] / norm,
            expected,
            np.log((prior * emissions).sum(axis=0)).sum(),
        )


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that have a predecessor in their sequence."""
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev[:-1]


def _forward_filter(
    emissions: np.ndarray,
    transitions: np.ndarray,
    has_prev: np.ndarray,
    max_length: int,
) -> np.ndarray:
    """Compute each position's label distribution given its sequence up to that position.

    Uses a prefix scan of 2x2 matrix products, doubling the stride each round. The first matrix of
    a sequence has identical rows, which makes the result independent of earlier sequences.
    """
    matrices = np.where(has_prev, transitions[:, :, None], 1) * emissions
    stride = 1
    while stride < max_length:
        left = matrices[:, :, :-stride]
        right = matrices[:, :, stride:]
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        matrices[:, :, stride:] = product / product.sum(axis=(0, 1))
        stride *= 2
    return matrices[0] / matrices[0].sum(axis=0)


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimise `loss_fn` using limited-memory BFGS with a backtracking line search."""
    loss, grad = loss_fn(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        if loss - trial[0] <= 1e-5 * loss:
            break
        if step @ (trial[1] - grad) > 0:
            history = [*history, (step, trial[1] - grad)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(
    grad: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
