"""Logistic loss and an L-BFGS optimizer for small models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logistic_loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its gradient with respect to ``margins`` (positive means correct)."""
    return np.logaddexp(0, -margins).sum(), -sigmoid(-margins)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    dim: int,
    max_iter: int = 300,
) -> np.ndarray:
    """Minimize a smooth convex ``objective``, which returns its value and gradient, using L-BFGS from the origin."""
    x = np.zeros(dim)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= 1e-9 * max(loss, 1) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
