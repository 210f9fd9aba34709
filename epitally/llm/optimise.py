"""L-BFGS optimiser for the smooth loss functions of this package's small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    steps: int = 150,
) -> np.ndarray:
    """Return the weights that minimise a convex loss, using L-BFGS with a backtracking line search.

    ``loss_fn`` returns the loss and its gradient. The weights are initialised to zero.
    """
    weights = np.zeros(size)
    loss, gradient = loss_fn(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        weights, (loss, gradient) = weights + step, trial
        if improvement <= _TOLERANCE * abs(loss):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
