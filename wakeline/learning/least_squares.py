"""Per-task aggregation and solver for iteratively reweighted least squares (IRLS).

Each example is a column vector holding the distance moved, the regression terms and two targets.
"""

from collections.abc import Callable, Iterator

import numpy as np

# Sized so that a block and its intermediate arrays fit in the CPU cache.
_BLOCK_ROWS = 2048


def weighted_moments(
    examples_of: Callable[[int, np.ndarray], np.ndarray],
    coefficients: np.ndarray | None,
    target_scales: np.ndarray,
    error_floor: float,
    robust_degrees: float,
    width: int,
    batches: Iterator[np.ndarray],
) -> np.ndarray:
    """Compute X'W[X y] for each model, weighted for the loss ``log(1 + error / robust_degrees)``.

    ``examples_of`` takes a model index and a transposed block (one column per input row). If
    ``coefficients`` is None, the error is measured against a prediction of no movement.
    """
    moments = np.zeros((len(target_scales), width, width + 2))
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch[start : start + _BLOCK_ROWS].T.copy()
            for i, scales in enumerate(target_scales):
                examples = examples_of(i, block)
                error = examples[0]
                terms = examples[1:-2]
                targets = examples[-2:]
                if coefficients is not None:
                    error = np.hypot(
                        *(targets - coefficients[i].T @ terms) * scales[:, None]
                    )
                weights = 1 / (
                    np.maximum(error, error_floor) * (robust_degrees + error)
                )
                moments[i] += (terms * weights) @ examples[1:].T
    return moments


def solve(moments: np.ndarray, width: int, ridge: float) -> np.ndarray:
    """Solve the ridge normal equations for coefficients indexed by model, term and target.

    The first term is the intercept. Each term's penalty is proportional to its variance, and a
    small extra penalty keeps the system non-singular when terms are constant.
    """
    gram, cross_products = np.split(
        moments.reshape(-1, width, width + 2), [width], axis=2
    )
    weight_sum = gram[:, :1, :1]
    scatter = gram - gram[:, :, :1] * gram[:, :1, :] / weight_sum
    return np.linalg.solve(
        gram + (ridge * scatter + 1e-9 * weight_sum) * np.eye(width), cross_products
    )
