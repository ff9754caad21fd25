"""Vector-free limited-memory BFGS (Chen, Wang and Zhou, 2014).

The search direction is a linear combination of recent position updates (s), the corresponding
gradient differences (y) and the current gradient. Its coefficients depend only on the dot products
of those basis vectors, so the vectors themselves can stay on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np

# Ten (s, y) correction pairs, followed by the current gradient.
BASIS_VECTORS = 21

_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-8


class EvaluatedPoint(Protocol):
    """A point with its objective ``value`` and the dot ``products`` of its basis vectors."""

    value: float
    products: np.ndarray


Point = TypeVar("Point", bound=EvaluatedPoint)


def minimise(
    step_fn: Callable[[Point, np.ndarray], Point],
    point: Point,
    max_iterations: int,
    tolerance: float,
) -> Point:
    """Minimise a convex function using L-BFGS with a backtracking line search.

    ``step_fn`` adds a linear combination of a point's basis vectors to that point. Iteration stops
    when the predicted relative decrease from a full step is within ``tolerance``.
    """
    for _ in range(max_iterations):
        direction = _search_direction(point.products)
        slope = direction @ point.products[-1]
        if -slope <= tolerance * max(point.value, 1.0):
            break
        step = 1.0
        while True:
            candidate = step_fn(point, step * direction)
            if candidate.value <= point.value + _SUFFICIENT_DECREASE * step * slope:
                break
            quadratic_step = (
                -slope * step**2 / (2 * (candidate.value - point.value - slope * step))
            )
            step = max(step / 10, min(step / 2, quadratic_step))
            if step < _MIN_STEP_SIZE:
                return point
        point = candidate
    return point


def _reshape_basis(basis: np.ndarray, width: int) -> np.ndarray:
    return basis.reshape(len(basis), basis.shape[1] // width, width)


def dot_products(width: int, basis: np.ndarray) -> np.ndarray:
    """Compute the pairwise dot products (Gram matrix) of the basis vectors.

    Unlike ``@``, ``einsum`` does not use a thread pool, whose overhead exceeds the computation.
    """
    vectors = np.ascontiguousarray(_reshape_basis(basis, width).swapaxes(0, 1))
    return np.einsum("ifo,jfo->ij", vectors, vectors)


def apply_step(
    coefficients: np.ndarray, basis: np.ndarray, point: np.ndarray
) -> np.ndarray:
    return point + np.einsum(
        "fio,i->fo", _reshape_basis(basis, point.shape[1]), coefficients
    )


def update_basis(
    basis: np.ndarray, point: np.ndarray, new_point: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Return the updated basis after a step. ``basis`` is empty before the first gradient."""
    if not basis.shape[1]:
        return gradient
    width = point.shape[1]
    history = basis[:, -(BASIS_VECTORS - 2) * width : -width]
    return np.hstack(
        [history, new_point - point, gradient - basis[:, -width:], gradient]
    )


def _search_direction(products: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion on basis coefficients, with each s at ``i`` and y at ``i + 1``."""
    direction = -np.eye(len(products))[-1]
    s_idx = [i for i in range(0, len(products) - 1, 2) if products[i, i + 1] > 0]
    alphas = {}
    for i in reversed(s_idx):
        alphas[i] = products[i] @ direction / products[i, i + 1]
        direction[i + 1] -= alphas[i]
    if s_idx:
        direction *= (
            products[s_idx[-1], s_idx[-1] + 1] / products[s_idx[-1] + 1, s_idx[-1] + 1]
        )
    for i in s_idx:
        direction[i] += alphas[i] - products[i + 1] @ direction / products[i, i + 1]
    return direction
