"""Short L-BFGS runs (Nocedal and Wright, algorithms 7.4, 3.5, 3.6) with MLlib's constants.

The optimizer is a generator: it yields each point to evaluate and is sent the objective value and
gradient at that point. Any task can therefore resume it by replaying the earlier evaluations.
"""

from collections.abc import Generator
from typing import NamedTuple

import numpy as np

# MLlib's L-BFGS history size. Up to this limit, steps match MLlib's without truncating the history.
MAX_ITERATIONS = 10

_SUFFICIENT_DECREASE, _CURVATURE = 1e-4, 0.9
_MAX_LINE_SEARCH_STEPS = 10


class _LineSearchPoint(NamedTuple):
    length: float
    value: float
    slope: float
    gradient: np.ndarray


def minimise(point: np.ndarray, iterations: int, tolerance: float) -> Generator:
    """Minimise a smooth convex function from a starting point and return the final iterate."""
    value, gradient = yield point
    history, has_failed = [], False
    while iterations and _norm(gradient) > max(tolerance * abs(value), 1e-8):
        direction = _compute_search_direction(gradient, history)
        step_size = 1.0 if history or has_failed else 1 / _norm(direction)
        start = _LineSearchPoint(0.0, value, dot(gradient, direction), gradient)
        accepted = yield from _line_search(point, direction, start, step_size)
        if accepted is None and (has_failed or not history):
            break
        if has_failed := accepted is None:
            history = []
            continue
        step = accepted.length * direction
        history.append((step, accepted.gradient - gradient))
        point = point + step
        value = accepted.value
        gradient = accepted.gradient
        iterations -= 1
    return point


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the inner product without BLAS threads, which would compete with other tasks."""
    return np.einsum("i,i", left, right)


def _norm(vector: np.ndarray) -> float:
    return np.sqrt(dot(vector, vector))


def _compute_search_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    for step, grad_delta in history[-1:]:
        direction *= dot(step, grad_delta) / dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - dot(grad_delta, direction) / dot(step, grad_delta)
        ) * step
    return direction


def _line_search(
    point: np.ndarray, direction: np.ndarray, start: _LineSearchPoint, step_size: float
) -> Generator:
    """Return a point that satisfies the strong Wolfe conditions, or None if the search fails."""

    def evaluate(step_size: float) -> Generator:
        value, gradient = yield point + step_size * direction
        return _LineSearchPoint(step_size, value, dot(gradient, direction), gradient)

    def violates_armijo(candidate: _LineSearchPoint) -> bool:
        return (
            candidate.value
            > start.value + _SUFFICIENT_DECREASE * candidate.length * start.slope
        )

    def satisfies_curvature(candidate: _LineSearchPoint) -> bool:
        return abs(candidate.slope) <= _CURVATURE * abs(start.slope)

    def zoom(low: _LineSearchPoint, high: _LineSearchPoint) -> Generator:
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            candidate = yield from evaluate(_interpolate_cubic(low, high))
            if violates_armijo(candidate) or candidate.value >= low.value:
                high = candidate
            elif satisfies_curvature(candidate):
                return candidate
            else:
                low, high = candidate, (
                    low if candidate.slope * (high.length - low.length) >= 0 else high
                )
        return None

    low = start
    for _ in range(_MAX_LINE_SEARCH_STEPS if start.slope < 0 else 0):
        candidate = yield from evaluate(step_size)
        if violates_armijo(candidate) or (
            low is not start and candidate.value >= low.value
        ):
            return (yield from zoom(low, candidate))
        if satisfies_curvature(candidate):
            return candidate
        if candidate.slope >= 0:
            return (yield from zoom(candidate, low))
        low, step_size = candidate, 1.5 * step_size
    return None


def _interpolate_cubic(*endpoints: _LineSearchPoint) -> float:
    """Return the cubic interpolant's minimiser, clamped to the middle 80% of the interval."""
    left, right = sorted(endpoints, key=lambda endpoint: endpoint.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction_from_right = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * min(0.9, max(0.1, fraction_from_right))
