"""A quasi-Newton optimiser that yields the points to evaluate, so multiple fits can share a pass over the data.

MLlib's solver launches a separate Spark job for every evaluation. This module uses the same step and stopping rules
(L-BFGS, or OWL-QN with an L1 penalty), so it produces the same weights even when a fit stops before convergence.
"""

from collections import deque
from collections.abc import Callable, Generator
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.linalg import norm

LBFGS_HISTORY_SIZE = 10
OBJECTIVE_HISTORY_SIZE = 20
# Wolfe condition constants: c1 (sufficient decrease) and c2 (curvature).
MIN_DECREASE, MAX_SLOPE = 1e-4, 0.9


class _Point(NamedTuple):
    """A point evaluated at ``step`` along a search direction. ``objective`` and ``steepest`` include the L1 penalty."""

    at: np.ndarray
    loss: float
    gradient: np.ndarray
    objective: float
    steepest: np.ndarray
    step: float = 0.0
    slope: float = 0.0


def minimize_lbfgs(
    x0: np.ndarray, l1: np.ndarray, max_iter: int, tolerance: float
) -> Generator:
    """Minimise a smooth loss plus ``l1 @ abs(x)``.

    Yields points and receives ``(loss, gradient)`` via ``send``. Returns the final point and the objective history.
    """
    current = yield from _evaluate_point(x0, l1)
    objectives = [current.objective]
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    failures = 0
    accepted_values = [np.inf]
    while len(accepted_values) <= max_iter and failures < 2:
        has_stalled = (
            abs(current.objective - max(accepted_values[-OBJECTIVE_HISTORY_SIZE:]))
            <= tolerance * objectives[0]
        )
        if has_stalled or norm(current.steepest) <= max(
            tolerance * abs(current.objective), 1e-8
        ):
            break
        direction = _compute_search_direction(current.steepest, history)
        next_point = None
        if direction is not None:
            if l1.any():
                direction[direction * current.steepest >= 0] = 0.0
            origin = current._replace(step=0.0, slope=current.steepest @ direction)
            search = _backtracking_line_search if l1.any() else _bracketing_line_search
            next_point = yield from search(
                partial(_evaluate_step, origin, direction, l1),
                origin,
                len(accepted_values) == 1,
            )
        if next_point is None:
            history.clear()
            failures += 1
        else:
            history.append(
                (next_point.at - current.at, next_point.gradient - current.gradient)
            )
            current, failures = next_point, 0
            accepted_values.append(current.objective)
        objectives.append(current.objective)
    return current.at, objectives


def _evaluate_point(x: np.ndarray, l1: np.ndarray) -> Generator:
    loss, gradient = yield x
    pseudo_gradient = (
        gradient + np.where(x == 0, -np.clip(gradient, -l1, l1), np.sign(x) * l1)
        if l1.any()
        else gradient
    )
    return _Point(x, loss, gradient, loss + l1 @ np.abs(x), pseudo_gradient)


def _evaluate_step(
    origin: _Point, direction: np.ndarray, l1: np.ndarray, step: float
) -> Generator:
    """Evaluate a step along the search direction. With an L1 penalty, weights that change sign are clipped to 0."""
    x = origin.at + step * direction
    if l1.any():
        x[x * origin.at < 0] = 0.0
    point = yield from _evaluate_point(x, l1)
    return point._replace(step=step, slope=point.steepest @ direction)


def _compute_search_direction(
    gradient: np.ndarray, history: deque
) -> np.ndarray | None:
    """Return the L-BFGS direction by two-loop recursion, or ``None`` if the latest curvature is not positive."""
    curvatures = [x_delta @ grad_delta for x_delta, grad_delta in history]
    if history and not curvatures[-1] > 0:
        return None
    direction, alphas = -gradient, []
    for (x_delta, grad_delta), curvature in zip(
        reversed(history), reversed(curvatures)
    ):
        alphas.append(x_delta @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    if history:
        direction *= curvatures[-1] / (history[-1][1] @ history[-1][1])
    for (x_delta, grad_delta), curvature, alpha in zip(
        history, curvatures, reversed(alphas)
    ):
        direction += (alpha - grad_delta @ direction / curvature) * x_delta
    return direction


def _violates_armijo(objective: float, step: float, origin: _Point) -> bool:
    return objective > origin.objective + MIN_DECREASE * step * origin.slope


def _backtracking_line_search(
    probe: Callable, origin: _Point, is_first: bool
) -> Generator:
    """Adjust the step size until it satisfies the Wolfe conditions, accepting the last trial after 20 evaluations."""
    point = yield from probe(0.5 / norm(origin.gradient) if is_first else 1.0)
    # As in MLlib, the first trial's sufficient decrease check uses the loss at the origin.
    objective = origin.loss
    for _ in range(19):
        if (
            _violates_armijo(objective, point.step, origin)
            or point.slope > -MAX_SLOPE * origin.slope
        ):
            step = point.step * (0.1 if is_first else 0.5)
        elif point.slope < MAX_SLOPE * origin.slope:
            step = point.step * 2.1
        else:
            break
        if not 1e-10 <= step <= 1e10:
            return None
        point = yield from probe(step)
        objective = point.objective
    return point


def _bracketing_line_search(
    probe: Callable, origin: _Point, is_first: bool
) -> Generator:
    """Increase the step size until a Wolfe point is found or bracketed. Return ``None`` on failure."""
    if origin.slope > 0:
        return None
    low = origin
    step = 1 / norm(origin.gradient) if is_first else 1.0
    for attempt in range(10):
        point = yield from probe(step)
        if _violates_armijo(point.objective, step, origin) or (
            attempt and point.objective >= low.objective
        ):
            return (yield from _zoom(probe, origin, low, point))
        if abs(point.slope) <= -MAX_SLOPE * origin.slope:
            return point
        if point.slope >= 0:
            return (yield from _zoom(probe, origin, point, low))
        low, step = point, step * 1.5
    return None


def _zoom(probe: Callable, origin: _Point, low: _Point, high: _Point) -> Generator:
    """Narrow a bracket by cubic interpolation (Nocedal and Wright, "Numerical Optimization", section 3.5)."""
    for _ in range(10):
        left, right = sorted((low, high), key=lambda point: point.step)
        span = right.step - left.step
        with np.errstate(all="ignore"):
            d1 = (
                left.slope + right.slope - 3 * (right.objective - left.objective) / span
            )
            d2 = np.sqrt(d1**2 - left.slope * right.slope)
            fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
        if np.isnan(fraction):
            break
        point = yield from probe(right.step - span * np.clip(fraction, 0.1, 0.9))
        if (
            _violates_armijo(point.objective, point.step, origin)
            or point.objective >= low.objective
        ):
            high = point
        elif abs(point.slope) <= -MAX_SLOPE * origin.slope:
            return point
        else:
            low, high = point, (
                low if point.slope * (high.step - low.step) >= 0 else high
            )
    return None
