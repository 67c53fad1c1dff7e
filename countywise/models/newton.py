"""Newton's method for concave log-likelihoods, with one Spark job per evaluation."""

from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np

# Convergence is quadratic: the error after a Newton step is about the square of the step size.
_STEP_TOLERANCE = 1e-6
_INITIAL_MAX_STEP = 3.0
_MAX_EVALUATIONS = 200


class NoMaximumError(ArithmeticError):
    """The likelihood has no unique finite maximum."""


class NoConvergenceError(RuntimeError):
    """The optimizer failed to converge. A maximum may or may not exist."""


class Evaluation(NamedTuple):
    log_likelihood: float
    gradient: np.ndarray
    information: Any
    """The negative Hessian, in the format the solver expects."""


def solve_dense(information: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    variances = np.diag(information)
    if (variances > 0).all():
        scale = variances**-0.5
        correlations = information * np.outer(scale, scale)
        if np.linalg.cond(correlations) < 1e13:
            return scale * np.linalg.solve(correlations, scale * gradient)
    raise NoMaximumError("the data do not determine every parameter")


def maximize(
    evaluate: Callable[[np.ndarray], Evaluation],
    start: np.ndarray,
    solve: Callable[[Any, np.ndarray], np.ndarray] = solve_dense,
) -> np.ndarray:
    """Return the parameters that maximize a concave log-likelihood.

    A step that lowers the likelihood is halved. The step limit grows each time a step is clipped.
    """
    params = start
    step = np.zeros_like(start)
    best_loglik = -np.inf
    max_step = _INITIAL_MAX_STEP
    for _ in range(_MAX_EVALUATIONS):
        evaluation = evaluate(params + step)
        if not evaluation.log_likelihood >= best_loglik - 1e-9 * abs(best_loglik):
            step, max_step = step / 2, _INITIAL_MAX_STEP
            continue
        params = params + step
        best_loglik = evaluation.log_likelihood
        step = solve(evaluation.information, evaluation.gradient)
        step_size = np.abs(step).max()
        if step_size < _STEP_TOLERANCE:
            return params + step
        if step_size > max_step:
            step = step * max_step / step_size
            max_step = 1.5 * max_step
    raise NoConvergenceError(f"no convergence in {_MAX_EVALUATIONS} evaluations")
