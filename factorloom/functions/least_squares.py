"""Batched executor-side solvers for small least-squares systems."""

from itertools import count

import numpy as np

# Block pivoting is fast but may cycle; single pivoting is guaranteed to terminate.
_MAX_FULL_EXCHANGES = 8
_GRADIENT_TOLERANCE = 1e-10


def solve_systems(systems: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the x that minimises x'Ax - 2b'x for each positive definite matrix A and vector b."""
    try:
        return np.linalg.solve(systems, targets[..., None])[..., 0]
    except np.linalg.LinAlgError:
        # Extreme ratings can cause the regularisation term to be lost to rounding.
        return (np.linalg.pinv(systems, hermitian=True) @ targets[..., None])[..., 0]


def solve_nonnegative(systems: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve as in :func:`solve_systems`, subject to x >= 0, using principal pivoting.

    Each iteration fixes the active set at zero and solves for the free variables. Negative free
    variables join the active set, and active variables with a negative gradient are freed, until
    no violations remain.
    """
    solutions = np.zeros(targets.shape)
    is_free = np.ones(targets.shape, bool)
    pending = np.arange(len(targets))
    identity = np.eye(targets.shape[1])
    for iteration in count():
        if len(pending) == 0:
            return solutions
        system = systems[pending]
        target = targets[pending]
        free = is_free[pending]
        reduced = np.where(free[:, :, None] & free[:, None, :], system, identity)
        solutions[pending] = candidate = np.where(
            free, solve_systems(reduced, target * free), 0.0
        )
        gradient = np.einsum("ijk,ik->ij", system, candidate) - target
        tolerance = _GRADIENT_TOLERANCE * np.abs(target).max(axis=1, keepdims=True)
        infeasible = np.where(free, candidate < 0, gradient < -tolerance)
        if iteration >= _MAX_FULL_EXCHANGES:
            infeasible &= infeasible.cumsum(axis=1) == 1
        is_free[pending] ^= infeasible
        pending = pending[infeasible.any(axis=1)]
