"""An independent Newton solve of the L2 logistic objective, for checking fits.

Minimises C * sum(log-loss) + 0.5 * |w|^2 with an unpenalised intercept on a
dense design matrix held in memory; only for the small data the tests use.
"""

from __future__ import annotations

import numpy as np


def newton_logistic(X: np.ndarray, y: np.ndarray, C: float = 1.0, iters: int = 100, tol: float = 1e-12):
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    penalty = np.ones(d + 1)
    penalty[-1] = 0.0

    def objective(b):
        z = A @ b
        return C * np.sum(np.logaddexp(0.0, z) - y * z) + 0.5 * np.sum(penalty * b * b)

    current = objective(beta)
    for _ in range(iters):
        z = A @ beta
        p = 1.0 / (1.0 + np.exp(-z))
        grad = C * (A.T @ (p - y)) + penalty * beta
        hess = C * (A.T * (p * (1 - p))) @ A + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        t = 1.0
        while True:
            candidate = beta - t * step
            value = objective(candidate)
            if value <= current or t < 1e-8:
                break
            t *= 0.5
        beta, previous, current = candidate, current, value
        if abs(previous - current) <= tol * max(1.0, abs(current)) and np.max(np.abs(t * step)) < 1e-10:
            break
    return beta[:-1], float(beta[-1])
