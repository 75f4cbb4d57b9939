"""Convergence criteria for iterative model training."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ConvergenceCriteria:
    """Train until the change per iteration is below ``tolerance``; stopping early is an error."""

    tolerance: float
    max_iterations: int = 1000

    def check(self, iterations: int) -> None:
        """Raise ``RuntimeError`` if training reached ``max_iterations``."""
        if iterations >= self.max_iterations:
            raise RuntimeError(
                f"Training did not converge within {iterations} iterations."
            )
