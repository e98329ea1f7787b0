"""Convergence checks for iterative model training."""

MAX_ITERATIONS = 500


def require_converged(model_name: str, iterations: int) -> None:
    """Raise `RuntimeError` if training reached the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The {model_name} has not converged after {iterations} iterations"
        )
