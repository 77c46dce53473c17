"""Parameter grids."""

from decimal import Decimal


def lambda_grid(lo: float | str, hi: float | str, step: float | str) -> list[float]:
    """Inclusive grid lo, lo + step, ..., hi with each point exact in decimal.

    ``lambda_grid(4, 6, 0.2)`` gives 4.0, 4.2, ..., 6.0 (11 points) with 4.6
    and not 4.6000000000000005.
    """
    lo_d, hi_d, step_d = Decimal(str(lo)), Decimal(str(hi)), Decimal(str(step))
    n = int((hi_d - lo_d) / step_d + Decimal("1e-9"))
    return [float(lo_d + i * step_d) for i in range(n + 1)]
