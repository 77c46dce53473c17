"""Counts, means and shares as printed text.

Rounding is half to even on exact fractions, so a value is never shifted by
its binary approximation.  The inputs are a handful of table-wide totals.
"""

from __future__ import annotations

from fractions import Fraction


def count_text(n: int | None) -> str | None:
    """1234567 as '1,234,567'."""
    return None if n is None else f"{n:,}"


def ratio_text(part, whole, decimals: int = 0, percent: bool = False, trim: bool = False) -> str | None:
    """part / whole with ``decimals`` places; null when the whole is zero or unknown."""
    if part is None or not whole:
        return None
    value = Fraction(part) / Fraction(whole) * (100 if percent else 1)
    scaled = round(value * 10**decimals)
    digits = f"{abs(scaled):0{decimals + 1}d}"
    text = digits[: len(digits) - decimals] + ("." + digits[-decimals:] if decimals else "")
    if trim and decimals:
        text = text.rstrip("0").rstrip(".")
    return ("-" if scaled < 0 else "") + text + ("%" if percent else "")


def share_text(share: float | None, whole: int | None, decimals: int = 0) -> str | None:
    """A share of ``whole`` rows as a percentage, from the row count that the share stands for."""
    return None if share is None or not whole else ratio_text(round(share * whole), whole, decimals, percent=True)
