"""A smooth effect of the review date.

One effect per week follows the chance of weeks with few ratings.  Here the
effect is a line that bends only at knots, which lie closer where there are
more ratings, and each bend costs.  How much it costs is chosen by generalised
cross-validation.  Spark sums the rows per week; the fit needs no more than
these sums, whose number the calendar bounds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOTS = 40
PENALTIES = tuple(10.0**power for power in range(-4, 9))


class TimeEffect(NamedTuple):
    """The effect at each knot, a day counted from 1970; before the first and after the last it stays level."""

    days: np.ndarray
    effects: np.ndarray
    penalty: float

    def at(self, week: Column) -> Column:
        """The effect of a date; 0 without one."""
        days, effects = self.days, self.effects

        @F.pandas_udf("double")
        def between_knots(day: pd.Series) -> pd.Series:
            return pd.Series(np.interp(day.to_numpy(dtype=np.float64), days, effects))

        return F.when(week.isNull(), F.lit(0.0)).otherwise(between_knots(F.unix_date(week)))


def weekly_sums(residuals: DataFrame) -> DataFrame:
    """Rows, sum and squared sum of ``residual`` per review_week; undated rows are left out."""
    dated = residuals.filter(F.col("review_week").isNotNull() & F.col("residual").isNotNull())
    return dated.groupBy("review_week").agg(
        F.count(F.lit(1)).alias("n"), F.sum("residual").alias("total"), F.sum(F.col("residual") ** 2).alias("squares")
    )


def bends(days: np.ndarray) -> np.ndarray:
    """The change of slope at each inner knot, as a matrix over the knots' effects; the whole time span is 1."""
    span = (days[-1] - days[0]) or 1
    slopes = np.diff(np.eye(len(days)), axis=0) / (np.diff(days) / span)[:, None]
    return np.diff(slopes, axis=0)


def fit_time_effect(weeks: DataFrame, knots: int = KNOTS, penalties: tuple[float, ...] = PENALTIES) -> TimeEffect:
    """The effect that minimises sum (residual - effect)^2 + penalty * sum of squared bends, from ``weekly_sums``.

    Without a dated row the effect is 0.
    """
    table = weeks.select(F.unix_date("review_week").alias("day"), "n", "total", "squares").toPandas().sort_values("day")
    if table.empty:
        return TimeEffect(np.zeros(1), np.zeros(1), penalties[0])
    day, n = table["day"].to_numpy(dtype=np.float64), table["n"].to_numpy(dtype=np.float64)
    so_far = np.cumsum(n)
    days = np.unique(day[np.searchsorted(so_far, np.linspace(0, 1, knots) * so_far[-1])])
    shares = np.stack([np.interp(day, days, knot) for knot in np.eye(len(days))], axis=1)
    gram, right = shares.T @ (n[:, None] * shares), shares.T @ table["total"].to_numpy()
    cost = bends(days).T @ bends(days)

    def fit(penalty: float):
        effects = np.linalg.solve(gram + penalty * cost, right)
        left = table["squares"].sum() - 2 * effects @ right + effects @ gram @ effects
        free = so_far[-1] - np.trace(np.linalg.solve(gram + penalty * cost, gram))
        return (left / free**2 if free > 1e-6 else np.inf), penalty, effects

    _, penalty, effects = min((fit(p) for p in penalties), key=lambda found: found[:2])
    return TimeEffect(days, effects, penalty)
