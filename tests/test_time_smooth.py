"""The smooth effect of the review date against a dense fit over single rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.operators import time_smooth

SCHEMA = "review_week date, residual double"


def test_fit_equals_a_dense_fit_over_rows(spark):
    rng = np.random.default_rng(5)
    week = np.sort(rng.integers(0, 300, 900)) * 7
    left = np.sin(week / 400) + rng.normal(0, 0.3, len(week))
    start = dt.date(2001, 1, 7)
    rows = [(start + dt.timedelta(int(w)), float(r)) for w, r in zip(week, left)] + [(None, 50.0), (start, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = time_smooth.fit_time_effect(time_smooth.weekly_sums(frame), knots=12)

    day = week + (start - dt.date(1970, 1, 1)).days
    x = np.stack([np.interp(day, got.days, knot) for knot in np.eye(len(got.days))], axis=1)
    errors = {}
    for penalty in time_smooth.PENALTIES:
        stacked = np.vstack([x, np.sqrt(penalty) * time_smooth.bends(got.days)])
        inverse = np.linalg.pinv(stacked)[:, : len(day)]
        errors[penalty] = np.sum((left - x @ inverse @ left) ** 2) / (len(day) - np.trace(x @ inverse)) ** 2, inverse @ left
    assert got.penalty == min(errors, key=lambda p: errors[p][0])
    assert got.effects == pytest.approx(errors[got.penalty][1], abs=1e-8)
    assert np.abs(x @ got.effects - np.sin(week / 400)).mean() < 0.06

    asked = spark.createDataFrame([(start,), (None,), (dt.date(1950, 1, 1),)], "review_week date")
    assert [r[0] for r in asked.select(got.at(F.col("review_week"))).collect()] == pytest.approx([got.effects[0], 0, got.effects[0]])


@pytest.mark.parametrize("rows, effect", [([], 0.0), ([(dt.date(2001, 1, 7), 0.5), (dt.date(2001, 1, 7), 1.5)], 1.0)])
def test_no_week_and_one_week(spark, rows, effect):
    fitted = time_smooth.fit_time_effect(time_smooth.weekly_sums(spark.createDataFrame(rows, SCHEMA)))
    assert fitted.effects.tolist() == [effect]
