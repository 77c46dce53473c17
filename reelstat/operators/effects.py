"""Additive effect models.

An effect ladder starts from residual = rating - mu and, for each key in
order, sets effect = sum(residual) / (n + lambda) per key value (n train rows)
and subtracts it from the residual.  A prediction is mu plus the row's
effects; it is null when a key value has no train row.  lambda = 0 gives
plain means, lambda > 0 shrinks them.

Design for scale:

* The residual is carried forward as a column, so each key costs one
  aggregate and one join, never a re-join of all earlier effects.
* A grid of lambda values is fitted in the same pass: one residual column and
  one effect column per lambda, one aggregate per key for the whole grid.
* Each effect table is written and read back before it is joined, so plans
  stay linear in the number of keys.  It is broadcast when its checked size
  allows (movies, tags, years, weeks, hours) and shuffle-joined otherwise
  (users), where adaptive execution splits skewed partitions.  After a
  shuffle join the carried frame is written too, so the next aggregate
  starts from a scan instead of repeating the shuffle.
* Rows that are laid out by user (``store_by_user``) are grouped and joined by
  user where they lie: however many users there are, no rating is shuffled and
  no residual is written.
* Keys may be fitted on rows expanded to one row per tag (``explode``); the
  residual and prediction columns are carried through the expansion.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.enrich import explode_tags
from reelstat.operators.persist import fits_broadcast, lookup


def _identity_store(df: DataFrame, name: str) -> DataFrame:
    return df


def _less_effects(train: DataFrame, width: int, keep_as: str | None = None) -> DataFrame:
    """``train`` with its joined effects taken from the residuals, or kept under another name for later."""
    effects = [f"e_{i}" for i in range(width)]
    if keep_as:
        return train.withColumnsRenamed({e: f"{keep_as}{i}" for i, e in enumerate(effects)})
    return train.withColumns({f"r_{i}": F.col(f"r_{i}") - F.col(e) for i, e in enumerate(effects)}).drop(*effects)


@dataclass(frozen=True)
class StageFit:
    """Effects of one key: a table (key, n, e_0 .. e_{L-1}), one column per lambda."""

    key: str
    effects: DataFrame
    exploded: bool
    broadcast: bool
    rows: int

    def table(self, lam_index: int = 0) -> DataFrame:
        """The effect table for one lambda as (key, effect, n)."""
        return self.effects.select(self.key, F.col(f"e_{lam_index}").alias("effect"), "n")


@dataclass(frozen=True)
class LadderState:
    """A fitted prefix of a ladder; ``add`` and ``explode`` return new states, so prefixes can branch."""

    mu: float
    lams: tuple[float, ...]
    train: DataFrame
    test: DataFrame
    store: object = _identity_store
    exploded: bool = False
    fits: tuple[StageFit, ...] = ()
    pending: tuple = field(default=())
    label: str = "ladder"
    weight: str | None = None
    #: Writes a table laid out by user_id as the rows are; None if they aren't.
    store_by_user: object = None

    @property
    def width(self) -> int:
        return len(self.lams)

    def add(self, key: str, last: bool = False) -> "LadderState":
        """Fit the next key on the current residuals; those it leaves aren't written for the ``last`` key."""
        if self.width > 1 and not self.fits:
            return self._add_first(key, last)
        s = len(self.fits)
        w = F.col(self.weight) if self.weight else F.lit(1)
        sums = [F.sum(w * F.col(f"r_{i}")).alias(f"s_{i}") for i in range(self.width)]
        agg = self.train.groupBy(key).agg(F.sum(w).alias("n"), *sums)
        eff = agg.select(
            key,
            "n",
            *[(F.col(f"s_{i}") / (F.col("n") + F.lit(float(lam)))).alias(f"e_{i}") for i, lam in enumerate(self.lams)],
        )
        in_place = key == "user_id" and self.store_by_user is not None
        eff = (self.store_by_user if in_place else self.store)(eff, f"{self.label}_effects_{s}_{key}")
        rows = eff.count()
        small = in_place or fits_broadcast(eff, rows)

        replayed = () if small else self._replayable()
        train = self.train
        if replayed:
            # Shuffle the ratings alone; what earlier keys took from them is looked up again afterwards.
            train = train.drop(*[f"r_{i}" for i in range(self.width)])
        train = lookup(train, eff.drop("n"), key, "inner", rows, in_place=in_place)
        train = _less_effects(train, self.width, "own_" if replayed else None)
        if replayed:
            start = F.col("rating") - F.lit(self.mu)
            train = train.withColumns({f"r_{i}": start for i in range(self.width)})
            for fit in replayed:
                train = _less_effects(lookup(train, fit.effects.drop("n"), fit.key, "inner", fit.rows), self.width)
            train = train.withColumns({f"r_{i}": F.col(f"r_{i}") - F.col(f"own_{i}") for i in range(self.width)})
            train = train.drop(*[f"own_{i}" for i in range(self.width)])
        if not small and not last:
            train = (self.store_by_user or self.store)(train, f"{self.label}_residuals_{s}_{key}")

        test = lookup(self.test, eff.drop("n"), key, "left", rows, in_place=in_place)
        keep = [c for c in self.test.columns if not c.startswith("pred_")]
        preds = [(F.col(f"pred_{i}") + F.col(f"e_{i}")).alias(f"pred_{i}") for i in range(self.width)]
        snaps = [(F.col(f"pred_{i}") + F.col(f"e_{i}")).alias(f"snap{s}_{i}") for i in range(self.width)]
        test = test.select(*keep, *preds, *snaps)
        fit = StageFit(key, eff, self.exploded, small and not in_place, rows)
        return replace(self, train=train, test=test, fits=self.fits + (fit,))

    def _add_first(self, key: str, last: bool) -> "LadderState":
        """``add`` for the first key of a grid of penalties.

        All penalties still share one residual, so a row takes only its key
        value's count and sum from the join; the effects of the whole grid are
        computed from these when they are read.
        """
        w = F.col(self.weight) if self.weight else F.lit(1)
        sums = self.train.groupBy(key).agg(F.sum(w).alias("own_n"), F.sum(w * F.col("r_0")).alias("own_sum"))
        in_place = key == "user_id" and self.store_by_user is not None
        sums = (self.store_by_user if in_place else self.store)(sums, f"{self.label}_effects_0_{key}")
        rows = sums.count()
        effects = [F.col("own_sum") / (F.col("own_n") + F.lit(lam)) for lam in self.lams]

        keep = [c for c in self.train.columns if not c.startswith("r_")]
        train = lookup(self.train.select(*keep), sums, key, "inner", rows, in_place=in_place)
        kept = [c for c in self.test.columns if not c.startswith("pred_")]
        test = lookup(self.test.select(*kept), sums, key, "left", rows, in_place=in_place)
        if not last and not in_place and not fits_broadcast(sums, rows):
            store = self.store_by_user or self.store
            train, test = store(train, f"{self.label}_residuals_0_{key}"), store(test, f"{self.label}_test_0_{key}")
        above = F.col("rating") - F.lit(self.mu)
        train = train.select(*keep, *[(above - e).alias(f"r_{i}") for i, e in enumerate(effects)])
        predicted = [F.lit(self.mu) + e for e in effects]
        test = test.select(*kept, *[p.alias(f"{name}_{i}") for name in ("pred", "snap0") for i, p in enumerate(predicted)])

        table = sums.select(key, F.col("own_n").alias("n"), *[e.alias(f"e_{i}") for i, e in enumerate(effects)])
        fit = StageFit(key, table, self.exploded, not in_place and fits_broadcast(table, rows), rows)
        return replace(self, train=train, test=test, fits=(fit,))

    def _replayable(self) -> tuple[StageFit, ...]:
        """The fits so far, if a grid of penalties makes their residuals wide and all their tables are broadcast."""
        return self.fits if self.width > 1 and all(fit.broadcast for fit in self.fits) else ()

    def attach(self, table: DataFrame, key: str, rows: int | None = None) -> "LadderState":
        """Add the columns of ``table``, which has one row per ``key``, to train and test.

        What a later key or expansion needs of a movie is added after the
        users' effects, so that their shuffle doesn't move it with each rating.
        """
        train, test = (lookup(side, table, key, "left", rows, null_safe=False) for side in (self.train, self.test))
        return replace(self, train=train, test=test)

    def explode(self) -> "LadderState":
        """Expand train and test to one row per tag; later keys fit on tag rows.

        Scores of the stages fitted so far are taken on the unexpanded test
        rows first.
        """
        pending = self.pending + (self._score_frame(),)
        snap = [c for c in self.test.columns if c.startswith("snap")]
        weights = [self.weight] if self.weight else []
        test = explode_tags(self.test.drop(*snap, *weights))
        train = explode_tags(self.train.drop(*weights))
        return replace(self, train=train, test=test, exploded=True, pending=pending, weight=None)

    def _score_frame(self):
        stages = [s for s in range(len(self.fits)) if f"snap{s}_0" in self.test.columns]
        if not stages:
            return None
        aggs = []
        w = F.col(self.weight) if self.weight else F.lit(1)
        for s in stages:
            for i in range(self.width):
                p = F.col(f"snap{s}_{i}")
                n = F.coalesce(F.sum(F.when(p.isNotNull(), w)), F.lit(0))
                err = F.sum(w * F.pow(F.col("rating") - p, 2))
                aggs += [F.sqrt(err / F.nullif(n, F.lit(0))).alias(f"rmse_{s}_{i}"), n.alias(f"n_{s}_{i}")]
        return stages, self.test.agg(*aggs)

    def scores(self) -> list[dict]:
        """RMSE and scored rows after every stage and for every lambda.

        One small aggregate job per expansion level; rows are dicts with
        stage (0-based), key, lam, rmse and n_scored.
        """
        out = []
        for item in self.pending + (self._score_frame(),):
            if item is None:
                continue
            stages, frame = item
            row = frame.first()
            for s in stages:
                for i, lam in enumerate(self.lams):
                    out.append(
                        {
                            "stage": s,
                            "key": self.fits[s].key,
                            "lam": float(lam),
                            "rmse": row[f"rmse_{s}_{i}"],
                            "n_scored": row[f"n_{s}_{i}"],
                        }
                    )
        return out

    def predictions(self, lam_index: int = 0) -> DataFrame:
        """Test rows with the current prediction for one lambda (null when unseen)."""
        cols = [c for c in self.test.columns if not c.startswith(("pred_", "snap"))]
        return self.test.select(*cols, F.col(f"pred_{lam_index}").alias("prediction"))

    def residuals(self, lam_index: int = 0) -> DataFrame:
        """Train rows with the current residual for one lambda."""
        cols = [c for c in self.train.columns if not c.startswith("r_")]
        return self.train.select(*cols, F.col(f"r_{lam_index}").alias("residual"))


def start_ladder(
    train: DataFrame,
    test: DataFrame,
    lams=(0.0,),
    columns=(),
    store=None,
    label: str = "ladder",
    mu: float | None = None,
    per_tag: bool = False,
    store_by_user=None,
) -> LadderState:
    """A ladder with no keys yet: residual = rating - mu, prediction = mu.

    ``columns`` are the key columns (and ``tags`` when the ladder expands to
    tags) to carry; only they and ``rating`` are read.  mu is the mean train
    rating unless given.  With ``per_tag`` a row counts once for each of its
    tags (once without tags), as if it were expanded from the start, but
    keys before the expansion are fitted without shuffling the copies.
    If ``train`` and ``test`` are laid out by user, ``store_by_user`` writes
    tables in the same layout.
    """
    cols = ["rating", *[c for c in columns if c != "rating"]]
    if per_tag:
        copies = F.greatest(F.coalesce(F.size("tags"), F.lit(1)), F.lit(1)).alias("copies")
        train, test = train.select(*cols, copies), test.select(*cols, copies)
        cols.append("copies")
    if mu is None:
        w = F.col("copies") if per_tag else F.lit(1)
        mu = train.agg(F.sum(w * F.col("rating")) / F.nullif(F.sum(w), F.lit(0))).first()[0]
    lams = tuple(float(x) for x in lams)
    tr = train.select(*cols, *[(F.col("rating") - F.lit(mu)).alias(f"r_{i}") for i in range(len(lams))])
    te = test.select(*cols, *[F.lit(mu).alias(f"pred_{i}") for i in range(len(lams))])
    weight = "copies" if per_tag else None
    return LadderState(
        mu=mu, lams=lams, train=tr, test=te, store=store or _identity_store, label=label, weight=weight, store_by_user=store_by_user
    )


def run_ladder(
    train: DataFrame,
    test: DataFrame,
    keys,
    lams=(0.0,),
    explode_at: int | None = None,
    store=None,
    label: str = "ladder",
    extra_columns=(),
    per_tag: bool = False,
    store_by_user=None,
) -> LadderState:
    """Fit ``keys`` in order; with ``explode_at`` = i the rows expand to tags before key i.

    With ``per_tag`` the keys before it count each row once per tag.
    """
    columns = [k for k in keys if k != "tag"] + list(extra_columns)
    if explode_at is not None:
        columns.append("tags")
    state = start_ladder(train, test, lams, columns, store, label, per_tag=per_tag, store_by_user=store_by_user)
    for i, key in enumerate(keys):
        if explode_at is not None and i == explode_at:
            state = state.explode()
        state = state.add(key, last=i == len(keys) - 1)
    return state


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse over rows with a prediction, and n_scored, their number."""
    p = F.col(prediction)
    err = F.when(p.isNotNull(), F.pow(F.col(label) - p, 2))
    return df.agg(F.sqrt(F.avg(err)).alias("rmse"), F.count(p).alias("n_scored"))


@dataclass(frozen=True)
class AdditiveModel:
    """A mean and, per key, a written table (key, <key>_effect) with its row count."""

    mu: float | None
    tables: tuple[tuple[str, DataFrame, int], ...]

    def attach(self, df: DataFrame) -> DataFrame:
        """``df`` with a column <key>_effect per key, null where the key value is unseen."""
        for key, table, rows in self.tables:
            df = lookup(df, table, key, "left", rows)
        return df

    def prediction(self, unseen: str = "null") -> Column:
        """mu plus the attached effects; an unseen key value gives null, or adds 0 with ``unseen`` = 'zero'."""
        if unseen not in ("null", "zero"):
            raise ValueError("unseen is 'null' or 'zero'")
        total = F.lit(self.mu).cast("double")
        for key, _, _ in self.tables:
            effect = F.col(f"{key}_effect")
            total = total + (F.coalesce(effect, F.lit(0.0)) if unseen == "zero" else effect)
        return total


def fit_additive(train: DataFrame, keys=("movie_id", "user_id"), lam: float = 4.8, store=None, label: str = "additive") -> AdditiveModel:
    """Shrunken effects of ``keys`` in order, fitted on all of ``train``, to score any other rows."""
    store = store or _identity_store
    mu = train.agg(F.avg("rating")).first()[0]
    left = train.select(*keys, (F.col("rating") - F.lit(mu).cast("double")).alias("left"))
    tables = []
    for key in keys:
        effect = f"{key}_effect"
        table = left.groupBy(key).agg((F.sum("left") / (F.count(F.lit(1)) + F.lit(lam))).alias(effect))
        table = store(table, f"{label}_{key}")
        tables.append((key, table, table.count()))
        left = lookup(left, table, key, "inner", tables[-1][2])
        left = left.withColumn("left", F.col("left") - F.col(effect)).drop(effect)
    return AdditiveModel(mu, tuple(tables))


# ---------------------------------------------------------------------------
# Jointly penalised movie and user effects


def joint_effects(
    train: DataFrame,
    lam: float = 4.8,
    store=None,
    tol: float = 5e-5,
    max_iter: int = 200,
    mu: float | None = None,
    keys: tuple[str, str] = ("movie_id", "user_id"),
    omega: float = 1.2,
) -> tuple[DataFrame, DataFrame, int]:
    """Minimise sum (r - mu - b_m - b_u)^2 + lam (sum b_m^2 + sum b_u^2) with mu fixed.

    Block coordinate descent: each half step solves one side exactly given
    the other, b_m = sum(r - mu - b_u) / (n_m + lam), then the same for
    users.  With ``omega`` in (1, 2) it moves on to old + omega * (solve -
    old) (block successive over-relaxation), which has the same minimiser and
    converges in fewer rounds.

    Half the objective's gradient is (n + lam) * (effect - solve) for each
    effect, and its curvature is at least ``lam``, so the gradient's length
    over ``lam`` bounds the distance to the minimiser.  The effects returned
    have a bound of ``tol`` or less; if ``max_iter`` rounds don't reach it, a
    RuntimeError tells so.  The train rows are laid out by the second key once
    and kept on disk that way, so a round moves only effect tables and partial
    sums per movie, never the rows; a lost part is rebuilt from the written
    rows.  Effect tables are written, so lineage never grows.
    Returns (movie effects, user effects, rounds).
    """
    if lam <= 0:
        raise ValueError("the penalty must be positive")
    store = store or _identity_store
    a, b = keys
    if mu is None:
        mu = train.agg(F.avg("rating")).first()[0]
    base = store(train.select(a, b, (F.col("rating") - F.lit(mu)).alias("y")), "joint_base")
    parts = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = base.repartition(parts, b).sortWithinPartitions(b).persist(StorageLevel.DISK_ONLY)
    sides = {k: store(base.select(k).distinct().withColumn("effect", F.lit(0.0)), f"joint_{k}_0") for k in keys}
    rows = {k: sides[k].count() for k in keys}

    def half_step(own: str, other: str, name: str) -> DataFrame:
        """The side's new effects, with their old values and the exact solution for the other side."""
        joined = lookup(base, sides[other], other, "inner", rows[other], null_safe=False)
        weight = F.count(F.lit(1)) + F.lit(lam)
        solved = joined.groupBy(own).agg(weight.alias("weight"), (F.sum(F.col("y") - F.col("effect")) / weight).alias("solve"))
        solved = solved.join(sides[own].withColumnRenamed("effect", "old"), own)
        relaxed = F.col("old") + F.lit(float(omega)) * (F.col("solve") - F.col("old"))
        return store(solved.withColumn("effect", relaxed), name)

    def slope(side: DataFrame, effect: str) -> float:
        return side.agg(F.sum(F.pow(F.col("weight") * (F.col(effect) - F.col("solve")), 2))).first()[0] or 0.0

    left = math.inf
    try:
        for it in range(1, max_iter + 1):
            stepped = half_step(a, b, f"joint_a_{it}")
            # Both slopes belong to the effects that this round started from.
            bound = math.sqrt(slope(stepped, "old") + left) / lam
            if bound <= tol:
                return sides[a], sides[b], it
            sides[a] = stepped.select(a, "effect")
            stepped = half_step(b, a, f"joint_b_{it}")
            left = slope(stepped, "effect")
            sides[b] = stepped.select(b, "effect")
        raise RuntimeError(f"joint effects are still up to {bound:.2g} from their minimiser after {max_iter} rounds")
    finally:
        base.unpersist()
