"""Named jobs over a folder of ratings tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``ratings``, ``movies`` (and, for some jobs, ``rating_lines``,
``user_factors``, ``movie_factors``), and returns a DataFrame.  Jobs on the
same folder in one session share written intermediate tables through
``job_for``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import catalog, clean, distributions, enrich, figures, profile, splits, stability
from reelstat.operators.effects import rmse
from reelstat.plans.context import job_for

# ---------------------------------------------------------------------------
# Cleaning and enrichment


def dedupe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One valid, latest rating per user and movie (the set R used everywhere)."""
    return job_for(spark, folder).ratings()


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rating rows with their reasons; writes the quarantine and the clean table."""
    job = job_for(spark, folder)
    raw, movies = job.raw_ratings(), job.raw_movies()
    quarantine = job.store(clean.validate_ratings(raw, movies), "ratings_quarantine")
    job.store(clean.passing_ratings(raw, movies), "ratings_clean")
    return quarantine


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie id missing from the catalogue: rows and distinct users."""
    job = job_for(spark, folder)
    return clean.orphan_ratings(job.raw_ratings(), job.raw_movies())


def title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue ids delivered more than once and whether the copies differ."""
    return clean.title_conflicts(job_for(spark, folder).raw_movies())


def parse_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The written movie dimension: clean title, release year, genres, tags."""
    return job_for(spark, folder).movies()


def movie_year_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies whose title gives no release year, with the trimmed title and why."""
    return catalog.year_problems(job_for(spark, folder).raw_movies())


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """R joined to its movie with release year, nearest review week and hour (written once)."""
    return job_for(spark, folder).enriched().select(*enrich.ENRICHED_COLUMNS)


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per enriched rating and genre tag; untagged ratings give a null tag."""
    return enrich.explode_tags(job_for(spark, folder).enriched()).select(*enrich.EXPLODED_COLUMNS)


# ---------------------------------------------------------------------------
# Splits


def hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating labelled 'train' or 'test' by a fixed md5 hold-out with cold-start repair."""
    return job_for(spark, folder).labels().select("user_id", "movie_id", "split")


def cold_start_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings returned to train because their user or movie is unseen in train."""
    r = job_for(spark, folder).ratings()
    return splits.cold_start_rows(r.withColumn("held", splits.hash_holdout(r)))


def stratified_split(spark: SparkSession, folder: str, p: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded hold-out of exactly ceil(p*n) ratings from each rating-quartile stratum."""
    r = job_for(spark, folder).ratings()
    return splits.stratified_holdout(r, "rating", p, seed, store=job_for(spark, folder).store).select("user_id", "movie_id", "rating", "held")


def cold_start_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per hold-out level, the rows, users and movies the cold-start repair returned to train.

    Levels: 'hash' (the md5 test hold-out), 'validation' (the first nested
    level over all ratings) and 'test' (the second level over the development
    rows).  The held flags are recomputed from the same seeded hashes, so they
    are the ones the splits used.
    """
    job = job_for(spark, folder)
    e = job.ratings().select(*splits.KEYS, "rating")
    hashed = splits.cold_start_share(e.withColumn("held", splits.hash_holdout(e)), "hash", store=job.store)
    (p1, p2), (s1, s2) = splits.NESTED_SHARES, splits.NESTED_SEEDS
    level1 = splits.cold_start_share(splits.stratified_holdout(e, "rating", p1, s1, store=job.store), "validation", store=job.store)
    dev = job.nested().filter(F.col("split") != "validation").select(*splits.KEYS, "rating")
    level2 = splits.cold_start_share(splits.stratified_holdout(dev, "rating", p2, s2, store=job.store), "test", store=job.store)
    return hashed.unionByName(level1).unionByName(level2)


def nested_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train / test / validation by two stratified, repaired hold-outs; checks both cold-start laws."""
    job = job_for(spark, folder)
    labelled = job.nested()
    train = labelled.filter(F.col("split") == "train")
    test = labelled.filter(F.col("split") == "test")
    validation = labelled.filter(F.col("split") == "validation")
    dev = labelled.filter(F.col("split") != "validation")
    bad = splits.check_cold_start(validation, dev) + splits.check_cold_start(test, train)
    if bad:
        raise AssertionError(f"{bad} held-out rows have a user or movie unseen on their train side")
    return labelled.select("user_id", "movie_id", "split")


# ---------------------------------------------------------------------------
# Profiles


def _per(spark, folder, key):
    return profile.count_by(job_for(spark, folder).ratings(), key)


def ratings_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per movie id (unknown movies included)."""
    return _per(spark, folder, "movie_id")


def ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per user."""
    return _per(spark, folder, "user_id")


def ratings_per_combo(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per whole genres string; null genres form one group."""
    return profile.count_by(job_for(spark, folder).enriched(), "genres")


def mean_rating_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean of ratings per movie."""
    return profile.mean_by(job_for(spark, folder).ratings(), "movie_id")


def mean_rating_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean of ratings per user."""
    return profile.mean_by(job_for(spark, folder).ratings(), "user_id")


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, users, movies, genre combinations and the dense matrix size."""
    return profile.dataset_profile(job_for(spark, folder).enriched())


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum, maximum and most common rating."""
    return profile.rating_summary(job_for(spark, folder).ratings())


def star_share(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of whole-star and half-star ratings."""
    return profile.star_share(job_for(spark, folder).ratings())


def movie_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ratings per movie, movies rated once, movies below the mean."""
    return profile.movie_activity(ratings_per_movie(spark, folder))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum ratings per user, light users, shares above the mean and in a band."""
    return profile.user_activity(ratings_per_user(spark, folder))


def mean_band_share(spark: SparkSession, folder: str) -> DataFrame:
    """Movies and users whose mean rating lies strictly between 3 and 4."""
    movies = profile.band_share(mean_rating_per_movie(spark, folder), "movie")
    users = profile.band_share(mean_rating_per_user(spark, folder), "user")
    return movies.unionByName(users)


def combo_stats(spark: SparkSession, folder: str, min_n: int = 50000) -> DataFrame:
    """Mean and two-standard-error interval per well-supported genre combination."""
    return profile.combo_stats(job_for(spark, folder).enriched(), min_n)


def combo_means(spark: SparkSession, folder: str, combos=("Drama", "Comedy", "Drama|Romance")) -> DataFrame:
    """Mean rating of named genre combinations, to one decimal."""
    return profile.combo_means(job_for(spark, folder).enriched(), combos)


def _tag_stats(spark, folder):
    job = job_for(spark, folder)
    return job.memo("tag_stats", lambda: job.store(profile.tag_stats(explode_tags(spark, folder)), "tag_stats"))


def tag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre tag: ratings, distinct movies, mean rating and its standard error."""
    return _tag_stats(spark, folder)


def tag_intervals(spark: SparkSession, folder: str, min_n: int = 50000) -> DataFrame:
    """Two-standard-error intervals for well-supported tags, ranked by mean."""
    return profile.tag_intervals(_tag_stats(spark, folder), min_n)


def tag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tags, summed per-tag movie counts, distinct movies and exploded rows."""
    return profile.tag_totals(_tag_stats(spark, folder), job_for(spark, folder).ratings())


def top_tags_share(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Share of exploded rows held by the most-rated tags (ties kept)."""
    return profile.top_tags_share(_tag_stats(spark, folder), k)


def release_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean of ratings per release year (null is a group)."""
    return profile.mean_by(job_for(spark, folder).enriched(), "release_year")


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean of ratings per review week."""
    return profile.mean_by(job_for(spark, folder).enriched(), "review_week")


def hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean of ratings per hour of day."""
    return profile.mean_by(job_for(spark, folder).enriched(), "review_hour")


def period_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted means of group means over fixed year, week and hour periods."""
    return profile.period_means(
        release_year_trend(spark, folder), weekly_trend(spark, folder), hourly_trend(spark, folder)
    )


def time_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last release year and the years of the first and last review week."""
    return profile.time_span(job_for(spark, folder).enriched())


def most_rated_title(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed title(s) with the most ratings, ties kept."""
    per = profile.count_by(job_for(spark, folder).enriched().filter(F.col("title").isNotNull()), "title")
    return profile.top_with_ties(per, "n", 1).select("title", "n")


def most_active_user(spark: SparkSession, folder: str) -> DataFrame:
    """User(s) with the most ratings, ties kept."""
    return profile.top_with_ties(ratings_per_user(spark, folder), "n", 1).select("user_id", "n")


def peak_year_share(spark: SparkSession, folder: str) -> DataFrame:
    """Release year(s) with the most ratings and the share of all ratings."""
    return profile.peak_year_share(release_year_trend(spark, folder))


def first_rating_row(spark: SparkSession, folder: str) -> DataFrame:
    """Title and genres of the first rating in (user_id, movie_id) order."""
    return profile.first_row(job_for(spark, folder).enriched())


def movie_summary(spark: SparkSession, folder: str, lam: float = 4.8) -> DataFrame:
    """One row per catalogue movie: title, year, rating count, mean and shrunken effect."""
    job = job_for(spark, folder)
    return profile.movie_summary(job.movies(), job.ratings(), job.mu_all(), lam)


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user: count, mean, first and last rating time, stored-model coverage."""
    job = job_for(spark, folder)
    return profile.user_summary(job.ratings(), job.user_factors())


def report_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The figures of the data description as printed text: thousands separators, rounding, percentages."""
    size = dataset_profile(spark, folder).first()
    movies, users = movie_activity(spark, folder).first(), user_activity(spark, folder).first()
    bands = {r["kind"]: r for r in mean_band_share(spark, folder).collect()}
    stars, tags = star_share(spark, folder).first(), tag_totals(spark, folder).first()
    title = most_rated_title(spark, folder).agg(F.max("n")).first()[0]
    total = job_for(spark, folder).ratings().agg(F.sum("rating")).first()[0]
    n, n_movies, n_users = size["n_ratings"], size["n_movies"], size["n_users"]
    rows = [(f"dataset_profile.{c}", figures.count_text(size[c])) for c in ("n_ratings", "n_movies", "n_users", "matrix_cells")]
    rows += [
        ("movie_activity.rated_once", figures.count_text(movies["rated_once"])),
        ("movie_activity.below_mean", figures.count_text(movies["below_mean"])),
        ("user_activity.max_per_user", figures.count_text(users["max_per_user"])),
        ("user_activity.users_below_low", figures.count_text(users["users_below_low"])),
        ("most_rated_title.n", figures.count_text(title)),
        ("tag_totals.sum_tag_movies", figures.count_text(tags["sum_tag_movies"])),
        ("movie_activity.mean_per_movie", figures.ratio_text(n, n_movies)),
        ("user_activity.mean_per_user", figures.ratio_text(n, n_users)),
        ("rating_summary.mean_rating", figures.ratio_text(total, n, 3, trim=True)),
        ("star_share.whole_share", figures.share_text(stars["whole_share"], n, 1)),
        ("star_share.half_share", figures.share_text(stars["half_share"], n, 1)),
        ("movie_activity.below_mean_share", figures.share_text(movies["below_mean_share"], n_movies)),
        ("user_activity.share_above_mean", figures.share_text(users["share_above_mean"], n_users)),
        ("user_activity.share_in_band", figures.share_text(users["share_in_band"], n_users)),
        ("top_tags_share.share", figures.share_text(top_tags_share(spark, folder).first()["share"], tags["exploded_rows"])),
    ]
    for kind, whole in (("movie", n_movies), ("user", n_users)):
        rows.append((f"mean_band_share.{kind}.in_band", figures.count_text(bands[kind]["in_band"])))
        rows.append((f"mean_band_share.{kind}.share", figures.ratio_text(bands[kind]["in_band"], whole, percent=True)))
    return spark.createDataFrame(rows, "figure string, value string")


# ---------------------------------------------------------------------------
# Distributions


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings in right-closed bins of width 0.25."""
    return distributions.histogram_width(job_for(spark, folder).ratings(), "rating", 0.25)


def mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per movie in 50 bins and per user in 30 bins."""
    movies = distributions.histogram_bins(mean_rating_per_movie(spark, folder), "mean_rating", 50)
    users = distributions.histogram_bins(mean_rating_per_user(spark, folder), "mean_rating", 30)
    return movies.select(F.lit("movie").alias("kind"), "bin_center", "n").unionByName(
        users.select(F.lit("user").alias("kind"), "bin_center", "n")
    )


def log_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """log10 of ratings per movie (50 bins), per user (30) and per genre combination (30)."""
    parts = []
    for kind, frame, bins in (
        ("movie", ratings_per_movie(spark, folder), 50),
        ("user", ratings_per_user(spark, folder), 30),
        ("combo", ratings_per_combo(spark, folder), 30),
    ):
        logs = frame.select(F.log10(F.col("n").cast("double")).alias("v"))
        h = distributions.histogram_bins(logs, "v", bins)
        parts.append(h.select(F.lit(kind).alias("kind"), "bin_center", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _trend_series(spark, folder) -> DataFrame:
    year = release_year_trend(spark, folder).filter(F.col("release_year").isNotNull())
    week = weekly_trend(spark, folder).filter(F.col("review_week").isNotNull())
    hour = hourly_trend(spark, folder)
    return (
        year.select(F.lit("year").alias("series"), F.col("release_year").cast("double").alias("x"), F.col("mean_rating").alias("y"))
        .unionByName(week.select(F.lit("week").alias("series"), F.unix_date("review_week").cast("double").alias("x"), F.col("mean_rating").alias("y")))
        .unionByName(hour.select(F.lit("hour").alias("series"), F.col("review_hour").cast("double").alias("x"), F.col("mean_rating").alias("y")))
    )


def _loess(spark, folder):
    job = job_for(spark, folder)
    return job.memo("loess", lambda: job.store(distributions.loess(_trend_series(spark, folder)), "loess"))


def loess_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Local quadratic smooth (span 0.75) of the year, week and hour mean-rating series."""
    return _loess(spark, folder).select("series", "x", "y", "fitted")


# The value ranges that the trend charts show.
CHART_LIMITS = {"year": (3.2, 4.2), "week": (3.0, 4.5), "hour": (3.45, 3.55)}


def loess_within_limits(spark: SparkSession, folder: str) -> DataFrame:
    """The smooths as charts draw them: points outside the chart's value range are dropped first."""
    shown = distributions.within_limits(_trend_series(spark, folder), CHART_LIMITS)
    return distributions.loess(shown).select("series", "x", "y", "fitted")


def loess_band(spark: SparkSession, folder: str) -> DataFrame:
    """Pointwise 95% band around the local quadratic smooth of each trend series."""
    return distributions.loess_band(_loess(spark, folder))


# ---------------------------------------------------------------------------
# Ratings in time


# ---------------------------------------------------------------------------
# Effect models


def mean_model_score(spark: SparkSession, folder: str) -> dict:
    job = job_for(spark, folder)

    def build():
        mu = job.rows("train").agg(F.avg("rating")).first()[0]
        row = rmse(job.rows("test").select("rating", F.lit(mu).alias("prediction"))).first()
        return {"rmse": row["rmse"], "n_scored": row["n_scored"]}

    return job.memo("mean_score", build)


DEV_METHODS = {
    "movie": ("combo", 0),
    "movie+user": ("combo", 1),
    "movie+user+combo": ("combo", 2),
    "movie+user+tag": ("tag", 2),
    "movie+user+tag+year": ("tag", 3),
    "movie+user+tag+year+week": ("tag", 4),
    "movie+user+tag+year+week+hour": ("tag", 5),
}


def ladder_score(spark: SparkSession, folder: str, method: str) -> dict:
    ladder, stage = DEV_METHODS[method]
    rows = job_for(spark, folder).ladder_scores(ladder)
    return next(r for r in rows if r["stage"] == stage)


def movie_effect_table(spark: SparkSession, folder: str) -> DataFrame:
    """The kept movie effect table (movie_id, effect, n)."""
    return job_for(spark, folder).base_ladder().fits[0].table()


def regularized_score(spark: SparkSession, folder: str, lam: float = 4.8) -> dict:
    job = job_for(spark, folder)

    def build():
        rows = job.base_ladder((lam,)).scores()
        return next(r for r in rows if r["stage"] == 1)

    return job.memo(("reg_score", float(lam)), build)


def _sweep_df(spark, rows) -> DataFrame:
    return spark.createDataFrame(
        [(r["lam"], r["rmse"], int(r["n_scored"])) for r in rows], "lam double, rmse double, n_scored bigint"
    )


def sweep_movie_user(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of shrunken movie and user effects for lambda = 4, 4.2, ..., 6."""
    return _sweep_df(spark, job_for(spark, folder).sweep("movie_user"))


def sweep_combo(spark: SparkSession, folder: str) -> DataFrame:
    """Lambda curve of movie, user, genres, year and week effects, without tag expansion."""
    return _sweep_df(spark, job_for(spark, folder).sweep("combo"))


def sweep_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Lambda curve (13 to 15) of movie, user, tag, year and week effects, all on tag rows."""
    return _sweep_df(spark, job_for(spark, folder).sweep("tag"))


TAG_LADDER_KEYS = ("movie_id", "user_id", "tag", "release_year", "review_week")


def tag_effects_shrunken(spark: SparkSession, folder: str, lam: float = 14.0) -> DataFrame:
    """The tag ladder shrunk with one lambda, scored per tag row and per held-out rating.

    Movie and user effects are fitted on ratings, then tag, release-year and
    review-week effects on tag rows, all with ``lam``.  Per rating, the
    prediction is the mean of its tag rows' predictions, so every held-out
    rating counts once and the RMSE compares with the unexpanded ladders.
    The per-rating step groups by the (user, movie) pair, whose groups hold
    at most one row per tag.
    """
    job = job_for(spark, folder)
    keys = list(TAG_LADDER_KEYS)
    state = job.ladder(keys, (lam,), "tag_fixed")
    preds = job.store_by_user(state.predictions().select("user_id", "movie_id", "rating", "prediction"), "tag_fixed_preds")
    per_rating = preds.groupBy("user_id", "movie_id").agg(
        F.max("rating").alias("rating"), F.avg("prediction").alias("prediction")
    )
    rows = []
    for scored_on, frame in (("tag_row", preds), ("rating", per_rating)):
        r = rmse(frame).first()
        rows.append((scored_on, float(lam), r["rmse"], int(r["n_scored"])))
    return spark.createDataFrame(rows, "scored_on string, lam double, rmse double, n_scored bigint")


def effect_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Movie and user effects fitted on two hashed halves of train, compared per support decade.

    Plain means (lambda 0) against shrunken effects (lambda 4.8): correlation
    and mean squared difference of the two halves' effects, showing how far
    shrinkage steadies rarely rated movies and light users.
    """
    job = job_for(spark, folder)
    return stability.effect_stability(job.rows("train"), ("movie_id", "user_id"), (0.0, 4.8), job.store, store_by_user=job.store_by_user)


def user_tag_affinity(spark: SparkSession, folder: str, lam: float = 4.8) -> DataFrame:
    """Per user and genre tag, the mean train residual left by shrunken movie and user effects.

    Shows which tastes the additive ladder misses: a user who rates one
    genre well above their overall bias has a positive mean residual there.
    """
    job = job_for(spark, folder)
    residuals = job.with_movies(job.base_ladder((lam,)), "tags").residuals()
    return profile.tag_affinity(residuals.select("user_id", "tags", "residual"))


def best_of(rows: list[dict]) -> dict:
    """Smallest rmse; the smaller lambda on a tie."""
    return min(rows, key=lambda r: (r["rmse"], r["lam"]))


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """The lambda with the lowest test RMSE in each sweep."""
    job = job_for(spark, folder)
    out = []
    for name in ("movie_user", "combo", "tag"):
        b = best_of(job.sweep(name))
        out.append((name, b["lam"], b["rmse"]))
    return spark.createDataFrame(out, "sweep string, lam double, rmse double")


SWEEP_METHODS = (
    ("movie_user", "regularized movie+user"),
    ("combo", "regularized combo ladder"),
    ("tag", "regularized tag ladder"),
)


def development_rows(spark: SparkSession, folder: str, with_hybrid: bool = True) -> list[tuple[str, float, int]]:
    """(method, unrounded rmse, n_scored) of the development models in the order they were added."""
    job = job_for(spark, folder)
    m = mean_model_score(spark, folder)
    rows = [("mean", m["rmse"], m["n_scored"])]
    for method in DEV_METHODS:
        r = ladder_score(spark, folder, method)
        rows.append((method, r["rmse"], r["n_scored"]))
    for name, method in SWEEP_METHODS:
        b = best_of(job.sweep(name))
        rows.append((method, b["rmse"], b["n_scored"]))
    if with_hybrid:
        from reelstat.plans.factor_jobs import hybrid_score

        h = hybrid_score(spark, folder)
        rows.append(("hybrid", h["rmse"], h["n_scored"]))
    return rows


def effect_histograms(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Distribution of each development effect table (each key once) in ten bins."""
    job = job_for(spark, folder)
    combo = job.combo_ladder()
    tagl = job.tag_ladder()
    tables = [
        ("movie", combo.fits[0]),
        ("user", combo.fits[1]),
        ("combo", combo.fits[2]),
        ("tag", tagl.fits[2]),
        ("year", tagl.fits[3]),
        ("week", tagl.fits[4]),
        ("hour", tagl.fits[5]),
    ]
    values = None
    for name, fit in tables:
        part = fit.effects.select(F.lit(name).alias("effect"), F.col("e_0").alias("v"))
        values = part if values is None else values.unionByName(part)
    return distributions.histogram_bins(values, "v", bins, group="effect").select("effect", "bin_center", "n")


def joint_effects_fit(spark: SparkSession, folder: str, lam: float = 4.8) -> DataFrame:
    """Movie and user effects that jointly minimise the penalised squared error (mu fixed)."""
    from reelstat.operators.effects import joint_effects

    job = job_for(spark, folder)
    train = job.rows("train").select("movie_id", "user_id", "rating")
    movies, users, _ = joint_effects(train, lam, job.store)
    return movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "effect").unionByName(
        users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "effect")
    )
