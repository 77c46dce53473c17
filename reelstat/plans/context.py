"""Shared, written intermediate tables of one data set.

A ``RatingsJob`` binds a session to a folder of input tables.  Each derived
table (deduplicated ratings, parsed movies, the enriched fact, the hash
split, fitted ladders ...) is built once, written as Parquet under a fresh
folder inside the session's shared checkpoint directory, and read back, so
every later job starts from a scan with a short lineage and survives the
loss of executors.  Jobs for the same folder in the same session share one
``RatingsJob`` (see ``job_for``).
"""

from __future__ import annotations

import itertools
import math
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.time import review_hour, review_week
from reelstat.operators import catalog, clean, enrich, splits
from reelstat.operators.effects import LadderState, run_ladder, start_ladder
from reelstat.operators.persist import lookup, new_run_dir, write_laid_out, write_table
from reelstat.sources import tables

#: Ratings in a bucket of the tables that are laid out by user; a task holds one bucket.
BUCKET_RATINGS = 500_000

MOVIE_COLUMNS = ("title", "release_year", "genres", "tags")

_JOBS: dict = {}
_LOCK = threading.Lock()


class RatingsJob:
    """Lazily built, written tables of one data set folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.run_dir = new_run_dir(spark, "job")
        self._counter = itertools.count()
        self._memo: dict = {}

    # -- storage ----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.run_dir}/{next(self._counter):03d}_{name}"

    def store(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        """Write ``df`` under this job's folder and return it read back."""
        return write_table(df, self.path(name), partition_by)

    def buckets(self) -> int:
        """Buckets of all tables that are laid out by user."""

        def build():
            return max(self.spark.sparkContext.defaultParallelism, math.ceil(self.raw_ratings().count() / BUCKET_RATINGS))

        return self.memo("buckets", build)

    def store_by_user(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``store``, with a table of users' rows laid out by user as the ratings are."""
        if "user_id" not in df.columns:
            return self.store(df, name)
        return write_laid_out(df, self.path(name), "user_id", self.buckets())

    def memo(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # -- raw inputs -------------------------------------------------------
    def raw_ratings(self) -> DataFrame:
        return tables.read_ratings(self.spark, self.folder)

    def raw_movies(self) -> DataFrame:
        return tables.read_movies(self.spark, self.folder)

    def raw_lines(self) -> DataFrame:
        return tables.read_rating_lines(self.spark, self.folder)

    def user_factors(self) -> DataFrame:
        return tables.read_user_factors(self.spark, self.folder)

    def movie_factors(self) -> DataFrame:
        return tables.read_movie_factors(self.spark, self.folder)

    # -- derived tables ---------------------------------------------------
    def ratings(self) -> DataFrame:
        """R: one valid, latest rating per (user_id, movie_id), laid out by user.

        Raw ratings are shuffled once, by user; what later groups or joins
        ratings by user finds them together.
        """

        def build():
            raw = self.raw_ratings().repartition(self.buckets(), "user_id")
            return self.store_by_user(clean.dedupe_ratings(raw), "ratings_deduped")

        return self.memo("R", build)

    def movies(self) -> DataFrame:
        """M: the parsed movie dimension, one row per movie."""
        return self.memo("M", lambda: self.store(catalog.parse_movies(self.raw_movies()), "movies_parsed"))

    def movie_rows(self) -> int:
        return self.memo("M_rows", lambda: self.movies().count())

    def enriched(self) -> DataFrame:
        """E with the tag list: R joined to M, with release year, review week and hour."""
        return self.memo(
            "E",
            lambda: self.store(enrich.enrich_ratings(self.ratings(), self.movies(), self.movie_rows()), "enriched"),
        )

    def mu_all(self) -> float:
        return self.memo("mu_all", lambda: self.ratings().agg(F.avg("rating")).first()[0])

    def labels(self) -> DataFrame:
        """R with the hash split ('train'/'test'), laid out by user."""
        return self.memo("labels", lambda: self.store_by_user(splits.hash_split(self.ratings()), "ratings_split"))

    def rows(self, split: str | None = None, *columns: str) -> DataFrame:
        """R, or its rows with this hash split, with review week and hour and these columns of the parsed movies.

        Only ``labels`` is written; the other columns are added when they are read.
        """
        labels = self.labels().filter(F.col("split") == split) if split else self.labels()
        rows = labels.withColumns({"review_week": review_week(F.col("ts")), "review_hour": review_hour(F.col("ts"))})
        if not columns:
            return rows
        return lookup(rows, self.movies().select("movie_id", *columns), "movie_id", "left", self.movie_rows(), null_safe=False)

    def labelled(self) -> DataFrame:
        """E with the hash split."""
        return self.rows(None, *MOVIE_COLUMNS)

    def train(self) -> DataFrame:
        return self.rows("train", *MOVIE_COLUMNS)

    def test(self) -> DataFrame:
        return self.rows("test", *MOVIE_COLUMNS)

    def nested(self) -> DataFrame:
        """R with 'train' / 'test' / 'validation' from the nested stratified split, laid out by user."""

        def build():
            return self.store_by_user(splits.nested_holdout(self.ratings(), store=self.store_by_user), "ratings_nested")

        return self.memo("nested", build)

    # -- effect ladders ---------------------------------------------------
    def base_ladder(self, lams=(0.0,)) -> LadderState:
        """Movie and user effects on the hash split (shared prefix of the development ladders).

        Its rows lack the columns of their movies; ``with_movies`` adds them.
        """
        lams = tuple(float(x) for x in lams)

        def build():
            cols = ["movie_id", "user_id", "review_week", "review_hour"]
            state = start_ladder(self.rows("train"), self.rows("test"), lams, cols, self.store, "dev", store_by_user=self.store_by_user)
            return state.add("movie_id").add("user_id")

        return self.memo(("base", lams), build)

    def with_movies(self, state: LadderState, *columns: str) -> LadderState:
        """``state`` with these columns of the parsed movies."""
        return state.attach(self.movies().select("movie_id", *columns), "movie_id", self.movie_rows())

    def ladder(self, keys: list[str], lams, label: str, **options) -> LadderState:
        """Effects of ``keys`` on the hash split, on tag rows from the key 'tag' on."""
        explode_at = keys.index("tag") if "tag" in keys else None
        names = {"tag": "tags", "genres": "genres", "release_year": "release_year"}
        columns = [names[k] for k in keys if k in names]
        return run_ladder(
            self.rows("train", *columns), self.rows("test", *columns), keys, lams, explode_at, self.store, label,
            store_by_user=self.store_by_user, **options,
        )

    def combo_ladder(self) -> LadderState:
        return self.memo("combo", lambda: self.with_movies(self.base_ladder(), "genres").add("genres"))

    def tag_ladder(self) -> LadderState:
        def build():
            s = self.with_movies(self.base_ladder(), "release_year", "tags").explode()
            return s.add("tag").add("release_year").add("review_week").add("review_hour")

        return self.memo("tagl", build)

    def ladder_scores(self, name: str) -> list[dict]:
        builders = {"combo": self.combo_ladder, "tag": self.tag_ladder}
        return self.memo(("scores", name), lambda: builders[name]().scores())

    def sweep(self, name: str) -> list[dict]:
        """Scores of a lambda sweep: 'movie_user', 'combo' or 'tag'."""
        from reelstat.functions.grid import lambda_grid

        def build():
            if name == "movie_user":
                state = self.ladder(["movie_id", "user_id"], lambda_grid(4, 6, 0.2), "sw_mu")
            elif name == "combo":
                keys = ["movie_id", "user_id", "genres", "release_year", "review_week"]
                state = self.ladder(keys, lambda_grid(4, 6, 0.2), "sw_combo")
            elif name == "tag":
                keys = ["movie_id", "user_id", "tag", "release_year", "review_week"]
                state = self.ladder(keys, lambda_grid(13, 15, 0.2), "sw_tag", per_tag=True)
            else:
                raise ValueError(name)
            last = len(state.fits) - 1
            return [r for r in state.scores() if r["stage"] == last]

        return self.memo(("sweep", name), build)

    def regularized(self, lam: float = 4.8) -> LadderState:
        """Movie and user effects shrunk with ``lam`` on the hash split, with the columns of the movies."""
        return self.with_movies(self.base_ladder((lam,)), "genres", "release_year", "tags")


def job_for(spark: SparkSession, folder: str) -> RatingsJob:
    """The shared ``RatingsJob`` of ``folder`` in this session."""
    key = (id(spark), spark.sparkContext.applicationId, folder.rstrip("/"))
    with _LOCK:
        if key not in _JOBS:
            _JOBS[key] = RatingsJob(spark, folder)
        return _JOBS[key]


def refresh(spark: SparkSession, folder: str) -> None:
    """Forget the derived tables of ``folder``, so that later jobs read its current data."""
    with _LOCK:
        _JOBS.pop((id(spark), spark.sparkContext.applicationId, folder.rstrip("/")), None)
