"""Jobs around factor models: residual export, tuning, training, hybrid scoring,
final validation, stored-model scoring and recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import evaluation, factorization
from reelstat.operators.effects import rmse, start_ladder
from reelstat.plans.context import job_for
from reelstat.sources import predictions as pred_io
from reelstat.sources import triplets as trip_io

REG_LAMBDA = 4.8
RANKS = (10, 20, 30)
REGS = (0.01, 0.1)
# Cross-validation fits running at once.  Each is a distributed ALS job that
# keeps its own factor blocks cached, so this also bounds executor memory.
TUNE_PARALLELISM = 8


def _residuals(spark, folder) -> DataFrame:
    job = job_for(spark, folder)

    def build():
        res = job.base_ladder((REG_LAMBDA,)).residuals().select("movie_id", "user_id", "residual")
        return job.store(res, "train_residuals")

    return job.memo("residuals", build)


def residual_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Train residuals after shrunken movie and user effects; writes both triplet files."""
    job = job_for(spark, folder)

    def build():
        res = _residuals(spark, folder)
        train_path, test_path = job.path("triplets_train"), job.path("triplets_test")
        trip_io.write_triplets(res, "residual", train_path)
        trip_io.write_triplets(job.rows("test").select("movie_id", "user_id", "rating"), "rating", test_path)
        return train_path, test_path

    job.memo("triplet_files", build)
    return _residuals(spark, folder)


def read_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """The training triplet files read back with the declared schema."""
    job = job_for(spark, folder)
    residual_triplets(spark, folder)
    train_path, _ = job.memo("triplet_files", lambda: None)
    return trip_io.read_triplets(spark, train_path)


def predictions_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed shrunken-effect predictions of the test rows, written and read back."""
    job = job_for(spark, folder)

    def build():
        preds = job.base_ladder((REG_LAMBDA,)).predictions().select("user_id", "movie_id", "prediction")
        path = job.path("test_predictions")
        pred_io.write_predictions(preds, path)
        return pred_io.read_predictions(spark, path)

    return job.memo("pred_round_trip", build)


def _tuned(spark, folder, triplets: DataFrame, label: str):
    job = job_for(spark, folder)

    def build():
        results, _ = factorization.tune(
            triplets.select("user_id", "movie_id", "residual"), RANKS, REGS, store=job.store, parallelism=TUNE_PARALLELISM
        )
        return results

    return job.memo(("tuned", label), build)


def mf_tune(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validation of ALS on the train residuals over rank x penalty."""
    results = _tuned(spark, folder, _residuals(spark, folder), "dev")
    best = factorization.pick_best(results)
    return spark.createDataFrame(
        [(r, g, m, (r, g, m) == best) for r, g, m in results], "rank int, reg double, cv_rmse double, best boolean"
    )


def _factors(spark, folder, triplets: DataFrame, label: str):
    job = job_for(spark, folder)

    def build():
        rank, reg, _ = factorization.pick_best(_tuned(spark, folder, triplets, label))
        users, movies = factorization.train(triplets.select("user_id", "movie_id", "residual"), rank, reg, iters=20)
        return job.store(users, f"factors_user_{label}"), job.store(movies, f"factors_movie_{label}")

    return job.memo(("factors", label), build)


def mf_train(spark: SparkSession, folder: str) -> DataFrame:
    """User and movie factor vectors fitted to the train residuals (written)."""
    users, movies = hybrid_factors(spark, folder)
    return users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "factors").unionByName(
        movies.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "factors")
    )


def hybrid_factors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """User and movie vectors of the hybrid, fitted to the train residuals."""
    return _factors(spark, folder, _residuals(spark, folder), "dev")


def hybrid_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with the prediction of the shrunken effects and that of the hybrid (written)."""
    job = job_for(spark, folder)

    def build():
        users, movies = hybrid_factors(spark, folder)
        base = job.base_ladder((REG_LAMBDA,)).predictions().select("user_id", "movie_id", "rating", "prediction")
        scored = factorization.score_pairs(base, users, movies).select(
            "user_id",
            "movie_id",
            "rating",
            F.col("prediction").alias("effects"),
            (F.col("prediction") + F.coalesce(F.col("mf"), F.lit(0.0))).alias("hybrid"),
        )
        return job.store(scored, "hybrid_predictions")

    return job.memo("hybrid_predictions", build)


def hybrid_score(spark: SparkSession, folder: str) -> dict:
    def build():
        row = rmse(hybrid_predictions(spark, folder).withColumnRenamed("hybrid", "prediction")).first()
        return {"rmse": row["rmse"], "n_scored": row["n_scored"]}

    return job_for(spark, folder).memo("hybrid", build)


def hybrid_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken effects plus the factorised residual, scored on the hash test split."""
    return evaluation.score_row(spark, "hybrid", **hybrid_score(spark, folder))


def final_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Refit mean and hybrid models on train + test and score the untouched validation set once."""
    job = job_for(spark, folder)
    labelled = job.nested()
    dev = labelled.filter(F.col("split") != "validation")
    validation = labelled.filter(F.col("split") == "validation")
    state = start_ladder(dev, validation, (REG_LAMBDA,), ["movie_id", "user_id"], job.store, "final", store_by_user=job.store_by_user)
    state = state.add("movie_id").add("user_id")
    res = job.store(state.residuals().select("movie_id", "user_id", "residual"), "final_residuals")
    users, movies = _factors(spark, folder, res, "final")
    preds = factorization.score_pairs(
        state.predictions().select("user_id", "movie_id", "rating", "prediction"), users, movies
    )
    preds = preds.select(
        "user_id",
        "movie_id",
        "rating",
        F.lit(state.mu).alias("mean_prediction"),
        (F.col("prediction") + F.coalesce(F.col("mf"), F.lit(0.0))).alias("hybrid_prediction"),
    )
    preds = job.store(preds, "final_predictions")
    err_m = F.pow(F.col("rating") - F.col("mean_prediction"), 2)
    err_h = F.when(F.col("hybrid_prediction").isNotNull(), F.pow(F.col("rating") - F.col("hybrid_prediction"), 2))
    row = preds.agg(
        F.sqrt(F.avg(err_m)).alias("m"),
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err_h)).alias("h"),
        F.count("hybrid_prediction").alias("nh"),
    ).first()
    board = spark.createDataFrame(
        [("mean", row["m"], row["n"]), ("hybrid", row["h"], row["nh"])], evaluation.SCORE_SCHEMA
    )
    board = evaluation.with_improvement(board, "mean")
    return job.store(board, "final_scoreboard")


def mf_predict_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated rating pair scored with the stored factor model."""
    job = job_for(spark, folder)
    pairs = job.ratings().select("user_id", "movie_id")
    scored = factorization.score_pairs(pairs, job.user_factors(), job.movie_factors())
    return scored.select("user_id", "movie_id", F.col("mf").alias("prediction"))


def recommend_top_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ten unrated movies per user of the stored model, by its dot product."""
    job = job_for(spark, folder)
    return factorization.recommend_top(
        spark, job.user_factors(), job.movie_factors(), job.ratings().select("user_id", "movie_id"), k
    )
