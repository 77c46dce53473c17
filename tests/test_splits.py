from pyspark.sql import functions as F

from reelstat.operators import splits
from reelstat.plans.context import RatingsJob


def test_hash_split_loses_nothing_and_repairs_cold_starts(spark, sf01):
    job = RatingsJob(spark, sf01)
    labelled = job.labelled()
    r = job.ratings()
    assert labelled.count() == r.count()
    assert labelled.select("user_id", "movie_id").distinct().count() == r.count()
    test = labelled.filter(F.col("split") == "test")
    train = labelled.filter(F.col("split") == "train")
    assert splits.check_cold_start(test, train) == 0


def test_hash_split_ignores_partitioning(spark, sf001):
    job = RatingsJob(spark, sf001)
    e = job.enriched()
    a = splits.hash_split(e).select("user_id", "movie_id", "split")
    b = splits.hash_split(e.repartition(3, "rating")).select("user_id", "movie_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_user_with_all_rows_held_returns_to_train(spark):
    df = spark.createDataFrame(
        [(1, 10, True), (1, 20, True), (2, 10, False), (2, 20, False), (3, 30, True), (3, 10, False)],
        "user_id long, movie_id long, held boolean",
    )
    got = {(r["user_id"], r["movie_id"]): r["split"] for r in splits.cold_start_repair(df).collect()}
    assert got[(1, 10)] == "train" and got[(1, 20)] == "train"
    assert got[(3, 30)] == "train" and got[(2, 10)] == "train"
    missing = {(r["user_id"], r["movie_id"]): r["missing"] for r in splits.cold_start_rows(df).collect()}
    assert missing == {(1, 10): "user", (1, 20): "user", (3, 30): "movie"}


def test_stratified_quota_is_exact(spark, sf01):
    r = RatingsJob(spark, sf01).ratings()
    held = splits.stratified_holdout(r, "rating", 0.1, seed=7, bucket_bits=6)
    counts = splits.stratum_counts(held).collect()
    assert len(counts) >= 2
    for row in counts:
        assert row["held"] == splits.exact_quota(0.1, row["n"])
    again = splits.stratified_holdout(r.repartition(5), "rating", 0.1, seed=7, bucket_bits=6)
    a = held.filter("held").select("user_id", "movie_id")
    b = again.filter("held").select("user_id", "movie_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stratified_single_value_label(spark):
    df = spark.createDataFrame([(i, i % 7, 3.0) for i in range(101)], "user_id long, movie_id long, rating double")
    held = splits.stratified_holdout(df, "rating", 0.07, seed=1)
    assert held.filter("held").count() == 8
    assert splits.exact_quota("0.07", 100) == 7


def test_nested_holdout_laws(spark, sf01):
    job = RatingsJob(spark, sf01)
    labelled = job.nested()
    parts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert set(parts) == {"train", "test", "validation"}
    assert sum(parts.values()) == job.ratings().count()
    dev = labelled.filter(F.col("split") != "validation")
    assert splits.check_cold_start(labelled.filter(F.col("split") == "validation"), dev) == 0
    train = labelled.filter(F.col("split") == "train")
    assert splits.check_cold_start(labelled.filter(F.col("split") == "test"), train) == 0


def test_cold_start_share_counts(spark):
    df = spark.createDataFrame(
        [(1, 10, True), (1, 20, True), (2, 10, False), (2, 20, False), (3, 30, True), (3, 10, False), (3, 20, True)],
        "user_id long, movie_id long, held boolean",
    )
    row = splits.cold_start_share(df, "x").first().asDict()
    assert row["level"] == "x"
    assert (row["held_rows"], row["returned_rows"]) == (4, 3)
    assert (row["held_users"], row["returned_users"]) == (2, 1)
    assert (row["held_movies"], row["returned_movies"]) == (3, 1)
    assert row["row_share"] == 0.75


def test_cold_start_share_matches_the_splits(spark, sf01):
    from reelstat.plans.queries import cold_start_share

    job = RatingsJob(spark, sf01)
    got = {r["level"]: r for r in cold_start_share(spark, sf01).collect()}
    parts = {r["split"]: r["count"] for r in job.labelled().groupBy("split").count().collect()}
    assert got["hash"]["held_rows"] - got["hash"]["returned_rows"] == parts["test"]
    nested = {r["split"]: r["count"] for r in job.nested().groupBy("split").count().collect()}
    assert got["validation"]["held_rows"] - got["validation"]["returned_rows"] == nested["validation"]
    assert got["test"]["held_rows"] - got["test"]["returned_rows"] == nested["test"]


def test_holdout_counts_stay_small_whatever_the_number_of_ratings(spark):
    df = spark.range(60_000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("movie_id"), F.lit(3.0).alias("rating"))
    counts = []

    def store(frame, name):
        frame = frame.localCheckpoint()
        counts.append(frame.count())
        return frame

    held = splits.stratified_holdout(df, "rating", 0.1, 42, store=store)
    smallest = df.withColumn("h", F.xxhash64(F.lit(42), "user_id", "movie_id"))
    order = F.when(F.col("h") >= 0, 0).otherwise(1)
    want = smallest.orderBy(order, "h").limit(6_000).select("user_id")
    got = held.filter("held").select("user_id")
    assert got.count() == 6_000 and got.exceptAll(want).count() == 0
    assert counts[0] <= 2**14


def test_cold_start_shares_search_the_ratings_once(spark):
    rows = [(1, 1, False), (1, 2, True), (2, 1, True), (3, 1, False), (3, 3, False), (1, 3, True)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, held boolean")
    written = {}

    def store(frame, name):
        written[name] = frame.collect()
        return spark.createDataFrame(written[name], frame.schema)

    got = splits.cold_start_share(df, "hash", store=store)
    assert {name: len(found) for name, found in written.items()} == {"unseen_hash": 3}
    assert "held#" not in got._jdf.queryExecution().optimizedPlan().toString()
    row = got.first()
    assert (row["held_rows"], row["returned_rows"], row["held_users"], row["returned_users"]) == (3, 2, 2, 1)
    assert (row["held_movies"], row["returned_movies"]) == (3, 1)


def test_both_levels_of_a_nested_holdout_count_few_hash_ranges(spark):
    df = spark.range(40_000).select((F.col("id") % 400).alias("user_id"), F.expr("id div 400").alias("movie_id"), F.lit(3.0).alias("rating"))
    counts = {}

    def store(frame, name):
        frame = frame.localCheckpoint()
        counts.setdefault(name, []).append(frame.count())
        return frame

    parts = {r["split"]: r["count"] for r in splits.nested_holdout(df, store=store).groupBy("split").count().collect()}
    assert parts == {"validation": 4_000, "test": 7_200, "train": 28_800}
    assert len(counts["holdout_buckets"]) == 2 and max(counts["holdout_buckets"]) <= 2**14
