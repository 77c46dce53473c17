from reelstat.plans import queries
from reelstat.plans.context import refresh


def test_refresh_reads_changed_data(spark, scratch):
    def write(rows):
        df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
        df.write.mode("overwrite").parquet(f"{scratch}/ratings.parquet")

    write([(1, 1, 4.0, 10)])
    assert queries.dedupe_ratings(spark, scratch).count() == 1
    write([(1, 1, 4.0, 10), (2, 1, 3.0, 10)])
    assert queries.dedupe_ratings(spark, scratch).count() == 1
    refresh(spark, scratch)
    assert queries.dedupe_ratings(spark, scratch).count() == 2
