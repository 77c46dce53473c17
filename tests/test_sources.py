import io
import os
import zipfile

from pyspark.sql import functions as F

from reelstat.sources import archives, predictions, triplets


def test_triplets_round_trip_exactly(spark, scratch):
    rows = [(10, 1, -0.25), (20, 2, 1 / 3), (30, 3, 1e-17), (40, 4, -123456.789012345678), (50, 5, 0.0)]
    df = spark.createDataFrame(rows, "movie_id long, user_id long, residual double")
    path = f"{scratch}/train"
    triplets.write_triplets(df, "residual", path)
    text = spark.read.text(path).collect()
    assert all(len(r[0].split(" ")) == 3 for r in text)
    back = triplets.read_triplets(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_predictions_keep_keys_and_nulls(spark, scratch):
    df = spark.createDataFrame([(1, 10, 3.5), (2, 10, None)], predictions.PREDICTION_SCHEMA)
    path = f"{scratch}/pred"
    predictions.write_predictions(df, path)
    back = predictions.read_predictions(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_zip_members_and_item_fields(spark, scratch):
    # Made-up archive contents for the test.
    folder = f"{scratch}/zips"
    os.makedirs(folder)
    for i, lines in enumerate((["1::10::3.5::900000000", "2::10::4::900000001"], ["3::20::5::900000002\r"])):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("ml/ratings.dat", "\n".join(lines) + "\n")
            zf.writestr("ml/movies.dat", "10::Alpha (1995)::Drama\n20::Beta::x::y\n30::Gamma\n")
        with open(f"{folder}/a{i}.zip", "wb") as fh:
            fh.write(buf.getvalue())
    lines = archives.read_zip_members(spark, folder, "ratings.dat")
    got = sorted(tuple(r) for r in archives.parse_rating_text(lines).collect())
    assert got == [(1, 10, 3.5, 900000000), (2, 10, 4.0, 900000001), (3, 20, 5.0, 900000002)]
    items = archives.parse_item_text(archives.read_zip_members(spark, folder, "movies.dat"))
    got = sorted(set(tuple(r) for r in items.collect()))
    assert got == [(10, "Alpha (1995)", "Drama"), (20, "Beta", "x::y"), (30, "Gamma", "")]


def test_text_ratings_reader(spark, scratch):
    path = f"{scratch}/ratings.dat"
    with open(path, "w") as fh:
        fh.write("1::10::3.5::900000000\n2::x::4::5\n")
    df = archives.read_text_ratings(spark, path)
    rows = df.orderBy("user_id").collect()
    assert tuple(rows[0]) == (1, 10, 3.5, 900000000) and rows[1]["movie_id"] is None
    assert df.filter(F.col("movie_id").isNull()).count() == 1
