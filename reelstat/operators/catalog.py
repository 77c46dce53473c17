"""The movie dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.text import TITLE_WITH_YEAR, split_title, tag_list, trim_unicode


def winning_copies(movies: DataFrame) -> DataFrame:
    """One row per movie_id: its smallest trimmed title (code point order) with that copy's genres."""
    trimmed = movies.select("movie_id", trim_unicode(F.col("title")).alias("title"), "genres")
    best = trimmed.groupBy("movie_id").agg(F.min(F.struct("title", "genres")).alias("w"))
    return best.select("movie_id", F.col("w.title").alias("title"), F.col("w.genres").alias("genres"))


def parse_movies(movies: DataFrame) -> DataFrame:
    """One row per movie_id with a clean title, release year, genres and tags.

    Titles are trimmed of Unicode white space.  When the copies of an id
    differ after trimming, the smallest trimmed title (by code point, which is
    Spark's UTF-8 byte order) wins together with its genres.  The name and
    year are then split off the winning title and genres become a tag list.
    """
    best = winning_copies(movies)
    name, year = split_title(F.col("title"))
    return best.select(
        "movie_id",
        name.alias("title"),
        year.alias("release_year"),
        "genres",
        tag_list(F.col("genres")).alias("tags"),
    )


def year_problems(movies: DataFrame) -> DataFrame:
    """Catalogue movies whose release year cannot be read from the title, with why.

    Looks at the same winning copy as ``parse_movies``.  Reasons: 'no_title'
    (null title), 'no_year' (the title does not end in ' (<digits, spaces or
    hyphens>)'), 'empty_year' (the parenthesised text has no digit before its
    first hyphen) and 'bad_year' (that text is not an integer, e.g. '19 95').
    One map-side stage after the per-id aggregate; nothing is collected.
    """
    best = winning_copies(movies)
    t = F.col("title")
    head = F.split_part(F.regexp_extract(t, TITLE_WITH_YEAR, 2), F.lit("-"), F.lit(1))
    reason = (
        F.when(t.isNull(), F.lit("no_title"))
        .when(~t.rlike(TITLE_WITH_YEAR), F.lit("no_year"))
        .when(F.trim(head) == "", F.lit("empty_year"))
        .when(head.try_cast("int").isNull(), F.lit("bad_year"))
    )
    return best.select("movie_id", "title", reason.alias("reason")).filter(F.col("reason").isNotNull())
