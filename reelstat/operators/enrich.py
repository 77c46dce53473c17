"""The enriched rating fact and its tag expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.time import review_hour, review_week
from reelstat.operators.persist import lookup

ENRICHED_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "ts",
    "title",
    "release_year",
    "genres",
    "review_week",
    "review_hour",
)
EXPLODED_COLUMNS = ("user_id", "movie_id", "rating", "tag", "release_year", "review_week", "review_hour")


def enrich_ratings(ratings: DataFrame, movies: DataFrame, movie_rows: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach the parsed movie to each rating and derive its time columns.

    ``movies`` is the parsed dimension (one row per movie).  Ratings of
    unknown movies keep null movie columns.  Titles are parsed once per movie
    rather than once per rating, and the dimension is broadcast when its
    checked size allows, which also keeps a hot movie from loading one
    shuffle partition.  The result keeps the ``tags`` list for later expansion
    and the columns of ``ratings`` named in ``keep``.
    """
    dim = movies.select("movie_id", "title", "release_year", "genres", "tags")
    joined = lookup(ratings, dim, "movie_id", "left", rows=movie_rows, null_safe=False)
    return joined.select(
        *ENRICHED_COLUMNS[:4],
        "title",
        "release_year",
        "genres",
        review_week(F.col("ts")).alias("review_week"),
        review_hour(F.col("ts")).alias("review_hour"),
        "tags",
        *keep,
    )


def explode_tags(enriched: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """One row per rating and tag; a rating without tags gives one null tag.

    ``enriched`` must carry the ``tags`` list.  ``keep`` selects the columns
    carried along (all but ``tags`` by default).
    """
    cols = [c for c in (keep or enriched.columns) if c not in ("tags", "tag")]
    return enriched.select(*cols, F.explode_outer(F.col("tags")).alias("tag"))
